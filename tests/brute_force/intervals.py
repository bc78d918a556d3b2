import re

from tests.brute_force import ASSEMBLIES, is_number

FORMATS = ("bed", "bedpe", "bigBed", "bigWig", "bigInteract")
TYPES = {
    "bed": "bed3 bed5 bed6 bed9 bed12 bed3+ bed6+ bed9+ bedGraph mpra_starr".split(),
    "bigBed": ["bed3", "bed3+"],
}
WIDTHS = {"bedpe": 3, "bedGraph": 4, "bigWig": 4, "mpra_starr": 11, "bigInteract": 18}
NUMBERS = {
    "bedGraph": [4],
    "bigWig": [4],
    "mpra_starr": [7, 8, 9, 10, 11],
    "bigInteract": [6],
}


def is_allowed(file):
    return file.file_format in FORMATS and file.file_format_type in TYPES.get(
        file.file_format, [None]
    )


def uint(text):
    return int(text) if re.fullmatch("[0-9]+", text) and int(text) < 2**32 else None


def layout(file):
    """Return the file's layout name, field count and number of standard BED fields."""
    name = file.file_format_type or file.file_format
    if name in WIDTHS:
        return name, WIDTHS[name], {"mpra_starr": 6, "bigInteract": 5}.get(name, 3)
    return name, int(name.strip("bed+")), int(name.strip("bed+"))


def has_valid_field_count(file, cells):
    name, width, _ = layout(file)
    return (
        len(cells) >= width
        if name.endswith("+") or name == "bedpe"
        else len(cells) == width
    )


def rows(file):
    is_tab_delimited = layout(file)[0].endswith("+")
    for line_no, text in file.lines:
        if text[:1] != "#" and text.strip(" \t"):
            cells = (
                text.split("\t") if is_tab_delimited else re.findall("[^ \t]+", text)
            )
            yield line_no, cells, has_valid_field_count(file, cells)


def field_errors(file, cells):
    name, _, standard_field_count = layout(file)
    for i, cell in enumerate(cells, 1):
        if i > standard_field_count:
            if i in NUMBERS.get(name, ()) and not is_number(cell):
                yield i, "number", cell
            if name == "bigInteract" and i in (10, 11, 15, 16) and uint(cell) is None:
                yield i, "uint", cell
        elif i in (2, 3, 7, 8, 10) and uint(cell) is None:
            yield i, "uint", cell
        elif i == 3 and uint(cells[1]) is not None and uint(cell) <= uint(cells[1]):
            yield i, "order", cell
        elif i == 5 and (uint(cell) is None or uint(cell) > 1000):
            yield i, "score", cell
        elif i == 6 and cell not in ("+", "-", "."):
            yield i, "strand", cell


def sizes(data, assembly):
    return {
        row.chrom: row.chrom_size
        for row in data.chrom_sizes
        if row.assembly == assembly
    }


def row_errors(file, cells, chrom_sizes):
    if not has_valid_field_count(file, cells):
        return [(None, "field_count", None)]
    errors = list(field_errors(file, cells))
    end = uint(cells[2])
    size = chrom_sizes.get(cells[0])
    if size is None:
        errors.append((1, "unknown_chrom", f"chrom {cells[0]} not found"))
    elif end is not None and end > size:
        errors.append((3, "beyond_end", f"bed->chromEnd[{end}] > chromSize[{size}]"))
    return sorted(errors)


def validate_rows(data, file):
    """Return (line_no, cells, errors) for each row, with errors sorted by field number."""
    chrom_sizes = sizes(data, file.assembly)
    return [
        (line_no, cells, row_errors(file, cells, chrom_sizes))
        for line_no, cells, _ in rows(file)
    ]


def _get_checkable_files(data):
    return [
        file for file in data.files if is_allowed(file) and file.assembly in ASSEMBLIES
    ]


def iter_all_errors(data):
    for file in _get_checkable_files(data):
        for line_no, _, errors in validate_rows(data, file):
            yield from ((file.file_id, line_no, *error) for error in errors)


def interval_rows(data):
    return [
        (file.file_id, *row)
        for file in _get_checkable_files(data)
        for row in rows(file)
    ]


def interval_field_errors(data):
    return [
        e
        for e in iter_all_errors(data)
        if e[3] not in ("field_count", "unknown_chrom", "beyond_end")
    ]


def interval_bounds_errors(data):
    return [
        error
        for error in iter_all_errors(data)
        if error[3] in ("unknown_chrom", "beyond_end")
    ]


def stream_interval_errors(data):
    for file in _get_checkable_files(data):
        for line_no, _, errors in validate_rows(data, file):
            if errors:
                yield file.file_id, line_no, *errors[0][:2], file.raw[line_no]


def compute_verdict(data, file):
    if file.assembly not in ASSEMBLIES:
        return False, "assembly", None, None
    if not is_allowed(file):
        return False, "format_type", None, None
    failures = [
        (errors[0][1], line_no)
        for line_no, _, errors in validate_rows(data, file)
        if errors
    ]
    return (False, *failures[0], len(failures)) if failures else (True, None, None, 0)


def interval_file_check(data):
    return [
        (file.file_id, *compute_verdict(data, file))
        for file in data.of_format(*FORMATS)
    ]


def interval_load(data):
    for file in _get_checkable_files(data):
        name, _, standard_field_count = layout(file)
        for line_no, cells, errors in validate_rows(data, file):
            if not errors:
                chrom, start, end, label, score, strand = (
                    cells[:standard_field_count] + [None] * 3
                )[:6]
                signal = float(cells[NUMBERS[name][0] - 1]) if name in NUMBERS else None
                locus = (file.assembly, chrom, int(start), int(end))
                yield file.file_id, line_no, *locus, label, score and int(
                    score
                ), strand, signal


def interval_assembly_fit(data):
    sizes_by_assembly = {
        row.assembly: sizes(data, row.assembly) for row in data.chrom_sizes
    }
    for file in filter(is_allowed, data.files):
        ends = [
            (cells[0], uint(cells[2])) for _, cells, count_ok in rows(file) if count_ok
        ]
        ends = [(chrom, end) for chrom, end in ends if end is not None]
        in_bounds_counts = {
            assembly: sum(end <= chrom_sizes.get(chrom, -1) for chrom, end in ends)
            for assembly, chrom_sizes in sizes_by_assembly.items()
        }
        for assembly, count in in_bounds_counts.items():
            is_best = 0 < count == max(in_bounds_counts.values())
            yield file.file_id, assembly, len(
                ends
            ), count, assembly == file.assembly, is_best
