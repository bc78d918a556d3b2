import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

FASTA_MESSAGES = {
    1: "the first line does not start with a > (rule 1 violated).",
    2: "there are duplicate sequence identifiers in the file (rule 7 violated)",
    4: "there are characters in a sequence line other than [A-Za-z]",
}


def parse_header_name(text):
    return re.split("[ \t]", text[1:])[0]


def fasta_records(data):
    for file in data.of_format("fasta"):
        records = []
        for line_no, text in file.lines:
            if text.startswith(">"):
                records.append(
                    [
                        file.file_id,
                        len(records) + 1,
                        line_no,
                        parse_header_name(text),
                        0,
                        0,
                    ]
                )
            elif records:
                records[-1][4] += 1
                records[-1][5] += len(text)
        yield from records


def find_fasta_errors(file):
    seen_ids = set()
    for line_no, text in file.lines:
        if text.startswith(">"):
            if parse_header_name(text) in seen_ids:
                yield line_no, 2, "duplicate_id"
            seen_ids.add(parse_header_name(text))
            continue
        if line_no == file.lines[0][0]:
            yield line_no, 1, "first_line"
        if re.search("[^A-Za-z]", text):
            yield line_no, 4, "alphabet"


def fasta_errors(data):
    return [
        (file.file_id, *e)
        for file in data.of_format("fasta")
        for e in find_fasta_errors(file)
    ]


def fasta_file_check(data):
    for file in data.of_format("fasta"):
        line_no, code, _ = next(find_fasta_errors(file), (None, 0, None))
        yield file.file_id, code == 0, code, line_no, FASTA_MESSAGES.get(code)


def iter_fastq_records(file):
    lines_by_no = dict(file.lines)
    for record_no in sorted({(n + 3) // 4 for n in lines_by_no}):
        yield record_no, *(
            lines_by_no.get(n) for n in range(4 * record_no - 3, 4 * record_no + 1)
        )


def fastq_records(data):
    return [
        (file.file_id, *record)
        for file in data.of_format("fastq")
        for record in iter_fastq_records(file)
    ]


def find_fastq_errors(file):
    for record_no, *lines in iter_fastq_records(file):
        header, bases, separator, quality = lines
        if header is not None and header[:1] != "@":
            yield 4 * record_no - 3, "header"
        if bases is not None and (not bases or set(bases) - set("ACGTNacgtn.")):
            yield 4 * record_no - 2, "alphabet"
        if separator is not None and separator[:1] != "+":
            yield 4 * record_no - 1, "separator"
        if None not in (bases, quality) and len(bases) != len(quality):
            yield 4 * record_no, "quality_length"
        if None in lines:
            yield 4 * record_no - 3 + lines.index(None), "incomplete"


def fastq_errors(data):
    return [
        (file.file_id, *e)
        for file in data.of_format("fastq")
        for e in find_fastq_errors(file)
    ]


def get_read_lengths(file):
    return sorted(len(text) for line_no, text in file.lines if line_no % 4 == 2)


def compute_read_stats(file):
    lengths = get_read_lengths(file)
    if not lengths:
        return 0, None, None, None
    mean = (Decimal(sum(lengths)) / len(lengths)).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    return len(lengths), lengths[0], lengths[-1], float(mean)


def fastq_file_check(data):
    for file in data.of_format("fastq"):
        line_no, error_type = min(find_fastq_errors(file), default=(None, None))
        yield file.file_id, line_no is None, line_no, error_type, *compute_read_stats(
            file
        )


def stream_fastq_stats(data):
    for file in data.of_format("fastq"):
        if get_read_lengths(file):
            mismatch_count = sum(
                error_type == "quality_length"
                for _, error_type in find_fastq_errors(file)
            )
            yield file.file_id, *compute_read_stats(file), mismatch_count


def place(ref_id, pos):
    return (1,) if ref_id < 0 else (0, ref_id, pos)


def find_order_violations(file):
    for prev, curr in pairwise(file.records):
        if place(curr.ref_id, curr.pos) < place(prev.ref_id, prev.pos):
            yield curr.record_no, curr.ref_id, curr.pos, prev.record_no, prev.ref_id, prev.pos


def alignment_order_breaks(data):
    return [
        (file.file_id, *row)
        for file in data.of_format("bam", "cram")
        for row in find_order_violations(file)
    ]


def alignment_file_check(data):
    for file in data.of_format("bam", "cram"):
        if any(find_order_violations(file)):
            yield file.file_id, False, None, f"the {file.file_format} file is not sorted"
        else:
            yield file.file_id, True, len(file.records), None
