import hashlib
import re
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace

from tests.brute_force import ASSEMBLIES, group_by, is_number, upper
from tests.brute_force.sequences import parse_header_name


@cache
def genomes(data):
    sequences_by_assembly = defaultdict(dict)
    for assembly, lines in group_by(
        data.genome_lines, lambda line: line.assembly
    ).items():
        offset, current = 0, SimpleNamespace(lines=[])
        for _, text in sorted((line.line_no, line.line_text) for line in lines):
            offset += len(text.encode()) + 1
            if text.startswith(">"):
                current = SimpleNamespace(offset=offset, lines=[])
                sequences_by_assembly[assembly].setdefault(
                    parse_header_name(text), current
                )
            else:
                current.lines.append(text)
        for sequence in sequences_by_assembly[assembly].values():
            sequence.bases = upper("".join(sequence.lines))
    return sequences_by_assembly


def reference_genome_index(data):
    chrom_sizes = {
        (row.assembly, row.chrom): row.chrom_size for row in data.chrom_sizes
    }
    for assembly, sequences in genomes(data).items():
        for name, sequence in sequences.items():
            length = len(sequence.bases)
            line_width = len((sequence.lines or [""])[0])
            md5 = hashlib.md5(sequence.bases.encode()).hexdigest()
            size_matches = chrom_sizes.get((assembly, name)) == length
            yield assembly, name, length, sequence.offset, line_width, md5, size_matches


@cache
def resolve(data, assembly, chrom):
    if chrom in genomes(data)[assembly]:
        return chrom
    ucsc_names = [
        row.ucsc_name
        for row in data.assembly_report
        if row.assembly == assembly
        and chrom in (row.sequence_name, row.genbank_accn, row.refseq_accn)
        and "na" not in (chrom, row.ucsc_name)
        and row.ucsc_name in genomes(data)[assembly]
    ]
    return min(ucsc_names, default=None)


def records(file):
    for line_no, text in file.lines:
        if text[:1] in ("", "#"):
            continue
        fields = text.split("\t")
        if (
            len(fields) >= 8
            and fields[0]
            and fields[3]
            and re.fullmatch("[0-9]{1,18}", fields[1])
            and int(fields[1])
        ):
            variant_id, alt, filter_status, info = (
                None if fields[i] == "." else fields[i] for i in (2, 4, 6, 7)
            )
            alleles = None if alt is None else alt.split(",")
            quality = float(fields[5]) if is_number(fields[5]) else None
            yield line_no, True, fields[0], int(fields[1]), variant_id, fields[
                3
            ], alleles, quality, filter_status, info
        else:
            yield line_no, False, *[None] * 8


def vcf_records(data):
    return [
        (file.file_id, *record)
        for file in data.of_format("vcf")
        for record in records(file)
    ]


def _get_supported_files(data):
    return [file for file in data.of_format("vcf") if file.assembly in ASSEMBLIES]


def vcf_contig_resolution(data):
    for file in _get_supported_files(data):
        for chrom, count in Counter(
            record[2] for record in records(file) if record[1]
        ).items():
            yield file.file_id, chrom, resolve(data, file.assembly, chrom), count


def find_ref_mismatches(data, file, assembly):
    for line_no, well_formed, chrom, pos, _, ref, *_ in records(file):
        sequence = genomes(data)[assembly].get(resolve(data, assembly, chrom))
        if not well_formed:
            yield line_no, "malformed", None, None
        elif sequence is None:
            yield line_no, "unknown_contig", ref, None
        elif len(genome_bases := sequence.bases[pos - 1 : pos - 1 + len(ref)]) < len(
            ref
        ):
            yield line_no, "beyond_end", ref, None
        elif genome_bases != upper(ref):
            yield line_no, "mismatch", ref, genome_bases


def vcf_ref_mismatches(data):
    return [
        (f.file_id, *row)
        for f in _get_supported_files(data)
        for row in find_ref_mismatches(data, f, f.assembly)
    ]


def tally(data, file, assembly):
    record_count = len(list(records(file)))
    return record_count, record_count - len(
        list(find_ref_mismatches(data, file, assembly))
    )


def verdict(data, file):
    if file.assembly not in ASSEMBLIES:
        return False, None, None, None, f"assembly {file.assembly} is not supported."
    record_count, match_count = tally(data, file, file.assembly)
    message = (
        None
        if match_count == record_count
        else f"Number of matches: {match_count}/{record_count}"
    )
    return (
        message is None,
        record_count,
        match_count,
        100 * match_count / record_count if record_count else None,
        message,
    )


def vcf_file_check(data):
    return [(file.file_id, *verdict(data, file)) for file in data.of_format("vcf")]


def vcf_assembly_fit(data):
    for file in data.of_format("vcf"):
        counts_by_assembly = {
            assembly: tally(data, file, assembly) for assembly in ASSEMBLIES
        }
        for assembly, (record_count, match_count) in counts_by_assembly.items():
            is_best = 0 < match_count == max(counts_by_assembly.values())[1]
            yield file.file_id, assembly, record_count, match_count, assembly == file.assembly, is_best
