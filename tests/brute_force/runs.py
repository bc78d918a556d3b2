import io
import struct
from collections import Counter
from copy import copy
from datetime import timedelta
from functools import cache
from types import SimpleNamespace

from tests.brute_force import (
    InMemoryTables,
    catalog,
    group_by,
    intervals,
    sequences,
    specs,
    storage,
    tabular,
    text_file,
    variants,
)


def check_bam(content):
    stream = io.BytesIO(content)

    def read_exact(size):
        chunk = stream.read(max(size, 0))
        if len(chunk) != size:
            raise ValueError
        return chunk

    def read_int32():
        return struct.unpack("<i", read_exact(4))[0]

    sort_keys = []
    try:
        signature, _, reference_count = (
            read_exact(4),
            read_exact(read_int32()),
            read_int32(),
        )
        for _ in range(reference_count):
            read_exact(read_int32())
            read_int32()
        while stream.tell() < len(content):
            sort_keys.append(
                sequences.place(*struct.unpack_from("<ii24x", read_exact(read_int32())))
            )
    except (ValueError, struct.error):
        return "invalid", None
    if signature != b"BAM\1" or reference_count < 1:
        return "invalid", None
    return (
        ("sorted", len(sort_keys))
        if sort_keys == sorted(sort_keys)
        else ("not sorted", None)
    )


def get_text_error_key(data, file, names):
    if file.file_format == "fastq":
        error_key = "validate_files"
        is_valid = not any(sequences.find_fastq_errors(file))
    elif file.file_format in intervals.FORMATS:
        error_key = "validate_files"
        is_valid = intervals.compute_verdict(data, file)[0]
    elif file.file_format == "fasta":
        error_key = "fasta_error"
        is_valid = not any(sequences.find_fasta_errors(file))
    elif file.file_format in ("tsv", "csv"):
        error_key = "tabular_file_error"
        is_valid = not tabular.Table(data, file).errors()
    elif file.file_format == "vcf":
        error_key = "vcf_error"
        is_valid = variants.verdict(data, file)[0]
    else:
        error_key = "seqspec_error"
        is_valid = (
            file.content_type != "seqspec" or specs.verdict(file, names)[0] == "valid"
        )
    return None if is_valid else error_key


def lacks_arguments(file):
    return (file.file_format in intervals.FORMATS and file.assembly is None) or (
        file.file_format in ("bed", "bigBed") and file.file_format_type is None
    )


@cache
def stored_names(data):
    return {path.split("/")[-1] for path in catalog.storage(data)}


def judge(data, entry, entries_by_md5):
    result = SimpleNamespace(
        status="file not found",
        keys=[],
        size=None,
        md5=None,
        reads=[None] * 4,
        key=None,
        bam=None,
    )
    stored = catalog.storage(data).get(catalog.path_of(entry))
    if stored is None:
        return result
    content = storage.unpack(stored)[1]
    if not stored or content is None:
        pass
    elif entry.file_format == "bam":
        result.bam, result.reads[0] = check_bam(content)
        result.key = None if result.bam == "sorted" else "bam_error"
    elif entry.file_format == "cram":
        result.key = None if entry.reference_files else "cram_error"
    else:
        is_binary = entry.file_format in ("bigBed", "bigWig", "bigInteract")
        lines = [] if is_binary else storage.split_numbered_lines(content)
        file = text_file(
            lines, schema_name=None, max_errors=None, file_id=0, **vars(entry)
        )
        result.key = get_text_error_key(data, file, stored_names(data))
        if entry.file_format == "fastq":
            result.reads = sequences.compute_read_stats(file)
    result.keys = sorted(
        {*storage.integrity_errors(entry, stored, entries_by_md5), result.key} - {None}
    )
    result.status = "invalidated" if result.keys else "validated"
    result.size, result.md5 = len(stored), storage.content_md5(stored)
    return result


@cache
def main_run(data):
    entries_by_md5 = storage.holders(data.file_catalog)
    return [
        (entry, judge(data, entry, entries_by_md5))
        for entry in catalog.get_work_entries(data)
    ]


def validate_pending_files(data):
    return [
        (e.uuid, r.status, r.keys, r.size, r.md5, *r.reads) for e, r in main_run(data)
    ]


def stored_content_errors(data):
    return [(entry.uuid, result.key) for entry, result in main_run(data) if result.key]


def bam_file_check(data):
    return [(entry.uuid, r.bam, r.reads[0]) for entry, r in main_run(data) if r.bam]


def stream_file_validation(data):
    return [
        row[:5] for row in validate_pending_files(data) if row[1] != "file not found"
    ]


def validate_oldest_pending(data):
    queue = sorted(main_run(data), key=lambda pair: (pair[0].created_at, pair[0].uuid))[
        :100
    ]
    return [
        (e.uuid, rank, r.status, r.keys, r.size) for rank, (e, r) in enumerate(queue, 1)
    ]


def patch_payloads(data):
    names = "file_size content_md5sum read_count minimum_read_length maximum_read_length".split()
    names.append("mean_read_length")
    for entry, r in main_run(data):
        keys = [
            name
            for name, value in zip(names, [r.size, r.md5, *r.reads])
            if value is not None
        ]
        keys += ["upload_status", "checker_version"] + [
            "validation_error_detail"
        ] * bool(r.keys)
        yield entry.uuid, r.status, sorted(keys), r.keys


def validation_outcome_summary(data):
    for group_key, pairs in group_by(
        main_run(data), lambda p: (p[0].lab, p[0].file_format)
    ).items():
        status_counts = Counter(result.status for _, result in pairs)
        error_counts = Counter(key for _, result in pairs for key in result.keys)
        counts = (
            status_counts[status]
            for status in ("validated", "invalidated", "file not found")
        )
        top_error = min(
            error_counts, key=lambda key: (-error_counts[key], key), default=None
        )
        yield *group_key, len(pairs), *counts, sum(
            result.size or 0 for _, result in pairs
        ), top_error


def validate_and_patch_catalog(data):
    results = {entry.uuid: result for entry, result in main_run(data)}
    conflicting_uuids = {row[0] for row in catalog.etag_conflicts(data)}
    for e in data.file_catalog:
        skip_conditions = {
            "not pending": e.upload_status != "pending",
            "rejected": not catalog.is_complete(e),
            "credentials active": not catalog.may_check(data, e),
            "etag changed": e.uuid in conflicting_uuids,
        }
        if action := next(filter(skip_conditions.get, skip_conditions), None):
            yield e.uuid, action, e.upload_status, e.content_md5sum, None, None, None
        else:
            r = results[e.uuid]
            yield e.uuid, "patched", r.status, r.md5 or e.content_md5sum, r.size, r.reads[
                0
            ], r.keys


def scheduled_validation_runs(data):
    entries = list(map(copy, data.file_catalog))
    for days in (2, 1, 0):
        run_at = catalog.RUN_AT - timedelta(days=days)
        entries_by_md5 = storage.holders(entries)
        for e in filter(catalog.is_complete, entries):
            is_ready = e.created_at < run_at and catalog.may_check(data, e, run_at)
            if e.upload_status == "pending" and is_ready:
                r = judge(data, e, entries_by_md5)
                e.upload_status, e.content_md5sum = r.status, r.md5 or e.content_md5sum
                yield e.uuid, run_at, r.status, r.md5, r.keys


def stream_pending_entries(data):
    entries = {entry.uuid: copy(entry) for entry in data.file_catalog}
    field_versions = {}

    def apply_edit(uuid, version, **values):
        for name, value in values.items():
            if (
                uuid in entries
                and value is not None
                and field_versions.get((uuid, name), version) <= version
            ):
                field_versions[uuid, name] = version
                setattr(entries[uuid], name, value)

    for days in (0, 1, 4):
        run_at = catalog.RUN_AT + timedelta(days=days)
        for e in data.catalog_edits:
            if e.received_at < run_at or days == 4:
                values = dict(
                    status=e.status, upload_status=e.upload_status, md5sum=e.md5sum
                )
                apply_edit(e.uuid, (e.edited_at, e.edit_id), **values)
        entries_by_md5 = storage.holders(list(map(copy, entries.values())))
        for e in entries.values():
            if e.upload_status == "pending" and catalog.is_complete(e):
                r = judge(data, e, entries_by_md5)
                apply_edit(
                    e.uuid,
                    (run_at, float("inf")),
                    upload_status=r.status,
                    content_md5sum=r.md5,
                )
                yield e.uuid, run_at, e.md5sum, r.status, r.keys, r.md5


def recheck_named_files(data):
    entries_by_uuid = {entry.uuid: copy(entry) for entry in data.file_catalog}
    entries_by_md5 = storage.holders(data.file_catalog)
    for uuid, edits in catalog.get_edit_history(data).items():
        checksums = [edit.md5sum for edit in edits if edit.md5sum is not None]
        if not checksums:
            continue
        if uuid not in entries_by_uuid:
            yield uuid, "unknown uuid", None, None
        elif not catalog.is_complete(entries_by_uuid[uuid]):
            yield uuid, "rejected", None, None
        else:
            entries_by_uuid[uuid].md5sum = checksums[-1]
            result = judge(data, entries_by_uuid[uuid], entries_by_md5)
            yield uuid, result.status, result.keys, result.size


def validate_local_folder(data):
    for entry in filter(catalog.is_complete, data.file_catalog):
        if lacks_arguments(entry):
            yield entry.uuid, "bad arguments", None, None, None
        else:
            result = judge(data, entry, storage.holders([]))
            yield entry.uuid, result.status, result.keys, result.size, result.reads[0]


def validate_staged_files(data):
    names = specs.get_staged_file_names(data)
    for file in data.files:
        is_alignment = file.file_format in ("bam", "cram")
        read_count = None
        if lacks_arguments(file):
            yield file.file_id, "bad arguments", None, None
            continue
        if not (file.records if is_alignment else file.lines):
            error_key = "file_size"
        elif is_alignment:
            error_key = (
                f"{file.file_format}_error"
                if any(sequences.find_order_violations(file))
                else None
            )
            read_count = None if error_key else len(file.records)
        else:
            error_key = get_text_error_key(data, file, names)
            read_count = (
                sequences.compute_read_stats(file)[0]
                if file.file_format == "fastq"
                else None
            )
        yield file.file_id, (
            "invalidated" if error_key else "validated"
        ), error_key, read_count


def staged_error_table(data):
    yield from ((e[0], "tabular", *e[2:]) for e in tabular.tabular_errors_capped(data))
    yield from ((e[0], "interval", *e[1:4]) for e in intervals.iter_all_errors(data))
    yield from ((e[0], "fasta", e[1], None, e[3]) for e in sequences.fasta_errors(data))
    yield from ((e[0], "fastq", e[1], None, e[2]) for e in sequences.fastq_errors(data))
    yield from (
        (e[0], "vcf", e[1], None, e[2]) for e in variants.vcf_ref_mismatches(data)
    )
    for file_id, record_no, *_ in sequences.alignment_order_breaks(data):
        yield file_id, "alignment", record_no, None, "order"


def _as_text_file(data, entry):
    content = storage.unpack(catalog.storage(data)[catalog.path_of(entry)])[1]
    lines = storage.split_numbered_lines(content)
    return text_file(lines, schema_name=None, max_errors=None, file_id=0, **vars(entry))


def spec_error_report(data):
    for entry in [
        entry for entry, result in main_run(data) if result.key == "seqspec_error"
    ]:
        file = _as_text_file(data, entry)
        outcome, messages = specs.verdict(file, stored_names(data))
        for message in messages:
            if message.endswith(" does not exist"):
                yield entry.uuid, outcome, "check_onlist_files_exist", "onlist", message
            else:
                yield entry.uuid, outcome, "check_sequence_lengths", "region", message
        if outcome == "wrong version":
            version = specs.read(file)[0].get("seqspec_version")
            message = f"The seqspec file version is {version}, while version 0.3.0 is required."
            yield entry.uuid, outcome, None, None, message
        elif outcome == "unreadable":
            yield entry.uuid, outcome, None, None, None


def _without_chr_x(data):
    """Reload the tables with human chrX dropped from the sizes and renamed in the genome."""
    tables = InMemoryTables(data.folder)
    tables.chrom_sizes = [row for row in data.chrom_sizes if row.chrom != "chrX"]
    for line in tables.genome_lines:
        if line.line_text.split()[:1] == [">chrX"]:
            line.line_text = ">left out"
    return tables


def validate_with_rule_profile(data):
    entries_by_md5 = storage.holders(data.file_catalog)
    no_chr_x_tables = _without_chr_x(data)
    for entry in map(copy, catalog.get_work_entries(data)):
        tables = no_chr_x_tables if entry.assembly == "hg19" else data
        entry.assembly = "GRCh38" if tables is no_chr_x_tables else entry.assembly
        if (entry.file_format, entry.file_format_type) == ("bed", "narrowPeak"):
            entry.file_format_type = "bed6+"
        result = judge(tables, entry, entries_by_md5)
        error_keys, message = set(result.keys), None
        if result.size and entry.file_format == "bai":
            error_keys ^= {"gzip"}
        if result.size and entry.file_format in ("tsv", "csv"):
            error_keys -= {"gzip"}
            if "file_content_error" not in error_keys:
                file_tables = InMemoryTables(data.folder)
                file_tables.files, file_tables.table_schemas = [
                    _as_text_file(data, entry)
                ], data.table_schemas
                checks = (
                    tabular.tabular_strict_columns,
                    tabular.tabular_custom_row_rules,
                )
                if any(any(check(file_tables)) for check in checks):
                    error_keys.add("tabular_file_error")
        if "fasta_error" in error_keys:
            message = f"fasta rule {next(sequences.find_fasta_errors(_as_text_file(data, entry)))[1]}"
        status = (
            result.status
            if result.size is None
            else "invalidated" if error_keys else "validated"
        )
        yield entry.uuid, status, sorted(error_keys), message
