import hashlib
import zlib
from functools import cache

from tests.brute_force import group_by
from tests.brute_force.catalog import is_live, path_of, storage, get_work_entries

MUST_BE_GZIPPED = (
    """bam bed bedpe csfasta csqual csv dat fasta fastq gaf gds gff gtf mtx obo owl
    tagAlign tar tbi tsv txt vcf wig xml yaml""".split()
)
CUT_SHORT = (
    "EOFError: Compressed file ended before the end-of-stream marker was reached"
)


def md5(content):
    return hashlib.md5(content).hexdigest()


@cache
def unpack(stored):
    """Return (gzip state, uncompressed content); the content is None for a corrupt gzip stream."""
    if stored[:2] != b"\x1f\x8b":
        return "plain", stored
    content = b""
    while any(stored):
        decompressor = zlib.decompressobj(31)
        try:
            content += decompressor.decompress(stored)
        except zlib.error:
            return "broken", None
        if not decompressor.eof:
            return "broken", None
        stored = decompressor.unused_data
    return "ok", content


def content_md5(stored):
    gzip_state, content = unpack(stored)
    return md5(content) if gzip_state == "ok" else None


def split_numbered_lines(content):
    text = content.decode(errors="replace").removeprefix("\ufeff")
    return list(enumerate(text.removesuffix("\n").split("\n"), 1)) if text else []


def object_checksums(data):
    for path, stored in storage(data).items():
        yield path, len(stored), md5(stored), unpack(stored)[0], content_md5(stored)


def folder_line_scan(data):
    extensions = tuple(
        f".{name}" for name in "tsv csv bed bedpe fasta fastq vcf yaml txt".split()
    )
    for path, stored in storage(data).items():
        if path.removesuffix(".gz").endswith(extensions):
            yield from (
                (path, *line) for line in split_numbered_lines(unpack(stored)[1] or b"")
            )


def holders(catalog):
    entries_with_md5 = [
        entry
        for entry in catalog
        if is_live(entry) and entry.content_md5sum is not None
    ]
    return group_by(entries_with_md5, lambda entry: entry.content_md5sum)


def find_conflicting_accessions(entry, stored, entries_by_md5):
    return sorted(
        e.accession for e in entries_by_md5[content_md5(stored)] if e.uuid != entry.uuid
    )


def integrity_errors(entry, stored, entries_by_md5):
    if not stored:
        return {"file_size": "file has zero size"}
    errors, gzip_state = {}, unpack(stored)[0]
    requires_gzip = entry.file_format in MUST_BE_GZIPPED
    if entry.file_format not in (None, "cram", "crai") and requires_gzip == (
        gzip_state == "plain"
    ):
        errors["gzip"] = (
            f"{entry.file_format} file should {'' if requires_gzip else 'not '}be gzipped"
        )
    if entry.md5sum != md5(stored):
        errors["md5sum"] = (
            f"original md5sum {entry.md5sum} does not match newly calculated md5sum {md5(stored)}."
        )
    if accessions := find_conflicting_accessions(entry, stored, entries_by_md5):
        errors["content_md5sum_error"] = (
            f"content md5sum {content_md5(stored)} conflicts with content md5sum of existing "
            f"file(s): {', '.join(accessions)}"
        )
    if gzip_state == "broken":
        errors["file_content_error"] = CUT_SHORT
    return errors


def _check_stored_entries(data, entries):
    entries_by_md5 = holders(data.file_catalog)
    for entry in entries:
        if (stored := storage(data).get(path_of(entry))) is not None:
            yield entry, stored, integrity_errors(entry, stored, entries_by_md5)


def md5_mismatches(data):
    for entry, stored, errors in _check_stored_entries(data, data.file_catalog):
        if "md5sum" in errors:
            yield entry.uuid, entry.md5sum, md5(stored), errors["md5sum"]


def gzip_policy_errors(data):
    for entry, stored, errors in _check_stored_entries(data, data.file_catalog):
        if "gzip" in errors:
            yield entry.uuid, entry.file_format, unpack(stored)[0] != "plain", errors[
                "gzip"
            ]


def content_md5_conflicts(data):
    entries_by_md5 = holders(data.file_catalog)
    for entry, stored, errors in _check_stored_entries(data, get_work_entries(data)):
        if message := errors.get("content_md5sum_error"):
            yield entry.uuid, content_md5(stored), len(
                find_conflicting_accessions(entry, stored, entries_by_md5)
            ), message


def file_integrity_errors(data):
    for entry, _, errors in _check_stored_entries(data, get_work_entries(data)):
        for key, message in errors.items():
            yield entry.uuid, key, message, key in ("file_size", "file_content_error")


def pending_duplicate_content(data):
    hashed_entries = [
        (content_md5(stored), e)
        for e, stored, _ in _check_stored_entries(
            data, filter(is_live, get_work_entries(data))
        )
    ]
    for checksum, pairs in group_by(hashed_entries, lambda pair: pair[0]).items():
        entries = [entry for _, entry in pairs]
        if checksum and len(entries) > 1:
            earliest_uuid = min((entry.created_at, entry.uuid) for entry in entries)[1]
            accessions = sorted(entry.accession for entry in entries)
            yield checksum, len(entries), len(
                set(map(path_of, entries))
            ), earliest_uuid, accessions


def storage_reconciliation(data):
    entries_by_path = group_by(data.file_catalog, path_of)
    for path in (set(entries_by_path) | set(storage(data))) - {None}:
        entries, stored = entries_by_path[path], storage(data).get(path)
        findings = {
            "missing": stored is None,
            "unclaimed": not entries,
            "empty": not stored,
            "shared": len(entries) > 1,
            "ok": True,
        }
        pending_count = sum(entry.upload_status == "pending" for entry in entries)
        size = None if stored is None else len(stored)
        yield path, len(entries), pending_count, size, next(
            filter(findings.get, findings)
        )


def stream_content_duplicates(data):
    first_path_by_md5 = {}
    for obj in sorted(
        data.stored_objects, key=lambda s: (s.modified_at, s.object_path)
    ):
        checksum = content_md5(obj.object_bytes)
        if (
            checksum
            and first_path_by_md5.setdefault(checksum, obj.object_path)
            != obj.object_path
        ):
            yield obj.object_path, checksum, first_path_by_md5[checksum]
