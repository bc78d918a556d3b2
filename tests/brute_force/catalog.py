import re
from datetime import UTC, datetime
from functools import cache

from tests.brute_force import ASSEMBLIES, group_by, intervals

RUN_AT = datetime(2025, 7, 1, 4, 20, tzinfo=UTC)
EDITABLE = ("etag", "status", "upload_status", "md5sum")


def path_of(entry):
    return None if entry.s3_uri is None else entry.s3_uri.replace("s3://", "/")


def is_live(entry):
    return entry.status not in ("replaced", "deleted")


def is_complete(entry):
    return None not in (entry.s3_uri, entry.file_format)


def pending(data):
    return [entry for entry in data.file_catalog if entry.upload_status == "pending"]


def get_work_entries(data):
    return list(filter(is_complete, pending(data)))


@cache
def storage(data):
    return {obj.object_path: obj.object_bytes for obj in data.stored_objects}


def pending_file_count(data):
    return [(len(pending(data)), bool(pending(data)))]


def pending_work_list(data):
    for e in get_work_entries(data):
        metadata = (
            e.md5sum,
            e.file_format,
            e.file_format_type,
            e.content_type,
            e.assembly,
        )
        validate_onlists = e.validate_onlist_files is not False
        yield e.uuid, path_of(e), *metadata, validate_onlists, e.reference_files, e.etag


def metadata_rule_errors(data):
    for e in data.file_catalog:
        is_interval = e.file_format in intervals.FORMATS
        requires_assembly = is_interval or e.file_format == "vcf"
        has_type = e.file_format_type is not None
        rules = {
            "missing_s3_uri": e.s3_uri is None,
            "missing_file_format": e.file_format is None,
            "missing_md5sum": e.md5sum is None,
            "missing_assembly": requires_assembly and e.assembly is None,
            "unknown_assembly": requires_assembly
            and e.assembly not in (None, *ASSEMBLIES),
            "missing_format_type": e.file_format in ("bed", "bigBed") and not has_type,
            "format_pair": is_interval and has_type and not intervals.is_allowed(e),
            "missing_reference_files": e.file_format == "cram"
            and not e.reference_files,
        }
        yield from (
            (e.uuid, name, e.accession) for name, violated in rules.items() if violated
        )


@cache
def expiries(data):
    latest = {}
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    )
    for credential in data.upload_credentials:
        if re.fullmatch(timestamp_pattern, credential.expiration or "", re.ASCII):
            try:
                expires_at = datetime.fromisoformat(credential.expiration)
            except ValueError:
                continue
            latest[credential.uuid] = max(
                expires_at, latest.get(credential.uuid, expires_at)
            )
    return latest


def may_check(data, entry, run_at=RUN_AT):
    return expiries(data).get(entry.uuid, run_at) < run_at


def credential_expiry_gate(data):
    return [
        (e.uuid, expiries(data).get(e.uuid), may_check(data, e)) for e in pending(data)
    ]


def get_edit_history(data):
    edits = sorted(data.catalog_edits, key=lambda edit: (edit.edited_at, edit.edit_id))
    return dict(group_by(edits, lambda edit: edit.uuid))


def etag_conflicts(data):
    history = get_edit_history(data)
    for entry in pending(data):
        edits = history.get(entry.uuid)
        if edits and edits[-1].etag != entry.etag:
            edit_count = len({edit.edit_id for edit in edits})
            yield entry.uuid, entry.etag, edits[-1].etag, edits[
                -1
            ].edited_at, edit_count


def catalog_merge_edits(data):
    rows = {entry.uuid: dict(vars(entry)) for entry in data.file_catalog}
    for uuid, edits in get_edit_history(data).items():
        for edit in edits:
            rows.setdefault(uuid, {}).update(
                {k: v for k, v in vars(edit).items() if v is not None}
            )
    return [
        [row.get(k) for k in ("uuid", "accession", *EDITABLE, "edited_at")]
        for row in rows.values()
    ]


def stream_catalog_upsert(data):
    return [(row[0], *row[2:6]) for row in catalog_merge_edits(data)]


def index_by_link(data):
    return {
        f"/reference-files/{entry.accession}/": entry for entry in data.file_catalog
    }


def cram_reference_resolution(data):
    entries_by_link = index_by_link(data)
    for entry in data.file_catalog:
        if entry.file_format != "cram":
            continue
        if not entry.reference_files:
            yield entry.uuid, "no reference", None, None, None
        elif (genome := entries_by_link.get(entry.reference_files[0])) is None:
            yield entry.uuid, "unknown entry", None, None, None
        elif (content := storage(data).get(path_of(genome))) is None:
            yield entry.uuid, "not stored", genome.uuid, path_of(genome), None
        else:
            yield entry.uuid, "ok", genome.uuid, path_of(genome), content[
                :2
            ] == b"\x1f\x8b"


def duplicate_file_groups(data):
    active = list(filter(is_live, data.file_catalog))
    group_by_uuid = {entry.uuid: [entry] for entry in active}
    for column in ("md5sum", "content_md5sum", "s3_uri"):
        for value, entries in group_by(
            active, lambda entry: getattr(entry, column)
        ).items():
            if value:
                members = {
                    m.uuid: m for entry in entries for m in group_by_uuid[entry.uuid]
                }
                group_by_uuid.update(dict.fromkeys(members, list(members.values())))
    for uuid, group in group_by_uuid.items():
        if len(group) > 1:
            yield uuid, min(member.accession for member in group), len(group)


def broken_reference_impact(data):
    def is_broken(entry):
        return not is_live(entry) or entry.upload_status in (
            "invalidated",
            "file not found",
        )

    entries_by_link = index_by_link(data)
    for entry in data.file_catalog:
        frontier, visited, distance = [entry], set(), 0
        while frontier and not any(map(is_broken, frontier)):
            links = {
                link
                for e in frontier
                for link in e.reference_files or ()
                if link in entries_by_link
            } - visited
            frontier, visited, distance = (
                [entries_by_link[link] for link in links],
                visited | links,
                distance + 1,
            )
        if frontier and distance:
            yield entry.uuid, distance, min(
                e.accession for e in frontier if is_broken(e)
            )
