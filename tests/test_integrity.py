import hashlib
import json
from unittest.mock import patch

from strandgate.operators import catalog, integrity
from strandgate.queries.uploads import patch_payloads, validate_oldest_pending
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    make_df,
    packed,
    make_upload_tables,
    write_tables,
)


def test_payload_lists_all_files_with_duplicate_content(spark, tmp_path):
    accessions = [f"A{n:05}" for n in range(1200)]
    metadata = {
        "status": "released",
        "content_md5sum": hashlib.md5(b"same").hexdigest(),
    }
    tables = make_upload_tables(
        new=(packed("same"), {"file_format": "txt", **metadata})
    )
    tables["file_catalog"] += [
        dict(uuid=accession, accession=accession, **metadata)
        for accession in accessions
    ]
    payload = json.loads(
        patch_payloads(spark, write_tables(tmp_path, **tables)).first().payload
    )
    message = json.loads(payload["validation_error_detail"])["content_md5sum_error"]
    assert message.endswith(f"file(s): {', '.join(accessions)}")


def test_validation_flags_duplicates_without_aggregating_their_names(spark, tmp_path):
    def make_metadata(content):
        return {
            "status": "released",
            "content_md5sum": hashlib.md5(content).hexdigest(),
        }

    tables = make_upload_tables(
        new=(packed("same"), {"file_format": "txt"}),
        known=(packed("same"), {"file_format": "txt", **make_metadata(b"same")}),
        alone=(packed("own"), {"file_format": "txt", **make_metadata(b"own")}),
    )
    tables["file_catalog"].append(
        dict(uuid="rival", accession="rival", **make_metadata(b"same"))
    )
    with patch.object(
        integrity, "holder_names", side_effect=AssertionError("names gathered")
    ):
        results = validate_oldest_pending(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        results.selectExpr(
            "uuid", "array_contains(error_keys, 'content_md5sum_error')"
        ),
        [("new", True), ("known", True), ("alone", False)],
    )


def test_incomplete_pending_entries_are_rejected_with_reason(spark):
    entries = [
        dict(uuid="a", upload_status="pending"),
        dict(uuid="b", upload_status="pending", s3_uri=""),
        dict(uuid="c", upload_status="pending", s3_uri="", file_format=""),
        dict(uuid="d", upload_status="validated"),
    ]
    assert_same_rows(
        catalog.get_rejected_entries(make_df(spark, "file_catalog", entries)),
        [("a", "missing s3_uri and file_format"), ("b", "missing file_format")],
    )


def test_all_entries_get_queue_positions_when_no_limit_is_set(spark, as_if_huge):
    entries = [
        dict(uuid=f"{n:03}", created_at=BASE_TIMESTAMP) for n in range(200, 0, -1)
    ]
    queue = catalog.get_oldest_entries(make_df(spark, "file_catalog", entries))
    assert_same_rows(
        queue.select("uuid", "queue_position"), [(f"{n:03}", n) for n in range(1, 201)]
    )
