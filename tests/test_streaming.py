"""Streaming results match batch results regardless of micro-batching, input order and restarts."""

import random
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strandgate.operators.edits import EDITABLE_FIELDS
from strandgate.plans.resources import Resources
from strandgate.queries.streams_sql import STREAM_DAILY_ARRIVALS_SQL
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs
from strandgate.streaming import arrivals, edits, lines, pending
from tests.brute_force import (
    InMemoryTables,
    catalog,
    intervals,
    runs,
    sequences,
    storage,
)
from tests.support import (
    BASE_TIMESTAMP,
    make_arrow_table,
    assert_same_rows,
    packed,
    make_upload_tables,
    write_tables,
)


@pytest.fixture
def static(spark, awkward):
    return Inputs(spark, awkward)


@pytest.fixture
def feed(spark, awkward, tmp_path, output):
    """Stream a table to a job in random micro-batches, failing and restarting after the first."""
    original_publish = Output.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("stopped before the stream could record its progress")

    def run(table_name, job, num_batches=3):
        table = pq.read_table(f"{awkward}/{table_name}.parquet")
        row_order = random.Random(2).sample(range(len(table)), len(table))
        landing_dir = Path(tmp_path / f"{table_name}.parquet")
        landing_dir.mkdir()

        def read_stream():
            return Inputs(spark, tmp_path).stream(table_name, files_per_batch=1)

        pq.write_table(table.take(row_order[::num_batches]), landing_dir / "0.parquet")
        with patch.object(Output, "publish", publish_then_fail), pytest.raises(
            StreamingQueryException
        ):
            job(read_stream())
        for i in range(1, num_batches):
            pq.write_table(
                table.take(row_order[i::num_batches]), landing_dir / f"{i}.parquet"
            )
        job(read_stream())
        result_df = job(read_stream())
        assert output.versions() == list(range(1, num_batches + 1))
        return result_df

    return run


def test_validation(feed, static, awkward, output):
    paths_df = static["stored_objects"].select("object_path")
    resources = Resources(static)
    verdicts_df = feed(
        "stored_objects",
        lambda stream_df: arrivals.validate_arrivals(
            stream_df, static["file_catalog"], paths_df, resources, output
        ),
        num_batches=2,
    )
    assert_same_rows(
        verdicts_df.select(verdicts_df.columns[:5]),
        runs.stream_file_validation(InMemoryTables(awkward)),
    )


def test_duplicate_content(feed, awkward, output):
    duplicates_df = feed(
        "stored_objects",
        lambda stream_df: arrivals.flag_duplicate_content(stream_df, output),
    )
    assert_same_rows(
        duplicates_df, storage.stream_content_duplicates(InMemoryTables(awkward))
    )


def test_daily_arrivals(feed, awkward, output):
    daily_df = feed(
        "stored_objects",
        lambda stream_df: arrivals.count_daily_arrivals(stream_df, output),
    )
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW stored_objects AS FROM '{awkward}/stored_objects.parquet'"
        )
        assert_same_rows(daily_df, conn.sql(STREAM_DAILY_ARRIVALS_SQL).fetchall())


def test_catalog_upsert(feed, static, awkward, output):
    current_df = feed(
        "catalog_edits",
        lambda stream_df: edits.upsert_edits(stream_df, static["file_catalog"], output),
    )
    assert_same_rows(
        current_df.select("uuid", *EDITABLE_FIELDS),
        catalog.stream_catalog_upsert(InMemoryTables(awkward)),
    )
    assert set(static["file_catalog"].columns) < set(current_df.columns)


def test_fastq_stats(feed, static, awkward, output):
    files_df = static["staged_files"]
    stats_df = feed(
        "staged_lines",
        lambda stream_df: lines.track_fastq_stats(stream_df, files_df, output),
    )
    assert_same_rows(stats_df, sequences.stream_fastq_stats(InMemoryTables(awkward)))
    partial_records = [
        r
        for r in sequences.fastq_records(InMemoryTables(awkward))
        if (r[3] is None) != (r[5] is None)
    ]
    state_df = output.spark.read.format("statestore").load(
        f"{output.location}/_progress"
    )
    assert state_df.selectExpr("explode(value.groupState.lengths)").count() == len(
        partial_records
    )


def test_quarantines_invalid_intervals(feed, static, awkward, output):
    files_df = static["staged_files"]
    sizes_df = static["chrom_sizes"]
    quarantine_df = feed(
        "staged_lines",
        lambda stream_df: lines.quarantine_bad_intervals(
            stream_df, files_df, sizes_df, output
        ),
    )
    assert_same_rows(
        quarantine_df.drop("reason"),
        intervals.stream_interval_errors(InMemoryTables(awkward)),
    )


def test_empty_stream_returns_initial_snapshot(spark, static, tmp_path, output):
    snapshot_df = static["file_catalog"]
    current_df = edits.upsert_edits(
        Inputs(spark, tmp_path).stream("catalog_edits"), snapshot_df, output
    )
    assert_same_rows(current_df.select(snapshot_df.columns), snapshot_df)


@pytest.fixture
def arrive(spark, tmp_path):
    """Append rows to a source table and return it as a streaming DataFrame."""

    def append_rows(table_name, *rows):
        folder = tmp_path / f"{table_name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
        return Inputs(spark, tmp_path).stream(table_name)

    return append_rows


def timestamp_at_day(day_offset):
    return BASE_TIMESTAMP + timedelta(days=day_offset)


def test_single_edit_batch_writes_one_row(arrive, static, output):
    snapshot_df = static["file_catalog"]
    for edit_id in (1, 2):
        edit = dict(
            edit_id=edit_id,
            uuid=f"uuid-{edit_id}",
            edited_at=BASE_TIMESTAMP,
            etag="new",
        )
        current_df = edits.upsert_edits(
            arrive("catalog_edits", edit), snapshot_df, output
        )
    assert (
        list(output.paths("catalog")) == [1]
        and output.read("catalog_changes").count() == 1
    )
    assert current_df.count() == snapshot_df.count()
    assert_same_rows(
        current_df.where("etag = 'new'").select("uuid"), [("uuid-1",), ("uuid-2",)]
    )


def test_late_arriving_older_object_becomes_original_with_one_row_upsert(
    arrive, output
):
    def make_object_row(path, day_offset, content):
        return dict(
            object_path=path,
            modified_at=timestamp_at_day(day_offset),
            object_bytes=packed(content),
        )

    initial_rows = [
        make_object_row(f"/{n:02}", 1, "same" if n < 20 else f"pair {n // 2}")
        for n in range(40)
    ]
    arrivals.register_content(arrive("stored_objects", *initial_rows), output)
    stream_df = arrive("stored_objects", make_object_row("/late", 0, "same"))
    duplicates_df = arrivals.flag_duplicate_content(stream_df, output)
    assert (
        output.read("register").count() == output.read("originals_changes").count() == 1
    )
    assert (
        duplicates_df.count() == 30
        and duplicates_df.where("original_path = '/late'").count() == 20
    )


def test_catalog_edits_trigger_revalidation(spark, arrive, tmp_path, output):
    uploads = {
        name: (packed(name), {"file_format": "txt"}) for name in ("fixed", "stale")
    }
    uploads["reset"] = packed("reset"), {
        "file_format": "txt",
        "upload_status": "validated",
    }
    tables = make_upload_tables(**uploads)
    correct_md5, tables["file_catalog"][0]["md5sum"] = (
        tables["file_catalog"][0]["md5sum"],
        "wrong",
    )
    inputs = Inputs(spark, write_tables(tmp_path / "tables", **tables))

    def run_validations(stream_df, *days):
        static_inputs = (
            inputs["file_catalog"],
            inputs["stored_objects"],
            Resources(inputs),
        )
        scheduled_runs = [pending.Run(timestamp_at_day(day)) for day in days]
        verdicts_df = pending.run_scheduled_validations(
            stream_df, scheduled_runs, *static_inputs, output
        )
        return verdicts_df.select("uuid", "run_at", "upload_status")

    def make_pending_edit(uuid, edited_day, received_day, **extra):
        timestamps = dict(
            edited_at=timestamp_at_day(edited_day),
            received_at=timestamp_at_day(received_day),
        )
        return dict(
            edit_id=ord(uuid[0]),
            uuid=uuid,
            upload_status="pending",
            **timestamps,
            **extra,
        )

    reset_edit = make_pending_edit("reset", 0.5, 2)
    run_validations(arrive("catalog_edits", reset_edit), 1)
    late_edits = (
        make_pending_edit("stale", 1, 1.5),
        make_pending_edit("fixed", 1.2, 0.9, md5sum=correct_md5),
        reset_edit,
    )
    stream_df = arrive("catalog_edits", *late_edits)
    with patch.object(pending, "Report", side_effect=OSError), pytest.raises(OSError):
        run_validations(stream_df, 1, 2)
    assert_same_rows(
        run_validations(stream_df, 1, 2, 3, 4),
        [
            ("fixed", timestamp_at_day(1), "invalidated"),
            ("stale", timestamp_at_day(1), "validated"),
            ("fixed", timestamp_at_day(2), "validated"),
            ("reset", timestamp_at_day(3), "validated"),
        ],
    )
    assert len(output.versions()) == 4 and len(output.paths("verdicts")) == 3
    assert (
        pending.followed_catalog(output)
        .current()
        .where("upload_status = 'pending'")
        .isEmpty()
    )
