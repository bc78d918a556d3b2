"""Requested objects are filtered within the Spark scan, regardless of the number of requests."""

import pyarrow.parquet as pq
import pytest

from strandgate.queries.uploads import bam_file_check, validate_pending_files
from strandgate.runtime import BROADCAST_BYTES_SETTING, FILTER_BLOCKS_SETTING
from strandgate.sources.requested import (
    prefilter_requested_objects,
    with_candidate_purposes,
)
from strandgate.sources.tables import Inputs
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    bam,
    packed,
    settings,
    make_upload_tables,
    write_tables,
)


def paths(spark, count):
    return spark.range(count).selectExpr("concat('/', id) AS object_path", "id")


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    objects_df = paths(spark, 50_000)
    requests_df = objects_df.where("id % 10 = 0").selectExpr(
        "*", "IF(id % 20 = 0, 'a', 'b') AS purpose"
    )
    with settings(spark, {FILTER_BLOCKS_SETTING: "100"}):
        candidates_df = with_candidate_purposes(objects_df, requests_df, ["a", "b"])
    candidates_df = candidates_df.selectExpr("object_path", "id", "explode(purposes)")
    assert requests_df.subtract(candidates_df).isEmpty()
    assert candidates_df.subtract(requests_df).count() < 0.02 * 2 * 50_000


@pytest.mark.parametrize(
    "asked, files_read", [([3, 6, 90], 1), ([90], 0), ([0, 0, 1, 2], 3)]
)
def test_prunes_files_without_requested_objects(spark, tmp_path, asked, files_read):
    rows = [dict(object_path=f"/{n}", object_bytes=b"%d" % n) for n in range(90)]
    folder = tmp_path / "a b'%20" / "stored_objects.parquet"
    folder.mkdir(parents=True)
    for part in range(3):
        pq.write_table(
            make_arrow_table("stored_objects", rows[part::3]), folder / f"{part}"
        )
    requests_df = spark.createDataFrame(
        [(f"/{n}",) for n in asked], "object_path STRING"
    )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1m", BROADCAST_BYTES_SETTING: "0"}
    ):
        filtered_df = prefilter_requested_objects(
            Inputs(spark, folder.parent)["stored_objects"], requests_df
        )
        assert filtered_df.rdd.getNumPartitions() == files_read
    assert_same_rows(filtered_df, {(f"/{n}", b"%d" % n) for n in asked if n < 90})


def test_validates_on_spark_only_filesystem_with_saturated_filter_and_no_broadcast(
    spark, tmp_path
):
    """With 1,000 dummy requests, a one-block filter matches every object for every purpose."""
    tables = make_upload_tables(
        reads=(packed("@r\nAC\n+\n!!\n"), {"file_format": "fastq"}),
        aligned=(packed(bam([(0, 2), (0, 1)])), {"file_format": "bam"}),
        unasked=(packed(bam([])), {"file_format": "bam", "upload_status": "validated"}),
    )
    missing_uploads = make_upload_tables(
        **{str(n): (b"", {"file_format": "bam"}) for n in range(1000)}
    )
    tables["file_catalog"] += missing_uploads["file_catalog"]
    mount_key = f"fs.viewfs.mounttable.{tmp_path.name.replace('_', '')}.link./in"
    spark._jsc.hadoopConfiguration().set(
        mount_key, f"file://{write_tables(tmp_path, **tables)}"
    )
    input_uri = f"viewfs://{mount_key.split('.')[3]}/in"
    with settings(spark, {BROADCAST_BYTES_SETTING: "0", FILTER_BLOCKS_SETTING: "1"}):
        results_df = validate_pending_files(spark, input_uri).where(
            "file_size IS NOT NULL"
        )
        assert_same_rows(
            bam_file_check(spark, input_uri), [("aligned", "not sorted", None)]
        )
    assert_same_rows(
        results_df.select("uuid", "error_keys", "read_count"),
        [("reads", [], 1), ("aligned", ["bam_error"], None)],
    )
