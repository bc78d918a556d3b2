from types import SimpleNamespace
from unittest.mock import patch

import pytest

from strandgate.functions.sql import literal
from strandgate.runtime import get_shared_folder
from strandgate.sources.changes import MergeOnReadTable
from strandgate.sources.filesystem import Folder
from strandgate.sources.output import Output, TableSpec
from tests.support import assert_same_rows, settings


def test_read_returns_latest_version_and_read_all_returns_every_version(spark, output):
    output.publish({"a": spark.range(2), "b": spark.range(1)})
    output.publish({"a": spark.range(5, 6)})
    assert_same_rows(output.read("a"), [(5,)])
    assert_same_rows(spark.read.parquet(output.path("a")), [(5,)])
    assert_same_rows(output.read("b"), [(0,)])
    assert_same_rows(output.read_all("a"), [(0,), (1,), (5,)])


def test_read_all_uses_one_commit_marker_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    output = Output(spark, tmp_path / "odd name")
    for number in range(4):
        output.publish({"a": spark.range(number, number + 1, numPartitions=1)})
    with patch.object(
        Folder, "read", autospec=True, side_effect=Folder.read
    ) as read_spy:
        assert_same_rows(output.read_all("a"), [(number,) for number in range(4)])
    assert read_spy.call_count == 1
    with patch.object(Folder, "create", side_effect=OSError), pytest.raises(OSError):
        output.publish({"a": spark.range(9)})
    assert output.read_all("a").count() == 4
    output.publish({"b": spark.range(1)})
    assert output.read_all("a").count() == 4


def test_changes_are_appended_and_periodically_compacted(spark, output):
    def sum_ids(table, changes):
        return table.union(changes).selectExpr("sum(id) AS id")

    total_table = MergeOnReadTable(output, "total", sum_ids, fold_after=3)
    initial_df = spark.range(100, 101)
    assert_same_rows(total_table.current(initial_df), [(100,)])
    for number in range(1, 8):
        output.publish(
            total_table.appending(
                spark.range(number, number + 1, numPartitions=1), initial_df
            )
        )
        assert_same_rows(total_table.current(), [(100 + sum(range(number + 1)),)])
    assert list(output.paths("total")) == [1, 4, 7]


def test_failed_publish_commits_no_tables(spark, output):
    output.publish({"a": spark.range(1)})
    failing_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        output.publish({"a": spark.range(9), "b": failing_df})
    assert output.versions() == [1]
    assert_same_rows(output.read("a"), [(0,)])
    with pytest.raises(LookupError):
        output.read("b")


def test_published_version_cannot_be_overwritten(spark, output):
    output.publish({"a": spark.range(1)}, 7)
    with pytest.raises(FileExistsError):
        output.publish({"a": spark.range(2)}, 7)
    assert_same_rows(output.read("a"), [(0,)])


def test_empty_partitioned_table_keeps_its_columns(spark, output):
    output.publish(
        {
            "a": TableSpec(
                spark.range(0).selectExpr("id", "'x' AS part"), partition_by=("part",)
            )
        }
    )
    assert output.read("a").columns == ["id", "part"]


def test_shared_folder_uses_current_session_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert get_shared_folder(spark) == str(tmp_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_literals_round_trip_through_sql_parser(spark):
    texts = ["it's", "back\\slash\\", "${env:HOME}", "tab\tnew\nline", "\\%_é𝄞", ""]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
