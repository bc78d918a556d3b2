"""Tests for physical plan properties that matter at scale but don't show in small results."""

import re
from unittest.mock import patch

import pytest

from strandgate.operators import fastq, intervals, variants
from strandgate.operators.tabular import cell_rules, validator
from strandgate.operators.tabular.tables import Tables
from strandgate.plans.resources import Resources
from strandgate.queries import all_queries
from strandgate.runtime import BLOCK_ROWS_SETTING, materialize_with_count
from strandgate.scaling.joins import Lookup
from strandgate.sources.objects import unpack_as
from strandgate.sources.tables import Inputs
from tests.support import LARGE_INPUT_CONF, settings, staged


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(spark):
    """Capture the physical plan of every DataFrame checkpointed or written during a test."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def record_plan(df):
        explain = spark._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        return df

    with patch.object(df_class, "checkpoint", lambda df: checkpoint(record_plan(df))):
        with patch.object(
            df_class, "write", property(lambda df: write(record_plan(df)))
        ):
            yield plans


@pytest.mark.parametrize(
    "name", ["spec_error_report", "bam_file_check", "file_integrity_errors"]
)
def test_stored_bytes_are_never_shuffled(spark, sample, written_plans, name):
    with settings(spark, LARGE_INPUT_CONF):
        all_queries()[name](spark, sample)
    plans = "\n".join(written_plans)
    assert "object_bytes" in plans and re.search(
        r"\) Exchange\nInput .*object_path", plans
    )
    assert not re.search(r"Exchange\nInput .*object_bytes", plans)


def test_staged_validation_scans_lines_once(spark, sample, written_plans):
    all_queries()["validate_staged_files"](spark, sample)
    assert "".join(written_plans).count("staged_lines.parquet") == 1


def test_second_run_reuses_prepared_genome(spark, sample, written_plans):
    all_queries()["vcf_file_check"](spark, sample)
    written_plans.clear()
    all_queries()["vcf_file_check"](spark, sample).write.format("noop").mode(
        "append"
    ).save()
    assert "genome_lines.parquet" not in "".join(written_plans)


def test_genome_is_not_shuffled_and_range_filter_is_pushed_down_for_small_file(
    spark, sample, written_plans
):
    genome = Resources(Inputs(spark, sample)).genome
    metadata = {"file_format": "vcf", "assembly": "GRCh38"}
    vcf_files = staged(spark, (["chr1\t9000\t.\tA\tT\t.\t.\t."], metadata))
    written_plans.clear()
    with settings(spark, LARGE_INPUT_CONF):
        assert variants.check_files(vcf_files, genome).first().variant_count == 1
    (genome_plan,) = [plan for plan in written_plans if "chunk:string" in plan]
    assert "Bucketed: true" in genome_plan and not re.search(
        r"Exchange\nInput .*chunk#", genome_plan
    )
    pushdown_pattern = r"PushedFilters: .*GreaterThanOrEqual\(chunk_no,(\d+)\).*LessThan\(chunk_no,(\d+)\)"
    start, end = map(int, re.search(pushdown_pattern, genome_plan).groups())
    assert end - start == int(LARGE_INPUT_CONF[BLOCK_ROWS_SETTING])


def test_pending_filter_is_pushed_down_to_scan(spark, sample, plan_of):
    plan = plan_of(all_queries()["pending_file_count"](spark, sample))
    assert "EqualTo(upload_status,pending)" in plan
    assert "ReadSchema: struct<upload_status:string>" in plan


def test_purpose_filter_prunes_unpacked_content_partitions(spark, sample, plan_of):
    objects = Inputs(spark, sample)["stored_objects"]
    unpacked = unpack_as(objects, "fastq")
    plan = plan_of(unpacked.runs.where("purpose = 'fastq'"))
    assert re.search(r"PartitionFilters: .*= fastq", plan)


@pytest.mark.parametrize(
    "name", ["fasta_records", "alignment_order_breaks", "tabular_errors_capped"]
)
def test_per_file_windows_only_process_block_summaries(spark, sample, plan_of, name):
    plan = plan_of(all_queries()[name](spark, sample))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all(re.search(r"_block|_w\d", window) for window in windows)


def test_fastq_text_is_read_once_and_never_shuffled(spark, sample, plan_of):
    plan = plan_of(fastq.check_files(Inputs(spark, sample).staged()))
    assert plan.count("staged_lines.parquet") == 1
    assert not re.search(r"\) Exchange\nInput .*line_text", plan)


def test_line_rule_codegen_stays_within_jit_method_size_limit(spark, sample, plan_of):
    """HotSpot does not JIT-compile methods with more than 8000 bytes of bytecode."""
    inputs = Inputs(spark, sample)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tables = Tables(inputs.staged(), inputs["table_schemas"])
        for df in (
            validator.find_candidate_cells(tables.rows(skip=tables.is_clean)),
            cell_rules.constraint_errors(tables),
            intervals.bad_lines(inputs.staged(), inputs["chrom_sizes"]),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")
            )
            assert max(map(int, method_sizes)) <= 8000


def count_spark_jobs(spark, action):
    start_job_id = spark._jsc.sc().dagScheduler().nextJobId()
    action()
    return spark._jsc.sc().dagScheduler().nextJobId() - start_job_id


def test_lookup_is_materialized_and_measured_in_one_job(spark):
    assert count_spark_jobs(spark, lambda: Lookup.computed(spark.range(10), "id")) == 1


def test_materialize_returns_row_count_when_observation_is_missing(spark):
    with patch("strandgate.runtime._arrives", return_value=False):
        assert materialize_with_count(spark.range(10))[1] == 10


@pytest.mark.parametrize(
    "name, most",
    [
        ("validate_pending_files", 135),
        ("validate_and_patch_catalog", 160),
        ("validate_staged_files", 105),
    ],
)
def test_full_run_stays_within_job_count_limit(spark, sample, name, most):
    assert Resources(Inputs(spark, sample)).genome
    assert count_spark_jobs(spark, lambda: all_queries()[name](spark, sample)) <= most
