"""Validation queries for uploads in storage."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strandgate import formats
from strandgate.functions.sql import exprs
from strandgate.operators import fasta
from strandgate.operators.catalog import get_oldest_entries, get_pending_work_items
from strandgate.operators.tabular.row_rules import MPRA_DESIGN_RULES
from strandgate.plans import binaries, patching, pending, schedule, uploads
from strandgate.plans.resources import Resources
from strandgate.queries.catalog import DEFAULT_RUN_AT
from strandgate.rules import Assembly, RuleProfile
from strandgate.runtime import materialize
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs

DEFAULT_RUN_TIMES = tuple(DEFAULT_RUN_AT - timedelta(days=days) for days in (2, 1, 0))

# Rule profile for an archive that also accepts legacy hg19 data and validates tables strictly.
STRICT_PROFILE = RuleProfile(
    gzip={"tsv": None, "csv": None, "bai": True},
    assemblies=[Assembly("hg19", like="GRCh38", without_chroms=["chrX"])],
    layouts={("bed", "narrowPeak"): formats.INTERVAL_LAYOUTS["bed", "bed6+"]},
    fasta_messages={code: f"fasta rule {code}" for code in fasta.CODES},
    allow_extra_columns=False,
    row_rules=MPRA_DESIGN_RULES,
)


def _validate_work_items(
    inputs: Inputs, work_items: DataFrame | None = None
) -> DataFrame:
    catalog = inputs["file_catalog"]
    objects = inputs["stored_objects"]
    work_items = get_pending_work_items(catalog) if work_items is None else work_items
    return uploads.validate_uploads(work_items, objects, Resources(inputs), catalog)


def validate_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending upload's status, failed checks and metrics without catalog write-back."""
    inputs = Inputs(spark, folder)
    results = pending.validate_pending(
        inputs["file_catalog"],
        inputs["stored_objects"],
        Resources(inputs),
        Output.fresh(spark, "pending"),
    )
    return results.drop("errors")


def validate_with_rule_profile(
    spark: SparkSession, folder: str, profile: RuleProfile = STRICT_PROFILE
) -> DataFrame:
    """Validate pending uploads with custom gzip, assembly, layout, FASTA and table rules."""
    inputs = Inputs(spark, folder)
    results = pending.validate_pending(
        inputs["file_catalog"],
        inputs["stored_objects"],
        Resources(inputs, profile=profile),
        Output.fresh(spark, "pending"),
    )
    return results.selectExpr(
        "uuid", "upload_status", "error_keys", "errors['fasta_error'] AS fasta_message"
    )


def validate_oldest_pending(
    spark: SparkSession, folder: str, limit: int | None = 100
) -> DataFrame:
    """Validate the ``limit`` oldest pending uploads, or all of them if ``limit`` is None."""
    inputs = Inputs(spark, folder)
    queue = materialize(
        get_oldest_entries(get_pending_work_items(inputs["file_catalog"]), limit)
    )
    results = _validate_work_items(inputs, queue)
    return queue.select("uuid", "queue_position").join(
        results.select("uuid", "upload_status", "error_keys", "file_size"), "uuid"
    )


def validate_and_patch_catalog(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Run production validation and return the patched catalog with the action taken per entry."""
    inputs = Inputs(spark, folder)
    catalog = patching.validate_and_patch(
        inputs.with_all_columns("file_catalog"),
        inputs["stored_objects"],
        inputs["upload_credentials"],
        lambda: inputs["catalog_edits"],
        Resources(inputs),
        Output.fresh(spark, "patched"),
        run_at,
    )
    return catalog.select(
        "uuid",
        "action",
        "upload_status",
        "content_md5sum",
        "file_size",
        "read_count",
        "error_keys",
    )


def scheduled_validation_runs(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = DEFAULT_RUN_TIMES
) -> DataFrame:
    """Run sequential daily validations on one catalog; return each entry's run time and result."""
    inputs = Inputs(spark, folder)
    results = schedule.run_on_schedule(
        run_times,
        inputs.with_all_columns("file_catalog"),
        inputs["stored_objects"],
        inputs["upload_credentials"],
        Resources(inputs),
        Output.fresh(spark, "schedule"),
    )
    return results.select(
        "uuid", "run_at", "upload_status", "content_md5sum", "error_keys"
    )


def recheck_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """Revalidate each file whose checksum was corrected, using its latest checksum."""
    inputs = Inputs(spark, folder)
    corrections = (
        inputs["catalog_edits"]
        .where("md5sum IS NOT NULL")
        .groupBy("uuid")
        .agg(*exprs("max_by(md5sum, struct(edited_at, edit_id)) AS md5sum"))
    )
    catalog = inputs["file_catalog"]
    objects = inputs["stored_objects"]
    results = pending.recheck(
        corrections, catalog, objects, Resources(inputs), name_rivals=False
    )
    return results.select("uuid", "outcome", "error_keys", "file_size")


def patch_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Write each pending upload's JSON payload and return it with its status and keys."""
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "payloads")
    payloads = pending.publish_payloads(
        _validate_work_items(inputs), inputs["file_catalog"], output
    )
    detail_expr = "get_json_object(payload, '$.validation_error_detail')"
    return payloads.selectExpr(
        "uuid",
        "get_json_object(payload, '$.upload_status') AS upload_status",
        "sort_array(json_object_keys(payload)) AS payload_keys",
        f"sort_array(nvl(json_object_keys({detail_expr}), array())) AS detail_keys",
        "payload",
    )


def spec_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write each pending spec's JSON payload and parse its errors as a client would."""
    inputs = Inputs(spark, folder)
    output = Output.fresh(spark, "payloads")
    catalog = inputs["file_catalog"]
    work_items = get_pending_work_items(catalog).where(
        f"content_type = '{formats.SPEC_CONTENT_TYPE}'"
    )
    payloads = pending.publish_payloads(
        _validate_work_items(inputs, work_items), catalog, output
    )
    return uploads.extract_spec_errors(payloads)


def stored_content_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending uploads that fail format-specific content validation."""
    inputs = Inputs(spark, folder)
    work_items = get_pending_work_items(inputs["file_catalog"])
    results = uploads.validate_uploads(
        work_items, inputs["stored_objects"], Resources(inputs), catalog=None
    )
    return uploads.get_content_errors(results)


def validation_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a run's validation results, bytes and most common failure by lab and format."""
    inputs = Inputs(spark, folder)
    return uploads.summarize_outcomes(
        _validate_work_items(inputs), inputs["file_catalog"]
    )


def bam_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each pending BAM upload is well-formed and sorted, and count its reads."""
    inputs = Inputs(spark, folder)
    return binaries.check_bams(
        get_pending_work_items(inputs["file_catalog"]), inputs["stored_objects"]
    )


def stored_track_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check pending bigBed, bigWig and bigInteract uploads for format and assembly errors."""
    inputs = Inputs(spark, folder)
    work_items = get_pending_work_items(inputs["file_catalog"])
    return binaries.check_tracks(
        work_items, inputs["stored_objects"], inputs["chrom_sizes"]
    )
