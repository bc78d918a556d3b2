"""Pre-submission validation of files already unpacked into lines and records."""

from pyspark.sql import DataFrame

from strandgate.operators import alignments, fasta, fastq, intervals, variants
from strandgate.operators.catalog import ARGUMENT_PROBLEM
from strandgate.operators.fastq import READ_STATS_COLUMNS
from strandgate.operators.tabular import validator
from strandgate.operators.tabular.tables import Tables
from strandgate.plans.content import ERROR_KEY, FAMILY, check_content, prepare_run
from strandgate.plans.resources import Resources
from strandgate.runtime import run_concurrently, materialize
from strandgate.scaling.joins import Lookup, union_all
from strandgate.sources.filesets import StagedFiles, partition_by_family
from strandgate.sources.output import Output, TableSpec


def validate_staged(
    staged: StagedFiles,
    alignment_records: DataFrame,
    resources: Resources,
    output: Output,
) -> DataFrame:
    """Validate each file's content and return the combined results.

    Publishes ``verdicts``, ``facts`` and ``errors``. Files with incomplete arguments are rejected
    without validation, and empty files are invalid.
    """
    files = staged.files.selectExpr(
        "*", f"{FAMILY} AS family", f"{ARGUMENT_PROBLEM} AS problem"
    )
    file_lookup, requirements = prepare_run(files, resources)
    files = file_lookup.table
    paths = file_lookup.table.select("file_path")
    with resources.preparing(*requirements):
        accepted = partition_by_family(
            file_lookup.where("problem IS NULL"), staged.content
        )
        findings, nonempty_files = run_concurrently(
            output.spark,
            lambda: check_content(
                accepted.of_family, alignment_records, paths, resources, requirements
            ),
            lambda: _build_nonempty_file_lookup(accepted.content, alignment_records),
        )
    files = files.selectExpr("*", f"{alignments.IS_ALIGNMENT} AS is_alignment")
    results = materialize(
        findings.join(
            nonempty_files.join(files, "file_id", "left"), "file_id", "left"
        ).selectExpr(
            "file_id",
            """CASE WHEN problem IS NOT NULL THEN 'bad arguments'
                WHEN has_content AND detail IS NULL THEN 'validated'
                ELSE 'invalidated' END AS outcome""",
            f"""CASE WHEN problem IS NOT NULL THEN NULL WHEN has_content IS NULL THEN 'file_size'
                WHEN detail IS NOT NULL THEN {ERROR_KEY} END AS error_key""",
            "coalesce(problem, IF(has_content, detail, 'file has zero size')) AS detail",
            *(
                f"IF(has_content, {column}, NULL) AS {column}"
                for column in READ_STATS_COLUMNS
            ),
        )
    )
    output.publish(
        {
            "verdicts": results.select("file_id", "outcome", "error_key"),
            "facts": results.where("read_count IS NOT NULL").select(
                "file_id", *READ_STATS_COLUMNS
            ),
            "errors": results.where("detail IS NOT NULL").selectExpr(
                "file_id", "nvl(error_key, 'arguments') AS error_key", "detail"
            ),
        }
    )
    return results


def _build_nonempty_file_lookup(
    lines: DataFrame, alignment_records: DataFrame
) -> Lookup:
    nonempty_files = union_all(
        lines.selectExpr("file_id", "false AS is_alignment", "true AS has_content"),
        alignment_records.selectExpr(
            "file_id", "true AS is_alignment", "true AS has_content"
        ),
    )
    return Lookup.computed(nonempty_files.distinct(), "file_id", "is_alignment")


def validate_tables(tables: Tables, output: Output, **options) -> DataFrame:
    """Validate tabular files, publish ``verdicts`` and capped ``errors``, and return ``verdicts``.

    ``options`` are passed to ``validator.find_capped_errors``.
    """
    errors = materialize(validator.find_capped_errors(tables, **options))
    output.publish(
        {"verdicts": validator.check_files(tables, errors), "errors": errors}
    )
    return output.read("verdicts")


def publish_findings(
    staged: StagedFiles,
    alignment_records: DataFrame,
    resources: Resources,
    output: Output,
) -> DataFrame:
    """Publish errors and their locations for all formats as one table, partitioned by family."""
    files = staged.files.selectExpr("*", f"{FAMILY} AS family")
    get_family_files = partition_by_family(
        Lookup(files, "file_id"), staged.content
    ).of_family

    def find_tabular_errors() -> DataFrame:
        errors = validator.find_capped_errors(
            Tables(get_family_files("tabular"), resources.table_schemas)
        )
        return errors.withColumnRenamed("row_number", "line_no")

    def find_alignment_errors() -> DataFrame:
        violations = alignments.find_sort_order_violations(
            staged.files, alignment_records
        )
        return violations.selectExpr(
            "file_id", "record_no AS line_no", "'order' AS error_type"
        )

    checks = {
        "tabular": find_tabular_errors,
        "interval": lambda: intervals.errors(
            get_family_files("interval"), resources.chrom_sizes
        ),
        "fasta": lambda: fasta.errors(get_family_files("fasta")),
        "fastq": lambda: fastq.errors(get_family_files("fastq")),
        "vcf": lambda: variants.find_ref_mismatches(
            get_family_files("vcf"), resources.genome
        ),
        "alignment": find_alignment_errors,
    }
    error_dfs = run_concurrently(output.spark, *checks.values())
    findings = union_all(
        *(
            df.selectExpr("*", f"'{family}' AS family")
            for family, df in zip(checks, error_dfs)
        )
    ).select("file_id", "family", "line_no", "field_number", "error_type")
    output.publish({"findings": TableSpec(findings, partition_by=("family",))})
    return output.read("findings").select(findings.columns)
