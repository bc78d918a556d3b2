"""Dispatch each file to the content check for its format."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from strandgate import formats
from strandgate.functions.sql import is_in
from strandgate.operators import alignments, fasta, fastq, intervals, specs, variants
from strandgate.operators.tabular import validator
from strandgate.operators.tabular.tables import Tables
from strandgate.plans.resources import Resources
from strandgate.runtime import run_concurrently, materialize_with_metrics
from strandgate.scaling.joins import Lookup, total_bytes, union_all
from strandgate.sources.filesets import FileSet

# The family of checks that a file belongs to; null for formats without content rules.
FAMILY = f"""CASE
    WHEN {alignments.IS_ALIGNMENT} THEN 'alignment'
    WHEN {is_in('file_format', formats.INTERVAL_FORMATS)} THEN 'interval'
    WHEN {is_in('file_format', formats.TABULAR_FORMATS)} THEN 'tabular'
    WHEN file_format IN ('fasta', 'fastq', 'vcf') THEN file_format
    WHEN content_type = '{formats.SPEC_CONTENT_TYPE}' THEN 'spec'
END"""

# The key under which the catalog records a failed content check.
ERROR_KEY = """CASE family
    WHEN 'fastq' THEN 'validate_files'
    WHEN 'interval' THEN 'validate_files'
    WHEN 'tabular' THEN 'tabular_file_error'
    WHEN 'spec' THEN 'seqspec_error'
    ELSE concat(file_format, '_error')
END"""

_EMPTY_RESULT_COLUMNS = (
    "id AS file_id",
    "string(NULL) AS detail",
    "bigint(NULL) AS read_count",
    "bigint(NULL) AS minimum_read_length",
    "bigint(NULL) AS maximum_read_length",
    "double(NULL) AS mean_read_length",
)


class RunRequirements(NamedTuple):
    """The check families and VCF assemblies required by a run's files."""

    families: list[str]
    assemblies: list[str]


def prepare_run(
    files: DataFrame, resources: Resources
) -> tuple[Lookup, RunRequirements]:
    """Materialize a run's files as a file_id lookup, collecting requirements in the same job."""
    needs_genome = (
        f"family = 'vcf' AND {is_in('assembly', resources.profile.assembly_names)}"
    )
    files, metrics = materialize_with_metrics(
        files,
        size=total_bytes(files),
        families="collect_set(family)",
        assemblies=f"collect_set(IF({needs_genome}, assembly, NULL))",
    )
    return Lookup(files, "file_id", size=metrics.pop("size")), RunRequirements(
        **metrics
    )


def check_content(
    get_family_files: Callable[[str], FileSet],
    alignment_records: DataFrame,
    known_paths: DataFrame,
    resources: Resources,
    requirements: RunRequirements,
) -> Lookup:
    """Run the required checks concurrently, each on the files from ``get_family_files``.

    Return one row per checked file, with read statistics and a ``detail`` that is null on success.
    """
    profile = resources.profile

    def check_family(family: str) -> DataFrame:
        family_files = get_family_files(family)
        match family:
            case "alignment":
                return alignments.check_files(family_files.files, alignment_records)
            case "fasta":
                return fasta.check_files(family_files, profile.fasta_messages)
            case "fastq":
                return fastq.check_files(family_files)
            case "interval":
                return intervals.check_files(
                    family_files, resources.chrom_lookup, resources.accepted_intervals
                )
            case "spec":
                return specs.check_files(specs.Specs(family_files), known_paths)
            case "tabular":
                tables = Tables(family_files, resources.schemas)
                options = profile.row_rules, profile.allow_extra_columns
                return validator.check_files(
                    tables, validator.find_capped_errors(tables, *options)
                )
            case "vcf":
                genome = resources.genome_of(requirements.assemblies)
                return variants.check_files(
                    family_files, genome, profile.assembly_names
                )
        raise ValueError(f"unknown family '{family}'")

    empty_df = known_paths.sparkSession.range(0).selectExpr(*_EMPTY_RESULT_COLUMNS)

    def compute_results(family: str) -> Lookup:
        results = check_family(family).withColumnRenamed("message", "detail")
        result_columns = [name for name in empty_df.columns if name in results.columns]
        return Lookup.computed(results.select(result_columns))

    tasks = [partial(compute_results, family) for family in requirements.families]
    lookups = run_concurrently(empty_df.sparkSession, *tasks)
    result_dfs = (lookup.table for lookup in lookups)
    total_size = sum(lookup.size for lookup in lookups)
    return Lookup(union_all(empty_df, *result_dfs), "file_id", size=total_size)
