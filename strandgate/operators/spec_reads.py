"""Validate a spec's modalities and sequencing reads against its regions and the known files."""

from pyspark.sql import DataFrame

from strandgate.functions.sql import any_of
from strandgate.operators.specs import REQUIRED_VERSION, Specs, find_missing_files
from strandgate.scaling.joins import union_all

_READ_FIELDS = ("id", "modality", "primer_id", "strand", "min_len", "max_len")


def find_read_errors(specs: Specs, known_paths: DataFrame) -> DataFrame:
    """Return one row per file_id, ``place`` and violated rule.

    Only well-typed documents of the required version are checked. ``place`` is 'document',
    'modality N' or 'read N'. A null read field violates the 'required' rule and passes every
    other rule that uses the field.
    """
    documents = specs.documents.where(
        f"version = '{REQUIRED_VERSION}' AND misfit IS NULL"
    )
    modalities, reads = (
        df.join(documents, "file_id", "semi").selectExpr(
            "*", "try_cast(path AS INT) AS number"
        )
        for df in (specs.modalities, specs.reads)
    )
    top_level_regions = specs.regions.where("NOT contains(path, '.')")
    top_level_regions = top_level_regions.selectExpr(
        "file_id", "path AS top", "id AS modality"
    )
    primers = specs.regions.selectExpr(
        "file_id", "substring_index(path, '.', 1) AS top", "id AS primer_id"
    ).join(top_level_regions, ["file_id", "top"])
    reads_with_modality = reads.where("modality IS NOT NULL")
    read_files = reads.selectExpr(
        "file_id", "path", "kind", "number", "explode(filenames) AS filename"
    )
    expected_file_counts = reads.where("number = 1").selectExpr(
        "file_id", "file_count AS expected"
    )

    violations_by_rule = {
        "no_modalities": documents.where("nvl(modality_count, 0) = 0").selectExpr(
            "file_id", "'document' AS kind", "NULL AS number"
        ),
        "duplicate_modality": _find_duplicate_rows(modalities, "modality"),
        "modality_region": modalities.join(
            top_level_regions, ["file_id", "modality"], "anti"
        ),
        "required": reads.where(any_of(f"{field} IS NULL" for field in _READ_FIELDS)),
        "strand": reads.where("strand NOT IN ('pos', 'neg')"),
        "length_order": reads.where("min_len > max_len"),
        "duplicate_id": _find_duplicate_rows(reads, "id"),
        "duplicate_primer": _find_duplicate_rows(reads, "primer_id", "strand"),
        "read_modality": reads_with_modality.join(
            modalities, ["file_id", "modality"], "anti"
        ),
        "primer": reads_with_modality.where("primer_id IS NOT NULL").join(
            primers, ["file_id", "modality", "primer_id"], "anti"
        ),
        "read_file": find_missing_files(read_files, "filename", known_paths)
        .drop("filename")
        .distinct(),
        "file_count": reads.join(expected_file_counts, "file_id").where(
            "file_count <> expected"
        ),
    }
    location_exprs = ("file_id", "concat_ws(' ', kind, string(number)) AS place")
    labeled = (
        df.selectExpr(*location_exprs, f"'{name}' AS rule_name")
        for name, df in violations_by_rule.items()
    )
    return union_all(*labeled)


def _find_duplicate_rows(df: DataFrame, *fields: str) -> DataFrame:
    """Return rows whose non-null ``fields`` duplicate an earlier row in the same document."""
    key_columns = ["file_id", *fields]
    first_occurrences = (
        df.groupBy(key_columns).min("number").toDF(*key_columns, "first_number")
    )
    return df.join(first_occurrences, key_columns).where("number > first_number")
