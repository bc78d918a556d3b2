"""Sort order checks and read counts for decoded alignments (file_id, record_no, ref_id, pos)."""

from pyspark.sql import DataFrame

from strandgate import formats
from strandgate.functions.sql import exprs, is_in
from strandgate.scaling.joins import Lookup, union_all
from strandgate.scaling.ordering import compare_with_previous

IS_ALIGNMENT = is_in("file_format", formats.ALIGNMENT_FORMATS)

# Unplaced records (negative ref_id) sort last and compare equal to each other.
IS_OUT_OF_ORDER = """ref_id >= 0 AND (previous.ref_id < 0 OR ref_id < previous.ref_id
    OR (ref_id = previous.ref_id AND pos < previous.pos))"""


def _find_out_of_order_records(records: DataFrame) -> DataFrame:
    return compare_with_previous(
        records.select("file_id", "record_no", "ref_id", "pos"),
        "file_id",
        "record_no",
        "struct(record_no, ref_id, pos)",
        keep=IS_OUT_OF_ORDER,
    )


def find_sort_order_violations(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each BAM or CRAM record that violates coordinate order, with its predecessor."""
    alignment_files = Lookup(files.where(IS_ALIGNMENT).select("file_id"), "file_id")
    return alignment_files.join(
        _find_out_of_order_records(records), "record_no"
    ).selectExpr(
        "file_id",
        "record_no",
        "ref_id",
        "pos",
        "previous.record_no AS previous_record_no",
        "previous.ref_id AS previous_ref_id",
        "previous.pos AS previous_pos",
    )


def check_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return a validation result per BAM or CRAM file; read_count is null for unsorted files.

    Records are weighted by the stands_for column if it exists, and otherwise count once.
    """
    weight_expr = "stands_for" if "stands_for" in records.columns else "1"
    file_stats = (
        union_all(
            records.selectExpr("file_id", f"{weight_expr} AS records"),
            _find_out_of_order_records(records).selectExpr(
                "file_id", "true AS is_break"
            ),
        )
        .groupBy("file_id")
        .agg(*exprs("sum(records) AS records", "bool_or(is_break) AS is_unsorted"))
    )
    return (
        files.where(IS_ALIGNMENT)
        .select("file_id", "file_format")
        .join(file_stats, "file_id", "left")
        .selectExpr(
            "file_id",
            "is_unsorted IS NOT TRUE AS valid",
            "IF(is_unsorted, NULL, nvl(records, 0)) AS read_count",
            "IF(is_unsorted, concat('the ', file_format, ' file is not sorted'), NULL) AS message",
        )
    )
