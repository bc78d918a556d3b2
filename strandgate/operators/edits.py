"""Process external catalog edits, which are delivered at least once and in any order.

Edits are ordered by (edited_at, edit_id). Every operation takes the latest edit in that order, so
results are unaffected by duplicate or out-of-order delivery.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandgate.functions.sql import exprs

EDITABLE_FIELDS = ("etag", "status", "upload_status", "md5sum")


def find_etag_conflicts(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Return entries whose etag at read time differs from the etag of their latest edit."""
    latest_edits = edits.groupBy("uuid").agg(
        *exprs(
            "max(struct(edited_at, edit_id, etag)).etag AS current_etag",
            "max(edited_at) AS last_edited_at",
            "count(DISTINCT edit_id) AS edit_count",
        )
    )
    return (
        entries.selectExpr("uuid", "etag AS original_etag")
        .join(latest_edits, "uuid")
        .where("original_etag <> current_etag")
    )


def merge_edits(
    catalog: DataFrame, edits: DataFrame, fields: Sequence[str] = EDITABLE_FIELDS
) -> DataFrame:
    """Upsert edits into the catalog, using last-write-wins per field.

    Unknown uuids are inserted and all other columns are preserved. ``applied_edits`` tracks
    which edit set each field, so further edits, including older ones, can be merged into the
    result incrementally.
    """
    latest_per_field = ", ".join(
        f"max(struct(edited_at, edit_id, {name} AS value)) FILTER (WHERE {name} IS NOT NULL) "
        f"AS {name}"
        for name in fields
    )
    incoming = edits.groupBy("uuid").agg(
        *exprs(f"struct({latest_per_field}, max(edited_at) AS edited_at) AS incoming")
    )
    applied_edits_expr = "incoming"
    if "applied_edits" in catalog.columns:
        merged_fields = ", ".join(
            f"greatest(applied_edits.{name}, incoming.{name}) AS {name}"
            for name in (*fields, "edited_at")
        )
        applied_edits_expr = f"struct({merged_fields})"
    updates = {
        name: expr(f"nvl(applied_edits.{name}.value, {name})") for name in fields
    }
    return (
        catalog.join(incoming, "uuid", "full")
        .withColumn("applied_edits", expr(applied_edits_expr))
        .withColumns({**updates, "last_edited_at": expr("applied_edits.edited_at")})
        .drop("incoming")
    )
