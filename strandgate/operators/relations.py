"""Relationships between catalog entries: duplicates and reference file dependencies."""

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs
from strandgate.functions.text import reference_link, storage_path
from strandgate.operators.catalog import IS_LIVE, LACKS_REFERENCE
from strandgate.runtime import materialize
from strandgate.scaling.graph import connected_components, find_nearest_goals
from strandgate.scaling.joins import Lookup, salted_join

IS_WITHDRAWN_OR_FAILED = (
    f"(NOT {IS_LIVE} OR upload_status IN ('invalidated', 'file not found'))"
)


def find_duplicate_groups(catalog: DataFrame) -> DataFrame:
    """Transitively group live entries that share a checksum, content checksum or location.

    Each entry gets its group's smallest accession and the group size. Entries that share a value
    link only to the smallest uuid among them, so the edge count is linear rather than quadratic.
    """
    live_entries = catalog.where(IS_LIVE)
    match_keys = live_entries.selectExpr(
        "uuid AS node",
        "posexplode(array(md5sum, content_md5sum, s3_uri)) AS (kind, value)",
    ).where("value <> ''")
    duplicate_keys = (
        match_keys.groupBy("kind", "value")
        .agg(*exprs("min(node) AS other", "count(*) AS holders"))
        .where("holders > 1")
    )
    edges = (
        Lookup.computed(duplicate_keys, "kind", "value")
        .join(match_keys, "node")
        .select("node", "other")
    )
    components = connected_components(edges).withColumnRenamed("node", "uuid")
    members = materialize(
        components.join(live_entries.select("uuid", "accession"), "uuid")
    )
    groups = members.groupBy("component").agg(
        *exprs("min(accession) AS group_accession", "count(*) AS group_size")
    )
    return salted_join(members, groups, ["component"], "uuid").select(
        "uuid", "group_accession", "group_size"
    )


def find_affected_dependents(catalog: DataFrame) -> DataFrame:
    """Return healthy entries that transitively depend on a withdrawn or failed reference file."""
    node_expr = f"{reference_link('accession')} AS node"
    healthy_entries = catalog.where(
        f"NOT {IS_WITHDRAWN_OR_FAILED} AND array_size(reference_files) > 0"
    )
    edges = healthy_entries.selectExpr(node_expr, "explode(reference_files) AS target")
    withdrawn_or_failed = catalog.where(IS_WITHDRAWN_OR_FAILED).selectExpr(
        node_expr, "accession AS goal"
    )
    return (
        healthy_entries.selectExpr("uuid", node_expr)
        .join(
            find_nearest_goals(edges.where("target IS NOT NULL"), withdrawn_or_failed),
            "node",
        )
        .selectExpr("uuid", "int(distance) AS distance", "goal AS broken_accession")
    )


def with_first_reference(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add reference_uuid and reference_path by looking up each entry's first reference file."""
    references = catalog.selectExpr(
        f"{reference_link('accession')} AS link",
        "uuid AS reference_uuid",
        f"{storage_path('s3_uri')} AS reference_path",
    )
    with_join_key = entries.selectExpr("*", "get(reference_files, 0) AS link")
    return salted_join(with_join_key, references, ["link"], "uuid", "left").drop("link")


def resolve_cram_references(catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Resolve the stored reference genome needed to decode each CRAM, or why it is unavailable."""
    crams = with_first_reference(catalog.where("file_format = 'cram'"), catalog)
    stored_objects = objects.selectExpr(
        "object_path AS reference_path",
        "substring(object_bytes, 1, 2) = X'1F8B' AS reference_gzipped",
    )
    return salted_join(
        crams, stored_objects, ["reference_path"], "uuid", "left"
    ).selectExpr(
        "uuid",
        f"""CASE
            WHEN {LACKS_REFERENCE} THEN 'no reference'
            WHEN reference_uuid IS NULL THEN 'unknown entry'
            WHEN reference_gzipped IS NULL THEN 'not stored'
            ELSE 'ok'
        END AS outcome""",
        "reference_uuid",
        "reference_path",
        "reference_gzipped",
    )
