"""Validation runs that write their results back to the catalog.

The catalog is a merge-on-read table. It is copied to the output once; after that, each patch
appends one row with the full updated entry, and readers take the latest row per uuid.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strandgate.functions.sql import is_in
from strandgate.operators import catalog as entries
from strandgate.operators.edits import find_etag_conflicts
from strandgate.plans.resources import Resources
from strandgate.plans.uploads import (
    CHECKER_VERSION,
    ERROR_DETAIL_JSON,
    FILE_METADATA_COLUMNS,
    Report,
    validate_uploads,
)
from strandgate.runtime import run_concurrently, materialize
from strandgate.scaling.joins import Lookup, union_all
from strandgate.sources.changes import MergeOnReadTable, get_latest_rows
from strandgate.sources.output import Output

_PATCHED_COLUMNS = (
    "upload_status",
    *FILE_METADATA_COLUMNS,
    "error_keys",
    "validation_error_detail",
    "checker_version",
)


def patched_catalog(output: Output) -> MergeOnReadTable:
    """Return the catalog maintained in ``output`` by patching runs; changes carry their version."""
    return MergeOnReadTable(output, "catalog", _upsert_entries)


def _upsert_entries(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    latest_changes = get_latest_rows(changes, "uuid", "changed_in").drop(
        "changed_in", "times"
    )
    return union_all(
        catalog.join(changes.select("uuid"), "uuid", "anti"), latest_changes
    )


def patched_entries(catalog: DataFrame, results: DataFrame) -> DataFrame:
    """Return the entries that have ``results``, with status, file metadata and errors merged in.

    The existing content_md5sum is preserved if the result has none. Columns missing from the
    catalog are added.
    """
    patches = results.selectExpr("*", ERROR_DETAIL_JSON, CHECKER_VERSION).selectExpr(
        "uuid", f"struct({', '.join(_PATCHED_COLUMNS)}) AS patch"
    )
    updates = {name: col(f"patch.{name}") for name in _PATCHED_COLUMNS}
    updates["content_md5sum"] = expr("nvl(patch.content_md5sum, content_md5sum)")
    return catalog.join(patches, "uuid").withColumns(updates).drop("patch")


def validate_and_patch(
    catalog: DataFrame,
    objects: DataFrame,
    credentials: DataFrame,
    read_edits: Callable[[], DataFrame],
    resources: Resources,
    output: Output,
    run_at: datetime,
    patch: bool = True,
    ignore_active_credentials: bool = False,
    only_uuids: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Validate pending uploads that can no longer be overwritten, and record the results.

    Publishes ``verdicts``, ``facts`` and ``errors``. With ``patch``, the same version also contains
    the changes to ``patched_catalog``, the ``actions`` for the selected entries, and ``refused``:
    entries left unpatched because an edit changed their etag. Edits are read after validation so
    that concurrent edits are detected. Entries in ``catalog`` that are new or have a new etag since
    the last run are also appended. Returns the patched catalog with each entry's ``action``, or
    the validation results if ``patch`` is False.

    ``only_uuids`` selects the given entries, regardless of status, instead of the pending ones.
    ``limit`` restricts the run to that many of the oldest entries.
    """
    is_selected = is_in("uuid", only_uuids) if only_uuids else entries.IS_PENDING
    work_items = entries.build_work_items(catalog.where(is_selected))
    if limit is not None:
        work_items = entries.get_oldest_entries(work_items, limit)
    candidates = materialize(
        entries.with_credential_expiry(work_items, credentials, run_at).selectExpr(
            *entries.WORK_ITEM_COLUMNS,
            f"may_check OR {ignore_active_credentials} AS is_ready",
        )
    )
    results = validate_uploads(
        candidates.where("is_ready"), objects, resources, catalog
    )
    if not patch:
        output.publish(Report(results, catalog).tables)
        return results

    report, etag_conflicts = run_concurrently(
        output.spark,
        lambda: Report(results, catalog),
        lambda: Lookup.computed(
            find_etag_conflicts(candidates.where("is_ready"), read_edits()), "uuid"
        ),
    )
    actions = etag_conflicts.join(candidates, "uuid", "left").selectExpr(
        "uuid",
        """CASE WHEN NOT is_ready THEN 'credentials active'
            WHEN current_etag IS NOT NULL THEN 'etag changed' ELSE 'patched' END AS action""",
    )
    tables = {**report.tables, "refused": etag_conflicts.table, "actions": actions}
    patches = patched_entries(
        catalog, etag_conflicts.join(report.named, "uuid", "anti")
    )
    output.publish({**tables, **_build_catalog_tables(catalog, patches, output)})

    default_action = f"""CASE WHEN NOT {is_selected} AND NOT {entries.IS_PENDING} THEN 'not pending'
        WHEN NOT {entries.IS_COMPLETE} THEN 'rejected' ELSE 'not taken' END"""
    updated_catalog = patched_catalog(output).current().drop("action")
    updated_catalog = updated_catalog.join(output.read("actions"), "uuid", "left")
    return updated_catalog.withColumn("action", expr(f"nvl(action, {default_action})"))


def _build_catalog_tables(
    catalog: DataFrame, patches: DataFrame, output: Output
) -> dict[str, DataFrame]:
    catalog_table = patched_catalog(output)
    changes = patches
    if output.paths("catalog"):
        source_changes = catalog.join(
            catalog_table.current().select("uuid", "etag"), ["uuid", "etag"], "anti"
        )
        changes = union_all(
            patches, source_changes.join(patches.select("uuid"), "uuid", "anti")
        )
    changes = changes.selectExpr("*", f"{output.next_version()}L AS changed_in")
    return catalog_table.appending(changes, catalog)
