"""Keeps the catalog up to date from a stream of edits."""

from pyspark.sql import DataFrame

from strandgate.operators.edits import merge_edits
from strandgate.sources.changes import MergeOnReadTable
from strandgate.sources.output import Output
from strandgate.streaming.batches import publish_batches


def edited_catalog(output: Output) -> MergeOnReadTable:
    """Return the catalog table that ``upsert_edits`` maintains in ``output``."""
    return MergeOnReadTable(output, "catalog", merge_edits)


def upsert_edits(
    edit_stream: DataFrame, snapshot: DataFrame, output: Output
) -> DataFrame:
    """Merge incoming edits into a catalog initialized from ``snapshot``, and return that catalog.

    Edits are last-write-wins regardless of merge order, so each batch only appends its edits
    without reading or rewriting the catalog.
    """
    catalog = edited_catalog(output)
    publish_batches(
        edit_stream, output, lambda edits: catalog.appending(edits, snapshot)
    )
    return catalog.current()
