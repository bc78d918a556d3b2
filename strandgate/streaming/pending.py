"""Scheduled validation: entries that catalog edits mark as pending are validated by the next run.

The stream only persists incoming edits, exactly once. Each run consumes the edits that are due and
publishes them together with its verdicts, which are also edits. This makes each run atomic.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from strandgate.operators.catalog import WORK_ITEM_COLUMNS, get_pending_work_items
from strandgate.operators.edits import EDITABLE_FIELDS, merge_edits
from strandgate.plans.resources import Resources
from strandgate.plans.uploads import RESULT_SCHEMA, Report, validate_uploads
from strandgate.runtime import materialize_with_count
from strandgate.scaling.joins import union_all
from strandgate.sources.changes import MergeOnReadTable
from strandgate.sources.output import Output
from strandgate.streaming.batches import publish_batches

_LAST = 2**63 - 1
_merge_catalog_edits = partial(merge_edits, fields=(*EDITABLE_FIELDS, "content_md5sum"))


class Run(NamedTuple):
    """A run that consumes edits received before ``at``, or all available edits if ``takes_all``."""

    at: datetime
    takes_all: bool = False


def followed_catalog(output: Output) -> MergeOnReadTable:
    """Return the catalog that ``run_scheduled_validations`` updates with edits and verdicts."""
    return MergeOnReadTable(output, "catalog", _merge_catalog_edits)


def run_scheduled_validations(
    edit_stream: DataFrame,
    runs: Iterable[Run],
    snapshot: DataFrame,
    objects: DataFrame,
    resources: Resources,
    output: Output,
) -> DataFrame:
    """Persist incoming edits, execute any outstanding runs, and return all verdicts so far.

    A run validates every entry that is pending after its edits are merged, regardless of when the
    file landed. Each verdict is applied as an edit that has the run's timestamp and wins ties. An
    entry reset to pending is therefore revalidated, while an older, late-arriving edit cannot
    overwrite a verdict. Runs scheduled at or before the last completed run are skipped.
    """
    spark = output.spark
    feed = Output(spark, f"{output.location}/feed")
    publish_batches(edit_stream, feed, lambda edits: {"edits": edits})
    catalog = followed_catalog(output)
    for run in sorted(runs):
        if run.at.tzinfo is None:
            raise ValueError("the time of a run needs a time zone")
        if (version := int(run.at.timestamp())) < output.next_version():
            continue
        edits, feed_position = _get_due_edits(feed, output, run)
        current_catalog = _merge_catalog_edits(catalog.current(snapshot), edits)
        work_items, pending_count = materialize_with_count(
            get_pending_work_items(current_catalog).select(*WORK_ITEM_COLUMNS)
        )
        log_columns = {
            "run_at": lit(run.at),
            "pending_count": lit(pending_count).cast("bigint"),
        }
        tables = {"run_log": feed_position.withColumns(log_columns)}
        if pending_count:
            results = validate_uploads(work_items, objects, resources, current_catalog)
            report = Report(results, current_catalog)
            verdict_metadata = work_items.select(
                "uuid", log_columns["run_at"].alias("run_at"), "md5sum"
            )
            tables["verdicts"] = verdict_metadata.join(report.named, "uuid")
            tables["conflict_holders"] = report.holders
            edits = union_all(edits, _results_to_edits(results, run.at))
        output.publish({**tables, **catalog.appending(edits, snapshot)}, version)
    if output.paths("verdicts"):
        return output.read_all("verdicts")
    return spark.createDataFrame(
        [], f"{RESULT_SCHEMA}, run_at TIMESTAMP, md5sum STRING"
    )


def _get_due_edits(
    feed: Output, output: Output, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Return the unprocessed edits due for a run, and a single row with the new feed position."""
    batch_paths, last_batch, last_cutoff = feed.paths("edits"), -1, _LAST
    if output.versions():
        last_batch, last_cutoff = (
            output.read("run_log").select("batch", "cutoff").first()
        )
    cutoff = _LAST if run.takes_all else round(run.at.timestamp() * 1_000_000)
    edit_dfs = [feed.read("edits").limit(0)]
    if new_batch_paths := {
        batch: path for batch, path in batch_paths.items() if batch > last_batch
    }:
        edit_dfs.append(feed.load("edits", new_batch_paths))
    if last_cutoff < cutoff:
        earlier_edits = feed.load(
            "edits",
            {
                batch: batch_paths[batch]
                for batch in batch_paths.keys() - new_batch_paths.keys()
            },
        )
        edit_dfs.append(
            earlier_edits.where(f"received_at >= timestamp_micros({last_cutoff})")
        )
    edits = union_all(*edit_dfs).where(f"unix_micros(received_at) < {cutoff}")
    feed_position = feed.spark.range(1, numPartitions=1).selectExpr(
        f"{max(batch_paths)}L AS batch", f"{cutoff}L AS cutoff"
    )
    return edits.selectExpr("*", "string(NULL) AS content_md5sum"), feed_position


def _results_to_edits(results: DataFrame, run_at: datetime) -> DataFrame:
    ordering_columns = lit(run_at).alias("edited_at"), lit(_LAST).alias("edit_id")
    return results.select("uuid", "upload_status", "content_md5sum", *ordering_columns)
