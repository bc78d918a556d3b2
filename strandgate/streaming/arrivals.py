"""Streaming jobs that process objects as they arrive in storage."""

from datetime import timedelta

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs
from strandgate.operators.catalog import WORK_ITEM_COLUMNS, get_pending_work_items
from strandgate.plans.resources import Resources
from strandgate.plans.uploads import Report, validate_uploads
from strandgate.runtime import materialize
from strandgate.scaling.joins import Lookup
from strandgate.sources.changes import MergeOnReadTable
from strandgate.sources.objects import checksums
from strandgate.sources.output import Output
from strandgate.streaming.batches import publish_batches

DAILY_RUN_TIME = timedelta(hours=4, minutes=20)


def validate_arrivals(
    object_stream: DataFrame,
    catalog: DataFrame,
    known_paths: DataFrame,
    resources: Resources,
    output: Output,
) -> DataFrame:
    """Validate each incoming object's pending entries once, and return all verdicts so far."""
    publish_batches(
        object_stream,
        output,
        lambda objects: validate_arrival_batch(
            objects, catalog, known_paths, resources
        ),
    )
    return output.read_all("verdicts")


def validate_arrival_batch(
    objects: DataFrame, catalog: DataFrame, known_paths: DataFrame, resources: Resources
) -> dict[str, DataFrame]:
    """Return ``verdicts`` and ``conflict_holders`` for the pending entries of a batch of objects."""
    path_lookup = Lookup.computed(objects.select("object_path"), "object_path")
    work_items = materialize(
        path_lookup.join(
            get_pending_work_items(catalog).select(*WORK_ITEM_COLUMNS), "uuid"
        )
    )
    report = Report(
        validate_uploads(work_items, objects, resources, catalog, known_paths), catalog
    )
    return {"verdicts": report.named, "conflict_holders": report.holders}


def flag_duplicate_content(object_stream: DataFrame, output: Output) -> DataFrame:
    """Register incoming objects and return all objects that duplicate an earlier one's content."""
    register_content(object_stream, output)
    return registered_copies(output)


def register_content(object_stream: DataFrame, output: Output) -> None:
    """Register the content checksums of incoming objects.

    Spark's state store keeps the oldest and newest object per checksum, so a batch touches only
    its own checksums. Each batch appends its objects to ``register``, and the oldest object for
    each of its duplicated checksums to ``originals``. A late-arriving original therefore replaces
    a single row, regardless of how many duplicates preceded it.
    """
    # Emit each object twice: with a NULL key for its checksum's aggregate, and with its own path
    # as the key so that it passes through the aggregation.
    age_bounds = (
        checksums(object_stream)
        .where("gzip_state = 'ok'")
        .selectExpr(
            "content_md5sum",
            "struct(modified_at, object_path) AS age",
            "explode(array(object_path, NULL)) AS own_key",
        )
        .groupBy("content_md5sum", "own_key")
        .agg(*exprs("min(age) AS oldest", "max(age) AS youngest"))
    )

    def build_registry_tables(updates: DataFrame) -> dict[str, DataFrame]:
        updates = materialize(updates)
        new_objects = updates.where("own_key IS NOT NULL").select(
            "content_md5sum", "oldest.*"
        )
        originals = updates.where("oldest.object_path <> youngest.object_path")
        originals = originals.select("content_md5sum", "oldest")
        return {
            "register": new_objects,
            **_get_originals_table(output).appending(originals, originals.limit(0)),
        }

    publish_batches(age_bounds, output, build_registry_tables, output_mode="update")


def registered_copies(output: Output) -> DataFrame:
    """Return each registered duplicate with the path of the oldest object sharing its content."""
    return (
        Lookup.computed(_get_originals_table(output).current(), "content_md5sum")
        .join(output.read_all("register"), "object_path")
        .where("object_path <> oldest.object_path")
        .selectExpr(
            "object_path", "content_md5sum", "oldest.object_path AS original_path"
        )
        .distinct()
    )


def _get_originals_table(output: Output) -> MergeOnReadTable:
    def keep_oldest(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            existing.union(changes)
            .groupBy("content_md5sum")
            .agg(*exprs("min(oldest) AS oldest"))
        )

    return MergeOnReadTable(output, "originals", keep_oldest)


def count_daily_arrivals(
    object_stream: DataFrame, output: Output, run_time: timedelta = DAILY_RUN_TIME
) -> DataFrame:
    """Maintain counts of the objects and bytes queued for each daily run at ``run_time`` UTC.

    The state is only one row per day, so no watermark is needed and late data is never dropped.
    """
    daily_window = f"window(modified_at, '1 day', '1 day', '{int(run_time.total_seconds())} seconds')"
    totals = (
        object_stream.selectExpr(
            f"{daily_window}.end AS run_at", "bigint(length(object_bytes)) AS size"
        )
        .groupBy("run_at")
        .agg(
            *exprs(
                "count(*) AS object_count",
                "sum(size) AS total_bytes",
                "max(size) AS largest_bytes",
                "count_if(size = 0) AS empty_count",
            )
        )
    )
    publish_batches(
        totals,
        output,
        lambda batch_df: {"daily_totals": batch_df},
        output_mode="complete",
    )
    return output.read("daily_totals")
