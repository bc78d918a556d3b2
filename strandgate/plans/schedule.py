"""Scheduled daily runs that update the catalog incrementally."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strandgate.operators import catalog as entries
from strandgate.plans.patching import patched_catalog, patched_entries
from strandgate.plans.resources import Resources
from strandgate.plans.uploads import RESULT_SCHEMA, Report, validate_uploads
from strandgate.runtime import materialize
from strandgate.sources.output import Output


def run_on_schedule(
    run_times: Iterable[datetime],
    initial_catalog: DataFrame,
    objects: DataFrame,
    credentials: DataFrame,
    resources: Resources,
    output: Output,
) -> DataFrame:
    """Execute runs not yet committed to ``output`` in time order; return the results of all runs.

    Each run atomically publishes its ``results``, its ``patched_catalog`` changes and a ``run_log``
    row as one version, numbered by its timestamp. An interrupted run therefore changes nothing and
    is safe to retry. Run times at or before the last completed run are skipped. Failed runs are
    logged in the output's ``failed`` subfolder.
    """
    spark = output.spark
    catalog_table = patched_catalog(output)
    for run_at in sorted(run_times):
        version = int(run_at.timestamp())
        if version < output.next_version():
            continue
        catalog = catalog_table.current(initial_catalog)
        pending = entries.pending_count(catalog).first().number_of_files_pending
        build_log_row = partial(_build_log_row, spark, run_at, pending)
        if not pending:
            empty_results = spark.createDataFrame(
                [], f"{RESULT_SCHEMA}, run_at TIMESTAMP"
            )
            output.publish(
                {"results": empty_results, "run_log": build_log_row("nothing pending")},
                version,
            )
            continue
        try:
            tables, patches = _run(run_at, catalog, objects, credentials, resources)
            tables |= catalog_table.appending(
                patches.selectExpr("*", f"{version}L AS changed_in"), catalog
            )
            output.publish({**tables, "run_log": build_log_row("finished")}, version)
        except Exception:
            Output(spark, f"{output.location}/failed").publish(
                {"run_log": build_log_row("failed")}
            )
            raise
    return output.read_all("results")


def _build_log_row(
    spark: SparkSession, run_at: datetime, pending: int, state: str
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        lit(run_at).alias("run_at"),
        lit(pending).cast("bigint").alias("pending_count"),
        lit(state).alias("state"),
    )


def _run(
    run_at: datetime,
    catalog: DataFrame,
    objects: DataFrame,
    credentials: DataFrame,
    resources: Resources,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Execute one run and return its output tables and patched catalog entries."""
    submitted = entries.get_pending_work_items(catalog).where(
        col("created_at") < lit(run_at)
    )
    ready_items = entries.with_credential_expiry(submitted, credentials, run_at).where(
        "may_check"
    )
    ready_items = materialize(ready_items.select(*entries.WORK_ITEM_COLUMNS))
    report = Report(validate_uploads(ready_items, objects, resources, catalog), catalog)
    results = report.named.withColumn("run_at", lit(run_at))
    tables = {"results": results, "conflict_holders": report.holders}
    return tables, patched_entries(catalog, report.named)
