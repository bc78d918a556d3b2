"""Writes a stream to a versioned output with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from strandgate.sources.output import Output, TableSpec


def publish_batches(
    stream: DataFrame,
    output: Output,
    build_tables: Callable[[DataFrame], Mapping[str, DataFrame | TableSpec]],
    output_mode: str = "append",
) -> None:
    """Process all available data, publishing ``build_tables(batch_df)`` as one version per batch.

    The checkpoint is stored in the output folder. Version numbers derive from batch IDs, so a
    batch that Spark replays after a restart is detected and not published twice.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not output.has(batch_id + 1):
            output.publish(build_tables(batch_df), batch_id + 1)
        elif output_mode != "append":
            # A stateful batch must be fully consumed for its state to be committed.
            batch_df.write.format("noop").mode("append").save()

    (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output.location}/_progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not output.versions():
        output.publish(build_tables(output.spark.createDataFrame([], stream.schema)), 0)
