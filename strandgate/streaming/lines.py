"""Streaming jobs that process the lines of staged files as they arrive."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strandgate.functions.sql import exprs
from strandgate.operators import fastq, intervals
from strandgate.runtime import get_block_rows
from strandgate.sources.changes import MergeOnReadTable
from strandgate.sources.filesets import StagedFiles
from strandgate.sources.output import Output
from strandgate.streaming.batches import publish_batches

# Maps each FASTQ statistic to the aggregate function that merges its partial results.
_STAT_AGGREGATES = {
    "read_count": "sum",
    "minimum_read_length": "min",
    "maximum_read_length": "max",
    "total_length": "sum",
    "quality_mismatches": "sum",
}
_UNPAIRED_STATE_SCHEMA = "record_numbers ARRAY<BIGINT>, lengths ARRAY<BIGINT>"


def quarantine_bad_intervals(
    line_stream: DataFrame, files: DataFrame, chrom_sizes: DataFrame, output: Output
) -> DataFrame:
    """Quarantine each invalid interval line with its first error; return all quarantined lines."""

    def validate_batch(lines: DataFrame) -> dict[str, DataFrame]:
        return {
            "quarantine": intervals.bad_lines(StagedFiles(files, lines), chrom_sizes)
        }

    publish_batches(line_stream, output, validate_batch)
    return output.read_all("quarantine")


def fastq_facts(output: Output) -> MergeOnReadTable:
    """Return the per-file statistics table that ``track_fastq_stats`` maintains in ``output``."""
    return MergeOnReadTable(
        output,
        "facts",
        lambda existing, changes: _aggregate_stats(existing.union(changes)),
    )


def track_fastq_stats(
    line_stream: DataFrame, files: DataFrame, output: Output
) -> DataFrame:
    """Maintain each FASTQ file's read statistics and quality-length mismatch count.

    For each block of a file's records, Spark's state store holds the lengths of sequence and
    quality lines that are still unpaired. A read is evicted from the state as soon as both lines
    have arrived, and each batch appends only its partial aggregates.
    """
    stats_schema = ", ".join(
        f"{name} BIGINT" for name in ("file_id", *_STAT_AGGREGATES)
    )
    partial_stats = (
        fastq.measure_lines(StagedFiles(files, line_stream))
        .where("slot IN (1, 3)")
        .selectExpr(
            "file_id",
            f"record_no DIV {get_block_rows(output.spark)} AS block",
            "record_no",
            "slot = 1 AS is_read",
            "nvl(read_length, quality_length) AS length",
        )
        .groupBy("file_id", "block")
        .applyInPandasWithState(
            _pair_sequence_and_quality,
            stats_schema,
            _UNPAIRED_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    stats_table = fastq_facts(output)
    empty_stats = output.spark.createDataFrame([], stats_schema).limit(0)
    publish_batches(
        partial_stats,
        output,
        lambda batch_df: stats_table.appending(batch_df, empty_stats),
        "update",
    )
    return (
        stats_table.current()
        .where("read_count > 0")
        .selectExpr(
            *("file_id", "read_count", "minimum_read_length", "maximum_read_length"),
            f"{fastq.mean_length('total_length', 'read_count')} AS mean_read_length",
            "quality_mismatches",
        )
    )


def _aggregate_stats(partial_stats: DataFrame) -> DataFrame:
    agg_exprs = (
        f"{agg_func}({name}) AS {name}" for name, agg_func in _STAT_AGGREGATES.items()
    )
    return partial_stats.groupBy("file_id").agg(*exprs(*agg_exprs))


def _pair_sequence_and_quality(
    block: tuple, arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    unpaired_lengths = dict(zip(*state.get)) if state.exists else {}
    read_lengths = []
    mismatches = 0
    for lines in arrived:
        columns = (lines[name].tolist() for name in ("record_no", "is_read", "length"))
        for record_no, is_read, length in zip(*columns):
            read_lengths += [length] * is_read
            if record_no in unpaired_lengths:
                mismatches += unpaired_lengths.pop(record_no) != length
            else:
                unpaired_lengths[record_no] = length
    if unpaired_lengths:
        state.update((list(unpaired_lengths), list(unpaired_lengths.values())))
    else:
        state.remove()
    stats = (
        len(read_lengths),
        min(read_lengths, default=None),
        max(read_lengths, default=None),
        sum(read_lengths),
        mismatches,
    )
    yield pd.DataFrame(
        [(block[0], *stats)], columns=["file_id", *_STAT_AGGREGATES], dtype=object
    )
