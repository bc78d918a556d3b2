"""Sets of text files, the common input to all content checks.

Checks use the same interface for lines staged as rows and lines decompressed from uploads.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from strandgate.functions.text import strip_trailing_cr
from strandgate.runtime import scratch_table
from strandgate.scaling.joins import Lookup


@dataclass(frozen=True)
class FileSet(ABC):
    """Files and their content.

    ``files`` has one row per file: file_id, file_path, and its check arguments
    (file_format, file_format_type, content_type, assembly, schema_name, max_errors and
    validate_onlist_files).
    """

    files: DataFrame
    content: DataFrame

    @abstractmethod
    def where(self, condition: str) -> Self:
        """Filter to the files whose check arguments satisfy the condition."""

    @abstractmethod
    def lines(self, *file_exprs: str) -> DataFrame:
        """Return file_id, line_no and line_text, plus expressions over the check arguments."""

    @abstractmethod
    def lines_with(self, file_lookup: Lookup) -> DataFrame:
        """Join the lines to a lookup keyed by file_id, keeping only matching files."""

    def pieces(self, *file_exprs: str) -> DataFrame | None:
        """Return chunks of the lines that are too long for ``lines``, or None if there are none.

        Each chunk has file_id, line_no, chars_before, is_last, line_start, ``written`` (raw text)
        and ``text`` (without the line's trailing CR). Each format's validation result covers them.
        """
        return None

    def read_tallies(self) -> list[DataFrame]:
        """Return statistics for any known-valid FASTQ reads supplied as aggregates, not lines."""
        return []

    def for_all_cores(self, lines_df: DataFrame) -> DataFrame:
        """Repartition lines before expensive work if the content has too few partitions."""
        parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
        if 2 * self.content.rdd.getNumPartitions() > parallelism:
            return lines_df
        return lines_df.repartition(parallelism, "file_id", "line_no")


class StagedFiles(FileSet):
    """Files whose content is a table of numbered lines, in any order and possibly with gaps."""

    def where(self, condition: str) -> Self:
        return StagedFiles(self.files.where(condition), self.content)

    def lines(self, *file_exprs: str) -> DataFrame:
        return self.lines_with(
            Lookup(self.files.selectExpr("file_id", *file_exprs), "file_id")
        )

    def lines_with(self, file_lookup: Lookup) -> DataFrame:
        return file_lookup.join(self.content, "line_no")


class PartitionedFiles(FileSet):
    """Files whose check arguments are denormalized into the content to avoid a join on read."""

    def where(self, condition: str) -> Self:
        return PartitionedFiles(
            self.files.where(condition), self.content.where(condition)
        )

    def of_family(self, family: str) -> Self:
        """Filter to the files in one check family."""
        return self.where(f"family = '{family}'")

    def lines(self, *file_exprs: str) -> DataFrame:
        return self.content.selectExpr("file_id", *file_exprs, "line_no", "line_text")

    def lines_with(self, file_lookup: Lookup) -> DataFrame:
        return file_lookup.join(self.lines(), "line_no")


def partition_by_family(file_lookup: Lookup, lines_df: DataFrame) -> PartitionedFiles:
    """Partition staged lines by check ``family`` in a single scan.

    Each line is joined to its file once and written to its family's partition. For files without a
    family, line numbers are kept but the text is set to null.
    """
    lines_df = file_lookup.derived(file_lookup.table.drop("file_path")).join(
        lines_df, "line_no"
    )
    lines_df = lines_df.withColumn("line_text", expr("nvl2(family, line_text, NULL)"))
    return PartitionedFiles(
        file_lookup.table,
        scratch_table(lines_df.fillna({"family": "unchecked"}), "family"),
    )


@dataclass(frozen=True)
class UnpackedFiles(FileSet):
    """Files whose content was decompressed from the object at their object_path.

    ``content`` holds blocks of complete lines (first_no, text), and ``long_lines`` holds chunks of
    all other lines. ``size`` is an upper bound on the size of ``files`` in bytes.
    """

    long_lines: DataFrame | None
    size: int

    def where(self, condition: str) -> Self:
        return replace(self, files=self.files.where(condition))

    def lines(self, *file_exprs: str) -> DataFrame:
        blocks_df = self.content.where("text IS NOT NULL").select(
            "object_path", "first_no", "text"
        )
        return split_lines(self.by_file(blocks_df, "first_no", *file_exprs))

    def lines_with(self, file_lookup: Lookup) -> DataFrame:
        return file_lookup.join(self.lines(), "line_no")

    def pieces(self, *file_exprs: str) -> DataFrame | None:
        if self.long_lines is None:
            return None
        chunks_df = self.long_lines.withColumnRenamed("text", "written").drop("purpose")
        text_expr = f"IF(is_last, {strip_trailing_cr('written')}, written) AS text"
        return self.by_file(chunks_df, "line_no, chars_before", *file_exprs).selectExpr(
            "*", text_expr
        )

    def read_tallies(self) -> list[DataFrame]:
        stats_df = self.content.where("tally IS NOT NULL").select(
            "object_path", "tally.*"
        )
        totals_df = stats_df.groupBy("object_path").agg(
            *(F.sum(name).alias(name) for name in ("reads", "total_length")),
            F.min("shortest").alias("shortest"),
            F.max("longest").alias("longest"),
        )
        return [self.by_file(totals_df, "object_path")]

    def by_file(self, df: DataFrame, distribute_by: str, *file_exprs: str) -> DataFrame:
        """Join rows to files on object_path, repeating each row for every file at that path."""
        files_df = self.files.selectExpr("object_path", "file_id", *file_exprs)
        file_lookup = Lookup(self.files, size=self.size).derived(
            files_df, "object_path"
        )
        return file_lookup.join(df, distribute_by).drop("object_path")


def split_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode text blocks (first_no, text) into one row per line (line_no, line_text)."""
    passthrough_cols = [
        name for name in blocks_df.columns if name not in ("first_no", "text")
    ]
    return blocks_df.selectExpr(
        *passthrough_cols,
        "first_no",
        r"posexplode(split(text, '\n')) AS (lines_before, line_text)",
    ).selectExpr(*passthrough_cols, "first_no + lines_before AS line_no", "line_text")
