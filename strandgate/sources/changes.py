"""Merge-on-read tables: writes append change sets, which Spark merges at read time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, max_by, struct

from strandgate.sources.output import Output


@dataclass(frozen=True)
class MergeOnReadTable:
    """The base table ``name`` in an output, plus the ``name_changes`` published since.

    ``merge(table, changes)`` must give the same result whether changes are applied all at once or
    incrementally. Write cost is proportional to the size of the changes. The table is only
    compacted after ``fold_after`` change sets, which caps the number that a read has to open.
    """

    output: Output
    name: str
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    fold_after: int = 256

    def current(self, initial_df: DataFrame | None = None) -> DataFrame:
        """Return the table with all changes merged, or ``initial_df`` if nothing is published."""
        base_df = self.output.read(self.name, initial_df)
        change_paths = self._unfolded()
        if not change_paths:
            return base_df
        return self.merge(
            base_df, self.output.load(f"{self.name}_changes", change_paths)
        )

    def appending(
        self, changes_df: DataFrame, initial_df: DataFrame
    ) -> dict[str, DataFrame]:
        """Return the tables to publish to apply ``changes_df``, seeding with ``initial_df``."""
        tables = {f"{self.name}_changes": changes_df}
        if not 0 < len(self._unfolded()) < self.fold_after:
            tables[self.name] = self.current(initial_df)
        return tables

    def _unfolded(self) -> dict[int, str]:
        base_version = max(self.output.paths(self.name), default=0)
        change_paths = self.output.paths(f"{self.name}_changes")
        return {
            version: path
            for version, path in change_paths.items()
            if version >= base_version
        }


def get_latest_rows(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the latest row per key by ``order_by``, with the key's row count as ``times``."""
    latest_row = max_by(struct("*"), expr(order_by)).alias("row")
    return (
        df.groupBy(key)
        .agg(latest_row, count("*").alias("times"))
        .select("row.*", "times")
    )
