"""Joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit
from pyspark.sql.types import AtomicType, BinaryType, StringType

from strandgate.runtime import (
    get_block_rows,
    get_broadcast_bytes,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

# At most this many keys are split, each into at most this many parts. Any other key holds
# less than 1/HOT_KEYS of the rows and is joined as it is.
MAX_HOT_KEYS = 20_000

_STREAM_SALTS = 32
_ROW_OVERHEAD_BYTES = 32


class Lookup:
    """A table with one or a few rows per key, ready to be joined to any number of rows per key.

    The table is broadcast if its ``size`` is within the session's limit, and joined by a salted
    shuffle otherwise. It is measured by a job of its own unless a bound on its size is given. It is
    read again for each join, so a table that is costly to compute should come through
    ``Lookup.computed``.
    """

    def __init__(self, table: DataFrame, *keys: str, size: int | None = None):
        self.table = table
        self.keys = list(keys)
        self.size = measure_table_bytes(table) if size is None else size
        self.is_small = self.size <= get_broadcast_bytes(table.sparkSession)

    @classmethod
    def computed(
        cls,
        table: DataFrame,
        *keys: str,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> "Lookup":
        """A lookup over a table that is computed, stored and measured in one job."""
        stored, seen = materialize_with_metrics(table, store, size=total_bytes(table))
        return cls(stored, *keys, size=seen["size"])

    @property
    def is_empty(self) -> bool:
        """Whether the table is known to have no rows."""
        return self.size == 0

    def derived(self, table: DataFrame, *keys: str) -> "Lookup":
        """A lookup over a table that is no larger than this one, measured only if that matters."""
        return Lookup(
            table, *(keys or self.keys), size=self.size if self.is_small else None
        )

    def where(self, condition: str) -> "Lookup":
        """The part of the table that meets the condition."""
        return self.derived(self.table.where(condition))

    def join(self, rows: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table. ``spread_by`` lists columns that tell a key's rows apart."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, spread_by, how)


def total_bytes(table: DataFrame, of_rows: str = "true") -> str:
    """An aggregate: the uncompressed size of a table or of some of its rows, by their values."""
    sizes = [f"{_ROW_OVERHEAD_BYTES + 8 * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return f"nvl(sum(IF({of_rows}, {' + '.join(sizes)}, 0)), 0)"


def measure_table_bytes(table: DataFrame) -> int:
    """The uncompressed size of a table, counted by a job of its own."""
    return table.selectExpr(total_bytes(table)).first()[0]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    also: str | None = None,
) -> DataFrame:
    """An inner, left, semi or anti join that deals the rows of hot keys over many tasks.

    Only the table rows of hot keys are repeated. The salt is a hash of ``spread_by``, so a
    retried task sends each row the same way. ``also`` is a further condition for a match.
    """
    keys = list(keys)
    rows, table = _with_salt_counts(rows, table, keys)
    matches_nothing = " OR ".join(f"{key} IS NULL" for key in keys)
    row_salt = f"pmod(xxhash64({spread_by}), IF({matches_nothing}, {MAX_HOT_KEYS}, coalesce(_salts, 1)))"
    every_salt = "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    dealt = rows.withColumn("_salt", expr(row_salt))
    repeated = table.withColumn("_salt", expr(every_salt))
    dealt, repeated, keys = (
        dealt.drop("_salts"),
        repeated.drop("_salts"),
        [*keys, "_salt"],
    )
    if also is None:
        return dealt.join(repeated, keys, how).drop("_salt")
    theirs = {key: f"_their_{key}" for key in keys}
    match = expr(
        " AND ".join([*(f"{key} = {theirs[key]}" for key in keys), f"({also})"])
    )
    joined = dealt.join(repeated.withColumnsRenamed(theirs), match, how)
    return joined.drop("_salt", *theirs.values())


def _with_salt_counts(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> list[DataFrame]:
    """Both sides with the ``_salts`` of hot keys. A stream can't be counted, so all of its are."""
    if rows.isStreaming:
        return [side.withColumn("_salts", lit(_STREAM_SALTS)) for side in (rows, table)]
    block = get_block_rows(rows.sparkSession)
    hottest = (
        rows.groupBy(*keys).count().where(f"count > {block}").orderBy(desc("count"))
    )
    salts = f"least(ceil(count / {block}), {MAX_HOT_KEYS}) AS _salts"
    hot, count = materialize_with_count(
        hottest.limit(MAX_HOT_KEYS).selectExpr(*keys, salts)
    )
    if not count:
        return [side.withColumn("_salts", lit(1)) for side in (rows, table)]
    return [side.join(broadcast(hot), keys, "left") for side in (rows, table)]


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name; columns that a frame lacks are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
