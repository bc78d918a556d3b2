"""Bounded sampling and top-n selection that stay cheap regardless of partition count.

A naive top-n shuffles n rows from every partition to a single task. Filtering on a precomputed
threshold keeps the total number of shuffled rows close to n.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, lit, log2, pmod, xxhash64

from strandgate.runtime import materialize

_HASH_RANGE = 2**62


def sample_by_hash(
    df: DataFrame, n: int, *columns: str, total: int | None = None
) -> DataFrame:
    """Deterministically sample up to ``n`` rows by hash. ``total`` is the approximate row count."""
    fraction = min((2 * n + 50) / max(df.count() if total is None else total, 1), 1)
    row_hash = pmod(xxhash64(*columns), lit(_HASH_RANGE))
    return df.where(row_hash <= int(fraction * _HASH_RANGE)).orderBy(row_hash).limit(n)


def most_frequent(
    counts: DataFrame, n: int, item_col: str, count_col: str
) -> DataFrame:
    """Return the top ``n`` rows by positive ``count_col``, breaking ties by smaller ``item_col``."""
    bucketed = materialize(counts.withColumn("grade", floor(4 * log2(count_col))))
    min_bucket = cumulative_rows = 0
    for min_bucket, bucket_rows in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + bucket_rows) >= n:
            break
    return (
        bucketed.where(f"grade >= {min_bucket}")
        .orderBy(desc(count_col), item_col)
        .limit(n)
        .drop("grade")
    )
