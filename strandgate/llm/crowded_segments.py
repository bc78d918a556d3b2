"""Split the skewed buckets of a segment index by resegmenting their lines where they differ.

Lines generated from one template share a segment without being similar, and comparing all pairs
would take quadratic time. Of any ``max_edits + 1`` segments, at least one is left unedited, so the
lines in such a bucket can be resegmented into parts of equal entropy. This splits the bucket into
many small ones. The cut points affect only the cost, never which lines match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from strandgate.functions.sql import exprs
from strandgate.runtime import get_block_rows, materialize
from strandgate.scaling.joins import Lookup

BUCKET_KEYS = ["segment", "length"]

# Splitting multiplies the probe rows, so it must leave at most this fraction of the comparisons.
_MAX_SPLIT_COST_RATIO = 0.5


def split_skewed_buckets(
    index: DataFrame, probes: DataFrame, max_edits: int
) -> tuple[DataFrame, DataFrame]:
    """Return both tables with finer-grained ``segment`` keys wherever that saves comparisons.

    Both have ``line``, ``segment`` and the ``length`` of the indexed lines; a probe's line is
    longer by its ``gap``. Lines within ``max_edits`` that shared a bucket still share one.
    Buckets are split repeatedly until they are small or splitting no longer helps.
    """
    skew_threshold = max(get_block_rows(index.sparkSession) // 16, 16)
    index_keys = _keys(max_edits, probing=False)
    probe_keys = _keys(max_edits, probing=True)
    pending_rows = index.select(*BUCKET_KEYS, "line")
    while True:
        bucket_sizes = pending_rows.groupBy(BUCKET_KEYS).count()
        skewed_buckets = Lookup.computed(
            bucket_sizes.where(f"count > {skew_threshold}"), *BUCKET_KEYS
        )
        if skewed_buckets.is_empty:
            return index, probes
        skewed_rows = materialize(skewed_buckets.join(pending_rows, "line"))
        cuts = _filter_effective_cuts(
            _compute_balanced_cuts(skewed_rows, max_edits + 1), skewed_rows, index_keys
        )
        if cuts.is_empty:
            return index, probes
        pending_rows = _resegment(
            cuts.join(skewed_rows.drop("count"), "line"), index_keys
        )
        index = _resegment(cuts.join(index, "line", "left"), index_keys)
        probes = _resegment(cuts.join(probes, "line", "left"), probe_keys)


def _compute_balanced_cuts(skewed_rows: DataFrame, num_parts: int) -> Lookup:
    """Compute each bucket's ``cuts``: the boundaries of equal-entropy parts, from 0 to ``length``.

    Entropy is measured per position, as the collision entropy of the characters found there.
    """
    entropies = (
        skewed_rows.selectExpr(
            *BUCKET_KEYS, "posexplode(split(line, '')) AS (position, character)"
        )
        .groupBy(*BUCKET_KEYS, "position", F.ascii("character"))
        .count()
        .groupBy(*BUCKET_KEYS, "position")
        .agg(*exprs("ln(pow(sum(count), 2) / sum(pow(count, 2))) AS variety"))
    )
    bucket_window = f"PARTITION BY {', '.join(BUCKET_KEYS)}"
    boundaries = (
        f"int(count_if(reached * {num_parts} < total * {part}))"
        for part in range(1, num_parts)
    )
    cuts = (
        entropies.selectExpr(
            *BUCKET_KEYS,
            f"sum(variety) OVER ({bucket_window} ORDER BY position) - variety / 2 AS reached",
            f"sum(variety) OVER ({bucket_window}) AS total",
        )
        .groupBy(BUCKET_KEYS)
        .agg(*exprs(f"array({', '.join(['0', *boundaries, 'length'])}) AS cuts"))
    )
    return Lookup.computed(cuts, *BUCKET_KEYS)


def _filter_effective_cuts(
    cuts: Lookup, skewed_rows: DataFrame, keys_expr: str
) -> Lookup:
    """Keep only the cuts that save enough comparisons in their bucket.

    Near-duplicate lines share most of their segments wherever they are cut.
    """
    splittable_buckets = (
        cuts.join(skewed_rows, "line")
        .selectExpr(*BUCKET_KEYS, "count", f"explode({keys_expr}) AS finer")
        .groupBy(*BUCKET_KEYS, "finer")
        .agg(*exprs("count(*) / max(count) AS share"))
        .groupBy(BUCKET_KEYS)
        .agg(*exprs("sum(share * share) AS share"))
        .where(f"share <= {_MAX_SPLIT_COST_RATIO}")
    )
    return Lookup.computed(
        cuts.table.join(splittable_buckets, BUCKET_KEYS, "semi"), *BUCKET_KEYS
    )


def _keys(max_edits: int, probing: bool) -> str:
    """Build a SQL array of hashes of a line's parts between ``cuts``, with shifts if ``probing``.

    At least one unedited part has no more edits on either side than it has parts on that side.
    Shifts that violate this bound yield null.
    """
    keys = []
    for part in range(max_edits + 1):
        parts_after = max_edits - part
        size = f"cuts[{part + 1}] - cuts[{part}]"
        for shift in range(-min(part, parts_after), part + 1) if probing else [0]:
            key = f"xxhash64(segment, {part}, substring(line, cuts[{part}] + {shift + 1}, {size}))"
            keys.append(
                f"IF(abs(gap - {shift}) <= {parts_after}, {key}, NULL)"
                if probing
                else key
            )
    return f"array({', '.join(keys)})"


def _resegment(df: DataFrame, keys_expr: str) -> DataFrame:
    """Explode rows that have ``cuts`` into one row per new key; other rows keep their segment."""
    new_segment = expr(f"explode(IF(cuts IS NULL, array(segment), {keys_expr}))")
    return (
        df.withColumn("segment", new_segment).where("segment IS NOT NULL").drop("cuts")
    )
