"""Select the requested objects from storage without shuffling their bytes.

The requests are aggregated into a Bloom filter, which is applied inside Spark's scan. The filter
size is bounded regardless of the number of requests. It can produce false positives, so callers
join the results computed from the bytes back to their requests.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from strandgate.functions.sql import exprs, literal, is_in
from strandgate.runtime import get_bloom_filter_blocks

# Split-block Bloom filter: a path hashes to a block, and each of its purposes sets one bit per word.
_BLOOM_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_ANY_PURPOSE = "any"


def prefilter_requested_objects(
    objects: DataFrame, requested_paths: DataFrame
) -> DataFrame:
    """Return each object whose object_path is in ``requested_paths`` once, plus rare false positives."""
    requests = requested_paths.selectExpr("object_path", f"'{_ANY_PURPOSE}' AS purpose")
    return with_candidate_purposes(objects, requests, [_ANY_PURPOSE]).drop("purposes")


def with_candidate_purposes(
    objects: DataFrame, requests: DataFrame, purposes: Sequence[str]
) -> DataFrame:
    """Return the objects that may match ``requests`` (object_path, purpose), with the matching ``purposes``.

    Only non-empty filter blocks are stored as rows, so the broadcast is small when requests are few.
    """
    block_id = expr(
        f"pmod(xxhash64(object_path), {get_bloom_filter_blocks(objects.sparkSession)})"
    )
    word_exprs = (
        f"bit_or({_bit_mask_expr('purpose', n)}) AS {word}"
        for n, word in enumerate(_BLOOM_WORD_COLUMNS)
    )
    bloom_blocks = broadcast(
        requests.groupBy(block_id.alias("_block")).agg(*exprs(*word_exprs))
    )
    candidates_sql = ", ".join(
        f"IF({_might_contain_expr(p)}, {p}, '')" for p in map(literal, purposes)
    )

    def apply_bloom_filter(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_block", block_id)
            .join(bloom_blocks, "_block")
            .withColumn("purposes", expr(f"array_remove(array({candidates_sql}), '')"))
            .where("size(purposes) > 0")
            .drop("_block", *_BLOOM_WORD_COLUMNS)
        )

    if (file_count := len(objects.inputFiles())) > 1 and _is_file_scan(objects):
        # Prune files to avoid reading their bytes. Collecting is safe: the driver already holds all paths.
        candidates = apply_bloom_filter(
            objects.select("object_path", "_metadata.file_path")
        )
        needed_files = [
            path for (path,) in candidates.select("file_path").distinct().collect()
        ]
        if len(needed_files) < file_count:
            objects = objects.where(
                is_in("_metadata.file_path", needed_files) if needed_files else "false"
            )
    return apply_bloom_filter(objects).drop("modified_at")


def _might_contain_expr(purpose: str) -> str:
    return " AND ".join(
        f"{word} & {_bit_mask_expr(purpose, n)} <> 0"
        for n, word in enumerate(_BLOOM_WORD_COLUMNS)
    )


def _bit_mask_expr(purpose: str, word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(xxhash64({purpose}, object_path), {6 * word_index}) & 63))"


def _is_file_scan(objects: DataFrame) -> bool:
    try:
        objects.select("_metadata.file_path")
    except AnalysisException:
        return False
    return True
