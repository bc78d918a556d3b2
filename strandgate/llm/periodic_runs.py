"""Detect periodic runs (tandem repeats) of words in text.

Looping generators, broken templates and keyword stuffing produce such runs. Two positions whose
distance is at most their longest common prefix (LCP) lie in a span with that distance as a period.
If they are adjacent among all positions with that prefix, the period is minimal. Each run is thus
found exactly once, when ``suffix_classes`` merges its first word with its second repetition's.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandgate.llm import suffix_classes
from strandgate.llm.batches import (
    add_text_columns,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_words,
    text_or_empty,
)

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"

# The run with the most repetitions, with ties going to the earliest; null if there are no runs.
MOST_REPEATED_RUN_EXPR = """aggregate(runs, get(runs, 0),
    (best, run) -> IF(run.length * best.period > best.length * run.period, run, best))"""


def find_runs(docs: DataFrame, min_rounds: int = 4, min_words: int = 6) -> DataFrame:
    """Add the ``runs`` in each ``text``, and a ``collapsed`` text with the repeats removed.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span of
    ``length`` words from ``start``, reported with its smallest ``period``. It has at least
    ``min_words`` words and ``min_rounds`` full repetitions. Runs may overlap or nest, and are
    sorted by start and then period. ``collapsed`` drops the words after each run's first period
    and joins the rest with single spaces.

    Null and blank texts have no runs and collapse to an empty string. Texts of any length are
    searched in full, in linear memory. Rows are processed independently, duplicates included, and
    empty input gives empty output. Existing output columns are overwritten. There is no shuffle.
    """
    if min_rounds < 2:
        raise ValueError("a run has at least two rounds")
    return add_text_columns(
        docs,
        text_or_empty("text"),
        lambda texts: _find_runs_in_batch(texts, min_rounds, min_words),
        _RESULT_SCHEMA,
    )


def find_maximal_runs(
    symbols: np.ndarray, min_rounds: int, min_words: int
) -> np.ndarray:
    """Return the runs in a non-negative integer sequence as sorted (start, period, length) rows."""
    min_lcp = max(min_rounds - 1, min_words - min_words // min_rounds)
    left, right = suffix_classes.find_suffix_neighbours(symbols, min_lcp)
    lcp = suffix_classes.compute_lcp(symbols, left, right)
    mask = lcp >= min_lcp
    candidates = suffix_classes.iter_new_neighbours(left[mask], right[mask], lcp[mask])
    runs = sorted(
        (start, period, period + prefix_length)
        for start, period, prefix_length in candidates
        if period + prefix_length >= max(min_words, min_rounds * period)
        and (start == 0 or symbols[start - 1] != symbols[start + period - 1])
    )
    return np.array(runs, np.int64).reshape(-1, 3)


def _find_runs_in_batch(
    texts: pa.Array, min_rounds: int, min_words: int
) -> list[pa.Array]:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    row_ids = offsets_to_parent_indices(offsets)
    # Give each text its own symbol range to prevent matches across texts.
    symbols = row_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    start, period, length = find_maximal_runs(symbols, min_rounds, min_words).T

    opened, closed = (
        np.bincount(start + n, minlength=len(words) + 1) for n in (period, length)
    )
    keep_mask = np.cumsum(opened - closed)[:-1] == 0
    kept_words = to_list_array(
        words.filter(pa.array(keep_mask)), sizes_to_offsets(keep_mask)[offsets]
    )
    runs = pa.StructArray.from_arrays(
        [start - offsets[row_ids[start]], length, period], _RUN_FIELDS
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(" ", words.type))
    return [to_list_array(runs, np.searchsorted(start, offsets)), collapsed]
