"""Per-shard Burrows-Wheeler transforms (BWTs), merged by interleave refinement.

The merge follows Holt and McMillan ("Merging of multi-string BWTs with applications", 2014).
Longest common prefix (LCP) lengths come from the pass in which adjacent rows first differ, as in
Egidi and Manzini ("Lightweight BWT and LCP merging via the Gap algorithm", 2017). Each transform
stores the ``step`` bytes before a suffix as one symbol, so each pass sorts by ``step`` more bytes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Texts are arrays of byte values plus one, with 0 reserved as the string separator.
SEPARATOR = 0
_ALPHABET_SIZE = 257

# Half a symbol (five bytes) leaves 22 bits of the sort key for the row index.
_MAX_STEP = 10
_KEY_BITS = 63


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each rotation of a text, in sorted order."""

    symbols: np.ndarray
    starts: np.ndarray


def choose_step(depth: int) -> int:
    """Return the largest supported symbol width, in bytes, that divides ``depth``."""
    return max(step for step in range(1, _MAX_STEP + 1) if depth % step == 0)


def encode_wide_symbols(shards: Sequence[np.ndarray], step: int) -> list[np.ndarray]:
    """Encode the ``step`` bytes at each position of each cyclic text in one ordered alphabet."""
    half_step = -(-step // 2)
    half_symbols = [
        _pack_values(text.astype(np.int64), _ALPHABET_SIZE, half_step, 1)
        for text in shards
    ]
    ranks, alphabet_size, _ = _dense_rank(np.concatenate(half_symbols))
    ranks_by_shard = np.split(ranks, np.cumsum(list(map(len, shards)))[:-1])
    return [
        _pack_values(shard_ranks, alphabet_size, 2, step - half_step)
        for shard_ranks in ranks_by_shard
    ]


def transform(symbols: np.ndarray, step: int) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard, sorting its rotations by generalised prefix doubling."""
    keys, depth = symbols, step
    while True:
        ranks, num_distinct, order = _dense_rank(keys)
        if num_distinct == len(keys) or depth >= len(keys):
            return BurrowsWheelerTransform(np.roll(symbols, step)[order], order)
        num_digits = max(
            2, (_KEY_BITS - len(keys).bit_length()) // num_distinct.bit_length()
        )
        keys = _pack_values(ranks, num_distinct, num_digits, depth)
        depth = depth * num_digits


def merge(
    shards: Sequence[np.ndarray], step: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of up to 256 BWTs, given only their symbols.

    Returns each merged row's index in the concatenated shards and its LCP length with the previous
    row, in multiples of ``step`` and capped at ``depth``. Rows are sorted to that depth.

    The interleave records only each row's source shard, since rows within a shard keep their
    order. If it is correct for prefixes of a given length, a stable sort by the rows' symbols
    makes it correct for prefixes one symbol longer.
    """
    all_symbols = np.concatenate(shards)
    interleave = np.repeat(
        np.arange(len(shards), dtype=np.uint8), list(map(len, shards))
    )
    symbols = np.empty_like(all_symbols)
    block_ids = np.zeros(len(symbols), np.int32)
    lcp_steps = np.zeros(len(symbols), np.int32)
    for _ in range(depth // step):
        symbols[np.argsort(interleave, kind="stable")] = all_symbols
        first_symbols, order = _stable_sort_with_indices(symbols)
        interleave = interleave.take(order)
        block_ids = block_ids.take(order)
        is_boundary = (first_symbols[1:] != first_symbols[:-1]) | (
            block_ids[1:] != block_ids[:-1]
        )
        lcp_steps[1:] += ~is_boundary
        block_ids[0] = 0
        np.cumsum(is_boundary, out=block_ids[1:])
    row_indices = np.empty(len(symbols), np.int64)
    row_indices[np.argsort(interleave, kind="stable")] = np.arange(len(symbols))
    return row_indices, lcp_steps * step


def find_repeat_intervals(shards: Sequence[np.ndarray], length: int) -> np.ndarray:
    """Return the interval id of each position in the concatenated shards.

    An interval is a maximal run of merged rows that share a prefix of ``length``, so two
    positions have the same id if and only if the same ``length`` symbols start at both.
    """
    step = choose_step(length)
    transforms = [
        transform(symbols, step) for symbols in encode_wide_symbols(shards, step)
    ]
    row_indices, lcp = merge([bwt.symbols for bwt in transforms], step, length)
    shard_offsets = np.cumsum([0, *map(len, shards)])
    starts = np.concatenate(
        [bwt.starts + offset for bwt, offset in zip(transforms, shard_offsets)]
    )
    interval_ids = np.empty(len(row_indices), np.int64)
    interval_ids[starts[row_indices]] = np.cumsum(lcp < length)
    return interval_ids


def _pack_values(
    values: np.ndarray, base: int, num_digits: int, stride: int
) -> np.ndarray:
    """Pack each value and its cyclic successors at ``stride`` as the digits of one integer."""
    packed = values
    for digit in range(1, num_digits):
        packed = packed * base + np.roll(values, -(digit * stride % len(values)))
    return packed


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Return each key's dense rank, the distinct key count, and the indices that sort the keys."""
    keys, order = _stable_sort_with_indices(keys)
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
    return ranks, int(ranks[order[-1]]) + 1, order


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted keys and their original indices.

    Row indices are packed into the keys when they fit, which allows a much faster plain sort.
    """
    row_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + row_bits > _KEY_BITS:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << row_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> row_bits, packed & ((1 << row_bits) - 1)
