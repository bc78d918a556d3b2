"""Suffix equivalence classes, merged in descending order of longest common prefix (LCP).

Adjacent suffix array entries form the edges of a path, weighted by LCP length. Running Kruskal's
algorithm on that path merges any two positions at exactly their LCP length.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np

_BLOCK_POSITIONS = 1024
_FIRST = itemgetter(0)
_FAR = 1 << 62


def find_suffix_neighbours(
    symbols: np.ndarray, shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return adjacent suffix array pairs, including all with an LCP of at least ``shared``.

    Suffixes are sorted by prefix doubling. Those with a unique rank are skipped in later rounds.
    """
    size = len(symbols)
    target_len = 1 << shared.bit_length() - 1
    rank = np.append(np.zeros(size, np.int64), -1)
    tied = np.arange(size)
    keys = symbols
    prefix_len = 1
    candidates = classes = tied[:0]
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        rank[tied] += _last_true_index(is_group_start) - _last_true_index(
            np.diff(rank[tied], prepend=-1) != 0
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if prefix_len == target_len:
            candidates, classes = tied, rank[tied]
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + prefix_len, size)] + 1
        prefix_len *= 2
    order = np.argsort(rank[candidates])
    suffixes = candidates[order]
    is_same_class = np.diff(classes[order]) == 0
    return suffixes[:-1][is_same_class], suffixes[1:][is_same_class]


def compute_lcp(symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the LCP length of each pair from ``find_suffix_neighbours`` (Kasai et al., 2001)."""
    text = [*symbols.tolist(), -1]
    order = np.argsort(right)
    lengths, match_end = [], 0
    for left_pos, right_pos in zip(left[order].tolist(), right[order].tolist()):
        length = max(match_end - right_pos, 0)
        while text[right_pos + length] == text[left_pos + length]:
            length += 1
        lengths.append(length)
        match_end = right_pos + length
    return np.array(lengths, np.int64)[np.argsort(order)]


def iter_new_neighbours(
    left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Merge suffix classes in descending LCP order and yield newly adjacent positions.

    Yields (position, distance, LCP length) for each pair of positions that become adjacent in
    their class and whose distance is at most their LCP length.
    """
    class_by_pos: dict[int, _SortedPositions] = {}
    order = np.argsort(-lcp, kind="stable")
    for left_pos, right_pos, length in zip(
        *(column[order].tolist() for column in (left, right, lcp))
    ):
        large = class_by_pos.get(left_pos) or class_by_pos.setdefault(
            left_pos, _SortedPositions(left_pos)
        )
        small = class_by_pos.get(right_pos) or class_by_pos.setdefault(
            right_pos, _SortedPositions(right_pos)
        )
        if large.size < small.size:
            large, small = small, large
        to_merge = [-_FAR, *chain.from_iterable(small.blocks), _FAR]
        for prev_pos, position, next_pos in zip(to_merge, to_merge[1:], to_merge[2:]):
            class_by_pos[position] = large
            lower, higher = large.insert(position)
            if lower > prev_pos and position - lower <= length:
                yield lower, position - lower, length
            if higher < next_pos and higher - position <= length:
                yield position, higher - position, length


class _SortedPositions:
    """A sorted set stored in bounded-size blocks, so inserts avoid shifting the whole set."""

    __slots__ = ("blocks", "size")

    def __init__(self, position: int):
        self.blocks, self.size = [[position]], 1

    def insert(self, position: int) -> tuple[int, int]:
        """Insert a position and return its predecessor (or -_FAR) and successor (or _FAR)."""
        blocks = self.blocks
        block_idx = bisect_right(blocks, position, 1, key=_FIRST) - 1
        block = blocks[block_idx]
        insert_idx = bisect_left(block, position)
        lower = block[insert_idx - 1] if insert_idx else -_FAR
        if insert_idx < len(block):
            higher = block[insert_idx]
        else:
            higher = blocks[block_idx + 1][0] if block_idx + 1 < len(blocks) else _FAR
        block.insert(insert_idx, position)
        self.size += 1
        if len(block) > 2 * _BLOCK_POSITIONS:
            blocks[block_idx : block_idx + 1] = (
                block[:_BLOCK_POSITIONS],
                block[_BLOCK_POSITIONS:],
            )
        return lower, higher


def _last_true_index(flags: np.ndarray) -> np.ndarray:
    """Return the index of the last true flag at or before each position."""
    return np.maximum.accumulate(np.where(flags, np.arange(len(flags)), 0))
