"""Block-compressed posting lists, with per-block upper bounds for skipping without decoding.

Each posting is stored as two varints: the delta from the previous document ID and the term
frequency. A separate ``skips`` buffer holds three 32-bit integers per block: its last document ID,
its maximum impact and its end byte offset.
"""

import numpy as np
import pyarrow as pa

from strandgate.llm.batches import sizes_to_offsets, ranges

POSTINGS_PER_BLOCK = 64


def compute_impacts(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Compute BM25 term frequency saturation in millionths (k1 = 1.2, norms in hundredths)."""
    return 1_000_000_000 * term_freqs // (1000 * term_freqs + 12 * norms)


def encode_posting_lists(
    offsets: np.ndarray, doc_ids: np.ndarray, term_freqs: np.ndarray, norms: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode concatenated posting lists, each sorted by document ID, as (skips, postings)."""
    blocks_per_list = -(-np.diff(offsets) // POSTINGS_PER_BLOCK)
    list_starts = np.repeat(offsets[:-1], blocks_per_list)
    starts = list_starts + POSTINGS_PER_BLOCK * ranges(
        0 * blocks_per_list, blocks_per_list
    )
    ends = np.append(starts[1:], len(doc_ids))
    deltas = np.diff(doc_ids, prepend=0)
    deltas[offsets[:-1]] = doc_ids[offsets[:-1]]
    data, value_offsets = _encode_varints(
        np.column_stack([deltas, term_freqs]).astype(np.uint32).ravel()
    )
    byte_offsets = value_offsets[::2]
    max_impacts = np.maximum.reduceat(
        compute_impacts(term_freqs, norms[doc_ids]), starts
    )
    skips = np.column_stack(
        [doc_ids[ends - 1], max_impacts, byte_offsets[ends] - byte_offsets[list_starts]]
    ).astype("<i4")
    skip_offsets = sizes_to_offsets(blocks_per_list) * skips[0].nbytes
    return _to_binary_array(skips.ravel(), skip_offsets), _to_binary_array(
        data, byte_offsets[offsets]
    )


class PostingList:
    """The posting list for one term in one shard. Blocks are decoded lazily and cached."""

    def __init__(self, size: int, skips: bytes, postings: bytes, norms: np.ndarray):
        self._last_docs, max_impacts, ends = (
            np.frombuffer(skips, "<i4").reshape(-1, 3).T.astype(int)
        )
        self._maxima = np.append(max_impacts, 0)
        self._byte_offsets = np.append(0, ends)
        self._content = np.frombuffer(postings, np.uint8)
        self._norms = norms
        # Fill each undecoded block with its last document ID so that the list stays sorted.
        self._docs = np.append(
            self._last_docs.repeat(POSTINGS_PER_BLOCK)[:size], len(norms)
        )
        self._impacts = np.zeros(size + 1, np.int64)
        self.is_open = np.arange(len(self._maxima)) == len(max_impacts)
        self.top_impact = int(max_impacts.max())

    def ceilings(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the maximum impact of the block that could contain each document."""
        return self._maxima[self._last_docs.searchsorted(doc_ids)]

    def impacts(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return each document's impact, or 0 if it is not in the list."""
        self._open(self._last_docs.searchsorted(doc_ids))
        indices = self._docs.searchsorted(doc_ids)
        return self._impacts[indices] * (self._docs[indices] == doc_ids)

    def between(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the document IDs in ``[start, stop)`` and their impacts."""
        first_block, last_block = self._last_docs.searchsorted((start, stop - 1))
        self._open(np.arange(first_block, last_block + 1))
        doc_slice = slice(*self._docs.searchsorted((start, stop)))
        return self._docs[doc_slice], self._impacts[doc_slice]

    def _open(self, blocks: np.ndarray) -> None:
        blocks = blocks[~self.is_open[blocks]]
        if not len(blocks):
            return
        blocks = np.unique(blocks)
        self.is_open[blocks] = True
        starts = self._byte_offsets[blocks]
        data = self._content[ranges(starts, self._byte_offsets[blocks + 1] - starts)]
        deltas, term_freqs = _decode_varints(data).reshape(-1, 2).T
        sizes = np.minimum(
            len(self._docs) - 1 - blocks * POSTINGS_PER_BLOCK, POSTINGS_PER_BLOCK
        )
        prefix_sums = sizes_to_offsets(deltas)
        bases = (
            self._last_docs[blocks - 1] * (blocks > 0)
            - prefix_sums[sizes_to_offsets(sizes)[:-1]]
        )
        doc_ids = prefix_sums[1:] + bases.repeat(sizes)
        indices = ranges(blocks * POSTINGS_PER_BLOCK, sizes)
        self._docs[indices], self._impacts[indices] = doc_ids, compute_impacts(
            term_freqs, self._norms[doc_ids]
        )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return little-endian base-128 varints and their offsets. The high bit marks the last byte."""
    sizes = 1 + sum((values >> bits > 0).view(np.uint8) for bits in (7, 14, 21, 28))
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    for byte_index in range(sizes.max()):
        has_byte = sizes > byte_index
        data[offsets[:-1][has_byte] + byte_index] = (
            values[has_byte] >> 7 * byte_index & 127
        )
    data[offsets[1:] - 1] |= 128
    return data, offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    offsets = np.append(0, np.flatnonzero(data > 127) + 1)
    byte_indices = np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets))
    return np.add.reduceat(
        (data & 127).astype(np.int64) << 7 * byte_indices, offsets[:-1]
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
