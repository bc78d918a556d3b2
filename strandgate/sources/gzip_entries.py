"""Find access points inside a gzip member where zlib can resume decompression.

A DEFLATE block depends only on the preceding 32 KB of uncompressed data. Blocks can start at any
bit, while zlib needs a byte boundary, but about one block in eight happens to be byte-aligned.
Candidates are detected heuristically from their header bytes, and are accepted only if
decompressing from there gives the same output as decompressing from the start.
"""

import zlib

import numpy as np

WINDOW_BYTES = 1 << 15

_HEADER_BYTES = 10
_TRIAL_BYTES = 1 << 16
# Low bits of the first byte of a non-final block with dynamic Huffman codes.
_BLOCK_TYPE = 0b100
# Fraction of the code space, in 128ths, used by a code of length 0 (unused) to 7 bits.
_KRAFT_WEIGHTS = np.array([0, 64, 32, 16, 8, 4, 2, 1])


def resume_decompressor(window: bytes):
    """Create a decompressor for the rest of a member, primed with the preceding output."""
    return zlib.decompressobj(-zlib.MAX_WBITS, zdict=window)


def guess_block_start(compressed: bytes) -> int:
    """Return the offset of the first likely block start, or ``len(compressed)`` if none exists."""
    offsets = _find_candidate_headers(np.frombuffer(compressed, np.uint8)).tolist()
    dummy_window = bytes(WINDOW_BYTES)
    return next(
        (
            offset
            for offset in offsets
            if _try_decompress(resume_decompressor(dummy_window), compressed, offset)
        ),
        len(compressed),
    )


def can_resume(decompressor, window: bytes, compressed: bytes) -> bool:
    """Return whether resuming from ``window`` alone reproduces the decompressor's next output."""
    expected = _try_decompress(decompressor.copy(), compressed)
    return bool(expected) and expected == _try_decompress(
        resume_decompressor(window), compressed
    )


def _try_decompress(decompressor, compressed: bytes, offset: int = 0) -> bytes:
    try:
        return decompressor.decompress(
            compressed[offset : offset + _TRIAL_BYTES], _TRIAL_BYTES
        )
    except zlib.error:
        return b""


def _find_candidate_headers(data: np.ndarray) -> np.ndarray:
    """Return offsets matching ``_BLOCK_TYPE`` with a complete code-length code (RFC 1951, 3.2.7)."""
    offsets = np.flatnonzero(data[:-_HEADER_BYTES] & 7 == _BLOCK_TYPE)
    bits = data[offsets[:, None] + np.arange(2, _HEADER_BYTES)].view("<i8")[:, 0]
    num_codes = 4 + (data[offsets + 1] >> 5) + 8 * (bits & 1)
    kraft_sums = sum(
        _KRAFT_WEIGHTS[bits >> (1 + 3 * i) & 7] * (i < num_codes) for i in range(19)
    )
    return offsets[kraft_sums == 128]
