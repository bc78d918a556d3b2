"""Convert texts to sequences of 64-bit word hashes, ignoring case and punctuation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandgate.llm.batches import flatten_bytes, split_normalised_words

# Approximate number of characters per word for scripts written without spaces.
CHARACTERS_PER_WORD = {
    r"\p{Han}": 1.5,
    r"\p{Hiragana}\p{Katakana}ー": 2.5,
    r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}": 4,
}
_UNSPACED = rf"[{''.join(CHARACTERS_PER_WORD)}]\pM*"
# Minimum UTF-8 lead byte of any character in those scripts.
_UNSPACED_LEAD_BYTE = 0xE0
_HASH_BASE = 0x9E3779B97F4A7C15
_POWERS_CACHE: list[np.ndarray] = []


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of all alphanumeric tokens, and each text's offsets.

    In scripts written without spaces, each character and its combining marks form one token.
    """
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    if flatten_bytes(cleaned)[0].max(initial=0) >= _UNSPACED_LEAD_BYTE:
        cleaned = pc.replace_substring_regex(cleaned, _UNSPACED, r" \0 ")
    words, offsets = split_normalised_words(pc.utf8_lower(cleaned))
    content, byte_offsets = flatten_bytes(words)
    hashes = RollingHash(content).between(byte_offsets[:-1], byte_offsets[1:])
    return (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE), offsets


def estimate_tokens_per_word(texts: pa.Array, token_counts: np.ndarray) -> np.ndarray:
    """Estimate how many tokens equal one space-delimited word in each text, to the nearest 0.5."""
    alphanumeric = pc.replace_substring_regex(texts, r"[^\pL\pN]", "")
    word_counts = token_counts.astype(float)
    for script, chars_per_word in CHARACTERS_PER_WORD.items():
        word_counts -= pc.count_substring_regex(
            alphanumeric, f"[{script}]"
        ).to_numpy() * (1 - 1 / chars_per_word)
    return np.maximum(np.round(2 * token_counts / np.maximum(word_counts, 0.1)) / 2, 1)


class RollingHash:
    """A polynomial rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _get_powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each half-open range [start, end)."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def of_length(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` values."""
        return self.between(
            slice(max(len(self._sums) - length, 0)), slice(length, None)
        )


def _get_powers(count: int) -> list[np.ndarray]:
    """Return at least ``count`` cached powers of the hash base and of its modular inverse."""
    if not _POWERS_CACHE or len(_POWERS_CACHE[0]) < count:
        bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        size = 1 << count.bit_length()
        _POWERS_CACHE[:] = [
            np.cumprod(np.full(size, base, np.uint64)) for base in bases
        ]
    return _POWERS_CACHE
