"""A word-level byte-pair encoding (BPE) vocabulary loaded from a ``tokenizers`` file."""

import heapq
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from strandgate.llm.batches import to_list_array, offsets_to_parent_indices

_NORMALISATION = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Matches anything except the printable Latin characters whose case and category are the same in
# all Unicode versions.
_NON_LATIN_PATTERN = r"[^!-~\x{a1}-\x{24f}]"

_NO_MERGE = 1 << 30
_MAX_VECTORIZED_WORD_LENGTH = 64


class Vocabulary:
    """A BPE tokenizer that lowercases, drops whitespace and marks the last byte of each word.

    Raises ValueError if the file describes any other kind of tokenizer.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text("utf-8"))
        model = spec["model"]
        pre_tokenizer = _get_validated_pre_tokenizer(spec)
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special_ids = {
            entry["content"]: entry["id"] for entry in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
        )

        self._inner_ids = np.array([vocab[char] for char in _build_byte_to_unicode()])
        self._final_ids = np.array(
            [vocab[char + suffix] for char in _build_byte_to_unicode()]
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged_ids = np.array([vocab[left + right] for left, right in merges])
        self._ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        sorted_pairs = [
            *sorted(self._ranks.items()),
            (np.iinfo(np.int64).max, _NO_MERGE),
        ]
        self._pairs, self._pair_ranks = np.array(sorted_pairs).T.copy()

        self._word_or_space = regex.compile(f" |{pre_tokenizer['pattern']['Regex']}")
        special_patterns = sorted(
            map(regex.escape, self.special_ids), key=len, reverse=True
        )
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._unusual = "|".join([_NON_LATIN_PATTERN, *special_patterns])
        empty_model = model | {"vocab": {}, "merges": []}
        overrides = {
            "pre_tokenizer": pre_tokenizer,
            "added_tokens": [],
            "model": empty_model,
        }
        self._splitter = Tokenizer.from_str(json.dumps(spec | overrides))

    def words(self, segments: pa.Array) -> pa.Array:
        """Split text segments without ASCII whitespace into normalised words and special tokens.

        Latin segments are split in a single pass. Others fall back to the ``tokenizers`` library,
        because the result depends on its Unicode tables.
        """
        needs_fallback = pc.match_substring_regex(segments, self._unusual)
        latin_text = " ".join(
            [
                *pc.if_else(needs_fallback, "", segments).to_numpy(
                    zero_copy_only=False
                ),
                "",
            ]
        )
        matches = pa.array(self._word_or_space.findall(latin_text.lower()), pa.string())
        is_word = pc.not_equal(matches, " ")
        ends = np.flatnonzero(pc.invert(is_word))
        latin_words = to_list_array(
            matches.filter(is_word), np.append(0, ends - np.arange(len(ends)))
        )
        fallback_segments = segments.filter(needs_fallback).to_pylist()
        fallback_words = pa.array(
            map(self._unusual_words, fallback_segments), latin_words.type
        )
        source_idx = np.arange(len(segments))
        source_idx[np.flatnonzero(needs_fallback)] = len(segments) + np.arange(
            len(fallback_words)
        )
        return pa.concat_arrays([latin_words, fallback_words]).take(source_idx)

    def _unusual_words(self, segment: str) -> list[str]:
        words = []
        for part in self._special.split(segment):
            if part in self.special_ids:
                words.append(part)
                continue
            normalised = self._splitter.normalizer.normalize_str(part)
            words += [
                word
                for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(normalised)
            ]
        return words

    def merge(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """BPE-encode non-empty words. Return the flattened token ids and each id's word index.

        Within each word, the lowest-ranked pair is merged until no merges remain. Ties go to the
        leftmost pair.
        """
        symbols = self._inner_ids[content]
        word_idx = offsets_to_parent_indices(offsets)
        symbols[offsets[1:] - 1] = self._final_ids[content[offsets[1:] - 1]]
        is_long = np.diff(offsets) > _MAX_VECTORIZED_WORD_LENGTH
        encoded = self._merge_in_lockstep(
            symbols[~is_long[word_idx]], word_idx[~is_long[word_idx]]
        )
        for i in np.flatnonzero(is_long):
            ids = self._merge_by_queue(symbols[offsets[i] : offsets[i + 1]].tolist())
            encoded.append((ids, np.full(len(ids), i)))
        return tuple(map(np.concatenate, zip(*encoded)))

    def _merge_in_lockstep(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> list[tuple]:
        """Encode short words as a batch, applying one merge per unfinished word in each pass."""

        def get_pair_ranks(left: np.ndarray) -> np.ndarray:
            right = np.minimum(left + 1, len(symbols) - 1)
            pair = symbols[left] << 32 | symbols[right]
            pair_idx = np.searchsorted(self._pairs, pair)
            can_merge = (
                (self._pairs[pair_idx] == pair)
                & (word_idx[left] == word_idx[right])
                & (left < right)
            )
            return np.where(can_merge, self._pair_ranks[pair_idx], _NO_MERGE)

        encoded = [(symbols[:0], word_idx[:0])]
        rank = get_pair_ranks(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            has_merge = best >> 32 < _NO_MERGE
            is_active = np.repeat(has_merge, np.diff(starts, append=len(word_idx)))
            encoded.append((symbols[~is_active], word_idx[~is_active]))
            pos = best[has_merge] & 0xFFFFFFFF
            symbols[pos] = self._merged_ids[rank[pos]]
            rank[pos], rank[np.maximum(pos - 1, 0)], is_active[pos + 1] = -1, -1, False
            symbols, word_idx, rank = (
                symbols[is_active],
                word_idx[is_active],
                rank[is_active],
            )
            stale = np.flatnonzero(rank < 0)
            rank[stale] = get_pair_ranks(stale)
        return encoded

    def _merge_by_queue(self, symbols: list) -> list[int]:
        """Encode one long word with a priority queue, as one pass per merge would be quadratic."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or symbols[left] is None or next_pos[left] == end:
                return None
            return self._ranks.get(symbols[left] << 32 | symbols[next_pos[left]])

        queue = sorted(
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        )
        while queue:
            rank, pos = heapq.heappop(queue)
            if get_pair_rank(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged_ids[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (rank := get_pair_rank(left)) is not None:
                    heapq.heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol is not None]


def _get_validated_pre_tokenizer(spec: dict) -> dict:
    """Validate that the tokenizer spec is supported and return its word-splitting pre-tokenizer."""
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    is_supported = (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALISATION
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or spec["decoder"]
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "expected a lower-casing byte-pair tokenizer with word-end marks"
        )
    return steps[0]


def _build_byte_to_unicode() -> list[str]:
    """Map printable non-space bytes to themselves and the rest to code points from 256 upwards."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
