"""Benchmark items and the matching rules for detecting paraphrases of them in a text window."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from strandgate.llm.batches import sizes_to_offsets
from strandgate.llm.latent import PASSAGE_WORDS
from strandgate.llm.word_hashes import estimate_tokens_per_word, hash_words

_CLAUSE_END = re.compile(r"[.,;:!?]\s|[\n。，、；：！？]")


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. Word counts are scaled to characters for scripts without spaces.

    An exact match is ``quoted_words`` consecutive words of an item, or all of a shorter item. An
    item shorter than ``phrase_words`` can occur inside a sentence by chance, so it must match a
    whole sentence or line.

    To detect paraphrases, an item is split into overlapping sections, each compared with text
    windows 1.5 times its length. The overlap is the length of their longest common subsequence
    (LCS) or, if greater, the sum of the per-clause LCS lengths in any order. A clause counts only
    if at least half of its words match. A window is a leak if the overlap reaches ``copy_share``
    of the section and at least ``copy_words``. If the item's answer appears nearby, the thresholds
    drop to ``reworded_share`` and ``reworded_words`` distinct words, excluding the answer. If an
    item has no answer, its last ``closing_words`` words are used instead.
    """

    quoted_words: int = 13
    phrase_words: int = 4
    copy_share: float = 0.6
    copy_words: int = 12
    reworded_share: float = 0.45
    reworded_words: int = 8
    closing_words: int = 4


@dataclass(frozen=True, eq=False)
class BenchmarkItem:
    """A benchmark item as word hashes, with its clause boundaries and tokens-per-word ratio."""

    item_id: int | None
    words: np.ndarray
    clause_ends: np.ndarray
    stated_answer: np.ndarray
    scale: float
    rule: LeakRule

    def scaled(self, num_words: int) -> int:
        """Convert a word count to a token count for this item."""
        return math.ceil(num_words * self.scale)

    @cached_property
    def answer(self) -> np.ndarray:
        """The stated answer, falling back to the item's last words."""
        suffix = self.words[-self.scaled(self.rule.closing_words) :]
        return self.stated_answer if len(self.stated_answer) else suffix

    @property
    def is_short(self) -> bool:
        """Whether the text alone is short enough to match by chance."""
        return len(self.words) < self.scaled(self.rule.phrase_words)

    @cached_property
    def sought(self) -> np.ndarray:
        """The words to search for: the text, plus the stated answer if the text is short."""
        return (
            np.append(self.words, self.stated_answer) if self.is_short else self.words
        )

    def is_answered(self, text: np.ndarray, start: int) -> bool:
        """Check whether the answer appears near position ``start`` in ``text``."""
        radius = 2 * len(self.sought) + len(self.answer)
        return _contains_phrase(
            text[max(start - radius, 0) : start + radius], self.answer
        )

    def sections(self) -> Iterator["Section"]:
        """Yield sections of roughly equal length, each overlapping the next by half."""
        size, rule = len(self.sought), self.rule
        if size < self.scaled(rule.phrase_words):
            return
        if self.is_short and len(self.words):
            yield Section(self, 0, self.words, math.inf, len(self.words))
        num_strides = 2 * math.ceil(size / self.scaled(PASSAGE_WORDS))
        for i in range(num_strides - 1):
            start = i * size // num_strides
            words = self.sought[start : (i + 2) * size // num_strides]
            answer_len = len(self.answer) * _contains_phrase(words, self.answer)
            min_copy_words = min(len(words), self.scaled(rule.copy_words))
            non_answer_thresholds = rule.reworded_share * (
                len(words) - answer_len
            ), self.scaled(rule.reworded_words)
            copy_threshold = max(rule.copy_share * len(words), min_copy_words)
            yield Section(
                self,
                start,
                words,
                copy_threshold,
                answer_len + max(non_answer_thresholds),
            )


@dataclass(frozen=True, eq=False)
class Section:
    """Part of an item, with overlap thresholds for a copy and for a paraphrase with the answer."""

    item: BenchmarkItem
    start: int
    words: np.ndarray
    as_copy: float
    as_rewording: float

    @property
    def is_evidence(self) -> np.ndarray:
        """Mask of words that indicate a leak, excluding the answer if it lowers the threshold."""
        answer_words = set(
            self.item.answer.tolist() if self.as_rewording < self.as_copy else ()
        )
        return np.array([word not in answer_words for word in self.words.tolist()])

    def is_varied(self, window: np.ndarray) -> bool:
        """Check whether a window has enough distinct words of the section, excluding the answer."""
        evidence_words = set(self.words[self.is_evidence].tolist())
        min_distinct = min(self.item.rule.reworded_words, len(evidence_words))
        return len(evidence_words.intersection(window.tolist())) >= min_distinct

    @cached_property
    def clauses(self) -> list[tuple[int, int]]:
        """The (start, end) offsets of each clause within the section."""
        ends = np.clip(self.item.clause_ends - self.start, 0, len(self.words)).tolist()
        return list(pairwise(sorted({0, *ends, len(self.words)})))

    def best_leak(
        self, text: np.ndarray, min_start: int, max_start: int
    ) -> tuple[int, int, bool] | None:
        """Return (overlap, start, has_answer) for the best leak starting in the range, or None."""
        window_size = len(self.words) * 3 // 2
        indexed_words = enumerate(
            text[min_start : max_start + window_size].tolist(), min_start
        )
        hits = [
            (pos, self._bits[word]) for pos, word in indexed_words if word in self._bits
        ]
        threshold = min(self.as_copy, self.as_rewording)
        best = None
        for i, (start, _) in enumerate(hits):
            masks = [mask for pos, mask in hits[i:] if pos < start + window_size]
            if (
                start > max_start
                or len(masks) < threshold
                or (overlap := self._shared(masks)) < threshold
            ):
                continue
            has_answer = self.item.is_answered(text, start)
            if (
                overlap >= self.as_copy
                or has_answer
                and self.is_varied(text[start : start + window_size])
            ):
                threshold = overlap + 1
                best = (overlap, start, has_answer)
        return best

    @cached_property
    def _lanes(self) -> list[tuple[int, int, int]]:
        """The (bit offset, start, end) of the section and each clause. Guard bits stop carries."""
        spans = [(0, len(self.words)), *self.clauses]
        shifts = sizes_to_offsets([end - start + 1 for start, end in spans]).tolist()
        return [(shift, *span) for shift, span in zip(shifts, spans)]

    @cached_property
    def _bits(self) -> dict[int, int]:
        masks = dict.fromkeys(self.words.tolist(), 0)
        for shift, start, end in self._lanes:
            for pos, word in enumerate(self.words[start:end].tolist(), shift):
                masks[word] |= 1 << pos
        return masks

    def _shared(self, masks: list[int]) -> int:
        """Compute the overlap in one pass with Hyyrö's bit-parallel LCS algorithm (2004)."""
        unmatched = lane_mask = sum(self._bits.values())
        for mask in masks:
            hits = unmatched & mask
            unmatched = (unmatched + hits | unmatched - hits) & lane_mask
        (section_overlap, _), *clause_scores = (
            ((~unmatched >> shift & (1 << end - start) - 1).bit_count(), end - start)
            for shift, start, end in self._lanes
        )
        clause_overlap = sum(
            lcs_len for lcs_len, size in clause_scores if 2 * lcs_len >= size
        )
        # Cap the sum because several clauses can match the same word in the window.
        return max(section_overlap, min(clause_overlap, len(masks)))


def parse_items(table: pa.Table, rule: LeakRule) -> list[BenchmarkItem]:
    """Parse (item_id, text, answer) rows into benchmark items. Texts must not be null."""
    texts, answers = (table[name].combine_chunks() for name in ("text", "answer"))
    clauses = pa.array([_CLAUSE_END.split(text) for text in texts.to_pylist()])
    words, ends = hash_words(clauses.flatten())
    item_offsets = clauses.offsets.to_numpy()
    scales = estimate_tokens_per_word(texts, np.diff(ends[item_offsets]))
    answer_words, answer_offsets = hash_words(answers)
    ids, answer_words = table["item_id"].to_pylist(), np.split(
        answer_words, answer_offsets[1:]
    )
    return [
        BenchmarkItem(
            item_id,
            words[ends[a] : ends[b]],
            ends[a : b + 1] - ends[a],
            answer,
            scale,
            rule,
        )
        for item_id, (a, b), answer, scale in zip(
            ids, pairwise(item_offsets), answer_words, scales
        )
    ]


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    return phrase.tobytes() in words.tobytes()
