"""Search texts for a batch of benchmark items, using hashes for quotes and embeddings for paraphrases."""

from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandgate.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from strandgate.llm.benchmark_items import BenchmarkItem
from strandgate.llm.latent import PASSAGE_WORDS, LatentSpace, passage_offsets
from strandgate.llm.word_hashes import RollingHash, hash_words

_SCORE_BATCH_SIZE = 1 << 20
_CHECK_BATCH_SIZE = 8192
_FILTER_BITS = 20
_SLOT_BITS = 10
# A window spans two passages, and a leak in it may start in the preceding passage.
_REGION_WORDS = 3 * PASSAGE_WORDS
_AS_SENTENCE = 0


class Leak(NamedTuple):
    """A match of one benchmark item in one text. ``cosine`` is None for exact quotes."""

    item_id: int | None
    start_word: int
    cosine: float | None
    overlap: float
    answer_found: bool


class CandidateFilter(NamedTuple):
    """Thresholds a window must meet to be a candidate match for a passage.

    The latent cosine similarity must be at least ``min_cosine``, and the window's projection onto
    the passage at least ``min_share`` of the passage's norm. The projection threshold must also be
    met before dimensionality reduction, on the passage's words excluding its answer.
    """

    min_cosine: float = 0.3
    min_share: float = 0.3


class TextBatch:
    """A batch of texts as word hashes, with a latent vector for each overlapping window."""

    def __init__(self, texts: pa.Array, space: LatentSpace):
        self.texts = texts
        self.words, self.offsets = hash_words(texts)
        self.stretches = RollingHash(self.words)
        window_offsets = passage_offsets(self.offsets)
        self.owner = offsets_to_parent_indices(window_offsets)
        self.starts = (
            np.arange(len(self.owner)) - window_offsets[self.owner]
        ) * PASSAGE_WORDS
        windows = space.passages(self.words, self.offsets).times(space.vectors)
        windows[:-1] += windows[1:] * (self.owner[1:] == self.owner[:-1])[:, None]
        self.lengths = np.maximum(np.linalg.norm(windows, axis=1), 1e-12)
        self.directions = windows / self.lengths[:, None]
        slots = np.pad(_hash_slots(self.words), (PASSAGE_WORDS // 2, _REGION_WORDS))
        self.regions = np.lib.stride_tricks.sliding_window_view(slots, _REGION_WORDS)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.words[self.offsets[number] : self.offsets[number + 1]]

    def sentences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word offsets of each sentence or line."""
        bounds = hash_words(
            pc.split_pattern_regex(self.texts, r"[.!?]\s|[\n。！？]").flatten()
        )[1]
        return bounds[:-1], bounds[1:]


class QuoteIndex:
    """An index of the n-gram hashes of benchmark items, grouped by n-gram length."""

    def __init__(self, items: Iterable[BenchmarkItem]):
        self._quoted = defaultdict(lambda: defaultdict(list))
        self._may_be_quoted = np.zeros(1 << _FILTER_BITS, bool)
        for item in items:
            if item.is_short and len(item.words):
                self._add(item, item.words, len(item.words), _AS_SENTENCE)
            if len(item.sought) >= item.scaled(item.rule.phrase_words):
                length = min(len(item.sought), item.scaled(item.rule.quoted_words))
                self._add(item, item.sought, length, length)

    def leaks(self, batch: TextBatch) -> Iterator[tuple[int, Leak]]:
        """Yield the first match position and total overlap for each text and item it quotes."""
        first_start, coverage = {}, defaultdict(int)
        for text_idx, start, item, mask in self._hits(batch):
            first_start[text_idx, item] = min(
                start, first_start.get((text_idx, item), start)
            )
            coverage[text_idx, item] |= mask
        for (text_idx, item), start in first_start.items():
            overlap = coverage[text_idx, item].bit_count() / len(item.sought)
            answer_found = item.is_answered(batch[text_idx], start)
            yield text_idx, Leak(item.item_id, start, None, overlap, answer_found)

    def _add(
        self, item: BenchmarkItem, words: np.ndarray, length: int, kind: int
    ) -> None:
        hashes = RollingHash(words).of_length(length)
        self._may_be_quoted[hashes >> 64 - _FILTER_BITS] = True
        for position, ngram_hash in enumerate(hashes.tolist()):
            self._quoted[kind][ngram_hash].append((item, position, length))

    def _hits(self, batch: TextBatch) -> Iterator[tuple[int, int, BenchmarkItem, int]]:
        for kind, quotes_by_hash in self._quoted.items():
            if kind == _AS_SENTENCE:
                starts, ends = batch.sentences()
                hashes = batch.stretches.between(starts, ends)
            else:
                hashes = batch.stretches.of_length(kind)
                starts = np.arange(len(hashes))
            is_candidate = self._may_be_quoted[
                (hashes >> 64 - _FILTER_BITS).view(np.int64)
            ]
            starts = starts[is_candidate]
            hashes = hashes[is_candidate]
            text_indices = np.searchsorted(batch.offsets, starts, "right") - 1
            seen = set()
            in_bounds = (
                starts + kind
                <= batch.offsets[np.minimum(text_indices + 1, len(batch.texts))]
            )
            columns = text_indices, starts - batch.offsets[text_indices], hashes
            for text_idx, start, ngram_hash in zip(
                *(column[in_bounds].tolist() for column in columns)
            ):
                if ngram_hash in quotes_by_hash and (text_idx, ngram_hash) not in seen:
                    seen.add((text_idx, ngram_hash))
                    for item, position, length in quotes_by_hash[ngram_hash]:
                        yield text_idx, start, item, (1 << length) - 1 << position


class ParaphraseIndex:
    """An index of benchmark item sections, with one latent vector per passage."""

    def __init__(
        self, items: Iterable[BenchmarkItem], space: LatentSpace, gate: CandidateFilter
    ):
        self._gate = gate
        self._sections = [section for item in items for section in item.sections()]
        words = np.concatenate(
            [np.empty(0, np.uint64), *(section.words for section in self._sections)]
        )
        offsets = sizes_to_offsets([len(section.words) for section in self._sections])
        first_passage = passage_offsets(offsets)
        section_idx = offsets_to_parent_indices(offsets)
        self._section_of = offsets_to_parent_indices(first_passage)
        vectors = space.passages(words, offsets).times(space.vectors)
        self._lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
        self._directions = (vectors / self._lengths[:, None]).T.copy()

        # For each passage, store a weight per word position and a position bitmask per hash slot.
        padded_idx = (
            first_passage[section_idx] * PASSAGE_WORDS
            + np.arange(len(words))
            - offsets[section_idx]
        )
        passage, position = np.divmod(padded_idx, PASSAGE_WORDS)
        self._shares = np.zeros((len(vectors), PASSAGE_WORDS), np.float32)
        is_evidence = np.concatenate(
            [[], *(section.is_evidence for section in self._sections)]
        )
        self._shares[passage, position] = is_evidence * space.weights(words) ** 2
        self._shares /= np.maximum(self._shares.sum(axis=1, keepdims=True), 1e-12)
        self._places = np.zeros(len(vectors) << _SLOT_BITS, "<u4")
        slot_indices = passage << _SLOT_BITS | _hash_slots(words)
        np.bitwise_or.at(self._places, slot_indices, (1 << position).astype(np.uint32))

    def leaks(
        self, batch: TextBatch, known_ids: list[Container]
    ) -> Iterator[tuple[int, Leak]]:
        """Yield the candidates confirmed by the item's rule, skipping each text's ``known_ids``."""
        for window, passage, cosine in self._candidates(batch):
            text_idx = int(batch.owner[window])
            start = int(batch.starts[window])
            section = self._sections[self._section_of[passage]]
            if section.item.item_id in known_ids[text_idx]:
                continue
            first = max(start - len(section.words), 0)
            last = start + 2 * PASSAGE_WORDS
            if best_match := section.best_leak(batch[text_idx], first, last):
                n_shared, start, answer_found = best_match
                evidence = round(cosine, 3), n_shared / len(section.words), answer_found
                yield text_idx, Leak(section.item.item_id, start, *evidence)

    def _candidates(self, batch: TextBatch) -> Iterator[tuple[int, int, float]]:
        n_passages = len(self._lengths)
        step = max(_SCORE_BATCH_SIZE // max(n_passages, 1), 1)
        for start in range(0, len(batch.owner) if n_passages else 0, step):
            cosines = (
                batch.directions[start : start + step] @ self._directions
            ).ravel()
            similar_pairs = np.flatnonzero(cosines >= self._gate.min_cosine)
            for offset in range(0, len(similar_pairs), _CHECK_BATCH_SIZE):
                pairs = similar_pairs[offset : offset + _CHECK_BATCH_SIZE]
                candidates = self._weighty(
                    batch,
                    start + pairs // n_passages,
                    pairs % n_passages,
                    cosines[pairs],
                )
                yield from zip(*(column.tolist() for column in candidates))

    def _weighty(self, batch: TextBatch, *candidates: np.ndarray) -> list[np.ndarray]:
        window, passage, cosine = candidates
        projection_ok = (
            cosine * batch.lengths[window]
            >= self._gate.min_share * self._lengths[passage]
        )
        window, passage, cosine = (column[projection_ok] for column in candidates)
        slots = batch.regions[batch.offsets[batch.owner[window]] + batch.starts[window]]
        match_bits = np.bitwise_or.reduce(
            self._places[passage[:, None] << _SLOT_BITS | slots], axis=1
        )
        is_matched = np.unpackbits(
            match_bits.view(np.uint8), bitorder="little"
        ).reshape(-1, PASSAGE_WORDS)
        overlap_ok = (is_matched * self._shares[passage]).sum(
            axis=1
        ) >= self._gate.min_share
        return [window[overlap_ok], passage[overlap_ok], cosine[overlap_ok]]


def _hash_slots(words: np.ndarray) -> np.ndarray:
    return (words >> 64 - _SLOT_BITS).astype(np.int16)
