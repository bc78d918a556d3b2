"""Detect licence notices using a positional index of their rarest words.

Template words are weighted by their inverse document frequency (IDF) in the corpus. Matching
starts from the rarest required word of each template, so texts without that word need no further
work. Its positions are then intersected, by relative offset, with those of the next rarest
words, and the template's other key phrases must occur at their expected offsets.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandgate.llm.batches import (
    add_text_columns,
    to_list_array,
    split_normalised_words,
    map_text_slices,
    text_or_empty,
)
from strandgate.llm.licence_templates import TEMPLATES, Template

_RESULT_SCHEMA = (
    "n_words BIGINT,"
    " notices ARRAY<STRUCT<start: BIGINT, label: STRING, base: BOOLEAN, score: DOUBLE>>"
)


class _Posting(NamedTuple):
    word: int
    position: int


class _IndexedTemplate(NamedTuple):
    """A template's postings and key phrases. Phrases and their postings are sorted rarest first."""

    postings: list[_Posting]
    phrases: list[list[_Posting]]


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, slack: int = 3
) -> DataFrame:
    """Add ``n_words`` and a ``notices`` array of every template match in ``text``.

    Words are runs of digits, letters (A-Z lowercased) and non-ASCII characters, indexed from 0.
    Each notice has the ``start`` of its rarest key phrase, the template's ``label`` and ``base``,
    and a ``score``: the weighted fraction of template words found within ``slack`` words of their
    expected position. Notices are sorted by start, then by template order.

    Null text is treated as empty. Duplicate rows are scanned and counted like any others, and
    existing columns with the output names are overwritten. Texts are never truncated, and empty
    input gives empty output. No text is shuffled.
    """
    vocabulary = split_normalised_words(
        pa.array([template.text for template in templates], pa.string())
    )[0].unique()
    idf = _compute_idf(docs, vocabulary)
    indexed_templates = [
        _index_template(template, vocabulary, idf) for template in templates
    ]
    labels = pa.array([template.label for template in templates], pa.string())
    is_base = pa.array([template.base for template in templates], pa.bool_())

    def scan_batch(texts: pa.Array) -> list:
        index = _PositionalIndex(texts, vocabulary)
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        matches += _match_templates(index, indexed_templates, idf, slack)
        starts, template_ids, scores = map(np.concatenate, zip(*matches))
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        template_ids = template_ids[order]
        scores = scores[order]
        notices = pa.StructArray.from_arrays(
            [
                starts - index.bounds(starts)[0],
                labels.take(template_ids),
                is_base.take(template_ids),
                scores,
            ],
            ["start", "label", "base", "score"],
        )
        return [
            np.diff(index.offsets),
            to_list_array(notices, np.searchsorted(starts, index.offsets)),
        ]

    return add_text_columns(docs, text_or_empty("text"), scan_batch, _RESULT_SCHEMA)


class _PositionalIndex:
    """The positions of each vocabulary word in a batch of concatenated texts."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words, self.offsets = split_normalised_words(texts)
        word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        positions = positions[np.argsort(word_ids[positions], kind="stable")]
        self.of_word = np.split(
            positions,
            np.searchsorted(word_ids[positions], np.arange(1, len(vocabulary))),
        )

    def bounds(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last position of the text containing each position."""
        next_text_idx = np.searchsorted(self.offsets, positions, "right")
        return self.offsets[next_text_idx - 1], self.offsets[next_text_idx] - 1

    def near(
        self, targets: np.ndarray, positions: np.ndarray, shift: int, slack: int
    ) -> np.ndarray:
        """Check for a target in the same text within ``slack`` of each position plus ``shift``."""
        first, last = self.bounds(positions)
        lower = np.maximum(positions + shift - slack, first)
        upper = np.minimum(positions + shift + slack, last)
        return np.searchsorted(targets, upper, "right") > np.searchsorted(
            targets, lower
        )

    def of_phrase(self, phrase: list[_Posting]) -> np.ndarray:
        """Return the position of the rarest word in each exact match of the phrase."""
        rarest, *others = phrase
        hits = self.of_word[rarest.word]
        for word_id, position in others:
            if len(hits):
                shift = position - rarest.position
                hits = hits[self.near(self.of_word[word_id], hits, shift, 0)]
        return hits


def _match_templates(
    index: _PositionalIndex,
    templates: list[_IndexedTemplate],
    idf: np.ndarray,
    slack: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of start positions, template ids and scores for each matching template."""
    for template_id, (postings, (anchor_phrase, *other_phrases)) in enumerate(
        templates
    ):
        hits, origin = index.of_phrase(anchor_phrase), anchor_phrase[0].position
        if not len(hits):
            continue
        for phrase in other_phrases:
            shift = phrase[0].position - origin
            hits = hits[index.near(index.of_phrase(phrase), hits, shift, slack)]
        is_present = [
            index.near(index.of_word[word_id], hits, position - origin, slack)
            for word_id, position in postings
        ]
        weights = idf[[posting.word for posting in postings]]
        scores = np.round(weights @ np.array(is_present) / weights.sum(), 6)
        starts = hits - origin + min(posting.position for posting in anchor_phrase)
        yield starts, np.full(len(hits), template_id), scores


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each word across all documents."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(texts: pa.Array) -> list:
        index = _PositionalIndex(texts, vocabulary)
        doc_freqs = [
            len(np.unique(index.bounds(positions)[0])) for positions in index.of_word
        ]
        return [range(vocab_size + 1), [*doc_freqs, len(texts)]]

    partial_counts = map_text_slices(
        docs, text_or_empty("text"), count_doc_freqs, "word INT, holders BIGINT"
    )
    totals = dict(partial_counts.groupBy("word").sum("holders").collect())
    doc_freqs = np.array([totals.get(word_id, 0) for word_id in range(vocab_size)])
    return 1 + np.log((1 + totals.get(vocab_size, 0)) / (1 + doc_freqs))


def _index_template(
    template: Template, vocabulary: pa.Array, idf: np.ndarray
) -> _IndexedTemplate:
    words, offsets = split_normalised_words(pa.array(re.split("[{}]", template.text)))
    word_ids = pc.index_in(words, vocabulary).to_pylist()
    postings = [
        _Posting(word_id, position) for position, word_id in enumerate(word_ids)
    ]
    phrases = [
        sorted(postings[start:end], key=lambda posting: -idf[posting.word])
        for start, end in zip(offsets[1::2], offsets[2::2])
    ]
    if not phrases or not all(phrases):
        raise ValueError(f"a template needs key phrases in braces: {template.text!r}")
    return _IndexedTemplate(
        postings, sorted(phrases, key=lambda phrase: -idf[phrase[0].word])
    )
