"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

The columns of the passage matrix are the words of the query texts, hashed into a bounded number of
features. Its rows are never collected or shuffled: each task multiplies its own passages, and Spark
sums the partial products (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011,
algorithm 5.5).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandgate.llm.batches import (
    flatten_lists,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    ranges,
    map_text_slices,
    iter_text_slices,
)
from strandgate.llm.word_hashes import hash_words

PASSAGE_WORDS = 32
UNKNOWN_TERM = -1

_SLOT_BITS = 20
_OVERSAMPLING = 8
_PASSAGE_BATCH_SIZE = 32
# Components whose singular value exceeds this cap, in units of one passage, are scaled down to it.
_EVEN_STRENGTH = 2.0


class Passages(NamedTuple):
    """Fixed-width sparse TF-IDF rows: term ids and their weights, which are 0 in unused slots."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> "Passages":
        """Split each text into passages of ``PASSAGE_WORDS`` words; the last may be shorter."""
        passage_starts = passage_offsets(offsets)
        slots = np.full(passage_starts[-1] * PASSAGE_WORDS, UNKNOWN_TERM, np.int32)
        slots[ranges(passage_starts[:-1] * PASSAGE_WORDS, np.diff(offsets))] = terms
        slots.reshape(-1, PASSAGE_WORDS).sort(axis=1)
        is_run_start = np.diff(slots, prepend=slots[:1]) != 0
        is_run_start[::PASSAGE_WORDS] = True
        run_starts = np.flatnonzero(is_run_start)
        term_freqs = np.diff(run_starts, append=len(slots)).astype(np.float32)
        weights = np.zeros(len(slots), np.float32)
        weights[run_starts] = (1 + np.log(term_freqs)) * np.append(idf, 0)[
            slots[run_starts]
        ]
        return cls(slots.reshape(-1, PASSAGE_WORDS), weights.reshape(-1, PASSAGE_WORDS))

    def normalised(self) -> "Passages":
        """Return the rows scaled to unit L2 norm."""
        norms = np.linalg.norm(self.weights, axis=1, keepdims=True)
        return Passages(self.terms, self.weights / np.maximum(norms, 1e-12))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply these rows by ``matrix``, which is indexed by term id modulo its row count."""
        product = np.empty((len(self.terms), matrix.shape[1]), np.float32)
        rows = self.terms % len(matrix)
        for start in range(0, len(product), _PASSAGE_BATCH_SIZE):
            batch = slice(start, start + _PASSAGE_BATCH_SIZE)
            product[batch] = (
                self.weights[batch, None] @ matrix.take(rows[batch], axis=0)
            )[:, 0]
        return product

    def add_gram_times(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Add ``A.T @ A @ matrix`` to ``total`` in place, where A is this passage matrix."""
        projected = self.times(matrix)
        weights = self.weights.ravel()
        nonzero = np.flatnonzero(weights)
        by_term = np.sort(
            (self.terms.ravel()[nonzero] % len(matrix)).astype(np.int64) << 32 | nonzero
        )
        bounds = np.searchsorted(by_term >> 32, np.arange(len(matrix) + 1))
        nonzero = by_term & 0xFFFFFFFF
        weights = weights[nonzero]
        passage_indices = nonzero // PASSAGE_WORDS
        for term in np.flatnonzero(np.diff(bounds)).tolist():
            term_slice = slice(bounds[term], bounds[term + 1])
            total[term] += weights[term_slice] @ projected.take(
                passage_indices[term_slice], axis=0
            )


def passage_offsets(word_offsets: np.ndarray) -> np.ndarray:
    """Return the row offsets of each text's passages in the result of ``Passages.of``."""
    return sizes_to_offsets(-(-np.diff(word_offsets) // PASSAGE_WORDS))


@dataclass(frozen=True)
class LatentSpace:
    """A vocabulary of hash ``slots`` with their IDF weights and latent vectors."""

    slots: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray | None = None

    def passages(self, word_hashes: np.ndarray, offsets: np.ndarray) -> Passages:
        """Build TF-IDF passages from the output of ``hash_words``."""
        return Passages.of(self._terms[_hash_slots(word_hashes)], offsets, self.idf)

    def weights(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the IDF weight of each word, or 0 if it is out of vocabulary."""
        return np.append(self.idf, np.float32(0))[self._terms[_hash_slots(word_hashes)]]

    @cached_property
    def _terms(self) -> np.ndarray:
        terms = np.full(1 << _SLOT_BITS, UNKNOWN_TERM, np.int32)
        terms[self.slots] = np.arange(len(self.slots))
        return terms


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, rank: int, max_columns: int
) -> LatentSpace | None:
    """Fit a latent space to the corpus and query texts, or return None if no query has a word.

    The corpus is scanned twice. Common words would dominate the leading components and rare words
    would barely contribute, so components with large singular values are scaled down, and each term
    vector is scaled to at least the norm it would have if its passage had a dedicated component.
    """
    query_slots = map_text_slices(
        queries,
        queries[0],
        lambda texts: [np.unique(_hash_slots(hash_words(texts)[0]))],
        "slot INT",
    )
    slots = np.sort(query_slots.distinct().toArrow()["slot"].to_numpy())
    if not len(slots):
        return None
    space, num_corpus_passages = fit_idf(corpus, slots)
    components, singular_values = truncated_svd(
        corpus, queries, space, num_corpus_passages, rank, max_columns
    )
    components /= np.maximum(singular_values / _EVEN_STRENGTH, 1)
    norms = np.linalg.norm(components, axis=1, keepdims=True)
    components /= np.clip(norms * PASSAGE_WORDS**0.5, 1e-12, 1)
    return replace(space, vectors=components)


def fit_idf(corpus: DataFrame, slots: np.ndarray) -> tuple[LatentSpace, int]:
    """Return a space with IDF weights computed over all corpus passages, and the passage count.

    IDF is capped for words found in fewer than one passage in a thousand, so that a frequently
    leaked passage isn't down-weighted.
    """
    num_terms = len(slots)
    unweighted = LatentSpace(slots, np.ones(num_terms, np.float32))

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        doc_freqs = np.zeros(num_terms + 1, np.int64)
        for texts in iter_text_slices(batches):
            terms, weights = unweighted.passages(*hash_words(texts))
            doc_freqs += np.append(
                np.bincount(terms[weights > 0], minlength=num_terms), len(terms)
            )
        yield [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]]

    partial_counts = map_batches(corpus, count_doc_freqs, "term INT, holders BIGINT")
    term_ids, totals = partial_counts.groupBy("term").sum("holders").toArrow().columns
    doc_freqs = np.zeros(num_terms + 1)
    doc_freqs[term_ids.to_numpy()] = totals.to_numpy()
    idf = np.log(np.minimum((doc_freqs[-1] + 10_000) / (doc_freqs[:-1] + 1), 1000))
    return LatentSpace(slots, idf.astype(np.float32)), int(doc_freqs[-1])


def truncated_svd(
    corpus: DataFrame,
    queries: DataFrame,
    space: LatentSpace,
    num_corpus_passages: int,
    rank: int,
    max_columns: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage matrix's top right singular vectors, as columns, and singular values.

    The matrix stacks the L2-normalised query and corpus passages, with the total weight of the
    corpus capped at that of the queries. The random initial basis is refined by one power iteration
    on the query passages, which needs no corpus scan.
    """
    num_features = min(len(space.slots), max_columns)
    shape = num_features, min(rank + _OVERSAMPLING, num_features)
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    basis = np.ascontiguousarray(
        np.linalg.qr(_multiply_gram(queries, space, basis)[0])[0]
    )
    gram_product, num_query_passages = _multiply_gram(queries, space, basis)
    corpus_weight = num_query_passages / max(num_corpus_passages, num_query_passages)
    gram_product += corpus_weight * _multiply_gram(corpus, space, basis)[0]
    factor = gram_product @ _compute_whitening(basis.T @ gram_product)[0]
    whitening, singular_values = _compute_whitening(factor.T @ factor)
    return factor @ whitening[:, :rank], singular_values[:rank]


def _compute_whitening(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitening matrix and the square roots of the eigenvalues, largest first."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    significant = np.flatnonzero(eigvals > 1e-5 * eigvals.max())[::-1]
    return eigvecs[:, significant] / np.sqrt(eigvals[significant]), np.sqrt(
        eigvals[significant]
    )


def _multiply_gram(
    texts: DataFrame, space: LatentSpace, matrix: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return ``A.T @ A @ matrix`` and the passage count, where A is the L2-normalised passages."""
    num_features, width = matrix.shape

    def multiply_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        # The extra row holds the passage count.
        product = np.zeros((num_features + 1, width), np.float32)
        for text_slice in iter_text_slices(batches):
            passages = space.passages(*hash_words(text_slice))
            passages.normalised().add_gram_times(matrix, product)
            product[-1] += len(passages.terms)
        nonzero = np.flatnonzero(product.any(axis=1))
        yield [
            nonzero,
            to_list_array(
                product[nonzero].ravel(), np.arange(len(nonzero) + 1) * width
            ),
        ]

    partial_products = map_batches(
        texts, multiply_partition, "term INT, row ARRAY<FLOAT>"
    )
    sums = expr(
        f"array({', '.join(f'float(sum(row[{column}]))' for column in range(width))})"
    )
    term_ids, rows = (
        partial_products.groupBy("term").agg(sums.alias("row")).toArrow().columns
    )
    product = np.zeros((num_features + 1, width), np.float32)
    product[term_ids.to_numpy()] = flatten_lists(rows.combine_chunks())[0].reshape(
        -1, width
    )
    return product[:-1], int(product[-1, 0])


def _hash_slots(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> 64 - _SLOT_BITS).view(np.int64)
