"""Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti, Chaudhuri and Ganti, 2011).

Posting lists whose upper bounds sum to less than the score threshold are non-essential: a document
found only in them cannot reach the top k. Candidates come from the essential lists, one window of
documents at a time. The window starts small and doubles so that the threshold rises early.
"""

import heapq
from bisect import bisect_left
from itertools import accumulate

import numpy as np

from strandgate.llm.posting_blocks import PostingList

INITIAL_WINDOW_SIZE = 256

WeightedPostings = tuple[int, PostingList]


class TopDocuments:
    """A min-heap of one query's top ``k`` documents across the shards searched so far."""

    def __init__(self, k: int):
        self._k, self._passed = k, 0
        self._heap: list[tuple[int, int]] = []

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the top k. Ties go to the smaller id."""
        return self._heap[0][0] if len(self._heap) == self._k else 1

    def best(self) -> list[tuple[int, int]]:
        """Return the (id, score) of each document, highest score first."""
        return [
            (-negated_id, score)
            for score, negated_id in sorted(self._heap, reverse=True)
        ]

    def search(
        self, posting_lists: list[WeightedPostings], doc_ids: np.ndarray
    ) -> None:
        """Update the top k from one shard's posting lists for the query terms."""
        posting_lists = sorted(posting_lists, key=_score_upper_bound)
        bounds = list(accumulate(map(_score_upper_bound, posting_lists)))
        start = 0
        while start < len(doc_ids) and (
            pivot := bisect_left(bounds, self.threshold)
        ) < len(posting_lists):
            stop = min(start + max(self._passed, INITIAL_WINDOW_SIZE), len(doc_ids))
            docs, scores = _candidates(posting_lists[pivot:], start, stop)
            docs, scores = _score_candidates(
                posting_lists[:pivot], docs, scores, self.threshold
            )
            self._offer(doc_ids[docs], scores)
            self._passed, start = self._passed + stop - start, stop

    def _offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        top_indices = np.lexsort((doc_ids, -scores))[: self._k]
        for doc_id, score in zip(
            doc_ids[top_indices].tolist(), scores[top_indices].tolist()
        ):
            push = heapq.heappush if len(self._heap) < self._k else heapq.heappushpop
            push(self._heap, (score, -doc_id))


def _score_upper_bound(weighted: WeightedPostings) -> int:
    return weighted[0] * weighted[1].top_impact


def _candidates(
    essential: list[WeightedPostings], start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window's documents that appear in any essential list, with their partial scores."""
    scores = np.zeros(stop - start, np.int64)
    for weight, postings in essential:
        docs, impacts = postings.between(start, stop)
        scores[docs - start] += weight * impacts
    hits = scores.nonzero()[0]
    return hits + start, scores[hits]


def _score_candidates(
    non_essential: list[WeightedPostings],
    docs: np.ndarray,
    scores: np.ndarray,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates that meet the threshold, with their full scores.

    Scores start as upper bounds, using the block maxima of the non-essential lists. Actual impacts
    replace the maxima one list at a time, highest bound first, pruning candidates after each list.
    """
    for weight, postings in non_essential:
        scores += weight * postings.ceilings(docs)
    remaining_lists = list(non_essential)
    while True:
        meets_threshold = scores >= threshold
        docs = docs[meets_threshold]
        scores = scores[meets_threshold]
        if not remaining_lists or not len(docs):
            return docs, scores
        weight, postings = remaining_lists.pop()
        scores -= weight * (postings.ceilings(docs) - postings.impacts(docs))
