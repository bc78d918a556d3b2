import math
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from strandgate.llm import lexical_search, queries
from strandgate.llm.batches import sizes_to_offsets
from strandgate.llm.max_score import TopDocuments
from strandgate.llm.posting_blocks import (
    PostingList,
    compute_impacts,
    encode_posting_lists,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import assert_same_rows


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def rank_by_brute_force(rows, query_rows, k):
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    norms = [
        75 + 25 * counts.total() * len(doc_term_counts) // total_terms
        for _, counts in doc_term_counts
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_query = defaultdict(list)
    for query_id, text in set(query_rows):
        terms_by_query[query_id] += terms(text)

    def score_term(term, term_freq, norm):
        idf = math.floor(
            1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (10**9 * term_freq // (1000 * term_freq + 12 * norm))

    for query_id, query_terms in terms_by_query.items():
        scores = [
            (
                sum(
                    score_term(term, counts[term], norm)
                    for term in query_terms
                    if term in counts
                ),
                doc_id,
            )
            for (doc_id, counts), norm in zip(doc_term_counts, norms)
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))[
            :k
        ]
        yield from (
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
            if score
        )


def make_queries_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "query_id")


def random_posting_lists(rng, norms, densities):
    docs_by_term = [
        np.flatnonzero(rng.random(len(norms)) < density) for density in densities
    ]
    freqs_by_term = [rng.zipf(2.5, len(docs)) for docs in docs_by_term]
    offsets = sizes_to_offsets([len(docs) for docs in docs_by_term])
    skips, postings = encode_posting_lists(
        offsets, np.concatenate(docs_by_term), np.concatenate(freqs_by_term), norms
    )
    encoded_lists = zip(docs_by_term, skips.to_pylist(), postings.to_pylist())
    impact_matrix = np.zeros((len(densities), len(norms)), np.int64)
    for row, docs, term_freqs in zip(impact_matrix, docs_by_term, freqs_by_term):
        row[docs] = compute_impacts(term_freqs, norms[docs])
    return [
        PostingList(len(docs), *buffers, norms) for docs, *buffers in encoded_lists
    ], impact_matrix


def test_posting_list_compression_round_trip():
    docs = np.array([0, 127, 128, 70_000, 2_999_999])
    term_freqs = 2 ** np.array([0, 7, 14, 21, 30])
    norms = np.full(3_000_000, 100)
    skips, postings = (
        array[0].as_py()
        for array in encode_posting_lists(
            sizes_to_offsets([5]), docs, term_freqs, norms
        )
    )
    decoded_docs, impacts = PostingList(5, skips, postings, norms).between(
        0, len(norms)
    )
    assert (
        decoded_docs.tolist() == docs.tolist()
        and impacts.tolist() == compute_impacts(term_freqs, 100).tolist()
    )


def check_search_and_get_block_read_ratios(seed):
    """Verify top-k search on random posting lists and return the fraction of blocks read per list."""
    rng = np.random.default_rng(seed)
    norms = rng.integers(75, 200, 40_000)
    doc_ids = rng.permutation(40_000)
    posting_lists, impact_matrix = random_posting_lists(
        rng, norms, [0.9, 0.6, 0.3, 0.01, 0.005, 0.002]
    )
    weights = [100, 500, 1200, 4600, 5300, 6200]
    top_docs = TopDocuments(10)
    top_docs.search(list(zip(weights, posting_lists)), doc_ids)
    scores = weights @ impact_matrix
    assert top_docs.best() == [
        (doc_ids[n], scores[n]) for n in np.lexsort((doc_ids, -scores))[:10]
    ]
    return [postings.is_open.mean() for postings in posting_lists]


@pytest.mark.parametrize("seed", range(5))
def test_block_max_pruning_is_exact_and_reduces_decompression(seed):
    block_max_ratios = check_search_and_get_block_read_ratios(seed)
    with patch.object(PostingList, "ceilings", lambda postings, _: postings.top_impact):
        list_max_ratios = check_search_and_get_block_read_ratios(seed)
    assert max(block_max_ratios[:2]) < 0.3 and sum(block_max_ratios) < sum(
        list_max_ratios
    )


@pytest.mark.parametrize("shard_bytes, block_queries", [(8 << 20, 1024), (2000, 3)])
def test_search_handles_ties_and_edge_case_rows(
    spark, request, shard_bytes, block_queries
):
    if block_queries < 10:
        request.getfixturevalue("as_if_huge")
    duplicates = [(500 - n, generate_text("copied", 12)) for n in range(300)] + [
        (None, generate_text("copied", 12))
    ]
    rows = [
        *((n, generate_text(n, 5 + n % 40)) for n in range(150)),
        *duplicates,
        *make_edge_case_rows(),
    ]
    query_rows = [
        *((n, generate_text(n, 8).upper()) for n in range(10)),
        (10, generate_text("copied", 12)),
        (11, "the the THE of"),
        (12, "unheard-of"),
        (13, "οδος İ_漢字"),
        *make_edge_case_rows(),
    ]
    index = lexical_search.LexicalIndex(documents(spark, rows), shard_bytes)
    result_df = index.search(make_queries_df(spark, query_rows), 7, block_queries)
    assert_same_rows(result_df, rank_by_brute_force(rows, query_rows, 7))


def test_term_in_every_document_scores_zero(spark):
    rows = [(n, "all" if n else "all one") for n in range(1200)]
    query_rows = [(1, "all"), (2, "all one")]
    result_df = lexical_search.search(
        documents(spark, rows), make_queries_df(spark, query_rows)
    )
    assert_same_rows(result_df.drop("score"), [(2, 1, 0)])


@pytest.mark.parametrize(
    "rows, asked", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "?")], [(1, "a")])]
)
def test_empty_index_or_query_set_returns_no_rows(spark, rows, asked):
    assert lexical_search.search(
        documents(spark, rows), make_queries_df(spark, asked)
    ).isEmpty()


def test_benchmark_search_matches_brute_force(spark, sample):
    rows = read_rows(sample, "documents", "doc_id", "text")
    query_rows = read_rows(sample, "benchmark", "item_id", "text")
    result_df = queries.benchmark_search(spark, sample)
    assert_same_rows(result_df, rank_by_brute_force(rows, query_rows, 20))
