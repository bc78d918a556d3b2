"""BM25 search over a corpus, with integer scores so that rankings are identical on any cluster.

Each task indexes its own input in shards of bounded size, so no text is shuffled and frequent terms
are distributed like the documents, avoiding skew. A search shuffles only the compressed posting
lists of the query terms. Tasks run ``max_score`` on their shards, and Spark merges the top-k heaps.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id

from strandgate.functions.sql import exprs
from strandgate.llm.batches import (
    add_text_columns,
    bounded_slices,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_normalised_words,
    byte_lengths,
    map_text_slices,
    text_or_empty,
)
from strandgate.llm.identity import NULL_ID_SENTINEL
from strandgate.llm.max_score import TopDocuments
from strandgate.llm.posting_blocks import PostingList, encode_posting_lists
from strandgate.runtime import materialize_with_count, materialize, scratch_table
from strandgate.scaling.joins import Lookup

# Each shard stores its document ids and length norms under the empty term.
_DOCUMENTS_TERM = b""
_POSTINGS_SCHEMA = (
    "task INT, shard INT, term BINARY, holders BIGINT, skips BINARY, postings BINARY"
)
_TOP_K_SCHEMA = "query BIGINT, id BIGINT, score BIGINT"
_SHARD_KEYS = ("task", "shard")
_DOCUMENT_BYTES = 16


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Index ``docs`` and run ``queries`` against them once. See ``LexicalIndex.search``."""
    return LexicalIndex(docs).search(queries, k)


class LexicalIndex:
    """An inverted index of every term in the documents (doc_id, text), stored in the shared folder.

    A term is a run of digits, letters and non-ASCII characters, with A-Z lowercased. Every row with
    a term counts as a document, including duplicates; null and blank texts do not. Other columns
    are ignored. A shard holds about ``shard_bytes`` of text, or one longer text, never truncated.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = 8 << 20):
        counts = map_text_slices(
            docs, text_or_empty("text"), _count_terms, "documents BIGINT, terms BIGINT"
        )
        totals = counts.selectExpr(
            "nvl(sum(documents), 0)", "nvl(sum(terms), 0)"
        ).first()
        self.documents, self.terms = totals

        def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for shard_id, shard in enumerate(
                _rebatch_into_shards(batches, shard_bytes)
            ):
                yield from _build_shard_postings(shard_id, shard, *totals)

        rows = docs.select(
            spark_partition_id(), _id_or_sentinel("doc_id"), text_or_empty("text")
        )
        self.lists = scratch_table(
            map_batches(
                rows.toDF("task", "id", "text"), index_partition, _POSTINGS_SCHEMA
            )
        )

    def search(
        self, queries: DataFrame, k: int = 20, block_queries: int = 1024
    ) -> DataFrame:
        """Return the top ``k`` documents (rank, doc_id, score) for each query (query_id, text).

        The score is the sum of weight times impact over the query's terms, counting repeats. The
        weight is ``floor(1000 ln((2N + 2) / (2df + 1)))`` and the impact ``10^9 tf div (1000 tf +
        12 m)``, where ``m = 75 + 25 n N div L`` for a document of n terms in a corpus of L terms
        and N documents. Only positive scores are returned. Ties break by ascending id, nulls last.

        A query consists of the distinct texts that share an id, which may be null. A query with no
        indexed terms returns no rows, as does an empty table on either side. Queries are processed
        in blocks of about ``block_queries`` and are never collected to the driver.
        """
        query_terms = _group_terms_by_block(queries, block_queries)
        term_lookup = Lookup.computed(query_terms.select("term").distinct(), "term")
        posting_lists = scratch_table(
            term_lookup.join(self.lists, ", ".join(_SHARD_KEYS), "semi")
        )
        weight_expr = f"floor(1000D * ln({2 * self.documents + 2}D / (2 * sum(holders) + 1))) AS weight"
        weights = (
            posting_lists.groupBy("term")
            .agg(*exprs(weight_expr))
            .where("weight > 0 OR term = X''")
        )
        weighted_terms = Lookup.computed(query_terms.join(weights, "term"), "term")
        query_postings = (
            weighted_terms.join(posting_lists, ", ".join(_SHARD_KEYS))
            .repartition("block", *_SHARD_KEYS)
            .sortWithinPartitions("block", *_SHARD_KEYS, "term")
        )
        partial_top_k = map_batches(
            query_postings, lambda batches: _search_shards(batches, k), _TOP_K_SCHEMA
        )
        return partial_top_k.selectExpr(
            f"nullif(query, {NULL_ID_SENTINEL}) AS query_id",
            "row_number() OVER (PARTITION BY query ORDER BY score DESC, id) AS rank",
            f"nullif(id, {NULL_ID_SENTINEL}) AS doc_id",
            "score",
        ).where(f"rank <= {k}")


def _id_or_sentinel(column: str) -> Column:
    return coalesce(col(column).cast("long"), lit(NULL_ID_SENTINEL))


def _count_terms(texts: pa.Array) -> list[list[int]]:
    lengths = np.diff(split_normalised_words(texts)[1])
    return [[np.count_nonzero(lengths)], [int(lengths.sum())]]


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = byte_lengths(batch["text"]) + _DOCUMENT_BYTES
        for row_slice in bounded_slices(sizes, shard_bytes // 8):
            buffer.append(batch[row_slice])
            if (
                buffered_bytes := buffered_bytes + sizes[row_slice].sum()
            ) >= shard_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard_postings(
    shard_id: int, shard: pa.RecordBatch, total_docs: int, total_terms: int
) -> Iterator[list]:
    words, offsets = split_normalised_words(shard["text"])
    if not len(words):
        return
    words = words.dictionary_encode()
    norms = np.array(
        [75 + 25 * n * total_docs // total_terms for n in np.diff(offsets).tolist()]
    )
    occurrences = words.indices.to_numpy().astype(
        np.int64
    ) << 32 | offsets_to_parent_indices(offsets)
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    doc_freqs = np.bincount(postings >> 32)
    encoded = encode_posting_lists(
        sizes_to_offsets(doc_freqs), postings & 0xFFFFFFFF, term_freqs, norms
    )

    task_id = shard["task"][0].as_py()
    doc_metadata = np.stack([shard["id"].to_numpy(), norms]).astype("<i8")
    yield [
        [task_id],
        [shard_id],
        [_DOCUMENTS_TERM],
        [0],
        [b""],
        [doc_metadata.tobytes()],
    ]
    yield [
        *(np.full(len(doc_freqs), n) for n in (task_id, shard_id)),
        words.dictionary,
        doc_freqs,
        *encoded,
    ]


def _group_terms_by_block(queries: DataFrame, block_queries: int) -> DataFrame:
    """Group by query block and term, collecting flattened (query id, count) pairs in ``uses``."""

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*split_normalised_words(texts))]

    texts = queries.select(
        _id_or_sentinel("query_id").alias("query"), text_or_empty("text").alias("text")
    )
    texts, count = materialize_with_count(texts.distinct())
    return materialize(
        add_text_columns(texts, col("text"), tokenize, "terms ARRAY<BINARY>")
        .selectExpr("query", "explode(array_append(terms, X'')) AS term")
        .groupBy("query", "term")
        .count()
        .groupBy(
            expr(f"pmod(xxhash64(query), {count // block_queries + 1}) AS block"),
            "term",
        )
        .agg(*exprs("flatten(collect_list(array(query, count))) AS uses"))
    )


def _search_shards(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[list]:
    """Search each shard, reusing each query's heap so later shards start with a high threshold."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block_rows in groupby(rows, itemgetter("block")):
        heaps = defaultdict(lambda: TopDocuments(k))
        for _, (metadata_row, *term_rows) in groupby(
            block_rows, itemgetter(*_SHARD_KEYS)
        ):
            doc_ids, norms = np.frombuffer(metadata_row["postings"], "<i8").reshape(
                2, -1
            )
            postings_by_query = defaultdict(list)
            for row in term_rows:
                postings = PostingList(
                    row["holders"], row["skips"], row["postings"], norms
                )
                for query_id, term_freq in zip(row["uses"][::2], row["uses"][1::2]):
                    postings_by_query[query_id].append(
                        (term_freq * row["weight"], postings)
                    )
            for query_id, posting_lists in postings_by_query.items():
                heaps[query_id].search(posting_lists, doc_ids)
        results = [
            (query_id, *entry)
            for query_id, heap in heaps.items()
            for entry in heap.best()
        ]
        yield list(np.array(results, np.int64).reshape(-1, 3).T)
