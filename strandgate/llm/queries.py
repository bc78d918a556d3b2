"""Report queries that run each corpus operator on a directory of tables with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession

from strandgate.functions.sql import is_in
from strandgate.llm import (
    bpe,
    decontamination,
    lexical_search,
    licences,
    lines,
    main_text,
    neighbours,
    periodic_runs,
    personal_data,
    quality,
    repeats,
    simhash,
    vector_duplicates,
)
from strandgate.llm.vocabulary import Vocabulary
from strandgate.sources.filesystem import Folder

_ROW_GROUP_BYTES = 128 << 20

IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 3 = 1, false)"
ENCODING_DIGESTS = (
    "doc_id",
    "bigint(size(token_ids)) AS n_tokens",
    "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning across all cores if it is a single file too small to split."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) != 1:
        return df
    total_bytes = sum(
        size for _, size, _ in Folder(spark, f"{data_dir}/{name}.parquet").files()
    )
    return df.repartition(parallelism) if total_bytes < _ROW_GROUP_BYTES else df


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the third of documents held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(f"NOT {IS_HELD_OUT}")


def tokenize_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add token IDs to documents, using the word tokenizer in ``TOKENIZER_DIR`` by default."""
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    vocabulary = Vocabulary(path)
    return bpe.encode(docs, vocabulary, bpe.build_lexicon(docs, vocabulary))


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, prediction and whether its label was held out."""
    docs = read_texts(spark, data_dir, "documents")
    ranker = quality.fit_ranker(docs, read_training_labels(spark, data_dir))
    return quality.score_quality(docs, ranker).selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted", "quantile"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal statistics from deduplicating 100-byte substrings."""
    return repeats.remove_repeats(
        read_texts(spark, data_dir, "documents"), 100
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence phrases, notices and best match score."""

    def build_labels_expr(notices_col: str) -> str:
        return f"array_join(array_sort(array_distinct({notices_col}.label)), ',')"

    return (
        licences.scan_licences(read_texts(spark, data_dir, "documents"))
        .selectExpr(
            "doc_id",
            "n_words",
            "notices",
            "filter(notices, each -> each.base) AS phrases",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(phrases)) AS n_base",
            "array_min(phrases.start) AS first_word",
            "array_max(phrases.start) AS last_word",
            f"{build_labels_expr('phrases')} AS base_labels",
            f"{build_labels_expr('notices')} AS labels",
            "coalesce(array_max(notices.score), 0D) AS score",
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of three-word shingles and its group at Hamming distance 2."""
    groups = simhash.near_duplicate_groups(
        read_texts(spark, data_dir, "documents"), 3, 2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line and report their duplicate groups."""
    deduplicated = lines.remove_repeated_lines(read_texts(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "shared_lines", "text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and spans of personal data (PII) in each document."""

    def format_spans_expr(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans_expr = f"filter(spans, s -> {is_in('s.kind', personal_data.BASE_KINDS)})"
    return personal_data.find_personal_data(
        read_texts(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in personal_data.BASE_KINDS
        ),
        f"sha2({format_spans_expr(base_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token IDs and decoded text."""
    return tokenize_documents(read_texts(spark, data_dir, "documents")).selectExpr(
        *ENCODING_DIGESTS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with evidence for each matched item."""
    docs = read_texts(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id", "contaminated", "size(leaks) AS n_items", "leaks"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ID is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model that also trains on the pages' HTML landmarks."""
    pages = read_texts(spark, data_dir, "pages")
    labelled = main_text.label_by_landmarks(
        main_text.sample_pages(pages.select("html"))
    )
    return main_text.extract_main_text(
        pages, main_text.fit_content_model(labelled)
    ).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "confidence"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's links, group and representative flag at cosine similarity 0.95."""
    return vector_duplicates.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.95
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run and output digests."""
    formatted_runs_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        periodic_runs.find_runs(
            docs.select("doc_id", "text"), min_rounds=4, min_words=6
        )
        .selectExpr("*", f"{periodic_runs.MOST_REPEATED_RUN_EXPR} AS strongest")
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "strongest.*",
            "1000 * strongest.length DIV strongest.period AS exponent_milli",
            f"sha2(array_join({formatted_runs_expr}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    results = lexical_search.search(
        read_texts(spark, data_dir, "documents"), queries, k=20
    )
    return results.withColumnRenamed("query_id", "item_id")
