"""Corpus pipeline: quality filtering, line and document dedup, decontamination, tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages but the last preserve the input columns. Every stage handles texts of any length without
truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from strandgate.llm import decontamination, lines, quality, queries, simhash
from strandgate.runtime import scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker, including null and blank texts.

    Duplicate rows get the same prediction. Without usable labels, all texts with words are kept.
    """
    ranker = quality.fit_ranker(docs, queries.read_training_labels(spark, sf_dir))
    return (
        quality.score_quality(_wrap_rows(docs), ranker)
        .where("predicted = 1")
        .select("doc.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate equivalent lines, keeping the first occurrence, and update ``n_chars``.

    A document is dropped only if deduplication leaves it blank; null or blank input passes
    through unchanged. Rows with the same id and text are cleaned identically.
    """
    cleaned_df = lines.remove_repeated_lines(_wrap_rows(docs))
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("n_removed") > 0, F.length("text")).otherwise(
            col("doc.n_chars")
        )
        doc = doc.withField("n_chars", length)
    filtered_df = cleaned_df.where(r"n_removed = 0 OR text RLIKE '\\S'")
    return filtered_df.select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster (three-word shingles, Hamming distance <= 2).

    Null and blank texts form a single cluster, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null texts and clean duplicates are kept."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_contamination(_wrap_rows(docs), benchmark_df)
    return flagged_df.where("NOT contaminated").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and their digests for each row. A null text has no tokens."""
    return queries.tokenize_documents(docs).selectExpr(
        *queries.ENCODING_DIGESTS, "token_ids"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = queries.read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the full row in ``doc`` so results cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("doc"))
