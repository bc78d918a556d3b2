"""Composite keys to identify and order documents whose ids may be null or duplicated.

A document is identified by its id and text, so rows that match on both are the same document.
Documents are ordered by ``doc_id`` with nulls last, and ties are broken by a hash of the text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from strandgate.llm.batches import text_or_empty

KEY = ("id", "digest")
NULL_ID_SENTINEL = 2**63 - 1


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct alongside its key (id, digest) and ``text``.

    Null text becomes empty. Nesting keeps input columns from colliding with intermediate columns.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text_or_empty("text")).alias("digest"),
        text_or_empty("text").alias("text"),
        struct("*").alias("row"),
    )


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and add ``result_cols``, replacing any with the same name."""
    field_names = df.schema["row"].dataType.names
    input_cols = {name.lower(): col("row")[name].alias(name) for name in field_names}
    return df.select(*(input_cols | {name: col(name) for name in result_cols}).values())
