"""Detect verbatim or paraphrased benchmark items in training documents.

Verbatim quotes are matched exactly by hash. Everything else is retrieved in a latent space: items
are split into passages and documents into overlapping windows. A window with high cosine similarity
to a passage is a candidate, which is then verified using common subsequences and the item's answer.
"""

from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from strandgate.llm import latent
from strandgate.llm.batches import add_text_columns, sanitize_utf8
from strandgate.llm.benchmark_items import LeakRule, parse_items
from strandgate.llm.identity import unwrap_rows
from strandgate.llm.leak_search import (
    CandidateFilter,
    Leak,
    QuoteIndex,
    ParaphraseIndex,
    TextBatch,
)
from strandgate.runtime import scratch_table
from strandgate.scaling.joins import Lookup

_LEAKS_SCHEMA = (
    "leaks ARRAY<STRUCT<item_id: BIGINT, start_word: BIGINT, cosine: DOUBLE, overlap: DOUBLE,"
    " answer_found: BOOLEAN>>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: the leak ``rule``, the candidate filter (``gate``), and memory limits.

    The latent space has ``rank`` dimensions over at most ``max_columns`` hashed words. The
    benchmark is read in blocks of about ``block_bytes``; each task caches up to ``held_blocks``.
    """

    rule: LeakRule = LeakRule()
    gate: CandidateFilter = CandidateFilter()
    rank: int = 128
    max_columns: int = 1 << 15
    block_bytes: int = 512 << 10
    held_blocks: int = 6


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``leaks``, one per ``benchmark`` item found in ``text``, and a ``contaminated`` flag.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and
    punctuation, and covers every item with at least one word. Each leak records the item id, the
    starting word offset, the latent cosine similarity (except for verbatim quotes), the fraction
    of the item or section matched, and whether the answer was found.

    Null text is treated as empty and therefore clean, and texts are never truncated. Benchmark
    items are deduplicated, items with a null id are reported with that id, and an empty benchmark
    leaves all documents clean. Rows are checked independently, including duplicates, and empty
    input gives empty output. Existing columns with either output name are replaced.

    The corpus is scanned three times regardless of benchmark size, and its text is never shuffled.
    The benchmark is distributed to executors as files from the shared folder, never collected.
    """
    answer = sanitize_utf8("answer") if "answer" in benchmark.columns else lit("")
    columns = col("item_id").cast("long"), sanitize_utf8("text"), answer
    items = Lookup.computed(
        benchmark.select(*columns).toDF("item_id", "text", "answer").distinct()
    )
    blocks = scratch_table(
        items.table.repartition(items.size // config.block_bytes + 1)
    )
    queries = blocks.selectExpr("concat(text, ' ', answer) AS text")
    text_col = sanitize_utf8("text")
    space = latent.fit_latent_space(
        docs.select(text_col), queries, config.rank, config.max_columns
    )
    for path in blocks.inputFiles():
        docs.sparkSession.sparkContext.addFile(path)
    file_names = sorted(path.rpartition("/")[2] for path in blocks.inputFiles())

    df = docs.select(struct("*").alias("row"))
    df = add_text_columns(
        df,
        sanitize_utf8("row.text"),
        _LeakScanner(file_names, space, config).leaks,
        _LEAKS_SCHEMA,
    )
    df = df.selectExpr(
        "row", "size(leaks) > 0 AS contaminated", "sort_array(leaks) AS leaks"
    )
    return unwrap_rows(df, "contaminated", "leaks")


@dataclass(frozen=True)
class _LeakScanner:
    """Checks a task's texts against every benchmark block."""

    blocks: list[str]
    space: latent.LatentSpace | None
    search: SearchConfig
    _held: dict = field(default_factory=dict)

    def leaks(self, texts: pa.Array) -> list[list[list[Leak]]]:
        """Return a single column containing the leaks found in each text."""
        if self.space is None:
            return [[[]] * len(texts)]
        batch = TextBatch(texts, self.space)
        leaks_by_text = [{} for _ in range(len(texts))]
        for quotes, paraphrases in map(self._open, self.blocks):
            for text_index, leak in quotes.leaks(batch):
                leaks_by_text[text_index].setdefault(leak.item_id, leak)
            for text_index, leak in paraphrases.leaks(batch, leaks_by_text):
                leaks_by_text[text_index][leak.item_id] = leak
        return [[list(leaks.values()) for leaks in leaks_by_text]]

    def _open(self, file_name: str) -> tuple[QuoteIndex, ParaphraseIndex]:
        if file_name in self._held:
            return self._held[file_name]
        table = pq.ParquetFile(SparkFiles.get(file_name)).read(use_threads=False)
        items = parse_items(table, self.search.rule) if len(table) else []
        indexes = QuoteIndex(items), ParaphraseIndex(
            items, self.space, self.search.gate
        )
        if len(self._held) < self.search.held_blocks:
            self._held[file_name] = indexes
        return indexes
