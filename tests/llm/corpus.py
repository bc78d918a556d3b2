"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

# Names that operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = """id digest row doc score quantile level first count lines leaks kept fingerprint
    n_words notices spans masked token_ids decoded confidence runs collapsed task term""".split()

_SYLLABLES = "an er in on re th st ou ble tion ing ed ré eau ü ño".split()
_COMMON_WORDS = "the of and to a in is it".split()


def generate_text(seed, word_count):
    """Generate deterministic synthetic text in which about a third of the words are stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(word_count)
    )


def edited(text, edit_count, seed):
    """Apply up to `edit_count` random character insertions, deletions and substitutions."""
    rng = random.Random(seed)
    for _ in range(edit_count):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def make_edge_case_rows():
    """Return rows covering null ids and texts, blank and very long texts, and duplicate rows and ids."""
    duplicate_text = generate_text("twice", 40)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\r\n"),
        (None, None),
        (None, generate_text("no id", 30)),
        (9003, duplicate_text),
        (9003, duplicate_text),
        (9004, generate_text("one id", 30)),
        (9004, generate_text("two texts", 30)),
        (
            9005,
            "\n".join(generate_text(f"long {line_no}", 100) for line_no in range(300)),
        ),
        (-1, "\0 ΟΔΟΣ İ 漢字 😀 é end"),
    ]


def document_order(row):
    """Return a sort key that orders by id (nulls last), then by the signed hash of the text."""
    doc_id, text = row
    digest = xxhash.xxh64_intdigest((text or "").encode(), 42)
    return doc_id is None, doc_id, digest - (digest >> 63 << 64)


def documents(spark, rows, text_column="text"):
    """Build a three-partition DataFrame of ids and texts, with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    base_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        text_column: pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array(["own"] * len(rows), pa.string())
        for name in [*COLLIDING_COLUMN_NAMES, "a.b"]
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns)).repartition(
        3, text_column
    )


def read_rows(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_table(folder, name, **columns):
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    return str(folder)


def write_documents(folder, rows):
    ids, texts = zip(*rows) if rows else ((), ())
    return write_table(
        folder,
        "documents",
        doc_id=pa.array(ids, pa.int64()),
        text=pa.array(texts, pa.string()),
        n_chars=pa.array([text and len(text) or 0 for text in texts], pa.int64()),
        **{
            name: pa.array(["own"] * len(rows), pa.string())
            for name in COLLIDING_COLUMN_NAMES
        },
    )
