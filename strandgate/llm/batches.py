"""Helpers for running vectorised functions over text in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

TextBatchFunc = Callable[[pa.Array], Sequence]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def sanitize_utf8(column: str) -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 with U+FFFD for character-level code."""
    return make_valid_utf8(text_or_empty(column))


def add_text_columns(
    df: DataFrame,
    text: Column,
    func: TextBatchFunc,
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl``; ``func`` must return one value per text for each.

    Existing columns of ``df`` with the same names are replaced; all others pass through.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(byte_lengths(texts), slice_bytes):
                yield record_batch(
                    func(texts[row_slice]), arrow_schema
                ).to_struct_array()

    result = compute_columns(text)
    return df.withColumns({name: result[name] for name in schema.names})


def map_text_slices(
    df: DataFrame,
    text: Column,
    func: TextBatchFunc,
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of the text column, producing any number of rows per slice."""

    def process_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        return map(func, iter_text_slices(batches, slice_bytes))

    return map_batches(df.select(text), process_slices, ddl)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain sequences of columns."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the first column of each batch in slices of bounded byte size."""
    for batch in batches:
        for row_slice in bounded_slices(byte_lengths(batch[0]), slice_bytes):
            yield batch[0][row_slice]


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buf, data_buf = binary.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the non-empty words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = byte_lengths(words) > 0
    return (
        words.filter(pa.array(non_empty)),
        sizes_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_normalised_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but lowercase A-Z and split on any non-alphanumeric ASCII byte."""
    data, offsets = flatten_bytes(texts)
    data_buf = pa.py_buffer(data.tobytes().translate(_NORMALISATION_TABLE))
    return split_words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), data_buf)
    )
