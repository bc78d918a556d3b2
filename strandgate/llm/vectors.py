"""Helpers for validating and normalising embeddings and converting them to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandgate.llm.batches import flatten_lists, ranges

# An embedding can be normalised only if it is non-zero and has no null or non-finite values.
IS_VALID_EMBEDDING = """(exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))) IS TRUE"""


def typed(vectors: DataFrame) -> DataFrame:
    """Select vec_id as BIGINT and embedding as a floating-point array.

    Float arrays are left as is, since they take half the space. Others are cast to double.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding_expr = "embedding" if is_float32 else "CAST(embedding AS ARRAY<DOUBLE>)"
    return vectors.selectExpr("bigint(vec_id)", embedding_expr).toDF(
        "vec_id", "embedding"
    )


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    rows = scaled(vectors)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings of equal dimension to a matrix with one row per embedding."""
    values, offsets = _flatten_embeddings(embeddings)
    return values.reshape(len(embeddings), offsets[:2].max())


def directions(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalise embeddings of any dimension, then truncate or zero-pad them to ``width``.

    Resizing never increases the distance between two vectors of the same dimension.
    """
    values, offsets = _flatten_embeddings(embeddings)
    dims = np.diff(offsets)
    points = np.zeros((len(embeddings), width))
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        matrix = values[ranges(offsets[rows], dims[rows])].reshape(len(rows), dim)
        points[rows, :dim] = l2_normalise(matrix)[:, :width]
    return points


def _flatten_embeddings(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    is_contiguous = isinstance(embeddings, pa.Array)
    return flatten_lists(embeddings if is_contiguous else embeddings.combine_chunks())
