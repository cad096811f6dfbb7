"""Shared helpers for embedding operators: vector validation, NumPy conversion and training samples."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, pmod, xxhash64


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is not null, empty or all zeros, and that all its components are finite."""
    is_finite = forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        is_finite & exists(vector_col, lambda component: component != 0), lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix with ``dim`` columns, zero-padding shorter vectors."""
    matrix = np.zeros((len(vectors), dim))
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix[np.arange(dim) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which preserves precision, to avoid overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def batch_slices(num_rows: int, batch_size: int = 256) -> list[slice]:
    """Split ``num_rows`` rows into slices, for matrix products too large to compute at once."""
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def sample_matrix(
    df: DataFrame, num_rows: int, dim: int, sample_size: int
) -> np.ndarray:
    """Sample up to ``sample_size`` of the ``num_rows`` vectors in ``df``, selected and ordered by a hash of ``node``."""
    hashed_df = df.select(
        pmod(xxhash64("node"), lit(1 << 52)).alias("draw"), "embedding"
    )
    oversampled_df = hashed_df.filter(
        col("draw") < float(1 << 52) * (2 * sample_size + 64) / num_rows
    )
    return as_matrix(
        oversampled_df.orderBy("draw", "embedding")
        .limit(sample_size)
        .toArrow()["embedding"],
        dim,
    )
