"""Helpers for embeddings stored as Spark arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_normalizable(vector_col: str) -> Column:
    """Return false if the vector is null, empty or zero, or contains a null, NaN or infinity."""
    all_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def to_unit_vectors(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert normalizable vectors to an L2-normalized float64 matrix, zero-padding short ones."""
    sizes = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(sizes), dimensions))
    matrix[np.arange(dimensions) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    # Scale by the largest component first so that squaring does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
