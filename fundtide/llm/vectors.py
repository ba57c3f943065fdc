"""Helpers for validating, converting and normalising embedding columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or all zeros, or has a null or non-finite component."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # Spark orders NaN above infinity. Searching for an absent value returns null if any component is null.
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    has_no_nulls = F.array_contains(vector, float("inf")).isNotNull()
    return F.coalesce(
        is_finite & has_no_nulls & ((min_value != 0) | (max_value != 0)), F.lit(False)
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter ones."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows, rescaling first to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
