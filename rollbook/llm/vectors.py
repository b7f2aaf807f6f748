"""Vector utilities shared by the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector_col: str) -> Column:
    """Check that all components are finite and at least one is nonzero. Never returns null."""
    is_finite = forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        is_finite & exists(vector_col, lambda component: component != 0), lit(False)
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike matmul, equal rows give bit-identical results."""
    return np.einsum("...j,...j->...", left, right)
