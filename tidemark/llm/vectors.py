"""Helpers for reading the ``vec_id`` and ``embedding`` columns in Spark and from Arrow arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def vec_id() -> Column:
    """Return the ``vec_id`` column cast to long."""
    return F.col("vec_id").cast("long").alias("vec_id")


def embedding() -> Column:
    """Return the ``embedding`` column cast to an array of doubles."""
    return F.col("embedding").cast("array<double>").alias("embedding")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors without nulls to a float64 matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        combined.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), dimensions)
    )
