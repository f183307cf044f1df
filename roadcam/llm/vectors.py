"""Embedding columns as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that hold only finite numbers; false for null and empty ones."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def common_size(df: DataFrame, vector: str) -> int | None:
    """How many numbers most vectors hold; the larger size of a tie, None without vectors."""
    sizes = df.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return sizes[0]["size"] if sizes else None


def floored(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * component) of equally long vectors, one row each, as doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(vectors), -1)
