"""Vectors in array columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, has only finite components and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of doubles from an array column whose vectors have one length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(1, keepdims=True)  # so that very large or small components don't overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def centres(rows: np.ndarray, k: int, steps: int = 20) -> np.ndarray:
    """k-means centres of some rows; fewer if there are fewer distinct rows."""
    distinct = np.unique(rows, axis=0)
    found = np.random.default_rng(0).permutation(distinct)[:k]
    for _ in range(steps):
        nearest = ((found**2).sum(1) - 2 * rows @ found.T).argmin(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        n = np.bincount(nearest, minlength=len(found))[:, None]
        found = np.where(n > 0, sums / np.maximum(n, 1), found)
    return found
