"""Vectors as whole numbers, and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_components(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component, as doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def is_finite(vector: str) -> Column:
    """Whether a vector is there and holds only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list array, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        values = vector.values.to_numpy(zero_copy_only=False)
        out[row, : len(values)] = values
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``[i, j]``: product of row i of ``a`` and row j of ``b``, all holding whole numbers.

    Sums below 2**53 are exact in floating point, below 2**24 in single precision too.  Rows that could exceed it are
    computed as Python integers; results beyond the range of a long end at its limits.
    """
    most = np.abs(b).max(axis=1, initial=0) * np.abs(a).max(initial=0) * max(1, a.shape[1])
    if (most < 2**24).all():
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    out = (a @ b.T)
    if not (most >= 2**53).any():
        return out.astype(np.int64)
    exact = np.clip(out, -(2.0**62), 2.0**62).astype(np.int64)
    rows = [[int(x) for x in row] for row in a]
    for j in np.flatnonzero(most >= 2**53):
        column = [int(x) for x in b[j]]
        exact[:, j] = [max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(row, column)))) for row in rows]
    return exact
