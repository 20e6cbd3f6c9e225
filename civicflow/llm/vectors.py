"""Embedding tables as whole-number vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows whose ``vector`` has only finite components, each component ``x`` as ``floor(scale * x)``.

    Rows with a null vector or any null, NaN or infinite component are left out. Components are
    64-bit whole numbers, so that sums and products are exact as long as they fit 64 bits.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col(vector).isNotNull() & ~bad)
    return usable.withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def longest(rows: DataFrame, vector: str) -> int:
    """The number of components of the longest vector; shorter ones count as filled with zeros."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow list column as a matrix with one row for each vector, filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
