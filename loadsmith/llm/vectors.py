"""Embedding columns as matrices of integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent length of the vectors, the greater one on ties; 0 without any vector."""
    rows = (vectors.groupBy(F.size(vector_col).alias("length")).count().where("length > 0")
            .orderBy(F.desc("count"), F.desc("length")).limit(1).collect())
    return rows[0].length if rows else 0


def on_grid(column: pa.Array, length: int, factor: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and ``floor(factor * component)`` of each as a matrix.

    Usable vectors have the given length and no NULL, NaN or infinite component.
    Integers beyond ``limit`` on either side become the limit.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    rows = np.flatnonzero((lengths == length) & (lengths > 0))
    found = values[starts[rows][:, None] + np.arange(length)]
    whole = np.isfinite(found).all(axis=1)
    return rows[whole], np.clip(np.floor(found[whole] * factor), -limit, limit).astype(np.int64)
