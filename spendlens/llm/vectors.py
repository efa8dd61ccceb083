"""Embedding vectors as whole numbers, on which sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole components are held within this size, so that scores and distances fit 64 bits.
LARGEST = 1 << 26


def whole_components(vector: str | Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, computed in double precision."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))


def usable(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def with_whole_components(vectors: DataFrame, *columns: str, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``columns`` and ``components`` (array<int>) of all usable vectors."""
    return vectors.where(usable(vector)).select(*columns, whole_components(vector, scale).alias("components"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.int64) -> np.ndarray:
    """A column of lists as rows of a matrix; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if len(values) == len(sizes) * width and (sizes == width).all():
        return values.reshape(-1, width).astype(dtype)
    out = np.zeros((len(sizes), width), dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def list_column(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
