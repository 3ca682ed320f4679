"""Checks and arrays of embedding columns, shared by the vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that hold a finite vector and an id."""
    vector = F.col(vector_col).cast("array<double>")
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
            .where(is_finite(F.col("vector")) & F.col("vec_id").isNotNull()))


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """A column of lists of ``size`` numbers as a matrix with a row for each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
