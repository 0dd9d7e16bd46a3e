"""Embedding columns: which rows take part, and their values as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds neither nulls nor NaN nor infinities."""
    broken = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(F.col(vector).isNotNull() & ~broken)


def padded(df: DataFrame, width: int, vector: str = "embedding") -> DataFrame:
    """``df`` with every vector filled up to ``width`` components: a shorter one ends in zeros."""
    element = df.schema[vector].dataType.elementType
    zeros = F.array_repeat(F.lit(0).cast(element), F.lit(width) - F.size(vector))
    return df.withColumn(vector, F.concat(vector, zeros))


def widest(df: DataFrame, vector: str = "embedding") -> int:
    """The most components of any vector; 0 without rows."""
    return df.agg(F.coalesce(F.max(F.size(vector)), F.lit(0))).first()[0]


def matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.float64) -> np.ndarray:
    """A list column without nulls, all lists ``width`` long, as one row-per-vector matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)
