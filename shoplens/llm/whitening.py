"""Whitening of vectors: projections on their principal components, scaled to unit variance.

Rows are centred and held as a distributed matrix of blocks. Its transpose times itself gives
the scatter, which is as wide as the vectors and small enough to be decomposed in one place.
The blocks times the whitening matrix then project every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.common import checkpointed

ROWS_PER_BLOCK = 1024
# Components with less of the variance than this are rounding errors; nothing is divided by them.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitened:
    """``rows``: the input rows with ``whitened``, one value per component, the largest variance first.

    ``sums`` are exact per-dimension sums over the ``n`` rows. ``explained`` is each component's
    share of the variance. ``identity_error`` is the largest entry by which the covariance of
    the whitened values differs from the identity, as measured on them.
    """

    rows: DataFrame
    n: int
    sums: list[int]
    explained: list[float | None]
    identity_error: float | None


def _numbered(df: DataFrame) -> DataFrame:
    """``df``, stored, with ``_row``: numbers from 0 without gaps."""
    stored = checkpointed(df.withColumn("_id", F.monotonically_increasing_id()))
    # The number holds the partition in its upper bits and the place within it in the lower 33.
    part = F.shiftrightunsigned("_id", 33)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the input.
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.withColumn("_part", part).join(starts, "_part").withColumn("_row", F.col("_start") + place).drop("_part", "_start", "_id")


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """``rows`` of (index, array of double) as a matrix of blocks, all columns in one block.

    A product reads its factors several times, so the blocks are kept; one that is lost with its
    executor is made again from the stored rows. The caller releases them.
    """
    vectors = MLUtils.convertVectorColumnsFromML(rows.toDF("index", "vector").withColumn("vector", array_to_vector("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(ROWS_PER_BLOCK, width).persist(StorageLevel.MEMORY_AND_DISK)


def _release(m: BlockMatrix) -> None:
    m._java_matrix_wrapper._java_model.blocks().unpersist(False)


def _covariance(m: BlockMatrix, n: int) -> np.ndarray:
    """The transpose of ``m`` times ``m``, over ``n``; the sum over the rows is split among many tasks."""
    conf = m._java_matrix_wrapper._sc.getConf()
    splits = min(-(-n // ROWS_PER_BLOCK), int(conf.get("spark.sql.shuffle.partitions", "200")))
    left, right = m.transpose()._java_matrix_wrapper, m._java_matrix_wrapper._java_model
    # The method of the Python class lacks the number of splits and would use one task.
    scatter = BlockMatrix(left.call("multiply", right, splits), m.colsPerBlock, m.colsPerBlock)
    return scatter.toLocalMatrix().toArray() / n


def whiten(df: DataFrame, width: int, components: int = 8, vector: str = "vector") -> Whitened:
    """Fit on all rows and project all rows on the ``components`` directions of largest variance.

    ``vector`` is an array of ``width`` longs without nulls. There are at most ``width``
    components. Where the rows vary in fewer directions (all rows equal, one row), the values and
    errors of the others are null. Equal rows count each. An empty table gives an empty one. A column called ``whitened`` is
    replaced.
    """
    components = min(components, width)
    rows = _numbered(df.drop("whitened"))
    item = F.col(vector)
    totals = rows.agg(F.count(F.lit(1)), *[F.sum(item[k]) for k in range(width)]).first()
    n, sums = totals[0], [int(s or 0) for s in totals[1:]]
    nothing = F.array_repeat(F.lit(None).cast("double"), components)
    if not n or not components:
        return Whitened(rows.drop("_row").withColumn("whitened", nothing), n, sums, [None] * components, None)
    # Dividing whole numbers rounds once, whatever their size.
    means = F.array(*[F.lit(s / n) for s in sums])
    centred = rows.select("_row", F.zip_with(vector, means, lambda x, m: x.cast("double") - m))
    blocks = _blocks(centred, n, width)
    covariance = _covariance(blocks, n)
    trace = float(np.trace(covariance))
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    used = int((values > NO_VARIANCE * max(trace, 0)).sum()) if trace > 0 else 0
    explained = [float(v) / trace if trace > 0 else None for v in values]
    if not used:
        _release(blocks)
        return Whitened(rows.drop("_row").withColumn("whitened", nothing), n, sums, explained, None)
    scale = directions[:, :used] / np.sqrt(values[:used])
    spark = df.sparkSession
    turn = spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, used, scale.ravel(order="F")))], 1)
    product = blocks.multiply(BlockMatrix(turn, width, used)).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    found = checkpointed(found.select(F.col("index").alias("_row"), vector_to_array("vector").alias("whitened")))
    _release(blocks)
    blocks = _blocks(found, n, used)
    error = np.abs(_covariance(blocks, n) - np.eye(used)).max()
    _release(blocks)
    filled = F.concat("whitened", F.array_repeat(F.lit(None).cast("double"), components - used))
    out = rows.join(found, "_row").drop("_row").withColumn("whitened", filled)
    return Whitened(out, n, sums, explained, float(error))
