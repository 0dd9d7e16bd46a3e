"""Nearest vectors by inner product, through cross-polytope hashing.

A table of the index turns every unit vector by a fast pseudo-random rotation (sign flips and
Hadamard transforms) and files it under the signed axis it then lies closest to. A query looks
into all buckets whose axes it comes near enough to itself, not only its own. How near is near
enough is measured: a sample of queries is compared with all vectors, and the bound is set so
that their true neighbours are found at the wanted recall. Candidates are ranked by the exact
inner product.

Buckets are gathered into cells, which are the unit of the shuffle. A cell with many vectors
or many queries is dealt out in blocks, so no task receives more than a block of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.vectors import finite_vectors, matrix, padded
from shoplens.operators.common import checkpointed

# Vectors and queries that meet in one task at most, on average; a few dozen MB of each.
BLOCK = 1 << 16
QUERY_BLOCK = 1 << 13
# The least number of cells of a table, for parallelism on small inputs.
CELLS = 8
# Elements of a score matrix handled at once.
SLICE = 1 << 22
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CrossPolytope:
    """The hash functions: ``tables`` tables of ``depth`` rotations each.

    Inner products are those of unit vectors once every vector, divided by the largest length
    ``norm``, gets one more component that fills it up to length 1.
    """

    width: int
    norm: float
    tables: int
    depth: int
    cells: int
    seed: int = 7

    @property
    def size(self) -> int:
        return 1 << self.width.bit_length()

    @property
    def buckets(self) -> int:
        return (2 * self.size) ** self.depth

    def _axes(self, unit: np.ndarray, table: int) -> list[np.ndarray]:
        """Per rotation of a table, the component of every row along each signed axis."""
        out = []
        for turn in range(self.depth):
            flips = np.random.default_rng([self.seed, table, turn]).choice([-1.0, 1.0], (3, self.size))
            turned = unit
            for signs in flips:
                turned = hadamard(turned * signs)
            out.append(np.concatenate([turned, -turned], axis=1))
        return out

    def file(self, rows: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector in a table."""
        unit = np.zeros((len(rows), self.size))
        unit[:, : self.width] = rows / self.norm
        unit[:, self.width] = np.sqrt(np.maximum(0, 1 - np.square(unit).sum(1)))
        return reduce(lambda code, axes: code * 2 * self.size + axes.argmax(1), self._axes(unit, table), np.int64(0))

    def nearness(self, queries: np.ndarray, table: int) -> np.ndarray:
        """How near each query is to each bucket of a table."""
        unit = np.zeros((len(queries), self.size))
        unit[:, : self.width] = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        axes = self._axes(unit, table)
        return reduce(lambda a, b: (a[:, :, None] + b[:, None, :]).reshape(len(a), -1), axes)

    def cell(self, bucket: np.ndarray) -> np.ndarray:
        return bucket * self.cells // self.buckets


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of every row; the row length is a power of two."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    return rows.reshape(-1, size) / math.sqrt(size)


def best(scores: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
    """(query place, row place, score) of the ``k`` highest scores per query, ties by smaller id.

    ``scores`` come from a matrix product, whose last digits depend on the block; those close to
    the k-th are computed again, the same way for every pair. Entries of -inf are no candidates.
    """
    floor = np.full(len(queries), -np.inf)
    if len(ids) > k:
        floor = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        floor = floor - 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
    q, r = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
    exact = (queries[q] * rows[r]).sum(1)
    order = np.lexsort((ids[r], -exact, q))
    q, r, exact = q[order], r[order], exact[order]
    again = np.zeros(len(q), bool)
    again[1:] = (q[1:] == q[:-1]) & (ids[r[1:]] == ids[r[:-1]])
    q, r, exact = q[~again], r[~again], exact[~again]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], r[first], exact[first]


def _nearness_bound(vectors: DataFrame, queries: DataFrame, index: CrossPolytope, k: int, recall: float, sample: int) -> float:
    """The nearness at which the share ``recall`` of the true neighbours of some queries is found.

    At most ``sample`` queries are brought to the driver and compared with every vector.
    """
    chosen = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    ids, asked = chosen["vec_id"].to_numpy(), matrix(chosen["embedding"], index.width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = [index.nearness(asked, table) for table in range(index.tables)]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, names = matrix(batch["embedding"], index.width), batch["vec_id"].to_numpy()
            scores = np.where(ids[:, None] == names, -np.inf, asked @ rows.T)
            q, r, exact = best(scores, asked, names, rows, k)
            reach = np.max([near[t][q, index.file(rows, t)[r]] for t in range(index.tables)], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[q], names[r], exact, reach)], ["query_id", "vec_id", "score", "reach"])

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    true = vectors.mapInArrow(search, FOUND + ", reach double").withColumn("_place", place).where(F.col("_place") <= k)
    bound = true.agg(F.percentile("reach", F.lit(1 - recall))).first()[0]
    return -math.inf if bound is None else bound


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96, tables: int = 2, depth: int | None = None, sample: int = 128
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found nearest to each query, nearest first.

    Both inputs have ``vec_id`` and ``embedding``; a row is no neighbour of its own id. Score is
    the inner product in double precision, ties go to the smaller id. Rows without an id and
    vectors that are null, zero or hold null or non-finite components take no part; a shorter
    vector ends in zeros; an id names one vector, however often its row is repeated. Other
    columns are ignored. ``recall`` is the
    share of true neighbours that the index is set to find, measured on ``sample`` queries.
    ``depth`` is the number of rotations per bucket; a second one joins above four million rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        return finite_vectors(df.select("vec_id", "embedding")).where(
            F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        )

    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    sizes = [F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("width")]
    held, asked = vectors.agg(*sizes, F.max(length).alias("norm")).first(), queries.agg(*sizes).first()
    if not held.n or not asked.n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(held.width, asked.width)
    depth = depth or (1 if held.n <= 1 << 22 else 2)
    # The norm is a little larger than any length, whose last digits may differ in numpy.
    index = CrossPolytope(width, held.norm * (1 + 1e-9), tables, depth, max(CELLS, held.n // BLOCK))
    vectors, queries = padded(vectors, width), padded(queries, width)
    if held.n <= k:
        return _search(vectors, queries, index, k, -math.inf)
    bound = _nearness_bound(vectors, queries, index, k, recall, sample)
    found = checkpointed(_search(vectors, queries, index, k, bound))
    full = found.where(F.col("rank") == k).select("query_id")
    # A query that came upon fewer than k vectors looks into every bucket.
    short = queries.join(full, queries.vec_id == full.query_id, "left_anti")
    if short.isEmpty():
        return found
    return found.join(full, "query_id", "left_semi").unionByName(_search(vectors, short, index, k, -math.inf))


def _search(vectors: DataFrame, queries: DataFrame, index: CrossPolytope, k: int, bound: float) -> DataFrame:
    """The best ``k`` vectors of the buckets that each query comes at least as near to as ``bound``."""
    width, tables = index.width, index.tables

    def places(batch: pa.RecordBatch, query: bool) -> Iterator[pa.RecordBatch]:
        """One row per table and cell that a vector is filed under, or that a query looks into."""
        rows = matrix(batch["embedding"], width)
        for table in range(tables):
            if query:
                row, bucket = np.nonzero(index.nearness(rows, table) >= bound)
                row, cell = np.unique(np.stack([row, index.cell(bucket)]), axis=1)
                bucket = np.zeros(len(row), np.int64)
            else:
                row, bucket = np.arange(len(rows)), index.file(rows, table)
                cell = index.cell(bucket)
            taken = batch.take(pa.array(row))
            made = [pa.array(np.full(len(row), table, np.int64)), pa.array(cell.astype(np.int64)), pa.array(bucket)]
            yield pa.RecordBatch.from_arrays([*taken.columns, *made], [*taken.schema.names, "table", "cell", "bucket"])

    def placed(df: DataFrame, query: bool) -> DataFrame:
        step = max(1, SLICE // index.buckets) if query else BLOCK

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, step):
                    yield from places(batch.slice(at, step), query)

        kind = df.schema["embedding"].dataType.simpleString()
        return df.mapInArrow(run, f"vec_id long, embedding {kind}, table long, cell long, bucket long")

    filed, looking = placed(vectors, False), placed(queries, True)
    cell = ["table", "cell"]

    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    shape = blocks(filed, BLOCK, "rows").join(blocks(looking, QUERY_BLOCK, "asks"), cell)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, against every block of the other."""
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(f"{own}_part")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_part")
        return df.join(shape, cell).select("vec_id", "embedding", "bucket", *cell, mine, every)

    block = [*cell, "rows_part", "asks_part"]

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("bucket")
            rows, names, ids = matrix(right["embedding"], width), right["vec_id"].to_numpy(), left["vec_id"].to_numpy()
            buckets, starts = np.unique(right["bucket"].to_numpy(), return_index=True)
            ends = np.append(starts[1:], len(rows))
            asked = matrix(left["embedding"], width)
            step = max(1, SLICE // max(len(rows), index.buckets))
            for at in range(0, len(asked), step):
                part = asked[at : at + step]
                near = index.nearness(part, key[0].as_py())[:, buckets] >= bound
                scores = np.full((len(part), len(rows)), -np.inf)
                for b, (start, end) in enumerate(zip(starts, ends)):
                    who = np.flatnonzero(near[:, b])
                    scores[who, start:end] = part[who] @ rows[start:end].T
                scores[ids[at : at + step, None] == names] = -np.inf
                q, r, exact = best(scores, part, names, rows, k)
                found.append((ids[at + q], names[r], exact))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    pairs = dealt(looking, "asks", "rows").groupBy(*block).cogroup(dealt(filed, "rows", "asks").groupBy(*block)).applyInArrow(compare, FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    # Each table may find the same neighbour once.
    once = pairs.withColumn("_place", place).where(F.col("_place") <= k * tables).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", place.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
