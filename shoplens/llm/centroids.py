"""Clustering of whole-number vectors around centroids, the nearest found by threshold search.

For each dimension the centroids lie sorted by their value. From a vector's own value the search
walks outward in all dimensions at once, one centroid a step, and measures each centroid that
it meets for the first time in full. What it has not met is, in every dimension, at least as
far as the walk has come; once those frontier distances add up to more than the best distance,
the search ends. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.vectors import matrix

# Vectors searched at once: the walk keeps a few numbers per vector and dimension.
SLICE = 4096
# Components up to this size keep squared distances and their sums within 64 bits.
LARGEST = 1 << 24


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row and its squared distance; ties go to the smaller number."""
    count, width = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    ranked = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(width)
    # The first centroid at or above the value, per row and dimension, and the one below it.
    above = np.stack([np.searchsorted(ranked[:, d], rows[:, d]) for d in dims], axis=1)
    below = above - 1
    best, nearest = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), count)
    met = np.zeros((len(rows), count), bool)
    open_rows = np.arange(len(rows))
    while len(open_rows):
        row, low, high = rows[open_rows], below[open_rows], above[open_rows]
        down = np.where(low >= 0, row - ranked[np.maximum(low, 0), dims], np.iinfo(np.int64).max)
        up = np.where(high < count, ranked[np.minimum(high, count - 1), dims] - row, np.iinfo(np.int64).max)
        lower = down <= up
        reached = order[np.where(lower, np.maximum(low, 0), np.minimum(high, count - 1)), dims]
        below[open_rows] -= lower
        above[open_rows] += ~lower
        new = np.zeros((len(open_rows), count), bool)
        new[np.arange(len(open_rows))[:, None], reached] = True
        new &= ~met[open_rows]
        met[open_rows] |= new
        for c in range(count):
            who = np.flatnonzero(new[:, c])
            distance = np.square(row[who] - centroids[c]).sum(1)
            who = open_rows[who]
            closer = (distance < best[who]) | ((distance == best[who]) & (c < nearest[who]))
            best[who[closer]], nearest[who[closer]] = distance[closer], c
        frontier = np.square(np.minimum(down, up)).sum(1)
        open_rows = open_rows[(frontier <= best[open_rows]) & ~met[open_rows].all(1)]
    return nearest, best


def whole_numbers(df: DataFrame, scale: int, vector: str = "embedding") -> DataFrame:
    """``df`` with each component as the largest whole number up to ``scale`` times it.

    A value too large for exact distances fails the job.
    """
    def whole(x: F.Column) -> F.Column:
        value = F.floor(x.cast("double") * scale)
        return F.when(F.abs(value) < LARGEST, value).otherwise(F.raise_error(F.lit("a vector component is too large to cluster")))

    return df.withColumn(vector, F.transform(vector, whole))


def _nearest_in_batches(df: DataFrame, centroids: np.ndarray, vector: str) -> DataFrame:
    """Per row of ``df``: vec_id, cluster, distance and, for sums, the vector itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                cluster, distance = nearest_centroids(matrix(part[vector], centroids.shape[1], np.int64), centroids)
                columns = [part["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return df.select("vec_id", vector).mapInArrow(run, "vec_id long, cluster int, distance long")


def _totals(df: DataFrame, centroids: np.ndarray, vector: str) -> dict[int, tuple[int, int, list[int]]]:
    """Per non-empty cluster: rows, summed distance and componentwise sums."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes, spread = np.zeros((count, width), np.int64), np.zeros(count, np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = matrix(batch.slice(at, SLICE)[vector], width, np.int64)
                cluster, distance = nearest_centroids(rows, centroids)
                np.add.at(sums, cluster, rows)
                np.add.at(spread, cluster, distance)
                sizes += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(sizes)
        columns = [used.astype(np.int32), sizes[used], spread[used], sums[used].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns[:3]] + [pa.array(columns[3], pa.list_(pa.int64()))], ["cluster", "n", "spread", "sums"])

    parts = df.select(vector).mapInArrow(run, "cluster int, n long, spread long, sums array<long>")
    total = parts.groupBy("cluster").agg(F.sum("n"), F.sum("spread"), *[F.sum(F.col("sums")[d]) for d in range(width)])
    # One row per centroid.
    return {r[0]: (r[1], r[2], list(r[3:])) for r in total.collect()}


def cluster_vectors(df: DataFrame, start: list[list[int]], rounds: int = 5, vector: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for every row of ``df``.

    ``vector`` holds whole numbers, as many as each centroid of ``start``. Every round assigns all
    rows and moves each centroid that has rows to the rounded-down mean of them; rows are then
    assigned once more. Rows with a null or repeated id are clustered like any other.
    """
    centroids = np.array(start, np.int64)
    if not len(centroids):
        return df.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        for cluster, (n, _, sums) in _totals(df, centroids, vector).items():
            centroids[cluster] = [s // n for s in sums]
    spread = {c: t[1] for c, t in _totals(df, centroids, vector).items()}
    facts = [(c, s, sum(spread.values()), centroids[c].tolist()) for c, s in spread.items()]
    facts = df.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per centroid, so this side is always small.
    return _nearest_in_batches(df, centroids, vector).join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def smallest_digests(df: DataFrame, count: int, seed: str, vector: str = "embedding") -> list[list[int]]:
    """The vectors of the ``count`` rows with the smallest SHA-256 of ``seed`` and their id, in that order."""
    key = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [r[0] for r in df.select(vector, key.alias("_key")).orderBy("_key", vector).limit(count).select(vector).collect()]


def digest(numbers: F.Column) -> F.Column:
    """The SHA-256 of whole numbers written in decimal and joined by commas."""
    return F.sha2(F.concat_ws(",", numbers.cast("array<string>")), 256)
