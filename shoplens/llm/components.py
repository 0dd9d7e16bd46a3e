"""Connected components, over whole tables of edges and inside one task."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.common import checkpointed

# Pairs held in memory before they are merged into the labels.
PAIRS_HELD = 1 << 20


def local_components(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` places the smallest place that the pairs connect it with."""
    label = np.arange(size)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    count = 0
    for pair in pairs:
        held.append(pair)
        count += len(pair[0])
        if count > PAIRS_HELD:
            label, held, count = _merge(label, held), [], 0
    return _merge(label, held)


def _merge(label: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    if not pairs:
        return label
    a, b = (np.concatenate(side) for side in zip(*pairs))
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if np.array_equal(low, high):
            return label
        np.minimum.at(label, high, low)
        while not np.array_equal(label, label[label]):
            label = label[label]


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in ``edges``.

    ``edges`` has the columns ``a`` and ``b``. Each turn points the larger neighbours of
    every node at its smallest neighbour, then does so for the smaller ones, until the edges
    are stars around the roots. The smallest neighbours are aggregated before they are
    joined back, so a node with very many edges does not gather them in one task.
    """
    current = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("e")).select("e.*").where("a <> b").distinct()
        following = checkpointed(small)
        # Stars have one edge per node, and no root has an edge of its own.
        inner = following.select("b").distinct().join(following.select("a"), F.col("b") == F.col("a"), "left_semi")
        repeated = following.groupBy("a").count().where("count > 1")
        current = following
        if inner.isEmpty() and repeated.isEmpty():
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
