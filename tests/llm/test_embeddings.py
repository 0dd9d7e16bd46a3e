"""Nearest vectors, whitening and clustering against brute force, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import centroids, neighbours, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label string"
BAD = [None, [], [0.0] * 12, [1.0, None] + [0.0] * 10, [math.nan] * 12, [math.inf] + [0.0] * 11]


def points(count, width=12, seed=5):
    rng = np.random.default_rng(seed)
    made = rng.standard_normal((count, width)) * rng.uniform(0.2, 3, (count, 1))
    made[count // 2 : count // 2 + 40] = made[count // 2]
    return made.astype(np.float32).astype(float)


def frame(spark, rows, bad=()):
    out = [(k, [float(x) for x in r], "x") for k, r in enumerate(rows)]
    return spark.createDataFrame(out + [(10_000 + 20 * k, v, None) for k, v in enumerate(bad)], SCHEMA).repartition(5)


def true_neighbours(rows, query, k):
    scores = (rows * rows[query]).sum(1)
    scores[query] = -np.inf
    return np.lexsort((np.arange(len(rows)), -scores))[:k], scores


@pytest.mark.parametrize("depth", [1, 2])
def test_neighbours_against_all_pairs(spark, depth, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 150)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    rows = points(1500)
    df = frame(spark, rows, BAD)
    df = df.union(df.where("vec_id = 20")).union(spark.createDataFrame([(None, [1.0] * 12, "no id")], SCHEMA))
    found = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10, depth=depth).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, listed in found.items():
        listed.sort()
        want, scores = true_neighbours(rows, query, 10)
        assert [r for r, _, _ in listed] == list(range(1, 11)) and len({v for _, v, _ in listed}) == 10
        assert all(abs(scores[v] - s) < 1e-12 for _, v, s in listed)
        assert listed == sorted(listed, key=lambda x: (-x[2], x[1]))
        hits += len(set(want) & {v for _, v, _ in listed})
    assert hits >= 0.9 * 10 * len(found)


def test_neighbours_with_a_bound_below_all_are_exact(spark):
    rows = points(90)
    df = frame(spark, rows)
    found = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=20, recall=1.0).orderBy("query_id", "rank").collect()
    want = [(q, v) for q in range(0, 90, 20) for v in true_neighbours(rows, q, 20)[0]]
    assert [(r.query_id, r.vec_id) for r in found] == want


def test_neighbours_of_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0], ""), (2, [-1.0, 5.0], "")], SCHEMA)
    found = neighbours.nearest_neighbours(df, df.where("vec_id = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]
    assert neighbours.nearest_neighbours(df.limit(0), df).count() == 0
    assert neighbours.nearest_neighbours(df, df.limit(0)).count() == 0


def test_whitening_equals_the_whole_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 64)
    whole = np.floor(points(700) * 100).astype(int)
    df = spark.createDataFrame([(k, r.tolist(), "x") for k, r in enumerate(whole)], "vec_id long, vector array<long>, whitened string").repartition(3)
    fit = whitening.whiten(df, 12, components=4)
    got = np.array([r.whitened for r in fit.rows.orderBy("vec_id").collect()])
    centred = whole - whole.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(whole))
    want = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-8)
    assert fit.n == 700 and fit.sums == whole.sum(0).tolist() and fit.identity_error < 1e-9
    assert np.allclose(fit.explained, values[::-1][:4] / values.sum())


def test_whitening_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    line = whitening.whiten(spark.createDataFrame([(None, [k, 2 * k, 7]) for k in range(5)], schema), 3, components=3)
    assert [r.whitened[1:] for r in line.rows.collect()] == [[None, None]] * 5 and line.identity_error < 1e-9
    same = whitening.whiten(spark.createDataFrame([(1, [4, 4])] * 3, schema), 2)
    assert [r.whitened for r in same.rows.collect()] == [[None, None]] * 3 and same.identity_error is None
    assert whitening.whiten(spark.createDataFrame([], schema), 2).rows.count() == 0


def brute_nearest(rows, middles):
    far = np.square(rows[:, None] - middles[None]).sum(2)
    return far.argmin(1), far.min(1)


def test_threshold_search_equals_all_distances():
    rng = np.random.default_rng(8)
    for width, count, spread in [(1, 7, 4), (3, 30, 5), (16, 40, 200), (5, 1, 9)]:
        middles = rng.integers(-spread, spread, (count, width))
        middles[-1] = middles[0]
        rows = rng.integers(-2 * spread, 2 * spread, (500, width))
        for got, want in zip(centroids.nearest_centroids(rows, middles), brute_nearest(rows, middles)):
            assert (got == want).all()


def test_clusters_equal_a_plain_loop(spark):
    rows = np.floor(points(400) * 256).astype(int)
    df = centroids.whole_numbers(vectors.finite_vectors(frame(spark, points(400), BAD[3:] + [None])), 256)
    order = sorted(range(400), key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:9]
    start = centroids.smallest_digests(df, 9, "2:")
    assert start == rows[order].tolist()
    middles = rows[order]
    for _ in range(5):
        cluster, _ = brute_nearest(rows, middles)
        middles = np.array([rows[cluster == c].sum(0) // max(1, (cluster == c).sum()) if (cluster == c).any() else m for c, m in enumerate(middles)])
    cluster, distance = brute_nearest(rows, middles)
    found = centroids.cluster_vectors(df, start).orderBy("vec_id").collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == list(zip(range(400), cluster, distance))
    assert {(r.cluster, r.cluster_inertia, r.inertia) for r in found} == {(c, distance[cluster == c].sum(), distance.sum()) for c in set(cluster)}
    assert all(r.centroid == middles[r.cluster].tolist() for r in found)


def test_odd_rows_cluster(spark):
    df = spark.createDataFrame([(None, [1, 1]), (3, [1, 1]), (3, [1, 1]), (4, [9, 9])], "vec_id long, embedding array<long>")
    found = centroids.cluster_vectors(df, [[1, 1], [1, 1], [8, 8]]).collect()
    assert sorted((r.cluster, r.distance) for r in found) == [(0, 0)] * 3 + [(2, 0)]
    assert centroids.cluster_vectors(df.limit(0), []).count() == 0
    with pytest.raises(Exception, match="too large"):
        centroids.whole_numbers(df.withColumn("embedding", F.array(F.lit(1e30))), 1).collect()
