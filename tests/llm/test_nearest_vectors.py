"""Nearest vectors against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from loyalflow.llm import nearest_vectors as nv


def best(ids, vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    order = np.lexsort((ids, -scores))
    return [int(ids[i]) for i in order if i != query][:k]


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(nv, "LIST_ROWS", 100)
    monkeypatch.setattr(nv, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(2500, 40)) * rng.uniform(0.5, 2, (2500, 1)) + rng.normal(size=(10, 40)).repeat(250, 0) * 2, np.ones((400, 40))])
    ids = rng.permutation(10_000)[: len(vectors)]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS list", "2 AS vector")
    got = {}
    for r in nv.nearest_vectors(frame, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    asked = [k for k, i in enumerate(ids) if i % 20 == 0]
    expected = {int(ids[k]): best(ids, vectors, k, 10) for k in asked}
    assert got.keys() == expected.keys()
    assert sum(len(set(got[i]) & set(expected[i])) for i in got) >= 0.9 * 10 * len(got)
    common = [int(ids[k]) for k in asked if k >= 2500]
    assert common and all(got[i] == expected[i] for i in common)


def test_recall_without_clusters(spark, monkeypatch):
    monkeypatch.setattr(nv, "LIST_ROWS", 40)
    vectors = np.random.default_rng(5).normal(size=(4000, 32))
    ids = np.arange(len(vectors))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {i: set() for i in range(0, 4000, 20)}
    for r in nv.nearest_vectors(frame, F.col("vec_id") % 20 == 0, 10).collect():
        got[r.query_id].add(r.vec_id)
    assert all(len(found) == 10 for found in got.values())
    assert sum(len(found & set(best(ids, vectors, i, 10))) for i, found in got.items()) >= 0.9 * 10 * len(got)


def test_scan_abandons_most_candidates():
    rng = np.random.default_rng(6)
    vectors, k = rng.normal(size=(40, 64)).repeat(200, 0) + 0.6 * rng.normal(size=(8000, 64)), 20
    turn = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    rotated, squares = vectors @ turn, (vectors**2).sum(axis=1)
    found, left = 0, []
    for own in range(50):
        partial = ((rotated[:, : nv.COLUMNS] - rotated[own, : nv.COLUMNS]) ** 2).sum(axis=1)
        scored = []
        at, scores = nv.scan(vectors[own], rotated[own], Counted(vectors, scored), rotated, squares, partial, k + 1)
        left.append(sum(scored))
        found += len(set(at[np.argsort(-scores)][: k + 1]) & {own, *best(np.arange(8000), vectors, own, k)})
    assert found >= 0.98 * 50 * (k + 1)
    assert np.median(left) < 0.5 * len(vectors)


class Counted:
    """Vectors that note how many of them are read in full."""

    def __init__(self, vectors, read):
        self.vectors, self.read = vectors, read

    def __getitem__(self, at):
        self.read.append(len(at))
        return self.vectors[at]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (9, []), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, nv.nearest_vectors(frame, F.col("vec_id") % 5 == 0).collect()))
    assert got == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert nv.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
