"""Neighbours against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np

from tablefit.llm.neighbours import distance_bounds, nearest


def test_bounds_hold():
    rng = np.random.default_rng(1)
    for scale in (1e-3, 1.0, 1e6):
        q, c = rng.normal(size=(20, 64)) * scale, rng.normal(size=(300, 64)) * scale
        low, high = distance_bounds(q, c)
        exact = np.sqrt(((q[:, None] - c[None]) ** 2).sum(axis=2))
        assert (low <= exact).all() and (exact <= high).all() and (high - low).max() < exact.max() / 5


def test_all_neighbours_are_found(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-2, 3, size=4).astype(float).tolist() for i in range(200)}  # with many ties
    vectors |= {i: rng.normal(size=4).tolist() for i in range(200, 500)}
    good = {i: v for i, v in vectors.items() if any(v)}
    odd = [(900, None), (901, [0.0] * 4), (902, [1.0, None, 0.0, 0.0]), (903, [1.0, math.nan, 0.0, 0.0]), (904, [math.inf] * 4), (905, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd, (7, vectors[7])], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 10 = 0 or vec_id > 900")
    want = {}
    for q in (i for i in good if i % 10 == 0):
        near = sorted((math.dist(good[q], v), i) for i, v in good.items() if i != q)[:10]
        want[q] = [i for _, i in near]
    for block_rows in (16_384, 64):
        got = {}
        for r in sorted(nearest(queries, table, block_rows=block_rows).collect()):
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert got == want
    assert nearest(queries.limit(0), table).count() == 0
    assert nearest(queries, table.where("vec_id < 3")).where("query_id = 0").count() == len([i for i in (1, 2) if i in good])


def test_blocks_meet_in_whatever_task_they_are(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # as for tables too large for one task
    try:
        got = {(r.query_id, r.vec_id) for r in nearest(table.where("vec_id % 20 = 0"), table, k=5, block_rows=32).collect()}
    finally:
        spark.conf.set(setting, before)
    want = set()
    for q in range(0, 400, 20):
        distance = np.linalg.norm(vectors - vectors[q], axis=1)
        distance[q] = np.inf
        want |= {(q, int(i)) for i in np.argsort(distance)[:5]}
    assert got == want
