"""Meter patterns against numpy, and hourly batches against a plain count."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.plans import meters
from tablefit.plans.sensors import sensors


def test_distances_equal_numpy(spark):
    rng = np.random.default_rng(3)
    data = {m: rng.normal(size=(n, 6)) @ rng.normal(size=(6, 6)) + 1e4 for m, n in (("A", 300), ("B", 5), ("C", 4))}
    rows = [(i * 1000 + k, m, v.tolist()) for i, (m, x) in enumerate(data.items()) for k, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, meter string, vector array<double>").repartition(5)
    got = {r.vec_id: r for r in meters.pattern_distances(table).collect()}
    assert len(got) == 305  # C has too few vectors
    for i, m in enumerate("AB"):
        x = data[m] - data[m].mean(axis=0)
        main = np.linalg.svd(x)[2][:3]
        residual = np.linalg.norm(x - x @ main.T @ main, axis=1)
        mine = np.array([got[i * 1000 + k].residual for k in range(len(x))])
        scores = np.array([got[i * 1000 + k].score for k in range(len(x))])
        assert np.allclose(mine, residual, rtol=1e-6, atol=1e-8)
        assert np.mean(scores**2) == pytest.approx(1)


def test_anomalies_of_the_sensor_table(spark, tables):
    scored = meters.meter_vector_anomalies(spark, tables)
    assert scored.select("vec_id").distinct().count() == scored.count() > 0
    for r in scored.groupBy("meter").agg(F.avg(F.col("score") ** 2).alias("s")).collect():
        assert r.s == pytest.approx(1)


def test_one_bad_vector_rejects_its_hour(spark, tables):
    plain = defaultdict(lambda: [0, 0, 0])
    for r in sensors(spark, tables).where("meter = 'D'").collect():
        values, indices = r["values"], r["indices"]
        good = values is not None and r["size"] == 42 and all(v is not None and not math.isnan(v) for v in values)
        if good and indices is None:
            good = len(values) == 42
        elif good:
            good = len(indices) == len(values) == len(set(indices)) and all(i is not None and 0 <= i < 42 for i in indices)
        hour = plain[r.recorded_at.replace(minute=0, second=0, microsecond=0)]
        hour[0] += 1
        hour[1] += not good
        hour[2] += r.label is not None
    got = {r.hour: r for r in meters.meter_hourly_strict_score(spark, tables).collect()}
    assert {h: [r.vectors, r.unusable, r.labelled] for h, r in got.items()} == dict(plain)
    for r in got.values():
        assert r.accepted == (r.unusable == 0) == (r.correct is not None)
        assert r.correct is None or r.correct <= r.labelled
    accepted = [r for r in got.values() if r.accepted]
    assert sum(r.correct for r in accepted) > 0.4 * sum(r.labelled for r in accepted)
