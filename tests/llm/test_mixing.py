"""Target shares of sources, and rounding that reaches them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tablefit.llm import mixing

LAYOUT = "doc_id long, source string, size long"


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([(1, "a", 100), (2, "b", 60), (3, "b", 40), (4, None, 100)], LAYOUT)
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a would get 281 of 450 words; what exceeds 200 goes to the others, two to one.
    assert got == {"a": 200.0, "b": pytest.approx(500 / 3), None: pytest.approx(250 / 3)}


def test_sources_reach_their_targets(spark):
    rows = [(i, "hot" if i % 3 else None, i * 7919 % 97) for i in range(1000)] + [(7, "rare", 5), (7, "rare", 5), (8, "rare", None)]
    rows = [(d, s, n or 0) for d, s, n in rows]
    sizes = spark.createDataFrame(rows, LAYOUT)
    mix = lambda df: sorted((r.doc_id, r.source or "", r["size"], r.copies, r.target) for r in mixing.copies(df, mixing.source_targets(df)).collect())
    got = mix(sizes)
    assert [x[:3] for x in got] == sorted((d, s or "", n) for d, s, n in rows)
    assert all(0 <= x[3] <= 2 for x in got)
    taken, target = defaultdict(int), {}
    for _, source, size, copies, wanted in got:
        taken[source] += copies * size
        target[source] = wanted
    assert all(abs(taken[s] - target[s]) <= 97 for s in target)
    assert mix(sizes.repartition(7)) == got


def test_a_few_large_documents_are_made_up_for(spark):
    # Half of the words of each source are in two documents; the small ones bring it to its target all the same.
    rows = [(1000 * k + i, f"s{k}", 4000 if i < 2 else 1 + i * 7919 % 90) for k in range(8) for i in range(180)]
    sizes = spark.createDataFrame(rows, LAYOUT)
    taken, target = defaultdict(int), {}
    for r in mixing.copies(sizes, mixing.source_targets(sizes)).collect():
        assert r.copies in (int(r.target / r.source_size), -int(-r.target // r.source_size))
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)


def test_documents_are_taken_as_often_as_their_share(spark):
    sizes = spark.createDataFrame([(i, "only", 5 + i % 40) for i in range(300)], LAYOUT)
    targets = mixing.source_targets(sizes, total_share=0.3)
    runs = [mixing.copies(sizes, targets, seed).groupBy((mixing.F.col("size") > 25).alias("large")).agg(mixing.F.avg("copies").alias("n")) for seed in range(6)]
    for large in (True, False):
        assert sum(r.n for run in runs for r in run.collect() if r.large == large) / 6 == pytest.approx(0.3, abs=0.06)


def test_no_documents(spark):
    none = spark.createDataFrame([], LAYOUT)
    assert mixing.copies(none, mixing.source_targets(none)).count() == 0
