"""Word count lines against a plain version, and the classifier trained from their files."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tablefit.plans import word_counts
from tablefit.plans.text import documents


@pytest.fixture(scope="module")
def docs(spark, tables):
    return documents(spark, tables).select("doc_id", "text", "label").toPandas().replace(float("nan"), None)


def test_lines_equal_a_plain_version(spark, tables, docs):
    kept = {d.doc_id: d for d in docs.itertuples() if d.text is not None and d.label in (0.0, 1.0)}
    words = {i: Counter(t for t in re.split(r"[ \t\n\r\x0b\x0c]", d.text.lower()) if t) for i, d in kept.items()}
    spread = Counter(t for w in words.values() for t in w)
    number = {t: k for k, t in enumerate(sorted(spread, key=lambda t: (-spread[t], t)), 1)}
    got = {r.doc_id: (r.line, r.terms) for r in word_counts.text_libsvm_export(spark, tables).collect()}
    assert got.keys() == kept.keys()
    for i, count in words.items():
        entries = sorted((number[t], n) for t, n in count.items())
        assert got[i] == (" ".join([str(int(kept[i].label)), *(f"{k}:{n}" for k, n in entries)]), len(count))


def test_numbering_spans_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(1000).selectExpr("id % 7 AS n", "cast(id AS string) AS t")
        got = word_counts.numbered(rows, [rows.n.desc(), rows.t.asc()], f"{scratch}/ranked", "number").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.n, r.t) for r in sorted(got, key=lambda r: r.number)] == sorted(((i % 7, str(i)) for i in range(1000)), key=lambda x: (-x[0], x[1]))
    assert sorted(r.number for r in got) == list(range(1, 1001))


def test_classifier_is_tested_on_unseen_texts(spark, tables, docs, scratch):
    report = word_counts.text_libsvm_train(spark, tables).first()
    kept = docs[docs.text.notna() & docs.label.isin([0.0, 1.0])]
    parts = word_counts.with_part(spark.createDataFrame(kept)).select("text", "holdout").toPandas()
    assert (parts.groupby("text").holdout.nunique() == 1).all() and report.total == parts.holdout.sum()
    assert report.width == len({t for text in kept.text for t in re.split(r"[ \t\n\r\x0b\x0c]", text.lower()) if t})
    assert report.accuracy == report.correct / report.total
    assert report.total < 500 or report.accuracy >= report.majority_share


def test_texts_without_words_and_without_a_holdout(spark, scratch):
    # Made-up documents: no letters at all, and too few for both parts.
    rows = [(1, "", 1.0), (2, " \n", 1.0), (3, None, 0.0), (4, "x", None), (5, "A a", 0.5)]
    got = word_counts.export_word_counts(spark.createDataFrame(rows, "doc_id long, text string, label double"), scratch + "/export")
    assert sorted((r.doc_id, r.line, r.terms) for r in got.collect()) == [(1, "1", 0), (2, "1", 0)]
