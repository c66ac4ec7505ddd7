"""Column expressions: text normalisation, tokens, hashing, the keyed split and vectors."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer

from tablefit.functions import dense_from_pairs, lower_non_null, split_bucket, split_rows, yes_no
from tablefit.functions.vectors import sparse_vector
from tablefit.plans import text as text_plan


def test_lower_non_null_unicode_rules(spark):
    # Made-up word lists exercising Unicode case rules.
    df = spark.createDataFrame(
        [(1, ["İstanbul", None, "ΟΔΟΣ", "", " ", "STRASSE", "straße"]), (2, None), (3, []), (4, [None])],
        "id long, words array<string>",
    )
    out = {r["id"]: r["w"] for r in df.select("id", lower_non_null("words").alias("w")).collect()}
    assert out[1] == ["i̇stanbul", "οδος", "", " ", "strasse", "straße"]
    assert out[2] is None
    assert out[3] == [] and out[4] == []
    twice = df.select("id", lower_non_null(lower_non_null("words")).alias("w")).collect()
    assert {r["id"]: r["w"] for r in twice} == out


def test_yes_no(spark):
    df = spark.createDataFrame([(" Yes",), ("NO ",), ("yes",), ("NA",), (None,), ("y",)], "v string")
    assert [r[0] for r in df.select(yes_no("v")).collect()] == ["Yes", "No", "Yes", None, None, None]


def test_tokens_match_the_ml_tokenizer(spark):
    texts = [" A  b ", "", "   ", "Mixed\tCase\nWords\r\n", "a\x0bb\x0cc", "trailing   ", "ΟΔΟΣ Straße"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    ours = {r["id"]: r["t"] for r in df.select("id", text_plan.tokens("text").alias("t")).collect()}
    theirs = {r["id"]: r["tok"] for r in Tokenizer(inputCol="text", outputCol="tok").transform(df).collect()}
    assert ours == theirs
    assert ours[0] == ["", "a", "", "b"] and ours[1] == [""] and ours[2] == []
    nulls = spark.createDataFrame([(1, None)], "id long, text string")
    assert nulls.select(text_plan.tokens("text")).first()[0] is None


def test_hashed_counts_sum_to_token_count_and_use_murmur3(spark):
    docs = spark.createDataFrame(
        [(1, "spark"), (2, "b a a "), (3, None), (4, "   "), (5, "a b a")], "doc_id long, text string"
    )
    counts = text_plan.hashed_counts(docs).collect()
    assert [(r["bucket"], r["count"]) for r in counts if r["doc_id"] == 1] == [(286, 1.0)]
    per_doc = {}
    for r in counts:
        per_doc.setdefault(r["doc_id"], {})[r["bucket"]] = r["count"]
    assert sum(per_doc[2].values()) == 3.0
    assert per_doc[2] == per_doc[5]
    assert 3 not in per_doc and 4 not in per_doc


def _py_bucket(key: int, seed: int = 12345) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 100


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=30))
def test_split_bucket_matches_md5(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r[0] for r in df.select(split_bucket("k")).collect()]
    assert got == [_py_bucket(k) for k in keys]


def test_split_is_independent_of_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["b"] for r in df.repartition(1).select("k", split_bucket("k").alias("b")).collect()}
    b = {r["k"]: r["b"] for r in df.repartition(7).select("k", split_bucket("k").alias("b")).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v >= 70) / len(a)
    assert 0.25 < share < 0.35


def test_dense_from_pairs(spark):
    df = spark.createDataFrame([(4, [3, 0], [1.5, -2.0]), (0, [], []), (3, [], [])], "n int, i array<int>, v array<double>")
    got = [r[0] for r in df.select(dense_from_pairs("n", "i", "v")).collect()]
    assert got == [[-2.0, 0.0, 0.0, 1.5], [], [0.0, 0.0, 0.0]]


def test_split_rows_is_disjoint_and_complete(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    for key in ("k", None):
        train, holdout = split_rows(df, key)
        a = {r["k"] for r in train.collect()}
        b = {r["k"] for r in holdout.collect()}
        assert not a & b and len(a | b) == 3000
        assert 0.25 < len(b) / 3000 < 0.35


def test_sparse_vectors_keep_entries_exactly(spark):
    entries = [(5, [0, 3], [0.0, -0.1]), (100_000, [7, 99_999], [1e-310, float("inf")]), (3, [], []), (4, [1], [float("nan")]), (2, None, None)]
    df = spark.createDataFrame(entries, "n int, i array<int>, v array<double>").withColumn("vector", sparse_vector("n", "i", "v"))
    got = df.select("vector").collect()
    for (size, indices, values), row in zip(entries, got):
        if indices is None:
            assert row.vector is None
        else:
            assert (row.vector.size, row.vector.indices.tolist()) == (size, indices)
            assert repr(row.vector.values.tolist()) == repr(values)
