"""The rule ensemble learns to tell made-up prose from made-up junk."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablefit.llm import quality_model as qm


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 8)))
    prose = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(rng.randint(1, 20))) + "."
    junk = [lambda: " ".join([word()] * 40), lambda: " ".join(word().upper() + "!!" for _ in range(30)), lambda: " | ".join(word() for _ in range(30))]
    rows = [(i, prose(), 1) if i % 3 else (i, junk[i % 9 // 3](), 0) for i in range(600)]
    rows += [(900, None, None), (901, "", None), (902, " \n", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = qm.score_documents(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    got = scored.join(table, "doc_id").collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held_out = [r for r in got if r.held_out and r.quality is not None]
    assert len(held_out) > 100
    assert sum((r.score >= 0.7) == r.quality for r in held_out) / len(held_out) > 0.97


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string")
    for rows in ([], [(1, 1), (2, 1)]):
        scores = qm.score_documents(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert scores.where(F.col("score").between(0.01, 0.99)).count() == 2
