"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

import corpus_pipeline


def prose(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def test_repeated_rows_and_near_copies_are_kept_once(spark):
    rows = [(1, prose("a"))] * 4 + [(2, prose("a") + " end"), (3, prose("b")), (3, prose("b"))]
    rows += [(None, prose("c"))] * 3 + [(None, prose("d")), (None, None), (None, None)]
    # Two texts under one doc_id are two documents, each compared with all others.
    rows += [(4, prose("e")), (4, prose("f", 70)), (5, prose("e")), (6, None), (6, prose("g")), (7, prose("h")), (7, prose("i", 90)), (None, prose("a"))]
    docs = spark.createDataFrame([(d, t, "en", "web", len(t or "")) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(1, prose("a")), (3, prose("b")), (4, prose("f", 70)), (5, prose("e")), (6, prose("g")), (6, None)]
    want += [(7, prose("h")), (7, prose("i", 90))]
    want += [(None, prose("c")), (None, prose("d")), (None, None)]
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=str) == sorted(want, key=str)


def test_texts_move_only_where_copies_are_near(spark, monkeypatch):
    rows = [(i, prose(f"t{i}-", 30)) for i in range(400)]
    rows += [(i + 400, f"{text} end") for i, text in rows[:40]] + rows[50:53]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    moved, one_row_each = [], corpus_pipeline.one_row_each
    monkeypatch.setattr(corpus_pipeline, "one_row_each", lambda found, *key: moved.append(found.count()) or one_row_each(found, *key))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(400))
    assert sum(moved) < 40


def test_shared_lines_leave_other_columns_alone(spark):
    shared = "This line stands in three of the documents."
    rows = [(i, f"Line {i} of its own.\n{shared}", "en", "web", 0, "stays", 77) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_dropped string, n_lines int")
    got = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars, r.n_dropped, r.n_lines) for r in got.collect()} == {
        (i, text := f"Line {i} of its own." + f"\n{shared}" * (i == 2), len(text), "stays", 77) for i in range(3)
    }


def test_all_stages_on_a_small_corpus(spark, tmp_path):
    good = [(i, " ".join(f"Word{i} tells us of thing{i}x{k}." for k in range(30)), 1) for i in range(60)]
    bad = [(100 + i, "$$$ ### BUY!!! " * (20 + i), 0) for i in range(60)]
    copies = [(200 + i, good[i][1] + " Once more.", 1) for i in range(10)]
    rows = [(d, t, "en", "ab"[d % 2], len(t)) for d, t, _ in good + bad + copies]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(d, q, 0) for d, _, q in good + bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {d: t for d, t, _ in good}
    assert got and {r.doc_id for r in got} <= texts.keys()
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in got)
    assert len({r.doc_id for r in got}) > 30


def test_token_ids_decode_to_the_text(spark):
    texts = ["Two  words, é 日本\n", "", None]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in corpus_pipeline.tokenise(spark, docs, "").collect()}
    for i, text in enumerate(texts):
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert got[i].n_tokens == len(got[i].token_ids) and (got[i].n_tokens > 0) == bool(text)
