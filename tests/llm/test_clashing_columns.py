"""Operators on tables that already have columns of the names they add. All texts are made up."""

from __future__ import annotations

from tablefit.llm.language_id import identify, learn
from tablefit.llm.line_cleaning import ADDED, clean_lines

TEXT = "Some plain words that say nothing at all about anything, again and on.\nClick here"


def test_line_cleaning_replaces_its_columns(spark):
    clean = clean_lines(spark.createDataFrame([(1, TEXT)], "doc_id long, text string")).collect()
    old = spark.createDataFrame([(1, TEXT, *["old"] * len(ADDED), "stays")], ["doc_id", "text", *ADDED, "other"])
    got = clean_lines(old)
    assert sorted(got.columns) == sorted(["doc_id", "text", *ADDED, "other"])
    assert got.drop("other").select(clean[0].__fields__).collect() == clean and got.first().other == "stays"
    longer = clean_lines(old.select("text"), phrase_line=5).first()
    assert longer.clean_text == TEXT != clean[0].clean_text


def test_language_identification_replaces_its_columns(spark):
    docs = spark.createDataFrame([(i, lang, f"{word} " * 9, "old", "old") for i, (lang, word) in enumerate([("a", "hello"), ("b", "guten")])],
                                 "doc_id long, lang string, text string, score string, lang_pred string")
    for trees in (learn(docs), None):
        got = identify(docs, trees)
        assert got.columns == ["doc_id", "lang", "text", "lang_pred", "score"]
        assert {r.lang_pred for r in got.collect()} == ({"a", "b"} if trees else {"und"})
