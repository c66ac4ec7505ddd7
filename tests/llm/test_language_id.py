"""Code lengths against a plain context tree, and accuracy on made-up languages."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tablefit.llm import language_id as li


def plain_bits(training: list[str], text: str) -> float:
    """Code length with contexts kept in dictionaries."""
    tree = defaultdict(Counter)
    for t in training:
        data = li.START + t.lower().encode()
        for i in range(li.ORDER, len(data)):
            for order in range(li.ORDER + 1):
                tree[data[i - order : i]][data[i]] += 1
    data, bits = li.START + text.lower().encode(), 0.0
    for i in range(li.ORDER, len(data)):
        for order in range(li.ORDER, -1, -1):
            seen = tree.get(data[i - order : i])
            if seen:
                whole = sum(seen.values()) + len(seen)
                if seen[data[i]]:
                    bits -= math.log2(seen[data[i]] / whole)
                    break
                bits -= math.log2(len(seen) / whole)
        else:
            bits += 8
    return bits


def make_text(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


LANGUAGES = {"aa": ["ba", "do", "ri", "ên"], "bb": ["ba", "ti", "ok", "ü"], "cc": ["zu", "do", "xi", "ok"]}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [(lang, make_text(rng, s, 60)) for lang, s in LANGUAGES.items() for _ in range(40)]


def test_code_lengths_match_a_plain_tree(corpus, monkeypatch):
    counts = pd.concat(li.count_grams(iter([pd.DataFrame(corpus, columns=["lang", "text"])])))
    langs = sorted(LANGUAGES)
    trees = li.ContextTrees(
        langs, counts["lang"].map(langs.index).to_numpy(np.int64), counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(float)
    )
    texts = ["ba", "do ri", "qwv 12ÿ", "x", corpus[0][1], corpus[-1][1] + "!" * 30]
    want = [[plain_bits([t for x, t in corpus if x == lang], text) for lang in langs] for text in texts]
    np.testing.assert_allclose(trees.code_lengths(texts), want, rtol=1e-4)
    monkeypatch.setattr(li, "BLOCK", 7)
    np.testing.assert_allclose(trees.code_lengths(texts), want, rtol=1e-4)


def test_held_out_texts_and_odd_rows(spark, corpus):
    rows = [(i, lang, text) for i, (lang, text) in enumerate(corpus)] + [(900, None, "ba"), (901, "aa", None), (902, "aa", "")]
    trees = li.learn(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    rng = random.Random(2)
    held_out = [(lang, make_text(rng, s, n)) for lang, s in LANGUAGES.items() for n in (4, 30, 3000)]
    tests = spark.createDataFrame([*held_out, ("und", None), ("und", ""), ("und", "12 !\n")], "score_before string, text string")
    got = li.identify(tests, trees).collect()
    assert all(r.lang_pred == r.score_before and 0 <= r.score <= 1 for r in got) and len(got) == 12


def test_every_language_is_learned_from_however_small_the_sample(spark, corpus):
    rows = [(i, lang, text) for i, (lang, text) in enumerate(corpus)] + [(None, "dd", "a language without ids")]
    trees = li.learn(spark.createDataFrame(rows, "doc_id long, lang string, text string"), sample_bytes=1)
    assert trees.langs == [*sorted(LANGUAGES), "dd"]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert li.learn(empty) is None
    assert li.identify(spark.createDataFrame([("a",)], "text string"), None).first().lang_pred == "und"
