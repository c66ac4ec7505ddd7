"""Runs of repeated words against a search through all stretches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablefit.llm import word_runs
from tablefit.llm.word_runs import Extensions, find_runs, with_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, by extending each stretch of equal words one period apart and keeping the smallest periods."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def made_up_words(rng: random.Random) -> list[int]:
    words = []
    while len(words) < rng.randint(0, 150):
        part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 12))]
        words += (part * rng.randint(1, 9))[: rng.randint(1, 80)]
    return words


@pytest.mark.parametrize("together", [30, 1_000_000])
def test_runs_equal_the_plain_search(together, monkeypatch):
    monkeypatch.setattr(word_runs, "GRID", together)
    rng = random.Random(7)
    for words in [[], [1], [1] * 5, [1] * 6, [1] * 40, [1, 2] * 3, [1, 2] * 4, *(made_up_words(rng) for _ in range(400))]:
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_common_extensions_of_all_places():
    rng = random.Random(8)
    for words in [[0] * 30, *(made_up_words(rng)[:70] for _ in range(20))]:
        n = len(words)
        pairs = [(i, j) for i in range(n) for j in range(i + 1, n + 1)]
        if not pairs:
            continue
        expected = [next((k for k in range(n - j) if words[i + k] != words[j + k]), n - j) for i, j in pairs]
        i, j = np.array(pairs).T
        assert Extensions(np.array(words)).common(i, j).tolist() == expected


def test_columns_keep_texts_without_runs_and_replace_clashing_names(spark):
    rows = [
        (1, "so  it\tgoes and goes and goes and goes and ends", "old"), (2, None, "old"), (3, "", "old"), (4, " \n ", "old"),
        (5, "no no no no no no no\xa0no", "old"), (6, "plain\nwords", "old"), (6, "plain\nwords", "old"),
    ]
    got = with_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got) == [
        (1, [(2, 8, 2)], "so it goes and ends"), (2, [], ""), (3, [], ""), (4, [], ""),
        (5, [(0, 6, 1)], "no no\xa0no"), (6, [], "plain words"), (6, [], "plain words"),
    ]
    assert with_runs(spark.createDataFrame([], "text string")).count() == 0


def test_long_text_of_one_word():
    assert find_runs(np.zeros(60_000, np.int64)).tolist() == [[0, 60_000, 1]]
