"""Components against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from tablefit.llm import similar_documents as sd
from tablefit.llm.common import divide
from tablefit.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_sets(rows):
    sets = {}
    for doc_id, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return sets


def plain_components(sets):
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def rows_with_copies():
    rng = random.Random(8)
    word = lambda: rng.choice(["Ab", "cé", "dd", "eß", "ff"]) + str(rng.randrange(400))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "a b c d E", "x" * 200_000, ("long words " + "y" * 70_000 + " ") * 3]
    original = [word() for _ in range(150)]
    for _ in range(60):
        copy = list(original)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(150)] = word()
        texts.append(" ".join(copy))
    texts += ["\n".join([*(word() for _ in range(rng.randint(5, 120))), *passage]) for _ in range(60)]
    texts += rng.choices(texts, k=20)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [1024, 16])
def test_components_match_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK", block)
    rows = rows_with_copies()
    table = spark.createDataFrame([*rows, (None, "one")], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in sd.similar_groups(table).collect()}
    assert got.pop(None) == (1, None)
    assert got == plain_components(plain_sets(rows))


def test_nothing_to_link(spark):
    assert sd.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_become_stars(spark):
    links = [(i, i + 1) for i in range(100)] + [(300, 200), (250, 300), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 101)}, 250: 200, 300: 200}


def recorded(monkeypatch):
    """The tables that the search stores, by name."""
    tables, stored = {}, sd.stored
    monkeypatch.setattr(sd, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    return tables


def test_a_common_passage_brings_no_documents_together(spark, monkeypatch):
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(14))
    own = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))
    table = spark.createDataFrame([(i, f"{own()} {passage}") for i in range(80)], "doc_id long, text string")
    tables = recorded(monkeypatch)
    assert sd.similar_groups(table).where("component_id != doc_id").isEmpty()
    assert tables["meeting-points"].isEmpty()


def test_a_large_family_is_not_moved_once_for_each_block(spark, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK", 16)
    words = [f"w{i}" for i in range(200)]
    table = spark.createDataFrame([(i, " ".join([*words, f"end{i}"])) for i in range(160)], "doc_id long, text string")
    tables, moved, compare = recorded(monkeypatch), [], sd.compare
    monkeypatch.setattr(sd, "compare", lambda tiles, *how: moved.append(tiles.count()) or compare(tiles, *how))
    assert {r.component_id for r in sd.similar_groups(table).collect()} == {0}
    assert sum(moved) <= 3 * (tables["meeting-points"].count() + tables["families"].count())


def test_a_family_that_meets_in_many_groups_gets_few_links(spark, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK", 16)
    words = [f"w{i}" for i in range(200)]
    table = spark.createDataFrame([(i, " ".join([*words, f"end{i}"])) for i in range(160)], "doc_id long, text string")
    links, search = [], sd.components
    monkeypatch.setattr(sd, "components", lambda found: links.append(found.distinct().count()) or search(found))
    assert {r.component_id for r in sd.similar_groups(table).collect()} == {0}
    in_blocks, between = links[::2], links[1::2]
    assert max(in_blocks) <= 4 * 160
    assert max(between) < 160


def test_texts_without_relatives_are_not_joined(spark, monkeypatch):
    texts = [" ".join(f"w{i}-{k}" for k in range(30)) for i in range(400)]
    table = spark.createDataFrame([*enumerate(texts), (400, texts[7] + " end")], "doc_id long, text string")
    joined, divide = [], sd.divide
    monkeypatch.setattr(sd, "divide", lambda *what: joined.append(divide(*what)) or joined[-1])
    assert {r.doc_id: r.component_id for r in sd.similar_groups(table).collect()} == {**{i: i for i in range(400)}, 400: 7}
    assert [others.count() for _, others in joined] == [2]


def test_divide_keeps_every_match_and_few_others(spark):
    rows = spark.range(-20_000, 20_000).withColumnRenamed("id", "key")
    values = spark.range(-40_000, 20_000, 10)
    rest, others = divide(rows, "key", values)
    assert rest.where("key % 10 = 0").isEmpty()
    assert others.where("key % 10 = 0").count() == 4_000
    assert rest.count() + others.count() == 40_000
    assert others.count() < 4_000 + 36_000 / 8
    rest, others = divide(rows, "key", values.limit(0))
    assert (rest.count(), others.count()) == (40_000, 0)
