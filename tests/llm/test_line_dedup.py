"""Removal of shared lines against a plain version."""

from __future__ import annotations

from collections import defaultdict

from tablefit.llm import line_dedup


def plain(rows):
    """What is left of each row when lines are dropped one document after the other."""
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    goes = lambda line, doc_id: (
        doc_id is not None and len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and doc_id < max(holders[key(line)])
    )
    return [(d, "\n".join(x for x in (t or "").split("\n") if not goes(x, d))) for d, t in rows]


def test_shared_lines_stay_in_the_newest_document_only(spark):
    shared, short, pair = "This line is found in many places", "too short to count", "this line is in two documents only"
    rows = [(i, f"own text of document {i}\n  {shared.upper()}\t\n{short}\n\n{shared}") for i in range(1, 200)]
    rows += [(300, pair), (301, f"{pair}\nend"), (302, None), (303, ""), (None, shared), (304, "x\n" * 150 + shared)]
    rows += [(5, rows[4][1]), (305, shared), (306, "É" * 20), (307, "é" * 20), (308, "é" * 20)]
    docs = spark.createDataFrame([(d, t, "kept") for d, t in rows], "doc_id long, text string, at string")
    cleaned = line_dedup.drop_lines(docs, line_dedup.drop_bitmaps(docs))
    order = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted([(r.doc_id, r.text) for r in cleaned.collect()], key=order) == sorted(plain(rows), key=order)
    counts = {r.doc_id: (r.n_lines, r.n_dropped, r["at"]) for r in cleaned.collect()}
    assert counts[1] == (5, 2, "kept") and counts[302] == (1, 0, "kept") and counts[304] == (151, 1, "kept")


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_lines(docs, line_dedup.drop_bitmaps(docs)).count() == 0
