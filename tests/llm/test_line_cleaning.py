"""Text measures and the keep verdict against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter

from tablefit.llm.line_cleaning import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(covered), failed,
    )


def test_measures_match_plain_python(spark):
    random.seed(5)
    texts = [None, "", " \t\n\x0b", "a", "a b c d e", "one two three four five " * 3, "\n\n x \n x \nx", "é # ß\x0c|<>\r\nü 日本"]
    for n in (6, 11, 40, 300, 5000):
        for vocabulary in (2, 12, 5000):
            texts.append("".join(f"w{random.randrange(vocabulary)}{random.choice(' ' * 9 + chr(10))}" for _ in range(n)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {
        r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        for r in clean_lines(docs).collect()
    }
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_lines_are_removed_and_documents_judged(spark):
    good = "This is a plain sentence with enough words to stay, and it ends here."
    rows = [
        (1, good, 0),
        (2, f"{good}\nhome | about | contact | login\nAll rights reserved.", 0),
        (3, "BUY!! NOW!! THIS!! IS!! THE!! BEST!! OFFER!! OF!! THE!! WEEK!! FRIENDS!!\nOk.", 0),
        (4, None, 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lost_before int")
    got = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert got[1].kept and got[1].clean_text == good
    assert got[2].kept and got[2].clean_text == good
    assert not got[3].kept and got[3].clean_text == "Ok." and not got[3].base_failed
    assert not got[4].kept and got[4].clean_text == "" and got[4].lost_before == 1
    assert clean_lines(docs.limit(0)).count() == 0
