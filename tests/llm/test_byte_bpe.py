"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from tablefit.llm import byte_bpe
from tablefit.llm.byte_bpe import SPLIT, BytePairEncoder, SparkTokenizer, TokenHash, encoded, load_ranks

TEXTS = [
    "", " ", "Hello world, it's 2024!\n\n  Two  spaces\t\ttabs ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40,
    "Ünïcödé ß 日本語のテキスト 😀👩‍👩‍👧 ​﻿\x00", "    \n\n\n   x", "İstanbul ΑΒΓς ﬁ 12345678901234567890 !!!???###",
    "<|endoftext|> 's 'S 're'll", "one two  three \n four\n five \x1c six \x85 \xa0seven ", " a b", "a\n b\n\n c",
]


def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_perfect_hash_gives_every_token_its_own_place():
    tokens = list(ranks())
    assert TokenHash(tokens).places(tokens).tolist() == list(range(len(tokens)))
    assert TokenHash([b"a"]).places([b"a", b"b"]).tolist() == [0, 0]


@pytest.mark.parametrize(("block", "remembered"), [(7, 3), (1_000_000, 250_000)])
def test_ids_equal_tiktoken(block, remembered, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK", block)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", remembered)
    vocabulary = ranks()
    theirs = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
    ours = BytePairEncoder(vocabulary)
    random.seed(3)
    syllables = ["th", "er", "ou", "é", "ß", "日", " ", " ", "\n", "1", "!", "'", "zq", "ing"]
    texts = TEXTS + ["".join(random.choices(syllables, k=n)) for n in (3, 50, 900, 60_000) for _ in range(3)]
    for text in texts:
        ids = ours.encode(text).tolist()
        assert ids == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_columns_round_trip(spark):
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded_before string")
    got = encoded(docs).collect()
    tokenizer = SparkTokenizer(spark)
    apart = docs.select("doc_id", tokenizer.encode(docs.text).alias("ids")).withColumn("bytes", tokenizer.decode("ids"))
    assert {(r.doc_id, tuple(r.ids), bytes(r.bytes)) for r in apart.collect()} == {
        (r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in got
    }
    assert all(bytes(r.decoded).decode() == (r.text or "") and r.decoded_before == "kept" for r in got)
    assert len(got) == len(rows)
