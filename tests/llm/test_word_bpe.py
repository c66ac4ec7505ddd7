"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tablefit.llm import word_bpe
from tablefit.llm.word_bpe import encoded_words, load_encoder, word_token_digests

# Made-up texts; the control strings in some are there to be taken as tokens.
TEXTS = [
    "", " ", "\n\t", "Hello world, it's 2024!", "a" * 3000, "İstanbul ΑΣ ΣΑΣ ß ﬁ Å é 日本語 😀👩‍👩‍👧 ​﻿\x00",
    "<|endoftext|>x<|startoftext|> <|endoftext|", "DON'T we'll 'S 're \x85 \xa0 \x1c !!!???### 1234", "e ́a", "a</w> b",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def ids_of(packed: bytes) -> list[int]:
    return memoryview(packed).cast("I").tolist()


@pytest.mark.parametrize(("block", "remembered"), [(7, 3), (1_000_000, 250_000)])
def test_equals_the_library(library, block, remembered, monkeypatch):
    monkeypatch.setattr(word_bpe, "BLOCK", block)
    monkeypatch.setattr(word_bpe, "REMEMBERED", remembered)
    encoder, rng = load_encoder(), random.Random(5)
    parts = ["th", "ER", "ou", "é", "ß", "日", " ", " ", "\n", "1", "!", "'s", "zq", "ing", "́", "<|endoftext|>"]
    texts = TEXTS + ["".join(rng.choices(parts, k=n)) for n in (3, 50, 900, 20_000) for _ in range(5)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids_of(encoder.encode(text)) == expected
        assert encoder.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_merges_the_leftmost_pair_of_the_lowest_rank():
    encoder, rng = load_encoder(), random.Random(6)
    for word in ["".join(rng.choices("aabbcdeinrst", k=rng.randint(1, 40))).encode() for _ in range(300)]:
        ids = [encoder.inner[x] for x in word[:-1]] + [encoder.last[word[-1]]]
        while pairs := [(r, i) for i in range(len(ids) - 1) if (r := encoder.rank_of.get(ids[i] << 32 | ids[i + 1])) is not None]:
            rank, i = min(pairs)
            ids[i : i + 2] = [encoder.merged[rank >> 32]]
        assert encoder.merge(word) == ids


def test_columns_nulls_and_clashing_names(spark):
    rows = [(i, text, "old") for i, text in enumerate([*TEXTS, None, TEXTS[3]])]
    got = encoded_words(spark.createDataFrame(rows, "doc_id long, text string, decoded string")).collect()
    encoder = load_encoder()
    assert {(r.doc_id, bytes(r.token_ids), r.decoded) for r in got} == {
        (i, x := encoder.encode(text or ""), encoder.decode(ids_of(x))) for i, text, _ in rows
    }
    assert encoded_words(spark.createDataFrame([], "text string")).count() == 0


def test_digests_of_all_documents(spark, library, scratch):
    rows = [(i, text) for i, text in enumerate([*TEXTS, None])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in word_token_digests(spark, scratch).collect():
        ids = library.encode(rows[row.doc_id][1] or "", add_special_tokens=False).ids
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(decoded).hexdigest()
