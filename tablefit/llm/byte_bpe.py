"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are cut by the tokenizer's split pattern. A minimal perfect hash finds
the pieces that are tokens themselves; the others are merged byte pair by
byte pair, with a heap over a linked list. Tokenizers are only applied here,
never trained.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.sources.tables import read_table

#: How the tokenizers with ``.tiktoken`` rank files cut texts. A space before a visible
#: character always starts a piece, so texts can be cut there first.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(SPLIT)
#: Characters encoded at a time, and pieces in each of a worker's two memories of ids: both bound what it holds.
BLOCK, REMEMBERED = 1_000_000, 250_000
#: Rows whose results a worker returns at a time.
ROWS = 200


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TokenHash:
    """A minimal perfect hash from tokens to 0 .. n-1.

    Tokens fall into small buckets. Each bucket, the largest first, gets the
    first pilot number that sends its tokens to free places; a bucket of one
    token names its place outright.
    """

    def __init__(self, tokens: list[bytes]):
        n = len(tokens)
        prints = self.prints(tokens)
        self.n_buckets = max(1, n // 4)
        self.pilots = np.zeros(self.n_buckets, np.int64)
        order = np.argsort(prints % np.uint64(self.n_buckets), kind="stable")
        sizes = np.bincount((prints % np.uint64(self.n_buckets)).astype(np.int64), minlength=self.n_buckets)
        ends = np.cumsum(sizes)
        free = np.ones(n, bool)
        self.order = np.zeros(n, np.int64)
        self.n = n
        for bucket in np.argsort(-sizes, kind="stable"):
            members = order[ends[bucket] - sizes[bucket] : ends[bucket]]
            if len(members) == 0:
                break
            if len(members) == 1:
                places = np.flatnonzero(free)[:1]
                self.pilots[bucket] = -1 - places[0]
            else:
                pilot, step = 0, 64
                while True:
                    tried = self._places(prints[members][None, :], np.arange(pilot, pilot + step)[:, None])
                    fits = free[tried].all(axis=1)
                    for row in np.flatnonzero(fits):
                        if len(set(tried[row])) == len(members):
                            break
                    else:
                        pilot, step = pilot + step, min(2 * step, 8192)
                        continue
                    places = tried[row]
                    self.pilots[bucket] = pilot + row
                    break
            free[places] = False
            self.order[places] = members

    @staticmethod
    def prints(tokens: Iterable[bytes]) -> np.ndarray:
        return np.fromiter((xxhash.xxh3_64_intdigest(x) for x in tokens), np.uint64)

    def _places(self, prints: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        x = prints ^ (pilots.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((x ^ (x >> np.uint64(32))) % np.uint64(self.n)).astype(np.int64)

    def places(self, pieces: list[bytes]) -> np.ndarray:
        """The only token that each piece can be, as an index into the list of tokens."""
        prints = self.prints(pieces)
        pilots = self.pilots[(prints % np.uint64(self.n_buckets)).astype(np.int64)]
        return self.order[np.where(pilots < 0, -1 - pilots, self._places(prints, np.maximum(pilots, 0)))]


class BytePairEncoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens, self.ids = ranks, list(ranks), list(ranks.values())
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.whole = TokenHash(self.tokens)
        self.recent: dict[str, bytes] = {}  # ids of pieces, as 32-bit numbers
        self.older: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token: the pair with the lowest rank is merged first, the leftmost of equals."""
        rank_of, n = self.ranks.get, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))  # starts of the next part and of the one before
        pair = [rank_of(piece[i : i + 2], -1) for i in range(n - 1)] + [-1]  # rank of each part joined with the next
        heap = [r << 32 | i for i, r in enumerate(pair) if r >= 0]
        heapq.heapify(heap)
        while heap:
            first = heapq.heappop(heap)
            i = first & 0xFFFFFFFF
            if pair[i] != first >> 32:
                continue
            middle = after[i]
            after[i] = j = after[middle]
            pair[i] = pair[middle] = -1
            if j < n:
                before[j] = i
                if (r := rank_of(piece[i : after[j]])) is not None:
                    pair[i] = r
                    heapq.heappush(heap, r << 32 | i)
            if (k := before[i]) >= 0:
                pair[k] = r = rank_of(piece[k:j], -1)
                if r >= 0:
                    heapq.heappush(heap, r << 32 | k)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def learn(self, pieces: set[str]) -> None:
        """Put the ids of ``pieces`` into the recent memory, from the older one where it has them.

        A full memory becomes the older one, so frequent pieces stay known.
        """
        if len(self.recent) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        new = pieces.difference(self.recent)
        self.recent.update({x: self.older[x] for x in new if x in self.older})
        if unknown := list(new.difference(self.recent)):
            raw = [x.encode("utf-8", "surrogatepass") for x in unknown]
            for text, piece, at in zip(unknown, raw, self.whole.places(raw).tolist(), strict=True):
                ids = (self.ids[at],) if self.tokens[at] == piece else self.merge(piece)
                self.recent[text] = array("i", ids).tobytes()

    def encode_block(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        self.learn(set(pieces))
        return b"".join(map(self.recent.__getitem__, pieces))

    def blocks(self, text: str) -> Iterator[str]:
        """Parts of about BLOCK characters that start with a space before a visible character."""
        start = 0
        while len(text) - start > BLOCK and (cut := regex.search(r" \S", text, pos=start + BLOCK)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.encode_block, self.blocks(text))), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class SparkTokenizer:
    """Column functions of an encoder; the vocabulary, whose size is fixed, goes to each executor once."""

    def __init__(self, spark: SparkSession, tokenizer_dir: str | None = None):
        """``tokenizer_dir`` holds the rank file; it defaults to the TOKENIZER_DIR environment variable."""
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        ranks = load_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
        shared = spark.sparkContext.broadcast(BytePairEncoder(ranks))

        @F.pandas_udf("array<int>")
        def encode(texts: pd.Series) -> pd.Series:
            return texts.map(shared.value.encode)

        @F.pandas_udf("binary")
        def decode(ids: pd.Series) -> pd.Series:
            return ids.map(lambda x: None if x is None else shared.value.decode(x.tolist()))

        self.shared, self._encode, self._decode = shared, encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of ``text``; a null text has none."""
        return self._encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes that ``ids`` stand for."""
        return self._decode(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add token_ids and decoded to ``docs`` a few rows at a time, so that a worker holds few results at once."""
        shared, at, names = self.shared, docs.columns.index("text"), [*docs.columns, "token_ids", "decoded"]

        def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    part = batch.slice(start, ROWS)
                    ids = [shared.value.encode(text or "") for text in part.column(at).to_pylist()]
                    decoded = [shared.value.decode(x.tolist()) for x in ids]
                    columns = [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names)

        added = T.StructType().add("token_ids", T.ArrayType(T.IntegerType())).add("decoded", T.BinaryType())
        return docs.mapInArrow(convert, T.StructType([*docs.schema.fields, *added.fields]))


def encoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add token_ids and, decoded from them again, decoded to ``docs`` (text, ...); columns of these names are replaced."""
    tokenizer = SparkTokenizer(docs.sparkSession, tokenizer_dir)
    return tokenizer.round_trip(docs.drop("token_ids", "decoded"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the bytes decoded from them."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """``token_digests`` of all documents."""
    return token_digests(read_table(spark, tables, "documents"))
