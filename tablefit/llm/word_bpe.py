"""BPE encoding and decoding with a vocabulary whose words end in a mark.

Texts are composed (NFC), lower-cased and cut into words; white space is
dropped. A segment tree over the ranks of adjacent pairs has the leftmost pair
of the lowest rank at its root; that pair is merged and the tree updated until
no pair can be merged. Tokenizers are only applied here, never trained.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.sources.tables import read_table

#: What the tokenizer takes as words; all else is white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPACE = regex.compile(r"\s")
#: Characters encoded at a time, and words in each of a worker's two memories of ids: both bound what it holds.
BLOCK, REMEMBERED = 1_000_000, 250_000
#: Rows whose results a worker returns at a time.
ROWS = 200
#: A pair that cannot be merged; others are smaller numbers, of rank and place.
NEVER = 1 << 62


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself where it is visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts with the tokenizer in a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        ids, end = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self.token_of = {i: token for token, i in ids.items()}
        self.inner = [ids[letter] for letter in byte_letters()]
        self.last = [ids[letter + end] for letter in byte_letters()]
        self.rank_of, self.merged = {}, []
        for rank, (a, b) in enumerate(model["model"]["merges"]):
            self.rank_of[ids[a] << 32 | ids[b]] = rank << 32  # leaves room for the place of a pair
            self.merged.append(ids[a + b])
        # Strings of these tokens stand for them wherever they occur, before anything else is done to a text.
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        self.token_of |= {i: token for token, i in self.special.items()}
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.recent: dict[str, bytes] = {}  # ids of words, as 32-bit numbers
        self.older: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: of all adjacent pairs, the leftmost one of the lowest rank is merged first.

        Leaf ``size + i`` of the tree holds the pair that starts at token i, and every
        other node the least of its two children, so node 1 is the pair to merge.
        """
        ids, rank_of = [self.inner[x] for x in word[:-1]], self.rank_of.get
        ids.append(self.last[word[-1]])
        n = len(ids)
        size = 1 << max(0, n - 2).bit_length()
        tree = [NEVER] * (2 * size)
        for i in range(n - 1):
            tree[size + i] = rank_of(ids[i] << 32 | ids[i + 1], NEVER) | i
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (best := tree[1]) < NEVER:
            i = best & 0xFFFFFFFF
            gone = after[i]
            j = after[i] = after[gone]
            a = ids[i] = self.merged[best >> 32]
            ids[gone] = -1
            if j < n:
                before[j] = i
                tree[size + gone] = NEVER
                tree[size + i] = rank_of(a << 32 | ids[j], NEVER) | i
                changed = [size + gone, size + i]
            else:
                tree[size + i] = NEVER
                changed = [size + i]
            if (h := before[i]) >= 0:
                tree[size + h] = rank_of(ids[h] << 32 | a, NEVER) | h
                changed.append(size + h)
            for node in changed:
                while node := node >> 1:
                    left, right = tree[2 * node], tree[2 * node + 1]
                    if right < left:
                        left = right
                    if tree[node] == left:
                        break
                    tree[node] = left
        return [x for x in ids if x >= 0]

    def learn(self, words: set[str]) -> None:
        """Put the ids of ``words`` into the recent memory; a full one becomes the older one, so frequent words stay."""
        if len(self.recent) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        for word in words.difference(self.recent):
            self.recent[word] = self.older.get(word) or array("I", self.merge(word.encode("utf-8"))).tobytes()

    def blocks(self, text: str) -> Iterator[str]:
        """Parts of about BLOCK characters that start with white space, which no word or composed letter spans."""
        start = 0
        while len(text) - start > BLOCK and (cut := SPACE.search(text, pos=start + BLOCK)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def plain(self, text: str) -> Iterator[bytes]:
        for block in self.blocks(text):
            # The tokenizer lower-cases letter by letter, so a sigma at the end of a word is like any other.
            words = WORDS.findall(unicodedata.normalize("NFC", block).replace("Σ", "σ").lower())
            self.learn(set(words))
            yield b"".join(map(self.recent.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian 32-bit numbers."""
        parts, start = [], 0
        for mark in self.marks.finditer(text):
            parts += [*self.plain(text[start : mark.start()]), self.special[mark[0]].to_bytes(4, "little")]
            start = mark.end()
        return b"".join([*parts, *self.plain(text[start:])])

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids``, with the marks of word ends, between single spaces."""
        return " ".join(map(self.token_of.__getitem__, ids))


def load_encoder(tokenizer_dir: str | None = None) -> WordEncoder:
    """The encoder of ``word_bpe_49k.json`` in ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return WordEncoder(file.read())


def encoded_words(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add token_ids (little-endian 32-bit numbers in one binary) and, decoded from them, decoded to ``docs`` (text, ...).

    A null or empty text has no tokens. Columns of the added names are
    replaced, others stay. A word is merged as a whole, however long it is;
    one of n bytes takes time in proportion to n log n.
    """
    docs = docs.drop("token_ids", "decoded")
    # The vocabulary, whose size is fixed, goes to each executor once.
    shared = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_dir))
    at, names = docs.columns.index("text"), [*docs.columns, "token_ids", "decoded"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = [shared.value.encode(text or "") for text in part.column(at).to_pylist()]
                decoded = [shared.value.decode(memoryview(x).cast("I")) for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names)

    return docs.mapInArrow(convert, T.StructType(docs.schema.fields + T.StructType.fromDDL("token_ids binary, decoded string").fields))


def word_token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text decoded from them."""
    return encoded_words(read_table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
