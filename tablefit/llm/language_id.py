"""Language identification by prediction by partial matching.

For each language, counts of what follows each context of up to four bytes
form a tree of contexts. A byte that a context has not seen costs an escape
and is then looked up in the next shorter context. The language whose frozen
counts give a text the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm.common import unit_interval
from tablefit.sources.tables import read_table

ORDER = 4
#: Texts start as if line feeds came before them.
START = b"\n" * ORDER
#: Bytes scored at a time.
BLOCK = 1 << 19
#: Documents of each language that are learned from however long they are.
LEAST_DOCS = 30


def grams(data: np.ndarray) -> np.ndarray:
    """Each byte after the first ORDER ones with its context, as one number with the byte in the lowest place."""
    codes = np.zeros(len(data) - ORDER, np.int64)
    for k in range(ORDER + 1):
        codes <<= 8
        codes |= data[k : len(data) - ORDER + k]
    return codes


def _bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass")


def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the grams of each language (lang, text) in each batch."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            data = [_bytes(text) for text in texts]
            # All bytes but those of the starts that separate the texts.
            lengths = np.array([(len(x), ORDER) for x in data]).ravel()[:-1]
            own = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
            codes, n = np.unique(grams(np.frombuffer(START + START.join(data), np.uint8))[own], return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": codes, "n": n})


class Lookup:
    """Rows of a sorted array of numbers by number: a direct table first, a binary search for what it lacks."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(8, int(len(keys)).bit_length() + 2)
        self.table = np.zeros(1 << self.bits, np.int32)
        self.table[self._places(keys)] = np.arange(len(keys))

    def _places(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        """Row of each code, or -1."""
        rows = self.table[self._places(codes)]
        missed = np.flatnonzero(self.keys[rows] != codes)
        found = np.minimum(np.searchsorted(self.keys, codes[missed]), len(self.keys) - 1)
        rows[missed] = np.where(self.keys[found] == codes[missed], found, -1)
        return rows


class ContextTrees:
    """Frozen context trees of all languages, as code lengths in bits per gram and language."""

    def __init__(self, langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        """Counts ``n`` of ``gram`` in the language with number ``lang``."""
        self.langs = langs
        self.levels: list[tuple[Lookup, np.ndarray, Lookup, np.ndarray]] = []
        shorter = None
        for order in range(ORDER + 1):
            keys, rows = np.unique(gram & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.zeros((len(keys), len(langs)))
            np.add.at(counts, (rows, lang), n)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), len(langs)))
            np.add.at(total, of, counts)
            np.add.at(distinct, of, counts > 0)
            whole = np.log2(np.maximum(total + distinct, 1))
            escape = np.where(total > 0, whole - np.log2(np.maximum(distinct, 1)), 0.0)
            below = 8.0 if shorter is None else shorter[1][shorter[0](keys & ((1 << 8 * order) - 1))]
            cost = np.where(counts > 0, whole[of] - np.log2(np.maximum(counts, 1)), escape[of] + below)
            shorter = (Lookup(keys), cost)
            self.levels.append((shorter[0], cost.astype(np.float32), Lookup(contexts), escape.astype(np.float32)))

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Code length of each gram in each language."""
        out = np.zeros((len(codes), len(self.langs)), np.float32)
        left = np.arange(len(codes))
        for order in range(ORDER, -1, -1):
            lookup, cost, contexts, escape = self.levels[order]
            now = codes[left] & ((1 << 8 * (order + 1)) - 1)
            rows = lookup(now)
            known = rows >= 0
            if known.all() and order == ORDER:
                return cost[rows]
            out[left[known]] += cost[rows[known]]
            left, now = left[~known], now[~known]
            if not len(left):
                return out
            context = contexts(now >> 8)
            out[left] += np.where((context >= 0)[:, None], escape[context], 0)
        out[left] += 8.0
        return out

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each whole text in each language. Long texts are scored in blocks that overlap by a context."""
        total = np.zeros((len(texts), len(self.langs)))
        pieces, owners, size = [], [], 0

        def score() -> None:
            ends = np.cumsum([len(p) for p in pieces])
            begins = ends - [len(p) for p in pieces]
            costs = self.bits(grams(np.frombuffer(b"".join(pieces), np.uint8)))
            # A piece's own grams, then those that reach into the next piece.
            bounds = np.column_stack([begins, ends - ORDER]).ravel()[:-1]
            np.add.at(total, owners, np.add.reduceat(costs, bounds, axis=0, dtype=np.float64)[::2])

        for i, text in enumerate(texts):
            data = START + _bytes(text)
            for at in range(ORDER, len(data), BLOCK):
                pieces.append(data[at - ORDER : at + BLOCK])
                owners.append(i)
                size += len(pieces[-1])
                if size >= BLOCK:
                    score()
                    pieces, owners, size = [], [], 0
        if pieces:
            score()
        return total

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text (the first by name of equals) and its probability if all are equally likely before."""
        bits = self.code_lengths(texts)
        best = bits.argmin(axis=1)
        return np.array(self.langs, object)[best], 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)


def learn(labelled: DataFrame, sample_bytes: int = 8_000_000) -> ContextTrees | None:
    """Context trees from a sample of ``labelled`` (doc_id, lang, text) rows; None without any.

    About ``sample_bytes`` of whole texts are used, as many of each language,
    but LEAST_DOCS documents of each where those fit into its part, and at least one. They are picked by
    the hash of doc_id, or of the text without one; copies of a text count once.
    So the trees stay small enough for every executor, whatever the size of the table.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    sizes = {r.lang: r.size for r in labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    if not sizes:
        return None
    place = unit_interval(F.lit("sample"), F.coalesce("doc_id", F.xxhash64("text")))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    firsts = labelled.select("lang", place.alias("place"), F.octet_length("text").alias("size"))
    firsts = firsts.withColumn("row", first).where(F.col("row") <= LEAST_DOCS)
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("row").rowsBetween(Window.unboundedPreceding, -1))
    firsts = firsts.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < sample_bytes / len(sizes))
    least = {r.lang: r.place for r in firsts.groupBy("lang").agg(F.max("place").alias("place")).collect()}
    shares = {lang: max(least[lang], sample_bytes / len(sizes) / size) for lang, size in sizes.items()}
    up_to = F.create_map(*[F.lit(x) for share in shares.items() for x in share])
    sample = labelled.where(place <= F.get(F.array(up_to[F.col("lang")]), F.lit(0)))
    counts = (
        sample.select("lang", "text")
        .distinct()
        .mapInPandas(count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(counts["lang"].unique())
    numbers = counts["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(np.int64)
    return ContextTrees(langs, numbers, counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(float)) if langs else None


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add lang_pred and score to ``docs`` (text, ...); ``und`` and 0 for texts without a letter, and without trees.

    Columns of these names are replaced, others stay.
    """
    docs = docs.drop("lang_pred", "score")
    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if trees is None:
        return docs.select("*", unknown.alias("_found")).select(*docs.columns, "_found.*")
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        langs, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = F.when(has_letter, predict(F.when(has_letter, F.col("text")).otherwise(""))).otherwise(unknown)
    return docs.withColumn("_found", found).select(*docs.columns, "_found.*")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4) == 2
    docs = read_table(spark, tables, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    trees = learn(docs.where(~F.col("held_out")).select("doc_id", "lang", "text"))
    return identify(docs.select("doc_id", "held_out", "text"), trees).drop("text")
