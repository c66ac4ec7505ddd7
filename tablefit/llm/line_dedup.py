"""Removal of lines that many documents share.

The hashes of all long enough lines are range-partitioned and sorted by
document, so that the first occurrence of each line is the one in the largest
document id. What comes back is a bitmap per document of the lines to drop;
the texts themselves never travel with the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm.common import SPACES, ascii_lower, let
from tablefit.sources.tables import read_table

#: Parts into which the documents of a line are dealt, so that a line found everywhere is ranked by many tasks.
SEGMENTS = 32


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines of ``docs`` (doc_id, text) to drop, one row for each document that loses any.

    A line's key is the line without spaces at its ends and with A-Z in lower
    case. Keys of at least ``min_chars`` code points that occur in at least
    ``min_docs`` documents are dropped everywhere but in the largest doc_id
    that holds them.

    Returns doc_id, text_hash, dropped (array of 64-bit words: bit ``i % 64``
    of word ``i div 64`` is set if line ``i`` goes; zero words after the last
    set bit are left out) and n_dropped. Repeated rows of a document count as
    one document. Rows without a doc_id keep all lines and count nowhere.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("at", "line")
    )
    key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    occurrences = (
        lines.select("doc_id", "text_hash", "at", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
        .groupBy("h1", "h2", "doc_id", "text_hash")
        .agg(F.collect_set("at").alias("at"))
        .withColumn("segment", F.pmod(F.xxhash64("doc_id"), F.lit(SEGMENTS)))
    )
    # Within a segment, more than min_docs documents down the order settles it; the few
    # documents at the head of each segment meet in a second ranking.
    newest = F.col("doc_id").desc()
    ranked = occurrences.repartitionByRange("h1", "h2", "segment").withColumn(
        "place", F.dense_rank().over(Window.partitionBy("h1", "h2", "segment").orderBy(newest))
    )
    apart = F.when(F.col("place") > min_docs, F.col("doc_id"))
    heads = Window.partitionBy("h1", "h2", "apart")
    settled = (
        ranked.withColumn("apart", apart)
        .withColumn("rank", F.dense_rank().over(heads.orderBy(newest)))
        .withColumn("n_heads", F.max("rank").over(heads))
        .where(F.col("apart").isNotNull() | ((F.col("rank") > 1) & (F.col("n_heads") >= min_docs)))
    )
    bits = (
        settled.select("doc_id", "text_hash", F.explode("at").alias("at"))
        .groupBy("doc_id", "text_hash", F.floor(F.col("at") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("set_words"),
            F.sum(F.bit_count("bits")).alias("n_dropped"),
        )
    )
    zeros = lambda n: F.array_repeat(F.lit(0).cast("long"), n)
    dense = let(
        F.col("set_words"),
        lambda s: F.flatten(
            F.transform(
                s,
                lambda x, i: F.concat(
                    zeros(x["word"] - F.when(i == 0, F.lit(-1)).otherwise(F.get(s, i - 1)["word"]) - 1),
                    F.array(x["bits"]),
                ),
            )
        ),
    )
    return bits.select("doc_id", "text_hash", dense.alias("dropped"), "n_dropped")


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the marked lines taken out of ``text``, and n_lines (before) and n_dropped.

    A null text counts as one empty line and comes back empty.
    """
    marks = bitmaps.select(
        F.col("doc_id").alias("_id"),
        F.col("text_hash").alias("_hash"),
        F.col("dropped").alias("_dropped"),
        F.col("n_dropped").alias("_n_dropped"),
    )
    joined = docs.join(marks, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    word = lambda i: F.coalesce(F.get(F.col("_dropped"), F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
    kept = F.array_join(F.filter(_lines(F.col("text")), lambda _, i: F.getbit(word(i), i % 64) == 0), "\n")
    columns = {
        "text": F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept),
        "n_lines": F.size(_lines(F.col("text"))).cast("long"),
        "n_dropped": F.coalesce("_n_dropped", F.lit(0)).cast("long"),
    }
    return joined.select(*[c for c in docs.columns if c not in columns], *[c.alias(n) for n, c in columns.items()])


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and the digest of what is left of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    cleaned = drop_lines(docs, drop_bitmaps(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
