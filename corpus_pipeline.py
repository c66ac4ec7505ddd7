"""From raw documents to a deduplicated, mixed and tokenised training corpus.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns token ids and a digest of what they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm import byte_bpe, line_dedup, mixing, quality_model, similar_documents
from tablefit.llm.common import divide, stored
from tablefit.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules, learned from the labels table, reject."""
    return quality_model.good_documents(docs, read_table(spark, tables, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one of them, and count characters anew."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    texts = docs.select("doc_id", "text", F.struct(*others).alias("others"))
    cleaned = line_dedup.drop_lines(texts, line_dedup.drop_bitmaps(texts))
    cleaned = cleaned.select("doc_id", "text", F.char_length("text").cast("long").alias("n_chars"), "others.*")
    return cleaned.select(docs.columns)


def one_row_each(docs: DataFrame, *key: str) -> DataFrame:
    """One row of ``docs`` for each value of ``key``; which one does not depend on how rows are partitioned."""
    rest = F.struct(*[c for c in docs.columns if c not in key])
    return docs.groupBy(*key).agg(F.max(rest).alias("rest")).select(*key, "rest.*").select(docs.columns)


def numbered_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with a number, ``_text_id``, that is the same for equal rows and differs between texts of one doc_id.

    It is the doc_id for the longest text of each. Others, and rows without a
    doc_id, get larger numbers, one for each distinct text and doc_id.
    """
    known = docs.where("doc_id is not null")
    text_print = F.struct(F.coalesce(F.char_length("text"), F.lit(-1)).alias("n"), F.xxhash64("text").alias("hash"))
    prints = known.select("doc_id", text_print.alias("p")).groupBy("doc_id").agg(F.min("p").alias("least"), F.max("p").alias("_longest"))
    # Stored, so that its size is known: it is mostly empty, and then the texts need not be moved for it.
    unclear = stored(prints.where("least != _longest").select("doc_id", "_longest"), "ids-with-texts")
    marked = known.join(unclear, "doc_id", "left").withColumn("_main", F.coalesce(text_print == F.col("_longest"), F.lit(True)))
    main = marked.where("_main").select(*docs.columns, F.col("doc_id").alias("_text_id"))
    others = marked.join(unclear.select("doc_id"), "doc_id", "left_semi").where(~F.col("_main")).select(docs.columns)
    others = one_row_each(others.unionByName(docs.where("doc_id is null")), "doc_id", "text")
    after = (known.agg(F.max("doc_id")).first()[0] or 0) + 1
    others = stored(others.withColumn("_text_id", F.monotonically_increasing_id() + after), "other-texts")
    return main.unionByName(others)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of similar texts: that of the smallest doc_id, if any has one.

    Different texts with one doc_id are documents of their own, and so are
    those without a doc_id.
    """
    texts = numbered_texts(docs)
    groups = similar_documents.similar_groups(texts.select(F.col("_text_id").alias("doc_id"), "text"))
    copies = stored(groups.where("component_id < doc_id").select(F.col("doc_id").alias("_text_id")).distinct(), "copies")
    repeated = texts.groupBy("_text_id").agg(F.count("*").alias("n")).where("n > 1").select("_text_id")
    # Texts move only where a row may be one of several, or may be taken for a copy.
    unique, unclear = divide(texts, "_text_id", stored(copies.union(repeated), "copies-and-repeated"))
    copies = copies.hint("merge")  # too many to broadcast
    wanted = stored(unclear.select("_text_id").distinct().join(copies, "_text_id", "left_anti"), "unclear-but-wanted")
    _, unclear = divide(unclear, "_text_id", wanted)
    settled = one_row_each(unclear, "_text_id").join(copies, "_text_id", "left_anti")
    return unique.unionByName(settled).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares; a copy is a row of its own."""
    sizes = stored(mixing.word_sizes(docs), "mix-sizes")
    plan = mixing.copies(sizes, mixing.source_targets(sizes)).groupBy("doc_id", "source", "size").agg(F.first("copies").alias("n"))
    plan = plan.where("n > 0").select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
    sized = docs.withColumn("_words", mixing.word_size())
    taken = sized.join(plan, same & (F.col("_words") == F.col("_size")))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy")).drop("_copy")


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and a digest of the bytes decoded from them, which equals that of its text."""
    tokens = byte_bpe.encoded(docs.select("doc_id", "lang", "source", "text"))
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return tokens.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), digest)


STAGES = [
    ("quality", keep_good_quality),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
