"""Labelled documents as sparse word counts over their whole vocabulary.

Documents are exported as LIBSVM lines, whose slots are words numbered by how
many documents contain them, and a classifier is trained from the written
files. Vectors are as wide as the vocabulary but only hold a document's words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.functions.split import holdout_flag
from tablefit.operators import learners, metrics
from tablefit.operators.models import save_model
from tablefit.plans.text import MAX_ITER, REG, documents, tokens
from tablefit.sources import libsvm

# monotonically_increasing_id holds a row's partition above this bit and its place below.
_PARTITION_BIT = 33


def numbered(df: DataFrame, order: list[Column], path: str, number: str) -> DataFrame:
    """``df`` with its rows numbered from 1 in ``order``, by all tasks together.

    Rows are sorted into ranges and written to ``path``, so that their places
    are fixed; the rows in earlier ranges are then added to each place.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_place", _PARTITION_BIT))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    starts = starts.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_place") - F.shiftleft("_range", _PARTITION_BIT)
    return placed.join(starts, "_range").select(*df.columns, (F.col("_start") + place + 1).alias(number))


def with_part(docs: DataFrame) -> DataFrame:
    """Add ``holdout``, which is the same for all documents with exactly the same text."""
    docs = docs.withColumn("_text", F.sha2("text", 256))
    first = docs.groupBy("_text").agg(F.min("doc_id").alias("_first"))
    return docs.join(first, "_text").withColumn("holdout", holdout_flag("_first")).drop("_text", "_first")


def export_word_counts(docs: DataFrame, path: str) -> DataFrame:
    """Write documents (doc_id, text, label; one row each) as LIBSVM lines of word counts below ``path``.

    Documents need text and a label of 1 or 0. Writes ``vocabulary`` (token,
    documents that contain it, number from 1 by falling documents, then by
    code point), ``documents`` (doc_id, line, terms, holdout) and ``lines``,
    text files in one folder for each part. Returns the documents.
    """
    spark = docs.sparkSession
    docs = with_part(docs.where(F.col("text").isNotNull() & F.col("label").isin(0.0, 1.0)))
    words = docs.select(
        "doc_id", "label", "holdout", F.explode_outer(F.filter(tokens("text"), lambda t: t != "")).alias("token")
    )
    # A document's equal words are counted in the task that reads it; what is moved is one row for each distinct word.
    words.groupBy("doc_id", "label", "holdout", "token").agg(F.count(F.lit(1)).alias("count")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    known = words.where(F.col("token").isNotNull()).groupBy("token").agg(F.count(F.lit(1)).alias("documents"))
    ranked = numbered(known, [F.desc("documents"), F.asc("token")], f"{path}/ranked", "number")
    ranked.write.parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary").select("token", "number")
    entry = F.when(F.col("number").isNotNull(), F.struct("number", "count"))
    lines = (
        words.join(vocabulary, "token", "left")
        .groupBy("doc_id", "label", "holdout")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    pairs = F.transform("entries", lambda e: F.concat_ws(":", e["number"], e["count"]))
    line = F.concat_ws(" ", F.col("label").cast("int").cast("string"), pairs)
    lines = lines.select("doc_id", line.alias("line"), F.size("entries").alias("terms"), "holdout")
    lines.write.parquet(f"{path}/documents")
    lines = spark.read.parquet(f"{path}/documents")
    libsvm.write_text(lines, f"{path}/lines", text="line", partition_by="holdout")
    return lines


def read_part(spark: SparkSession, path: str, holdout: bool, width: int) -> DataFrame:
    """The exported lines of one part as label and sparse features; an absent part has none."""
    folder = f"{path}/lines/holdout={str(holdout).lower()}"
    if storage.path_exists(spark, folder):
        return libsvm.read_files(spark, folder, width)
    return libsvm.read_files(spark, f"{path}/lines", width).where(F.lit(False))


def train_on_word_counts(spark: SparkSession, path: str, model_path: str) -> DataFrame:
    """Train on the files that ``export_word_counts`` wrote to ``path``, save the model, and test it on unseen texts."""
    width = spark.read.parquet(f"{path}/vocabulary").count()
    slots = max(width, 1)  # texts without any word still have a commoner label
    learner = learners.logistic(max_iter=MAX_ITER, reg=REG, label="label")
    model = Pipeline(stages=[learner]).fit(read_part(spark, path, False, slots))
    save_model(model, model_path)
    scored = model.transform(read_part(spark, path, True, slots))
    total, positive = F.count(F.lit(1)), F.count_if(F.col("label") == 1.0)
    correct = F.count_if(F.col("label") == F.col("prediction"))
    report = scored.agg(
        total.alias("total"),
        correct.alias("correct"),
        metrics.ratio(correct, total).alias("accuracy"),
        metrics.ratio(F.greatest(positive, total - positive), total).alias("majority_share"),
    )
    return report.select(F.lit(width).cast("long").alias("width"), "*")


# ---------------------------------------------------------------- jobs over a tables folder


def text_libsvm_export(spark: SparkSession, tables: str) -> DataFrame:
    """Each labelled document's LIBSVM line and its number of distinct words."""
    path = storage.new_run(spark, "text", "word_counts", tables)
    return export_word_counts(documents(spark, tables), path).select("doc_id", "line", "terms")


def text_libsvm_train(spark: SparkSession, tables: str) -> DataFrame:
    """Holdout accuracy of a classifier on counts of all words, trained from exported files."""
    path = storage.new_run(spark, "text", "word_counts", tables)
    export_word_counts(documents(spark, tables), path)
    return train_on_word_counts(spark, path, storage.new_run(spark, "models", "word_counts", tables))
