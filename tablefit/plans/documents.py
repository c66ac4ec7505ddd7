"""Document quality from simple text statistics (``documents`` with ``labels``).

Four statistics per document (characters, words, distinct-word share,
letter share) feed a depth-3 Gini tree predicting the quality label.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.functions.split import holdout_flag
from tablefit.functions.text import text_stats
from tablefit.operators import learners, metrics
from tablefit.operators.features import assembler, fit_label_index
from tablefit.operators.models import save_model
from tablefit.sources.tables import read_table

STATS = ["chars", "words", "distinct_share", "letter_share"]


def quality_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics of labelled documents with their quality label.

    Statistics are computed on the document side before the join, so the
    join moves four numbers per document instead of its text. The join is
    left to the planner: adaptive execution turns it into a broadcast when
    the labels prove small at run time.
    """
    stats = documents.where(F.col("text").isNotNull()).select(
        "doc_id", *[c.alias(name) for name, c in text_stats("text").items()]
    )
    quality = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("string").alias("quality"))
    return stats.join(quality, "doc_id")


def train_quality_tree(rows: DataFrame, model_path: str) -> DataFrame:
    """Depth-3 tree on the training part of the keyed split by ``doc_id``; holdout
    total, correct, accuracy and the holdout share of the commonest label."""
    rows = rows.withColumn("holdout", holdout_flag("doc_id")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_model = fit_label_index(rows, "quality")
        pipeline = Pipeline(stages=[label_model, assembler(STATS, "features"), learners.tree(max_depth=3)])
        model = pipeline.fit(rows.where(~F.col("holdout")))
        save_model(model, model_path)
        scored = model.transform(rows.where(F.col("holdout")))
        report = metrics.holdout_accuracy(scored, num_classes=len(label_model.labels))
        return metrics.materialize(report.select("total", "correct", "accuracy", "majority_share"))
    finally:
        rows.unpersist()


def doc_quality_tree(spark: SparkSession, tables: str) -> DataFrame:
    rows = quality_rows(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return train_quality_tree(rows, storage.new_run(spark, "models", "doc_quality_tree", tables))
