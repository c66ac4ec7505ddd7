"""Short labelled documents (``text_docs``) and word lists (``word_lists``).

The text classifier is three stock stages: ``Tokenizer`` (lower-case, split
at every whitespace character), ``HashingTF`` (raw counts in 1,000 buckets
by 32-bit MurmurHash3 with seed 42) and ``LogisticRegression``. The same
tokenisation is also available as a SQL expression for tables that may hold
null text.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.functions.text import WHITESPACE, lower_non_null
from tablefit.operators import metrics
from tablefit.operators.clean import one_per_key
from tablefit.operators.models import load_model, load_pipeline, newest_model, save_model, save_pipeline
from tablefit.operators.profile import copy_groups
from tablefit.sources.tables import read_table

DOCS = "text_docs"
WORDS = "word_lists"
NUM_BUCKETS = 1000
REG = 0.001
MAX_ITER = 10


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with one row per ``doc_id`` (equal ids are copies) and a timestamp arrival time."""
    raw = read_table(spark, tables, DOCS).withColumn("received_at", F.col("received_at").cast("timestamp"))
    return one_per_key(raw, "doc_id")


def tokens(text: Column | str) -> Column:
    """Lower-case and split at every single whitespace character.

    Empty tokens before and between separators are kept and trailing ones
    dropped, as the ML ``Tokenizer`` does: ``' A  b '`` gives
    ``['', 'a', '', 'b']``, ``''`` gives ``['']``, only spaces give ``[]``,
    and null text gives null.
    """
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    body = F.regexp_replace(t, WHITESPACE + "+$", "")
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, WHITESPACE, -1))
    )


def tokenize(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", tokens("text").alias("tokens"))


def hashed_counts(docs: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """One row per (document, bucket) with a non-zero token count.

    ``HashingTF`` builds each document's count vector in the JVM; only the
    non-zero buckets are kept before exploding.
    """
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", tokens("text").alias("tokens"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_buckets).transform(rows)
    cells = F.filter(
        F.transform(vector_to_array("tf"), lambda x, i: F.struct(i.alias("bucket"), x.alias("count"))),
        lambda c: c["count"] != 0,
    )
    return tf.select("doc_id", F.inline(cells)).select("doc_id", F.col("bucket").cast("int"), "count")


def classifier_stages(reg: float = REG, max_iter: int = MAX_ITER) -> Pipeline:
    """Unfitted text classifier: tokens, hashed counts, logistic regression on ``label``."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_BUCKETS),
            LogisticRegression(featuresCol="tf", labelCol="label", regParam=reg, maxIter=max_iter, fitIntercept=True),
        ]
    )


def labelled(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("text").isNotNull() & F.col("label").isNotNull())


def train_classifier(docs: DataFrame, stages_path: str, model_path: str) -> DataFrame:
    """Fit the classifier on every labelled document, save the unfitted stages and
    the model; report documents, positives and training accuracy."""
    pipeline = classifier_stages()
    save_pipeline(pipeline, stages_path)
    rows = labelled(docs).select("doc_id", "text", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(rows)
        save_model(model, model_path)
        report = model.transform(rows).agg(
            F.count(F.lit(1)).alias("docs"),
            F.count_if(F.col("label") == 1.0).alias("positives"),
            metrics.ratio(F.count_if(F.col("prediction") == F.col("label")), F.count(F.lit(1))).alias(
                "train_accuracy"
            ),
        )
        return metrics.materialize(report)
    finally:
        rows.unpersist()


def score_documents(docs: DataFrame, model: PipelineModel, extra: tuple[str, ...] = ("text",)) -> DataFrame:
    """Probability of label 1.0 and the prediction for unlabelled documents with text."""
    rows = docs.where(F.col("label").isNull() & F.col("text").isNotNull()).select("doc_id", "text", *[c for c in extra if c != "text"])
    scored = model.transform(rows)
    return scored.select(
        "doc_id",
        *extra,
        F.get(vector_to_array("probability"), 1).alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def compare_refit(spark: SparkSession, docs: DataFrame, stages_path: str, tolerance: float = 1e-9) -> DataFrame:
    """Save the unfitted stages, load them back, fit both on the labelled documents and
    count documents whose probabilities differ by more than ``tolerance`` or whose
    predictions differ. Both models score the rows in one pass."""
    original = classifier_stages()
    save_pipeline(original, stages_path)
    reloaded = load_pipeline(spark, stages_path)
    train = labelled(docs).select("doc_id", "text", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = original.fit(train)
        second = reloaded.fit(train)
    finally:
        train.unpersist()
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    a = first.transform(rows).select(
        "doc_id", "text", F.col("prediction").alias("_pred_a"), vector_to_array("probability").alias("_prob_a")
    )
    b = second.transform(a).withColumn("_prob_b", vector_to_array("probability"))
    gap = F.aggregate(
        F.zip_with("_prob_a", "_prob_b", lambda x, y: F.abs(x - y)), F.lit(0.0), lambda acc, d: F.greatest(acc, d)
    )
    differs = (F.col("_pred_a") != F.col("prediction")) | (gap > F.lit(tolerance))
    return b.agg(F.count(F.lit(1)).alias("rows"), F.count_if(differs).alias("mismatches"))


# ---------------------------------------------------------------- jobs over a tables folder


def text_tokenize(spark: SparkSession, tables: str) -> DataFrame:
    return tokenize(documents(spark, tables))


def text_hashing_tf(spark: SparkSession, tables: str) -> DataFrame:
    return hashed_counts(documents(spark, tables))


def text_logistic_train(spark: SparkSession, tables: str) -> DataFrame:
    stages_path = storage.new_run(spark, "models", "text_stages", tables)
    model_path = storage.new_run(spark, "models", "text_logistic", tables)
    return train_classifier(documents(spark, tables), stages_path, model_path)


def text_model_path(spark: SparkSession, tables: str) -> str:
    """Folder of the newest saved text classifier, trained first when there is none."""
    return newest_model(spark, "text_logistic", tables, lambda: text_logistic_train(spark, tables))


def text_logistic_score(spark: SparkSession, tables: str) -> DataFrame:
    return score_documents(documents(spark, tables), load_model(spark, text_model_path(spark, tables)))


def text_unfitted_save_reload(spark: SparkSession, tables: str) -> DataFrame:
    path = storage.run_path(spark, "models", "text_stages_reload")
    return compare_refit(spark, documents(spark, tables), path)


def text_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Exact text copies held by several documents."""
    raw = read_table(spark, tables, DOCS).select("doc_id", "text", "label")
    return copy_groups(raw, "doc_id", "text", "label")


def words_lower_non_null(spark: SparkSession, tables: str) -> DataFrame:
    """Each word list without null words, lower-cased, one row per list."""
    lists = one_per_key(read_table(spark, tables, WORDS), "list_id")
    return lists.select("list_id", lower_non_null("words").alias("words"))
