"""The words behind the numbered buckets of the saved text model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.models import find_stage, load_model
from tablefit.plans.text import documents, labelled, text_model_path, tokens


def with_bucket(words: DataFrame, hashing: HashingTF) -> DataFrame:
    """Add the ``bucket`` in which ``hashing`` counts each ``token``."""
    one = hashing.copy({hashing.inputCol: "_one", hashing.outputCol: "_counts"})
    counted = one.transform(words.withColumn("_one", F.array("token")))
    # Spark has no function for the entries of a sparse vector, but writes them as JSON.
    entries = F.from_json(F.to_json(F.struct("_counts")), "_counts struct<indices: array<int>>")
    return counted.select(*words.columns, entries["_counts"]["indices"][0].alias("bucket"))


def model_words(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Each distinct token of the labelled ``docs``: its bucket, documents, tokens in the bucket and weight.

    ``weight`` is what one more occurrence adds to the log-odds of label 1.0.
    """
    found = labelled(docs).select(F.explode(F.array_distinct(tokens("text"))).alias("token"))
    words = with_bucket(found.groupBy("token").agg(F.count("*").alias("documents")), find_stage(model, HashingTF))
    weights = find_stage(model, LogisticRegressionModel).coefficients.toArray().tolist()
    weights = docs.sparkSession.createDataFrame(list(enumerate(weights)), "bucket int, weight double")
    buckets = words.groupBy("bucket").agg(F.count("*").alias("sharing")).join(weights, "bucket")
    return words.join(buckets, "bucket").select("token", "bucket", "documents", "sharing", "weight")


def text_model_words(spark: SparkSession, tables: str) -> DataFrame:
    return model_words(documents(spark, tables), load_model(spark, text_model_path(spark, tables)))
