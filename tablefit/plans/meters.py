"""Faulty readings of flow meters: distance from each meter's usual pattern, and strict hourly batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.operators.models import label_dictionary, load_model, newest_model
from tablefit.plans.sensors import make_vectors, sensor_meter_forest_train, sensors, well_formed

WIDTH_OF_D, WIDTH = 42, 36
COMPONENTS = 3
# A meter with fewer vectors has no pattern.
LEAST_VECTORS = 5

_MOMENTS = "meter string, n long, mean array<double>, scatter array<double>"


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count, mean vector and scatter matrix around it of each meter in a batch."""
    for batch in batches:
        rows = []
        for meter, vectors in batch.groupby("meter")["vector"]:
            x = np.stack(vectors.to_numpy())
            mean = x.mean(axis=0)
            rows.append((meter, len(x), mean, ((x - mean).T @ (x - mean)).ravel()))
        yield pd.DataFrame(rows, columns=["meter", "n", "mean", "scatter"])


def _pattern(parts: pd.DataFrame) -> pd.DataFrame:
    """A meter's mean and main directions, from the moments of its batches."""
    n, mean = 0, 0.0
    scatter = 0.0
    for part in parts.itertuples():
        # Moments around two means combine without large numbers cancelling out.
        gap, both = part.mean - mean, n + part.n
        scatter = scatter + part.scatter.reshape(len(part.mean), -1) + np.outer(gap, gap) * (n * part.n / both)
        mean, n = mean + gap * (part.n / both), both
    if n < LEAST_VECTORS:
        return pd.DataFrame(columns=["meter", "mean", "directions"])
    directions = np.linalg.eigh(scatter)[1][:, : -COMPONENTS - 1 : -1].T
    return pd.DataFrame({"meter": [parts["meter"].iloc[0]], "mean": [mean], "directions": [list(directions)]})


def meter_patterns(vectors: DataFrame) -> DataFrame:
    """Mean vector and the three directions of largest variance of each meter in ``vectors`` (meter, vector).

    Tasks reduce their vectors to one matrix for each meter and batch, and
    only those meet, so a meter with most of the rows is no burden.
    """
    moments = vectors.select("meter", "vector").mapInPandas(_moments, _MOMENTS)
    return moments.groupBy("meter").applyInPandas(_pattern, "meter string, mean array<double>, directions array<array<double>>")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def pattern_distances(vectors: DataFrame) -> DataFrame:
    """How far each vector lies from its meter's pattern (residual), and that as a multiple of what is usual (score).

    The residual is the length of the centred vector without its projections
    on the meter's three main directions; the squares of a meter's scores
    average 1. Meters with fewer than five vectors are left out.
    """
    rows = vectors.join(meter_patterns(vectors), "meter")
    rows = rows.withColumn("centred", F.zip_with("vector", "mean", lambda x, m: x - m))
    along = F.transform("directions", lambda d: _sum(F.zip_with("centred", d, lambda x, y: x * y)))
    rows = rows.withColumn("along", along)

    def left(x: Column, i: Column) -> Column:
        projected = [F.get(F.col("along"), k) * F.get(F.get("directions", F.lit(k)), i) for k in range(COMPONENTS)]
        return x - sum(projected[1:], projected[0])

    rows = rows.withColumn("residual", F.sqrt(_sum(F.transform(F.transform("centred", left), lambda x: x * x))))
    rows = rows.select("vec_id", "meter", "residual")
    usual = rows.groupBy("meter").agg(F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("usual"))
    return rows.join(usual, "meter").select("vec_id", "meter", "residual", F.try_divide("residual", "usual").alias("score"))


def score_batches(rows: DataFrame, model: PipelineModel, width: int, scores_path: str, quarantine_path: str) -> DataFrame:
    """Score sensor rows in batches of one clock hour, all or nothing.

    A batch with a row that is no vector of ``width`` slots without NaN goes to
    ``quarantine_path`` whole; predictions for the others go to
    ``scores_path``. Returns one row for each hour.
    """
    spark = rows.sparkSession
    nan = F.exists("values", lambda x: F.isnan(x))
    usable = F.coalesce(well_formed(rows) & (F.col("size") == width) & ~nan, F.lit(False))
    rows = rows.withColumn("hour", F.date_trunc("hour", "recorded_at")).withColumn("usable", usable)
    batches = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("vectors"),
        F.count_if(~F.col("usable")).alias("unusable"),
        F.count("label").alias("labelled"),
    )
    batches = batches.withColumn("accepted", F.col("unusable") == 0)
    judged = rows.drop("usable").join(batches.select("hour", "accepted"), "hour")
    judged.where(~F.col("accepted")).drop("accepted").write.parquet(quarantine_path)
    # The label is only compared with, so one that the model never saw is simply wrong.
    labels = F.array(*[F.lit(float(x)) for x in label_dictionary(model)])
    scorer = PipelineModel([s for s in model.stages if not isinstance(s, StringIndexerModel)])
    vectors = make_vectors(judged.where("accepted")).withColumn("raw_features", array_to_vector("vector"))
    predicted = F.get(labels, F.col("prediction").cast("int")).alias("predicted_label")
    scorer.transform(vectors).select("vec_id", "hour", "label", predicted).write.parquet(scores_path)
    right = F.count_if(F.col("label").cast("double") == F.col("predicted_label"))
    correct = spark.read.parquet(scores_path).groupBy("hour").agg(right.alias("correct"))
    return batches.join(correct, "hour", "left").select("hour", "vectors", "unusable", "accepted", "labelled", "correct")


# ---------------------------------------------------------------- jobs over a tables folder


def meter_vector_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    rows = make_vectors(sensors(spark, tables))
    width = F.when(F.col("meter") == "D", WIDTH_OF_D).otherwise(WIDTH)
    return pattern_distances(rows.where((F.col("size") == width) & ~F.exists("vector", lambda x: F.isnan(x))))


def meter_hourly_strict_score(spark: SparkSession, tables: str) -> DataFrame:
    """Meter D's readings, scored with the model that the meter's training job saved."""
    path = newest_model(spark, "meter_d_pca_forest", tables, lambda: sensor_meter_forest_train(spark, tables))
    scores, quarantine = (storage.new_run(spark, kind, "meter_d_hourly", tables) for kind in ("tables", "quarantine"))
    rows = sensors(spark, tables).where("meter = 'D'")
    return score_batches(rows, load_model(spark, path), WIDTH_OF_D, scores, quarantine)
