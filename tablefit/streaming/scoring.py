"""Score rows as they arrive with a saved model.

Scoring is per row and needs no state: each micro-batch is scored with the
batch scorer and appended under its batch folder. A record delivered twice
(tables may hold exact copies of a key) is scored identically both times, so
the reader keeps one row per key; copies never need stream state, however
far apart they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tablefit.plans import text as text_plan
from tablefit.plans import weather as weather_plan
from tablefit.streaming.sinks import batch_writer, read_batches, read_stream, run_until_caught_up


def score_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    score: Callable[[DataFrame], DataFrame],
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Apply ``score`` to every micro-batch read from ``source`` and append the
    results under ``out``."""
    write = batch_writer(out)

    def each(batch: DataFrame, batch_id: int) -> None:
        write(score(batch), batch_id)

    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob)
    run_until_caught_up(stream.writeStream.foreachBatch(each), checkpoint)


def scored_rows(spark: SparkSession, out: str, schema: StructType, key: str) -> DataFrame:
    """Everything scored so far, one row per key."""
    return read_batches(spark, out, schema).dropDuplicates([key])


def weather_scorer(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    def score(batch: DataFrame) -> DataFrame:
        batch = batch.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
        rows = weather_plan.score_rain(batch, model, extra=("loaded_at",))
        return rows.select("obs_id", "loaded_at", "prediction", "prob_yes", "predicted_label")

    return score


WEATHER_SCORES = StructType(
    [
        StructField("obs_id", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("prediction", DoubleType()),
        StructField("prob_yes", DoubleType()),
        StructField("predicted_label", StringType()),
    ]
)


def text_scorer(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    def score(batch: DataFrame) -> DataFrame:
        docs = batch.withColumn("received_at", F.col("received_at").cast("timestamp")).dropDuplicates(["doc_id"])
        return text_plan.score_documents(docs, model, extra=("received_at",))

    return score


TEXT_SCORES = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("probability", DoubleType()),
        StructField("prediction", DoubleType()),
    ]
)
