"""Streaming jobs over a tables folder: each reads its table as a stream, runs
until it has caught up with everything available, and returns the result so
far. A later run resumes where the last one stopped and reads only new files;
its output and checkpoint folders depend on the table, the package's code and,
where rows are scored, the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.operators.models import load_model
from tablefit.plans import text as text_plan
from tablefit.plans import weather as weather_plan
from tablefit.sources.tables import table_path
from tablefit.streaming import convert, observations, scoring

# Columns of the clean observation table that the streaming upsert reports.
UPSERT_COLUMNS = [
    "station_id",
    "day",
    "obs_id",
    "loaded_at",
    "rain_today",
    "rainfall",
    "humidity_3pm",
    "pressure_3pm",
    "risk_mm",
    "rain_tomorrow",
]


def _source(spark: SparkSession, tables: str, name: str):
    """Folder and file filter that make one table a stream source, and the table's schema.

    A table is a folder of files, or a single file in the tables folder.
    """
    path = table_path(tables, name)
    schema = spark.read.parquet(path).schema
    return (path, None, schema) if storage.is_folder(spark, path) else (tables, f"{name}.parquet", schema)


def _folder(spark: SparkSession, tables: str, name: str, job: str, model: str = "") -> str:
    """Where a job keeps its output and progress. A table that is one file is replaced when
    it changes, so its state counts too; a folder gets further files."""
    path = table_path(tables, name)
    state = "" if storage.is_folder(spark, path) else storage.input_state(spark, path)
    return storage.job_path(spark, "streams", job, "|".join((path, state, model)))


def libsvm_stream_convert(spark: SparkSession, tables: str) -> DataFrame:
    source, glob, schema = _source(spark, tables, "delimited_lines")
    out = _folder(spark, tables, "delimited_lines", "libsvm_convert")
    return convert.convert_stream(spark, source, schema, out, f"{out}/_checkpoint", file_glob=glob)


def text_stream_score(spark: SparkSession, tables: str) -> DataFrame:
    path = text_plan.text_model_path(spark, tables)
    source, glob, schema = _source(spark, tables, "text_docs")
    out = _folder(spark, tables, "text_docs", "text_scores", path)
    scorer = scoring.text_scorer(load_model(spark, path))
    scoring.score_stream(spark, source, schema, scorer, f"{out}/rows", f"{out}/_checkpoint", file_glob=glob)
    return scoring.scored_rows(spark, f"{out}/rows", scoring.TEXT_SCORES, "doc_id")


def weather_stream_score(spark: SparkSession, tables: str) -> DataFrame:
    path = weather_plan.weather_tree_path(spark, tables)
    source, glob, schema = _source(spark, tables, "weather_obs")
    out = _folder(spark, tables, "weather_obs", "weather_scores", path)
    scorer = scoring.weather_scorer(load_model(spark, path))
    scoring.score_stream(spark, source, schema, scorer, f"{out}/rows", f"{out}/_checkpoint", file_glob=glob)
    return scoring.scored_rows(spark, f"{out}/rows", scoring.WEATHER_SCORES, "obs_id")


def weather_stream_upsert(spark: SparkSession, tables: str) -> DataFrame:
    source, glob, schema = _source(spark, tables, "weather_obs")
    out = _folder(spark, tables, "weather_obs", "weather_upsert")
    table = observations.upsert_stream(
        spark, source, schema, f"{out}/table", f"{out}/quarantine", f"{out}/_checkpoint", file_glob=glob
    )
    return table.select(*UPSERT_COLUMNS)


def weather_stream_daily_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    path = weather_plan.weather_tree_path(spark, tables)
    source, glob, schema = _source(spark, tables, "weather_obs")
    out = _folder(spark, tables, "weather_obs", "weather_daily_accuracy", path)
    result = observations.daily_accuracy_stream(
        spark, source, schema, load_model(spark, path), f"{out}/rows", f"{out}/_checkpoint", file_glob=glob
    )
    return result.select("day", "rows", "correct", F.col("accuracy").cast("double"))
