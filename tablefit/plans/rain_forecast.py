"""Rain forecasts that never see the next day: amounts, and models retrained year by year."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.functions.split import holdout_flag
from tablefit.operators import learners, metrics
from tablefit.operators.clean import complete, one_per_key
from tablefit.operators.features import assembler
from tablefit.operators.models import load_model, save_model
from tablefit.plans.weather import forest_learner, weather
from tablefit.plans.weather_history import HISTORY, MEASUREMENTS, latest_measurements, with_history

TARGET = "risk_mm"  # the next day's rainfall


def train_rain_amount(raw: DataFrame, tree_path: str, forest_path: str) -> DataFrame:
    """Fit a tree and a forest for the next day's rainfall in mm, save them, and compare their holdout errors with the mean's."""
    columns = [TARGET, *MEASUREMENTS]
    rows = raw.select("obs_id", *columns)
    rows = one_per_key(rows.where(complete(rows, columns)), "obs_id").withColumn("holdout", holdout_flag("obs_id"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, scored = rows.where(~F.col("holdout")), rows.where(F.col("holdout"))
        mean = train.agg(F.avg(TARGET)).first()[0]
        packed = assembler(MEASUREMENTS, "features")
        for name, learner, path in (
            ("tree", learners.regression_tree(label=TARGET), tree_path),
            ("forest", learners.regression_forest(label=TARGET), forest_path),
        ):
            model = Pipeline(stages=[packed, learner.setPredictionCol(name)]).fit(train)
            save_model(model, path)
            scored = model.transform(scored).drop("features")
        scored = scored.withColumn("mean", F.lit(mean))
        return metrics.materialize(metrics.amount_errors(scored, TARGET, ["tree", "forest", "mean"]))
    finally:
        rows.unpersist()


def forecast_rows(raw: DataFrame) -> DataFrame:
    """Complete rows of the latest observations with features known on their day, and ``label`` 1 for rain on the next."""
    features = [*MEASUREMENTS, *HISTORY]
    rows = with_history(latest_measurements(raw)).select("day", "rain_tomorrow", *features)
    rows = rows.where(complete(rows, features) & F.col("rain_tomorrow").isNotNull())
    label = F.when(F.col("rain_tomorrow") == "Yes", 1.0).otherwise(0.0)
    return rows.select(F.year("day").alias("year"), label.alias("label_index"), *features)


def retrain_yearly(rows: DataFrame, path: str) -> DataFrame:
    """Train on all earlier years, test on each year, and promote a model only if it beats the current one.

    ``rows`` come from ``forecast_rows``. Models are saved below ``path``; each
    promoted one stays in a folder of its own, and the last promoted row of
    the table ``rounds`` names the current one. Returns that table.
    """
    spark, rounds, champion = rows.sparkSession, [], None
    packed = assembler([*MEASUREMENTS, *HISTORY], "features")
    rows = packed.transform(rows).select("year", "label_index", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = dict(sorted(rows.groupBy("year").count().collect()))
        for year in list(sizes)[1:]:
            train, test = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
            challenger = forest_learner().fit(train)
            report = metrics.holdout_accuracy(challenger.transform(test), num_classes=2).first()
            held = None
            if champion is not None:
                held = metrics.holdout_accuracy(champion.transform(test)).first()["accuracy"]
            promoted = held is None or report["accuracy"] > held
            model_path = None
            if promoted:
                champion, model_path = challenger, save_model(PipelineModel([packed, challenger]), f"{path}/model-{year}")
            train_rows = sum(n for earlier, n in sizes.items() if earlier < year)
            rounds.append((year, train_rows, report["total"], report["majority_share"], report["accuracy"], held, promoted, model_path))
    finally:
        rows.unpersist()
    schema = (
        "year int, train_rows long, test_rows long, majority_share double, challenger_accuracy double,"
        " champion_accuracy double, promoted boolean, model string"
    )
    spark.createDataFrame(rounds, schema).coalesce(1).write.parquet(f"{path}/rounds")
    return spark.read.parquet(f"{path}/rounds")


def current_model(spark: SparkSession, path: str) -> PipelineModel:
    """The model that ``retrain_yearly`` promoted last below ``path``."""
    rounds = spark.read.parquet(f"{path}/rounds").where("promoted")
    return load_model(spark, rounds.orderBy(F.desc("year")).first()["model"])


# ---------------------------------------------------------------- jobs over a tables folder


def rainfall_amount_train(spark: SparkSession, tables: str) -> DataFrame:
    paths = [storage.new_run(spark, "models", f"rain_amount_{name}", tables) for name in ("tree", "forest")]
    return train_rain_amount(weather(spark, tables), *paths)


def weather_yearly_retrain(spark: SparkSession, tables: str) -> DataFrame:
    path = storage.new_run(spark, "models", "rain_yearly", tables)
    return retrain_yearly(forecast_rows(weather(spark, tables)), path).drop("model")
