"""Next-day rain from daily station observations.

Jobs over ``weather_obs``: column selection and cleaning, the keyed split,
training a depth-3 tree, a forest of depth-3 trees and a ridge model on 17
measurements, scoring with saved models, reports on predictions, and the
clean per-station-per-day observation table.

Observations with an equal ``obs_id`` are exact copies, so every job that
counts observations keeps one row per ``obs_id`` first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from tablefit import storage
from tablefit.functions.split import holdout_flag, split_part
from tablefit.functions.text import yes_no
from tablefit.operators import learners, metrics, profile
from tablefit.operators.clean import complete, drop_null_rows, one_per_key
from tablefit.operators.dedup import latest_per_key
from tablefit.operators.features import assembler, fit_label_index, label_decoder, one_hot
from tablefit.operators.models import (
    feature_importances,
    find_stage,
    forest_nodes,
    label_dictionary,
    load_model,
    newest_model,
    save_model,
    tree_nodes,
)
from tablefit.sources.keyed_table import SnapshotTable
from tablefit.sources.tables import read_csv, read_table, write_csv

TABLE = "weather_obs"

# The 17 numeric measurements used as features, in model order.
FEATURES = [
    "min_temp",
    "max_temp",
    "rainfall",
    "evaporation",
    "sunshine",
    "wind_gust_speed",
    "wind_speed_9am",
    "wind_speed_3pm",
    "humidity_9am",
    "humidity_3pm",
    "pressure_9am",
    "pressure_3pm",
    "cloud_9am",
    "cloud_3pm",
    "temp_9am",
    "temp_3pm",
    "risk_mm",
]
# Two text columns that are selected and cleaned but never become features.
WIND_DIRS = ["wind_dir_9am", "wind_dir_3pm"]
SELECTED = ["obs_id", "rain_tomorrow", *FEATURES, *WIND_DIRS]
# Date spellings found in obs_date, tried in this order.
DATE_FORMATS = ["M/d/yyyy", "yyyy-MM-dd"]


def weather(spark: SparkSession, tables: str) -> DataFrame:
    """The observations, with the zone-less arrival time read as a timestamp."""
    raw = read_table(spark, tables, TABLE)
    return raw.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


# ---------------------------------------------------------------- cleaning


def select_weather_columns(raw: DataFrame) -> DataFrame:
    """The label, the 17 candidate features and the two wind directions, every row kept."""
    return raw.select(*SELECTED)


def drop_incomplete_rows(selected: DataFrame) -> DataFrame:
    """Drop rows with a null, or NaN, in any selected column; text such as 'NA' stays."""
    return drop_null_rows(selected, [c for c in SELECTED if c != "obs_id"])


def _known_wind(c: str) -> Column:
    return F.col(c).isNotNull() & (F.upper(F.trim(F.col(c))) != "NA")


def training_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Observations fit for training: one per ``obs_id``, a Yes/No label in ``rain``,
    no null or NaN feature, and both wind directions known."""
    cols = ["obs_id", "rain_tomorrow", *FEATURES, *WIND_DIRS, *extra]
    rows = raw.select(*dict.fromkeys(cols)).withColumn("rain", yes_no("rain_tomorrow"))
    keep = F.col("rain").isNotNull() & complete(rows, FEATURES)
    for c in WIND_DIRS:
        keep = keep & _known_wind(c)
    # Copies of an observation are identical, so filtering before removing
    # them is exact and shrinks the shuffle that removes them.
    return one_per_key(rows.where(keep), "obs_id")


def scoring_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Observations that can be scored: one per ``obs_id`` with all 17 features present.
    The label may be missing; ``actual`` holds it as Yes, No or null."""
    cols = ["obs_id", "rain_tomorrow", *FEATURES, *extra]
    rows = raw.select(*dict.fromkeys(cols))
    rows = one_per_key(rows.where(complete(rows, FEATURES)), "obs_id")
    return rows.withColumn("actual", yes_no("rain_tomorrow")).drop("rain_tomorrow")


# ---------------------------------------------------------------- training


def _pipeline(label_model, learner) -> Pipeline:
    return Pipeline(
        stages=[
            label_model,
            assembler(FEATURES, "features"),
            learner,
            label_decoder("prediction", "predicted_label", label_model.labels),
        ]
    )


def _cleaned_with_split(raw: DataFrame) -> DataFrame:
    return training_rows(raw, extra=("location",)).withColumn("holdout", holdout_flag("obs_id"))


def _fit_rain(rows: DataFrame, learner) -> PipelineModel:
    """Label dictionary from all cleaned rows (the commoner label is index 0);
    every other stage from training rows only."""
    label_model = fit_label_index(rows, "rain")
    return _pipeline(label_model, learner).fit(rows.where(~F.col("holdout")))


def fit_rain_model(raw: DataFrame, learner, model_path: str) -> PipelineModel:
    """Clean, split by ``obs_id``, fit ``learner`` on training rows and save it."""
    rows = _cleaned_with_split(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _fit_rain(rows, learner)
    finally:
        rows.unpersist()
    save_model(model, model_path)
    return model


def _yes_index(model: PipelineModel) -> int | None:
    """Index of 'Yes' in the model's label dictionary; None when training saw no Yes."""
    labels = label_dictionary(model)
    return labels.index("Yes") if "Yes" in labels else None


def train_rain_classifier(raw: DataFrame, learner, model_path: str) -> DataFrame:
    """Fit, save, and report the holdout: counts, accuracy, error and confusion
    ratios with Yes as the positive class. The report is computed while the
    cleaned rows are still cached."""
    rows = _cleaned_with_split(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _fit_rain(rows, learner)
        save_model(model, model_path)
        scored = model.transform(rows.where(F.col("holdout")))
        yes = _yes_index(model)
        report = metrics.holdout_summary(
            scored, "label_index", "prediction", positive=float(-1 if yes is None else yes)
        )
        return metrics.materialize(report)
    finally:
        rows.unpersist()


def tree_learner():
    return learners.tree(max_depth=3)


def forest_learner():
    return learners.forest(num_trees=10, max_depth=3, seed=learners.DEFAULT_SEED)


def score_rain(raw: DataFrame, model: PipelineModel, extra: tuple[str, ...] = ()) -> DataFrame:
    """Predicted next-day rain with the probability of Yes, per scorable observation."""
    rows = scoring_rows(raw, extra=extra)
    scored = model.transform(rows)
    yes = _yes_index(model)
    return scored.select(
        "obs_id",
        *extra,
        F.col("prediction").cast("double").alias("prediction"),
        (F.lit(0.0) if yes is None else F.get(vector_to_array("probability"), yes)).alias("prob_yes"),
        "predicted_label",
        "actual",
    )


def prediction_report(raw: DataFrame, model: PipelineModel, n: int | None = 100) -> DataFrame:
    """The ``n`` scored observations with the smallest ``obs_id`` (all when n is None):
    label, prediction, class probabilities in index order and the 17 inputs.

    A limit after an ordering becomes a distributed top-k: each task keeps its
    own n best rows, so no full sort happens.
    """
    scored = model.transform(scoring_rows(raw))
    out = scored.select(
        "obs_id",
        "actual",
        "predicted_label",
        F.col("prediction").cast("double").alias("prediction"),
        vector_to_array("probability").alias("probability"),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
    )
    if n is None:
        return out
    return out.orderBy("obs_id").limit(n)


def holdout_accuracy_by_location(raw: DataFrame, model: PipelineModel) -> DataFrame:
    """Holdout rows, correct predictions and accuracy per location.

    The grouped counts are combined within each task first, so a location
    holding a large share of rows does not overload one task.
    """
    holdout = training_rows(raw, extra=("location",)).where(holdout_flag("obs_id"))
    scored = model.transform(holdout)
    return (
        scored.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label_index") == F.col("prediction")).alias("correct"),
        )
        .withColumn("accuracy", metrics.ratio(F.col("correct"), F.col("rows")))
    )


def learner_agreement(raw: DataFrame) -> DataFrame:
    """Pairwise agreement of tree, forest and logistic predictions on one holdout.

    The three models are fitted on the same training rows; the holdout is
    scored by all three in one pass and compared in one aggregate.
    """
    rows = training_rows(raw).withColumn("holdout", holdout_flag("obs_id")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_model = fit_label_index(rows, "rain")
        train = label_model.transform(rows.where(~F.col("holdout")))
        assemble = assembler(FEATURES, "features")
        train = assemble.transform(train)
        fitted = {}
        specs = {
            "tree": learners.tree(max_depth=3),
            "forest": learners.forest(num_trees=10, max_depth=3),
            "logistic": learners.logistic(max_iter=10),
        }
        for name, est in specs.items():
            est = est.setPredictionCol(f"pred_{name}").setProbabilityCol(f"prob_{name}").setRawPredictionCol(
                f"raw_{name}"
            )
            fitted[name] = est.fit(train)
    finally:
        rows.unpersist()
    holdout = assemble.transform(label_model.transform(training_rows(raw).where(holdout_flag("obs_id"))))
    for name in sorted(fitted):
        holdout = fitted[name].transform(holdout)
    names = sorted(fitted)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for a, b in pairs:
        same = F.col(f"pred_{a}") == F.col(f"pred_{b}")
        aggs.append(F.count_if(same).alias(f"agree_{a}_{b}"))
        aggs.append(F.count_if(same & (F.col(f"pred_{a}") == F.col("label_index"))).alias(f"both_{a}_{b}"))
    agg = holdout.agg(*aggs)
    out = F.array(
        *[
            F.struct(
                F.lit(a).alias("first"),
                F.lit(b).alias("second"),
                F.col("rows").alias("rows"),
                F.col(f"agree_{a}_{b}").alias("agree"),
                metrics.ratio(F.col(f"agree_{a}_{b}"), F.col("rows")).alias("agree_share"),
                F.col(f"both_{a}_{b}").alias("both_right"),
            )
            for a, b in pairs
        ]
    )
    return agg.select(F.inline(out))


# ---------------------------------------------------------------- ridge


def train_rain_ridge(raw: DataFrame, model_path: str, reg: float = 0.001) -> DataFrame:
    """Ridge regression of the 0/1 label index on the 17 measurements, fitted on
    training rows and saved; returns one row per coefficient and the intercept."""
    rows = training_rows(raw).withColumn("holdout", holdout_flag("obs_id"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_model = fit_label_index(rows, "rain")
        train = rows.where(~F.col("holdout"))
        reg_param = learners.ridge_param(label_model.transform(train), "label_index", reg)
        pipeline = Pipeline(stages=[label_model, assembler(FEATURES, "features"), learners.linear(reg_param)])
        model = pipeline.fit(train)
    finally:
        rows.unpersist()
    save_model(model, model_path)
    return ridge_terms(rows.sparkSession, model)


def ridge_terms(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Coefficients of a fitted ridge pipeline, one row per term (intercept at position -1)."""
    lr = find_stage(model, LinearRegressionModel)
    coefs = lr.coefficients.toArray().tolist()
    rows = [("intercept", -1, float(lr.intercept))] + [(f, i, float(c)) for i, (f, c) in enumerate(zip(FEATURES, coefs))]
    schema = StructType(
        [
            StructField("term", StringType(), False),
            StructField("position", IntegerType(), False),
            StructField("coefficient", DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def score_ridge(raw: DataFrame, model: PipelineModel) -> DataFrame:
    """Unbounded rain score (intercept + coefficients . features) per scorable observation."""
    scored = model.transform(scoring_rows(raw))
    return scored.select("obs_id", F.col("prediction").cast("double").alias("score"))


# ---------------------------------------------------------------- rule-scored rows for metric checks


def rule_scored_rows(raw: DataFrame) -> DataFrame:
    """Observations with a Yes/No label and afternoon humidity, scored by the rule
    'rain when humidity_3pm >= 70': ``label`` and ``prediction`` are 1.0 for Yes."""
    rows = raw.select("obs_id", "rain_tomorrow", "humidity_3pm").withColumn("label_text", yes_no("rain_tomorrow"))
    rows = one_per_key(rows.where(F.col("label_text").isNotNull() & F.col("humidity_3pm").isNotNull()), "obs_id")
    return rows.select(
        "obs_id",
        "label_text",
        F.when(F.col("label_text") == "Yes", 1.0).otherwise(0.0).alias("label"),
        F.when(F.col("humidity_3pm") >= 70, 1.0).otherwise(0.0).alias("prediction"),
    )


def decode_rule_predictions(raw: DataFrame) -> DataFrame:
    """Rule predictions read as label indices and decoded through the label dictionary
    (Yes and No by falling count)."""
    rows = rule_scored_rows(raw)
    labels = fit_label_index(rows, "label_text").labels
    decoded = label_decoder("prediction", "predicted_label", labels).transform(rows)
    return decoded.select("obs_id", "prediction", "predicted_label")


def keyed_split(raw: DataFrame) -> DataFrame:
    """Part ('train' or 'holdout') of every distinct ``obs_id``."""
    ids = raw.select("obs_id").distinct()
    return ids.select("obs_id", split_part("obs_id").alias("part"))


# ---------------------------------------------------------------- clean observation table

OBSERVATION_COLUMNS = [
    "station_id",
    "day",
    "obs_id",
    "location",
    "min_temp",
    "max_temp",
    "rainfall",
    "evaporation",
    "sunshine",
    "wind_gust_dir",
    "wind_gust_speed",
    "wind_dir_9am",
    "wind_dir_3pm",
    "wind_speed_9am",
    "wind_speed_3pm",
    "humidity_9am",
    "humidity_3pm",
    "pressure_9am",
    "pressure_3pm",
    "cloud_9am",
    "cloud_3pm",
    "temp_9am",
    "temp_3pm",
    "rain_today",
    "risk_mm",
    "rain_tomorrow",
    "loaded_at",
]
OBSERVATION_KEY = ["station_id", "day"]
# Within a key the latest delivery wins; ties go to the larger obs_id.
OBSERVATION_ORDER = ["loaded_at", "obs_id"]


def parse_day(obs_date: Column | str) -> Column:
    """Calendar day of an ``obs_date`` written M/d/yyyy or yyyy-MM-dd; null when neither
    reads or the day does not exist."""
    c = F.col(obs_date) if isinstance(obs_date, str) else obs_date
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in DATE_FORMATS])


def normalise_observations(raw: DataFrame) -> DataFrame:
    """Add ``day`` and normalise the rain flags to Yes, No or null."""
    return (
        raw.withColumn("day", parse_day("obs_date"))
        .withColumn("rain_today", yes_no("rain_today"))
        .withColumn("rain_tomorrow", yes_no("rain_tomorrow"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable observations in table layout, rows whose date cannot be read)."""
    norm = normalise_observations(raw)
    good = norm.where(F.col("day").isNotNull()).select(*OBSERVATION_COLUMNS)
    bad = raw.where(parse_day("obs_date").isNull())
    return good, bad


def merge_observations(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert by (station_id, day): the latest delivery wins. Merging the same rows
    twice, or merging a table into itself, changes nothing."""
    both = incoming if existing is None else existing.select(*OBSERVATION_COLUMNS).unionByName(incoming)
    return latest_per_key(both, OBSERVATION_KEY, OBSERVATION_ORDER)


def observation_schema(raw: DataFrame) -> StructType:
    types = {f.name: f.dataType for f in raw.schema.fields}
    fields = []
    for c in OBSERVATION_COLUMNS:
        fields.append(StructField(c, DateType() if c == "day" else types[c], True))
    return StructType(fields)


def upsert_latest_observations(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Merge a delivery of observations into the clean table at ``table_path``.

    Unreadable dates go to ``quarantine_path``. The merged table is written
    as a new snapshot; a rerun after a stop merges again into the last
    committed snapshot and, the merge being idempotent, leaves the same table.
    """
    spark = raw.sparkSession
    table = SnapshotTable(spark, table_path)
    good, bad = split_quarantine(raw)
    bad.write.mode("overwrite").parquet(quarantine_path)
    current = table.latest_version()
    existing = table.read(observation_schema(raw)) if current is not None else None
    merged = merge_observations(existing, good)
    version = 0 if current is None else current + 1
    table.write(merged, version)
    return table.read()


# ---------------------------------------------------------------- jobs over a tables folder


def _new_model_path(spark: SparkSession, name: str, tables: str) -> str:
    return storage.new_run(spark, "models", name, tables)


def _saved_path(spark: SparkSession, tables: str, name: str, train) -> str:
    return newest_model(spark, name, tables, lambda: train(spark, tables))


def _saved_model(spark: SparkSession, tables: str, name: str, train) -> PipelineModel:
    """The newest saved model of a training job, trained first when there is none."""
    return load_model(spark, _saved_path(spark, tables, name, train))


def weather_column_select(spark: SparkSession, tables: str) -> DataFrame:
    return select_weather_columns(weather(spark, tables))


def weather_drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    return drop_incomplete_rows(select_weather_columns(weather(spark, tables)))


def weather_keyed_split(spark: SparkSession, tables: str) -> DataFrame:
    return keyed_split(weather(spark, tables))


def weather_split_counts(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.split_counts(keyed_split(weather(spark, tables)))


def weather_rule_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.accuracy_error(rule_scored_rows(weather(spark, tables)))


def weather_rule_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.outcome_counts(rule_scored_rows(weather(spark, tables)))


def weather_rule_confusion(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.confusion_ratios(rule_scored_rows(weather(spark, tables)), positive=1.0)


def weather_rule_misses(spark: SparkSession, tables: str) -> DataFrame:
    scored = rule_scored_rows(weather(spark, tables))
    return metrics.outcome_filter(scored, correct=False).select("obs_id", "label", "prediction")


def weather_label_decode(spark: SparkSession, tables: str) -> DataFrame:
    return decode_rule_predictions(weather(spark, tables))


def weather_tree_train(spark: SparkSession, tables: str) -> DataFrame:
    return train_rain_classifier(weather(spark, tables), tree_learner(), _new_model_path(spark, "weather_tree", tables))


def weather_forest_train(spark: SparkSession, tables: str) -> DataFrame:
    return train_rain_classifier(
        weather(spark, tables), forest_learner(), _new_model_path(spark, "weather_forest", tables)
    )


def weather_linear_train(spark: SparkSession, tables: str) -> DataFrame:
    return train_rain_ridge(weather(spark, tables), _new_model_path(spark, "weather_linear", tables))


def weather_tree_path(spark: SparkSession, tables: str) -> str:
    """Folder of the newest saved weather tree, trained first when there is none."""
    return _saved_path(spark, tables, "weather_tree", weather_tree_train)


def weather_tree_model(spark: SparkSession, tables: str) -> PipelineModel:
    return load_model(spark, weather_tree_path(spark, tables))


def weather_tree_score(spark: SparkSession, tables: str) -> DataFrame:
    return score_rain(weather(spark, tables), weather_tree_model(spark, tables))


def weather_forest_score(spark: SparkSession, tables: str) -> DataFrame:
    model = _saved_model(spark, tables, "weather_forest", weather_forest_train)
    return score_rain(weather(spark, tables), model)


def weather_linear_score(spark: SparkSession, tables: str) -> DataFrame:
    model = _saved_model(spark, tables, "weather_linear", weather_linear_train)
    return score_ridge(weather(spark, tables), model)


def weather_prediction_report(spark: SparkSession, tables: str) -> DataFrame:
    return prediction_report(weather(spark, tables), weather_tree_model(spark, tables), n=100)


def weather_holdout_by_location(spark: SparkSession, tables: str) -> DataFrame:
    return holdout_accuracy_by_location(weather(spark, tables), weather_tree_model(spark, tables))


def weather_learner_agreement(spark: SparkSession, tables: str) -> DataFrame:
    return learner_agreement(weather(spark, tables))


def weather_tree_nodes(spark: SparkSession, tables: str) -> DataFrame:
    return tree_nodes(spark, weather_tree_path(spark, tables))


def weather_forest_nodes(spark: SparkSession, tables: str) -> DataFrame:
    return forest_nodes(spark, _saved_path(spark, tables, "weather_forest", weather_forest_train))


def weather_model_save_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the weather tree, save it, reload it in a fresh session, and count rows
    whose prediction or probability differ between the two models."""
    raw = weather(spark, tables)
    path = storage.run_path(spark, "models", "weather_tree_reload")
    model = fit_rain_model(raw, tree_learner(), path)
    save_model(model, path)
    fresh = spark.newSession()
    reloaded = load_model(fresh, path)
    return compare_models(scoring_rows(raw), model, reloaded)


def compare_models(rows: DataFrame, first: PipelineModel, second: PipelineModel) -> DataFrame:
    """rows scored, and mismatches between two models' predictions and probabilities.

    Both models score the same rows in one pass (the first model's outputs
    are renamed before the second runs), so there is no join.
    """
    a = first.transform(rows)
    a = a.select(
        *rows.columns,
        F.col("prediction").alias("_pred_a"),
        vector_to_array("probability").alias("_prob_a"),
    )
    b = second.transform(a)
    differs = (F.col("_pred_a") != F.col("prediction")) | (
        F.col("_prob_a") != vector_to_array("probability")
    )
    return b.agg(F.count(F.lit(1)).alias("rows"), F.count_if(differs).alias("mismatches"))


def weather_latest_observations(spark: SparkSession, tables: str) -> DataFrame:
    table_path = storage.job_path(spark, "tables", "weather_latest", tables)
    quarantine = storage.new_run(spark, "quarantine", "weather_dates", tables)
    return upsert_latest_observations(weather(spark, tables), table_path, quarantine)



# ---------------------------------------------------------------- profiles and feature views


def weather_missing_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Nulls, NaNs and 'NA' texts per column over distinct observations."""
    return profile.missing_value_profile(weather(spark, tables), key="obs_id")


def leak_scan(raw: DataFrame) -> DataFrame:
    """Single features that decide next-day rain almost alone, over all cleaned rows."""
    rows = training_rows(raw).withColumn("is_yes", F.when(F.col("rain") == "Yes", 1).otherwise(0))
    return profile.label_leak_scan(rows, FEATURES, "is_yes")


def weather_leak_scan(spark: SparkSession, tables: str) -> DataFrame:
    return leak_scan(weather(spark, tables))


def weather_bin_edges(spark: SparkSession, tables: str, bins: int = 32) -> DataFrame:
    """Approximate-quantile split candidates of the 17 features over all cleaned rows."""
    return profile.bin_edges(training_rows(weather(spark, tables)), FEATURES, bins)


def weather_rainfall_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 90th-percentile rainfall per location."""
    rows = weather(spark, tables).select("obs_id", "location", "rainfall")
    rows = one_per_key(rows.where(F.col("rainfall").isNotNull() & ~F.isnan("rainfall")), "obs_id")
    return profile.quantiles_by_group(rows, "location", "rainfall", [0.5, 0.9], ["p50", "p90"])


def weather_column_preview(spark: SparkSession, tables: str) -> DataFrame:
    return profile.column_preview(weather(spark, tables), "obs_id")


def wind_gust_one_hot(raw: DataFrame) -> DataFrame:
    """Wind gust direction as indicators, by falling frequency, last category dropped."""
    rows = one_per_key(raw.select("obs_id", "wind_gust_dir").where(F.col("wind_gust_dir").isNotNull()), "obs_id")
    return one_hot(rows, "wind_gust_dir").select("obs_id", "category_index", "indicators")


def weather_one_hot(spark: SparkSession, tables: str) -> DataFrame:
    return wind_gust_one_hot(weather(spark, tables))


def assemble_measurements(raw: DataFrame) -> DataFrame:
    """The 17 measurements as one vector per observation; rows with a null are left
    out and NaN is kept."""
    rows = one_per_key(raw.select("obs_id", *FEATURES).where(_all_present(FEATURES)), "obs_id")
    vec = assembler(FEATURES, "features", handle_invalid="keep").transform(rows)
    return vec.select("obs_id", vector_to_array("features").alias("features"))


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def weather_assemble(spark: SparkSession, tables: str) -> DataFrame:
    return assemble_measurements(weather(spark, tables))


# ---------------------------------------------------------------- afternoon temperature ridge

TEMPERATURE_INPUTS = ["max_temp", "humidity_3pm"]


def temperature_ridge(raw: DataFrame, reg: float = 0.001) -> DataFrame:
    """Ridge regression of afternoon temperature on maximum temperature and afternoon
    humidity over every complete observation; one row per term."""
    cols = ["temp_3pm", *TEMPERATURE_INPUTS]
    rows = raw.select("obs_id", *cols)
    rows = one_per_key(rows.where(complete(rows, cols)), "obs_id")
    rows = rows.select(F.col("temp_3pm").cast("double").alias("y"), *TEMPERATURE_INPUTS)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reg_param = learners.ridge_param(rows, "y", reg)
        model = Pipeline(
            stages=[assembler(TEMPERATURE_INPUTS, "features"), learners.linear(reg_param, label="y")]
        ).fit(rows)
    finally:
        rows.unpersist()
    lr = find_stage(model, LinearRegressionModel)
    terms = [("intercept", float(lr.intercept))] + [
        (name, float(c)) for name, c in zip(TEMPERATURE_INPUTS, lr.coefficients.toArray().tolist())
    ]
    return raw.sparkSession.createDataFrame(terms, "term string, coefficient double")


def weather_temperature_ridge(spark: SparkSession, tables: str) -> DataFrame:
    return temperature_ridge(weather(spark, tables))


# ---------------------------------------------------------------- CSV round trip


def csv_roundtrip(raw: DataFrame, path: str) -> DataFrame:
    """Write observations as CSV with a header, read them back with inferred types, and
    count rows that no longer match (as a multiset, values compared after casting the
    read-back columns to the original types) and columns whose inferred type differs."""
    write_csv(raw, path)
    back = read_csv(raw.sparkSession, path)
    inferred = {f.name: f.dataType for f in back.schema.fields}
    type_changes = sum(1 for f in raw.schema.fields if inferred.get(f.name) != f.dataType)
    aligned = back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in raw.schema.fields])
    changed = raw.exceptAll(aligned).count() + aligned.exceptAll(raw).count()
    rows = [(raw.count(), back.count(), changed, type_changes)]
    schema = "rows long, read_rows long, changed_rows long, type_changes int"
    return raw.sparkSession.createDataFrame(rows, schema)


def weather_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    return csv_roundtrip(weather(spark, tables), storage.run_path(spark, "text", "weather_csv"))


def weather_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Feature importances of the saved weather tree and forest, one row per model and feature."""
    tree = weather_tree_model(spark, tables)
    forest = _saved_model(spark, tables, "weather_forest", weather_forest_train)
    return feature_importances(spark, tree, FEATURES, "tree").unionByName(
        feature_importances(spark, forest, FEATURES, "forest")
    )
