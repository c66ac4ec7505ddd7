"""Laws of tuned forests, of feature stages that see more lines, and of rain forecasts."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.operators import metrics
from tablefit.operators.models import SAVED, find_stage, load_model
from tablefit.plans import libsvm, libsvm_tuning, rain_forecast


def newest(spark, name, tables):
    return storage.newest_run(spark, storage.job_path(spark, "models", name, tables), SAVED)


def test_tuning_chooses_one_setting_and_saves_it(spark, tables):
    rows = [r.asDict() for r in libsvm_tuning.libsvm_forest_tuning(spark, tables).collect()]
    assert len({(r["trees"], r["bins"], r["max_categories"]) for r in rows}) == 8
    (chosen,) = [r for r in rows if r["chosen"]]
    assert chosen == min(rows, key=lambda r: (-r["cv_accuracy"], r["trees"], r["bins"], r["max_categories"]))
    assert all((r["holdout_accuracy"] is None) != r["chosen"] for r in rows)
    forest = find_stage(load_model(spark, newest(spark, "libsvm_rain_tuned_forest", tables)), RandomForestClassificationModel)
    assert (forest.getNumTrees, forest.getMaxBins()) == (chosen["trees"], chosen["bins"])


def test_folds_follow_the_line(spark):
    got = spark.range(50).select("id", libsvm_tuning.split_bucket("id", "fold", 3).alias("f")).collect()
    assert all(r.f == int(hashlib.md5(f"fold:{r.id}".encode()).hexdigest()[:8], 16) % 3 for r in got)


def test_recipe_settings_reach_the_saved_model(spark, tables, scratch):
    lines = libsvm.parsed_lines(spark, tables)
    libsvm.train_recipe(lines, "rain", "indexed_forest", scratch + "/m", num_trees=5, max_bins=20, subset="sqrt")
    forest = find_stage(load_model(spark, scratch + "/m"), RandomForestClassificationModel)
    assert (forest.getNumTrees, forest.getMaxBins(), forest.getFeatureSubsetStrategy()) == (5, 20, "sqrt")
    with pytest.raises(ValueError, match="fit_on"):
        libsvm.train_recipe(lines, "rain", "indexed_tree", scratch + "/n", fit_on="holdout")


def test_feature_scope_counts(spark, tables):
    lines = libsvm.parsed_lines(spark, tables).where("dataset in ('heart', 'tumor')")
    rows = libsvm_tuning.compare_feature_scope(lines, storage.run_path(spark, "models", "scope")).collect()
    assert [(r.dataset, r.prep) for r in rows] == [(d, p) for d in ("heart", "tumor") for p in ("indexed", "pca")]
    for r in rows:
        held_out = libsvm.training_set(lines, r.dataset)[0].where("holdout").count()
        assert r.total == held_out >= r.differing >= abs(r.correct_train_fit - r.correct_all_fit)


def test_rain_amounts(spark, tables):
    rows = {r.model: r for r in rain_forecast.rainfall_amount_train(spark, tables).collect()}
    assert rows.keys() == {"tree", "forest", "mean"} and all(r.mae <= r.rmse for r in rows.values())
    assert rows["mean"].total < 2000 or rows["forest"].rmse < rows["mean"].rmse


def test_amount_errors(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (5.0, 2.0, 5.0)], "y double, a double, b double")
    got = {r.model: (r.total, r.rmse, r.mae) for r in metrics.amount_errors(df, "y", ["a", "b"]).collect()}
    assert got == {"a": (2, 5**0.5, 2.0), "b": (2, 0.0, 0.0)}
    assert [(r.total, r.rmse) for r in metrics.amount_errors(df.where("y < 0"), "y", ["a"]).collect()] == [(0, None)]


def test_a_worse_challenger_leaves_the_current_model(spark, scratch):
    # Made-up years: in 2002 most labels are turned round, so a model trained on it too is no better in 2003 than the first.
    columns = [*rain_forecast.MEASUREMENTS, *rain_forecast.HISTORY]
    rows = spark.range(4000).withColumn("year", (2001 + F.col("id") % 4).cast("int")).withColumn("x", F.crc32(F.col("id").cast("string")) % 100)
    wet = (F.col("x") >= 50) != ((F.col("year") == 2002) & (F.col("x") % 20 < 16))
    rows = rows.select("year", F.when(wet, 1.0).otherwise(0.0).alias("label_index"), *[F.col("x").cast("double").alias(c) for c in columns])
    got = rain_forecast.retrain_yearly(rows, scratch + "/yearly").orderBy("year").collect()
    assert [r.year for r in got] == [2002, 2003, 2004] and got[0].promoted and got[0].champion_accuracy is None
    for r, following in zip(got, got[1:]):
        assert following.train_rows == r.train_rows + r.test_rows
        assert following.promoted == (following.challenger_accuracy > following.champion_accuracy)
    assert not got[1].promoted
    current = [r for r in got if r.promoted][-1].model
    assert rain_forecast.current_model(spark, scratch + "/yearly").uid == load_model(spark, current).uid
