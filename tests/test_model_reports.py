"""Jobs that train from raw files, forecast, warn and review: laws and plain versions."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.operators.models import SAVED, find_stage, load_model
from tablefit.plans import file_training, libsvm, model_words, text, tumor, weather, weather_versions


def newest(spark, name, tables):
    return storage.newest_run(spark, storage.job_path(spark, "models", name, tables), SAVED)


def test_words_have_their_buckets_and_weights(spark, tables):
    rows = model_words.text_model_words(spark, tables).collect()
    model = load_model(spark, text.text_model_path(spark, tables))
    hashing, weights = find_stage(model, HashingTF), find_stage(model, LogisticRegressionModel).coefficients
    docs = text.labelled(text.documents(spark, tables)).select(text.tokens("text").alias("t")).collect()
    holders = {}
    for doc in docs:
        for token in set(doc.t):
            holders[token] = holders.get(token, 0) + 1
    assert {r.token: r.documents for r in rows} == holders
    bucket = {token: hashing.indexOf(token) for token in holders}
    sizes = list(bucket.values())
    assert all((r.bucket, r.sharing, r.weight) == (bucket[r.token], sizes.count(r.bucket), weights[r.bucket]) for r in rows)


def test_raw_files_to_models(spark, scratch):
    # Made-up files: one group to learn from, one with bad lines only, and a type that is no input.
    rng = random.Random(4)
    lines = [(i, "made/up-1.csv", f"{i % 2},{i % 2 * 5 + rng.random():.3f},{rng.random():.3f}\r") for i in range(300)]
    lines += [(900, "made/up-1.csv", "1,?,2"), (901, "made/up-2.csv", "1,x,2"), (902, "bad.tsv", "a\tb"), (903, "made/up.txt", "1,2")]
    files = spark.createDataFrame(lines, "line_id long, file_name string, line string")
    bad, good = file_training.train_files(files, scratch + "/raw").orderBy("group").collect()
    assert (bad.group, bad.lines, bad.converted, bad.usable, bad.total, bad.correct) == ("bad.tsv", 1, 1, 0, 0, None)
    assert (good.group, good.lines, good.converted, good.usable) == ("made/up", 302, 301, 300)
    assert good.total > 50 and good.accuracy > 0.9 and good.majority_share < 0.7
    assert {r.line_id for r in spark.read.parquet(scratch + "/raw/quarantine").collect()} == {901, 902}
    assert load_model(spark, scratch + "/raw/models/made/up").stages


def test_seen_lines_are_those_the_model_was_fitted_on(spark, tables):
    lines = libsvm.parsed_lines(spark, tables)
    model = libsvm.recipe_model(spark, tables, "tumor", "indexed_tree")
    got = {r.seen: (r.lines, r.correct) for r in file_training.seen_accuracy(lines, {"tumor": model}).collect()}
    key = lambda r: (r.label, tuple((i, v) for i, v in zip(r.indices, r["values"]) if v))
    train, _ = libsvm.training_set(lines, "tumor")
    fitted = {key(r) for r in train.where("not holdout").collect()}
    want = {}
    for r in libsvm.score_lines(lines, "tumor", model, extra=("indices", "values")).collect():
        n, right = want.get(key(r) in fitted, (0, 0))
        want[key(r) in fitted] = n + 1, right + (float(r.predicted_label) == r.label)
    assert got == want


def test_lines_a_model_cannot_take_may_fail_the_job(spark, tables):
    lines = libsvm.parsed_lines(spark, tables)
    model = libsvm.recipe_model(spark, tables, "tumor", "indexed_tree")
    line = lines.where("dataset = 'tumor' and kind = 'test'").limit(1)
    wide = line.withColumn("indices", F.array(F.lit(5000))).withColumn("values", F.array(F.lit(1.0)))
    assert libsvm.score_lines(wide, "tumor", model).count() == 0
    with pytest.raises(Exception, match="beyond the model"):
        libsvm.score_lines(wide, "tumor", model, on_invalid="error").collect()
    with pytest.raises(ValueError, match="on_invalid"):
        libsvm.score_lines(line, "tumor", model, on_invalid="keep")


def test_every_diagnosis_is_judged_once(spark, tables):
    judged = tumor.tumor_diagnosis_review(spark, tables)
    clean = tumor.tumor_table_clean(spark, tables)
    assert judged.select(clean.columns).exceptAll(clean).isEmpty() and judged.count() == clean.count()
    assert judged.where("doubtful != (probability < 0.5)").isEmpty()
    right = judged.agg(F.avg((F.col("probability") > 0.5).cast("int"))).first()[0]
    assert right > 0.9
    one_kind = tumor.review_diagnoses(clean.where("diagnosis = 2"))
    assert one_kind.where("probability is not null or doubtful is not null").isEmpty()


def test_late_deliveries_join_the_history(spark, tables, scratch):
    raw = weather.weather(spark, tables)
    early, late = raw.where("obs_id % 2 = 0"), raw.where("obs_id % 2 = 1")
    at_once = weather_versions.merge_versions(raw, scratch + "/a", scratch + "/qa")
    weather_versions.merge_versions(late, scratch + "/b", scratch + "/qb")
    in_parts = weather_versions.merge_versions(early, scratch + "/b", scratch + "/qb")
    again = weather_versions.merge_versions(late, scratch + "/b", scratch + "/qb")
    for other in (in_parts, again):
        assert at_once.exceptAll(other).isEmpty() and other.count() == at_once.count()
    moment = raw.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    then = weather_versions.at_time(at_once, moment).select("station_id", "day", "obs_id")
    want = weather_versions.latest_observations(raw.where(F.col("loaded_at") <= moment)).select("station_id", "day", "obs_id")
    assert then.exceptAll(want).isEmpty() and then.count() == want.count()
