"""Whole jobs on the test tables, checked against the laws their results must obey."""

from __future__ import annotations

import numpy as np
import pytest

from tablefit.operators.models import load_model
from tablefit.plans import documents, libsvm, sensors, text, tumor, weather


@pytest.fixture(scope="module")
def weather_train(spark, tables):
    return weather.weather_tree_train(spark, tables).first()


def _probability_laws(rows):
    for r in rows:
        p = r["probability"]
        assert all(0.0 <= x <= 1.0 for x in p)
        assert abs(sum(p) - 1) < 1e-9
        assert r["prediction"] == float(int(np.argmax(p)))


def test_weather_tree_train_laws(weather_train):
    r = weather_train
    assert r["correct"] + r["wrong"] == r["total"] > 0
    assert abs(r["tp"] + r["fp"] + r["tn"] + r["fn"] - 1) < 1e-12
    assert abs(r["accuracy"] + r["error"] - 1) < 1e-12
    assert r["accuracy"] >= max(r["tp"] + r["fn"], r["tn"] + r["fp"])


def test_tree_nodes_laws(spark, tables, weather_train):
    nodes = {r["node_id"]: r for r in weather.weather_tree_nodes(spark, tables).collect()}
    assert 1 <= len(nodes) <= 15
    splits = [n for n in nodes.values() if n["feature"] is not None]
    assert len(nodes) - len(splits) == len(splits) + 1
    for n in splits:
        assert 0 <= n["feature"] < 17 and n["threshold"] is not None
        assert n["rows"] == nodes[n["left_child"]]["rows"] + nodes[n["right_child"]]["rows"]
    holdout = weather_train["total"]
    train_rows = nodes[0]["rows"]
    assert train_rows > holdout


def test_forest_nodes_laws(spark, tables):
    rows = weather.weather_forest_nodes(spark, tables).collect()
    trees = {}
    for r in rows:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = r
    assert sorted(trees) == list(range(10))
    for nodes in trees.values():
        assert len(nodes) <= 15
        splits = [n for n in nodes.values() if n["feature"] is not None]
        assert len(nodes) - len(splits) == len(splits) + 1
        for n in splits:
            assert n["rows"] == nodes[n["left_child"]]["rows"] + nodes[n["right_child"]]["rows"]


def test_weather_scores_and_reload(spark, tables):
    scored = weather.weather_tree_score(spark, tables).collect()
    assert scored and all(0.0 <= r["prob_yes"] <= 1.0 for r in scored)
    assert all(r["predicted_label"] == ("Yes" if r["prediction"] == 1.0 else "No") for r in scored)
    assert len({r["obs_id"] for r in scored}) == len(scored)
    check = weather.weather_model_save_reload(spark, tables).first()
    assert check["rows"] == len(scored) and check["mismatches"] == 0


def test_holdout_by_location_adds_up(spark, tables, weather_train):
    rows = weather.weather_holdout_by_location(spark, tables).collect()
    assert sum(r["rows"] for r in rows) == weather_train["total"]
    assert sum(r["correct"] for r in rows) == weather_train["correct"]


def test_prediction_report_takes_smallest_ids(spark, tables):
    report = weather.weather_prediction_report(spark, tables).collect()
    every = sorted(r["obs_id"] for r in weather.weather_tree_score(spark, tables).collect())
    assert sorted(r["obs_id"] for r in report) == every[:100]
    for r in report:
        assert abs(sum(r["probability"]) - 1) < 1e-9 and len(r["features"]) == 17


def test_ridge_score_is_linear(spark, tables):
    terms = {r["term"]: r["coefficient"] for r in weather.weather_linear_train(spark, tables).collect()}
    assert len(terms) == 18
    scores = {r["obs_id"]: r["score"] for r in weather.weather_linear_score(spark, tables).collect()}
    raw = weather.scoring_rows(weather.weather(spark, tables)).limit(50).collect()
    for r in raw:
        expected = terms["intercept"] + sum(terms[f] * float(r[f]) for f in weather.FEATURES)
        assert abs(scores[r["obs_id"]] - expected) < 1e-8


def test_learner_agreement_laws(spark, tables):
    rows = weather.weather_learner_agreement(spark, tables).collect()
    assert [(r["first"], r["second"]) for r in sorted(rows, key=lambda r: (r["first"], r["second"]))] == [
        ("forest", "logistic"),
        ("forest", "tree"),
        ("logistic", "tree"),
    ]
    for r in rows:
        assert r["both_right"] <= r["agree"] <= r["rows"]


@pytest.mark.parametrize(
    "job",
    [
        libsvm.libsvm_indexed_tree_train,
        libsvm.libsvm_indexed_forest_train,
        libsvm.libsvm_indexed_logistic_train,
        libsvm.libsvm_pca_tree_train,
        libsvm.libsvm_pca_forest_train,
        libsvm.libsvm_pca_logistic_train,
    ],
)
def test_libsvm_recipes_beat_the_majority(spark, tables, job):
    r = job(spark, tables).first()
    holdout = libsvm.training_set(libsvm.lines(spark, tables), "tumor")[0].where("holdout")
    counts = [row["count"] for row in holdout.groupBy("label").count().collect()]
    assert r["total"] == sum(counts)
    assert r["accuracy"] >= max(counts) / sum(counts)
    assert abs(r["error"] - (1 - r["accuracy"])) < 1e-12


def test_libsvm_model_score(spark, tables):
    rows = libsvm.libsvm_model_score(spark, tables).collect()
    _probability_laws(rows)
    assert all(r["predicted_label"] in ("2.0", "4.0") for r in rows)


@pytest.mark.parametrize(
    "job", [libsvm.libsvm_decision_tree, libsvm.libsvm_random_forest, libsvm.libsvm_logistic_binary, libsvm.libsvm_logistic_multiclass]
)
def test_learners_on_training_lines(spark, tables, job):
    rows = job(spark, tables).collect()
    _probability_laws(rows)
    labels = [r["label_index"] for r in rows]
    majority = max(labels.count(v) for v in set(labels)) / len(labels)
    accuracy = sum(r["label_index"] == r["prediction"] for r in rows) / len(rows)
    assert accuracy >= majority


def test_roundtrip_changes_nothing(spark, tables):
    rows = libsvm.libsvm_roundtrip(spark, tables).collect()
    assert len(rows) == 7 and all(r["changed"] == 0 and r["lines"] > 0 for r in rows)


def test_approx_cardinality_agrees_with_exact_flags(spark, tables):
    exact = {(r["dataset"], r["slot"]): r for r in libsvm.libsvm_slot_profile(spark, tables).collect()}
    approx = {(r["dataset"], r["slot"]): r for r in libsvm.libsvm_approx_cardinality(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a["categorical_4"], a["categorical_10"]) == (e["categorical_4"], e["categorical_10"])
        assert abs(a["approx_distinct"] - e["distinct"]) <= 0.05 * e["distinct"]


def test_recipe_matrix_laws(spark, tables):
    rows = libsvm.libsvm_recipe_matrix(spark, tables).collect()
    assert len(rows) == 42
    totals = {}
    for r in rows:
        totals.setdefault(r["dataset"], set()).add(r["total"])
        assert 0.0 <= r["accuracy"] <= 1.0 and 0.0 < r["majority_share"] <= 1.0
    assert all(len(t) == 1 for t in totals.values())


def test_recipe_accuracy_near_majority_or_better(spark, data_root):
    # The lung holdout has 57 lines at sf0.01, too few for depth-5 trees to
    # beat its skewed majority reliably; at sf0.1 every dataset has hundreds.
    rows = libsvm.libsvm_recipe_matrix(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == 42
    for r in rows:
        assert r["accuracy"] >= r["majority_share"] - 0.05, (r["dataset"], r["recipe"])


def test_confusion_matrix_matches_recipe_accuracy(spark, tables):
    cells = libsvm.libsvm_multiclass_confusion(spark, tables).collect()
    model = libsvm.recipe_model(spark, tables, "heart", "indexed_tree")
    rows, _ = libsvm.training_set(libsvm.lines(spark, tables), "heart")
    scored = libsvm.holdout_scores(rows, model)
    total = scored.count()
    right = scored.where("label_index = prediction").count()
    assert sum(c["lines"] for c in cells) == total
    assert sum(c["lines"] for c in cells if c["label"] == c["predicted_label"]) == right


def test_pca_components_are_orthonormal(spark, tables):
    rows = sensors.sensor_pca_components(spark, tables).orderBy("component").collect()
    v = np.array([r["vector"] for r in rows])
    assert np.allclose(v @ v.T, np.eye(3), atol=1e-9)
    explained = [r["explained"] for r in rows]
    assert explained == sorted(explained, reverse=True) and sum(explained) <= 1 + 1e-12


def test_meter_forest_and_tumor_forest(spark, tables):
    m = sensors.sensor_meter_forest_train(spark, tables).first()
    assert m["total"] > 0 and m["accuracy"] >= m["majority_share"]
    t = tumor.tumor_forest_train(spark, tables).first()
    assert t["total"] > 0 and abs(t["accuracy"] + t["error"] - 1) < 1e-12


def test_tumor_forest_rejects_bad_feature_lists(spark, tables):
    raw = tumor.samples(spark, tables)
    for bad in (["cell_size", "cell_size"], ["cell_size", "diagnosis"], ["no_such_column"]):
        with pytest.raises(ValueError):
            tumor.train_forest(raw, "unused", features=bad)


def test_text_jobs(spark, tables):
    train = text.text_logistic_train(spark, tables).first()
    assert train["docs"] > 0
    assert train["train_accuracy"] >= max(train["positives"], train["docs"] - train["positives"]) / train["docs"]
    scores = text.text_logistic_score(spark, tables).collect()
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in scores)
    check = text.text_unfitted_save_reload(spark, tables).first()
    assert check["mismatches"] == 0 and check["rows"] > 0


def test_hashed_counts_sum_to_token_counts(spark, tables):
    tokens = {r["doc_id"]: len(r["tokens"]) for r in text.text_tokenize(spark, tables).collect() if r["tokens"]}
    sums = {}
    for r in text.text_hashing_tf(spark, tables).collect():
        sums[r["doc_id"]] = sums.get(r["doc_id"], 0) + r["count"]
    assert sums == {k: float(v) for k, v in tokens.items()}


def test_doc_quality_tree(spark, tables):
    r = documents.doc_quality_tree(spark, tables).first()
    assert r["total"] > 0 and r["accuracy"] >= r["majority_share"]


def test_profiles(spark, tables):
    for r in weather.weather_rainfall_quantiles(spark, tables).collect():
        assert r["p50"] <= r["p90"] and r["rows"] > 0
    edges = {}
    for r in weather.weather_bin_edges(spark, tables).collect():
        edges.setdefault(r["feature"], []).append((r["cut"], r["edge"]))
    assert len(edges) == 17
    for cuts in edges.values():
        values = [e for _, e in sorted(cuts)]
        assert values == sorted(values)
    preview = weather.weather_column_preview(spark, tables).orderBy("position").collect()
    assert [r["name"] for r in preview][:2] == ["obs_id", "station_id"] and preview[0]["value"] is not None
    leaks = {r["feature"]: r for r in weather.weather_leak_scan(spark, tables).collect()}
    assert leaks["risk_mm"]["leak"]


def test_scoring_drift_examples_are_smallest(spark, tables):
    rows = libsvm.libsvm_scoring_drift(spark, tables).collect()
    assert {r["reason"] for r in rows} <= {"too_wide", "unseen_category"}
    for r in rows:
        assert r["lines"] > 0 and r["example_line_id"] is not None


def test_no_python_udfs_in_main_plans(spark, tables):
    frames = [
        weather.weather_tree_score(spark, tables),
        weather.weather_missing_profile(spark, tables),
        libsvm.libsvm_label_distribution(spark, tables),
        libsvm.libsvm_model_score(spark, tables),
        text.text_hashing_tf(spark, tables),
    ]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scoring_has_no_shuffle_beyond_deduplication(spark, tables):
    plan = libsvm.libsvm_model_score(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_csv_roundtrip_keeps_every_value(spark, data_root):
    row = weather.weather_csv_roundtrip(spark, f"{data_root}/odd").first()
    assert row["rows"] == row["read_rows"] > 0
    assert row["changed_rows"] == 0


def test_scoring_files_matches_scoring_rows(spark, tables):
    from_files = libsvm.libsvm_file_score(spark, tables).collect()
    from_rows = libsvm.libsvm_model_score(spark, tables).collect()

    def key(r):
        return (r["label"], tuple(round(p, 12) for p in r["probability"]), r["prediction"], r["predicted_label"])

    assert sorted(map(key, from_files)) == sorted(map(key, from_rows))
    assert all(r["file"] for r in from_files)


def test_feature_importances(spark, tables):
    rows = weather.weather_feature_importance(spark, tables).collect()
    for name in ("tree", "forest"):
        part = [r for r in rows if r["model"] == name]
        assert [r["feature"] for r in sorted(part, key=lambda r: r["position"])] == weather.FEATURES
        assert all(r["importance"] >= 0 for r in part)
        assert abs(sum(r["importance"] for r in part) - 1) < 1e-9
    tree = {r["feature"]: r["importance"] for r in rows if r["model"] == "tree"}
    assert max(tree, key=tree.get) == "risk_mm"


def test_accuracy_agrees_with_spark_evaluator(spark, tables):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    model = libsvm.recipe_model(spark, tables, "heart", "indexed_tree")
    rows, _ = libsvm.training_set(libsvm.lines(spark, tables), "heart")
    scored = libsvm.holdout_scores(rows, model)
    ours = libsvm.metrics.holdout_accuracy(scored).first()["accuracy"]
    theirs = MulticlassClassificationEvaluator(
        labelCol="label_index", predictionCol="prediction", metricName="accuracy"
    ).evaluate(scored)
    assert abs(ours - theirs) < 1e-12


def test_text_scores_ignore_letter_case(spark, tables):
    model = load_model(spark, text.text_model_path(spark, tables))
    # Made-up documents: the same words in different letter case.
    docs = spark.createDataFrame(
        [(1, "Velushmun YANIXQUI loanlo", None), (2, "velushmun yanixqui LOANLO", None), (3, "", None), (4, "", None)],
        "doc_id long, text string, label double",
    )
    rows = {r["doc_id"]: (r["probability"], r["prediction"]) for r in text.score_documents(docs, model).collect()}
    assert rows[1] == rows[2] and rows[3] == rows[4]


def test_copied_test_lines_score_like_their_training_twins(spark, tables):
    model = libsvm.recipe_model(spark, tables, "tumor", "indexed_tree")
    lines = libsvm.lines(spark, tables)
    text_of = {r["line_id"]: r["line"] for r in lines.where("file_name like 'tumor/%'").collect()}
    train = {text_of[r["line_id"]]: r for r in libsvm.score_lines(lines, "tumor", model, kind="train").collect()}
    test = libsvm.score_lines(lines, "tumor", model, kind="test").collect()
    twins = [(r, train[text_of[r["line_id"]]]) for r in test if text_of[r["line_id"]] in train]
    assert twins
    for a, b in twins:
        assert (a["probability"], a["prediction"], a["predicted_label"]) == (b["probability"], b["prediction"], b["predicted_label"])


def test_lost_written_zeros_count_as_changed(spark):
    schema = "dataset string, label double, indices array<int>, values array<double>"
    before = spark.createDataFrame([("a", 1.0, [0, 1], [0.0, 2.0])] * 2 + [("a", 0.0, [], [])], schema)
    after = spark.createDataFrame([("a", 1.0, [0, 1], [0.0, 2.0]), ("a", 1.0, [1], [2.0]), ("a", 0.0, [], [])], schema)
    assert tuple(libsvm.changed_lines(before, after).first()) == ("a", 3, 1)


def test_results_stay_readable_after_a_second_run(spark, tables):
    for job in (libsvm.libsvm_line_validation, tumor.tumor_table_clean):
        first = job(spark, tables)
        job(spark, tables)
        assert first.count() > 0
    nodes = weather.weather_tree_nodes(spark, tables)
    weather.weather_tree_train(spark, tables)
    assert nodes.count() > 1


def test_forest_reports_keep_their_laws(spark, tables):
    r = weather.weather_forest_train(spark, tables).first()
    assert r["correct"] + r["wrong"] == r["total"] > 0 and r["correct"] == round(r["accuracy"] * r["total"])
    assert abs(r["tp"] + r["tn"] - r["accuracy"]) < 1e-12 and abs(r["fp"] + r["fn"] - r["error"]) < 1e-12
    assert r["accuracy"] >= max(r["tp"] + r["fn"], r["tn"] + r["fp"])
    scores = weather.weather_forest_score(spark, tables)
    assert scores.where("prob_yes < 0 or prob_yes > 1 or (prob_yes > 0.5) != (predicted_label = 'Yes')").count() == 0
    r = tumor.tumor_forest_train(spark, tables).first()
    held_out = tumor.complete_rows(tumor.typed(tumor.samples(spark, tables).distinct())).where(tumor.holdout_flag("sample_id"))
    counts = [n for _, n in held_out.groupBy("diagnosis").count().collect()]
    assert sum(counts) == r["total"] and r["accuracy"] >= max(counts) / sum(counts)
