"""Learners and feature stages checked by independent recomputation with NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array

from tablefit.operators import learners
from tablefit.operators.features import assembler, vector_indexer
from tablefit.operators.models import find_stage, load_model, model_saved, save_model, tree_nodes
from tablefit.plans import sensors


def _frame(spark, x, y):
    rows = [(float(y[i]), [float(v) for v in x[i]]) for i in range(len(y))]
    return spark.createDataFrame(rows, "label double, x array<double>").withColumn("features", array_to_vector("x"))


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(1)
    x = np.c_[rng.normal(20, 5, 300), rng.normal(60, 15, 300), np.full(300, 3.0)]
    y = 2 + 0.7 * x[:, 0] - 0.05 * x[:, 1] + rng.normal(0, 4, 300)
    df = _frame(spark, x, y)
    lam = 0.001
    model = learners.linear(learners.ridge_param(df, "label", lam), label="label").fit(df)
    c = np.cov(x[:, :2].T, bias=True)
    cxy = np.array([np.mean((x[:, j] - x[:, j].mean()) * (y - y.mean())) for j in range(2)])
    w = np.linalg.solve(c + lam / y.var() * np.diag(np.diag(c)), cxy)
    b = y.mean() - w @ x[:, :2].mean(0)
    assert np.allclose(model.coefficients.toArray()[:2], w, rtol=1e-9)
    assert model.coefficients.toArray()[2] == 0.0
    assert abs(model.intercept - b) < 1e-8


def test_pca_matches_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 6)) + rng.normal(0, 0.1, size=(400, 6)) + 5
    df = spark.createDataFrame([(i, base[i].tolist()) for i in range(400)], "vec_id long, vector array<double>")
    comps = sensors.components(df, k=3).orderBy("component").collect()
    vals, vecs = np.linalg.eigh(np.cov(base.T, bias=False))
    order = np.argsort(vals)[::-1]
    for i, row in enumerate(comps):
        v = vecs[:, order[i]]
        assert abs(abs(float(np.dot(row["vector"], v))) - 1) < 1e-8
        assert abs(row["explained"] - vals[order[i]] / vals.sum()) < 1e-8
    proj = {r["vec_id"]: r["pca"] for r in sensors.project(df, k=3).collect()}
    for vid in (0, 17, 399):
        expected = base[vid] @ np.array([c["vector"] for c in comps]).T
        assert np.allclose(proj[vid], expected, atol=1e-8)


def test_logistic_probabilities_are_sigmoid_of_coefficients(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    y = (x @ np.array([1.5, -2.0, 0.0, 0.5]) + rng.normal(0, 0.5, 300) > 0).astype(float)
    df = _frame(spark, x, y)
    model = learners.logistic(max_iter=10, label="label").fit(df)
    assert isinstance(model, LogisticRegressionModel)
    w, b = model.coefficients.toArray(), model.intercept
    rows = model.transform(df).select("x", vector_to_array("probability").alias("p"), "prediction").collect()
    for r in rows:
        p = 1 / (1 + np.exp(-(b + np.dot(w, r["x"]))))
        assert abs(r["p"][1] - p) < 1e-9 and abs(sum(r["p"]) - 1) < 1e-9
        assert r["prediction"] == (1.0 if p > 0.5 else 0.0)


def test_tree_predictions_follow_the_node_table(spark, scratch):
    rng = np.random.default_rng(4)
    x = np.c_[rng.integers(0, 3, 500), rng.normal(size=500), rng.normal(size=500)]
    y = ((x[:, 1] > 0.2) ^ (x[:, 0] == 2)).astype(float)
    df = spark.createDataFrame([(float(y[i]), *map(float, x[i])) for i in range(500)], "label_index double, a double, b double, c double")
    pipeline = Pipeline(stages=[assembler(["a", "b", "c"], "features"), learners.tree(max_depth=3)])
    model = pipeline.fit(df)
    save_model(model, scratch)
    nodes = {r["node_id"]: r for r in tree_nodes(spark, scratch).collect()}
    assert len(nodes) <= 15
    leaves = [n for n in nodes.values() if n["feature"] is None]
    assert len(leaves) == len(nodes) - len(leaves) + 1
    assert nodes[0]["rows"] == 500
    for n in nodes.values():
        if n["feature"] is not None:
            assert n["rows"] == nodes[n["left_child"]]["rows"] + nodes[n["right_child"]]["rows"]

    def walk(v):
        node = nodes[0]
        while node["feature"] is not None:
            node = nodes[node["left_child"] if v[node["feature"]] <= node["threshold"] else node["right_child"]]
        return node["prediction"]

    scored = model.transform(df).select("a", "b", "c", "prediction").collect()
    assert all(walk([r["a"], r["b"], r["c"]]) == r["prediction"] for r in scored)
    assert model_saved(spark, scratch)
    model.write().save(f"{scratch}/cut-off")  # a save that stopped before its last step
    assert not model_saved(spark, f"{scratch}/cut-off")
    reloaded = load_model(spark, scratch)
    again = reloaded.transform(df).select("prediction").collect()
    assert [r["prediction"] for r in again] == [r["prediction"] for r in scored]
    assert isinstance(find_stage(reloaded, DecisionTreeClassificationModel), DecisionTreeClassificationModel)


def test_vector_indexer_recodes_small_slots(spark):
    rows = [([0.0, 5.0, 1.5],), ([-1.0, 5.0, 2.5],), ([5.0, 6.0, 3.5],), ([0.0, 6.0, 4.5],), ([-1.0, 5.0, 5.5],)]
    df = spark.createDataFrame(rows, "x array<double>").withColumn("raw_features", array_to_vector("x"))
    model = vector_indexer("raw_features", "features", max_categories=4).fit(df)
    out = [r[0] for r in model.transform(df).select(vector_to_array("features")).collect()]
    assert [o[0] for o in out] == [0.0, 1.0, 2.0, 0.0, 1.0]
    assert [o[1] for o in out] == [0.0, 0.0, 1.0, 1.0, 0.0]
    assert [o[2] for o in out] == [1.5, 2.5, 3.5, 4.5, 5.5]
