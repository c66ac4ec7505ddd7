"""Learners with the settings the training jobs use.

Every learner takes an explicit seed: PySpark's default seed is derived from a
Python string hash, which changes between processes.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 1234
# Trees checkpoint their node assignments every this many iterations when the
# session has a checkpoint directory, so a lost executor does not replay the
# whole lineage.
CHECKPOINT_INTERVAL = 10


def tree(
    max_depth: int = 5,
    max_bins: int = 32,
    impurity: str = "gini",
    seed: int = DEFAULT_SEED,
    features: str = "features",
    label: str = "label_index",
) -> DecisionTreeClassifier:
    """Classification tree. Splits of equal-valued leaves are pruned, so a tree
    of depth d has at most 2^(d+1) - 1 nodes."""
    return DecisionTreeClassifier(
        featuresCol=features,
        labelCol=label,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        seed=seed,
        checkpointInterval=CHECKPOINT_INTERVAL,
    )


def forest(
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 32,
    subset: str = "auto",
    impurity: str = "gini",
    seed: int = DEFAULT_SEED,
    features: str = "features",
    label: str = "label_index",
) -> RandomForestClassifier:
    """Bagged classification trees; ``auto`` tries sqrt(width) slots per split."""
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy=subset,
        impurity=impurity,
        seed=seed,
        checkpointInterval=CHECKPOINT_INTERVAL,
    )


def regression_tree(
    max_depth: int = 5, max_bins: int = 32, seed: int = DEFAULT_SEED, features: str = "features", label: str = "label"
) -> DecisionTreeRegressor:
    """Tree that predicts a number: the mean label of the training rows in its leaf."""
    return DecisionTreeRegressor(
        featuresCol=features,
        labelCol=label,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        checkpointInterval=CHECKPOINT_INTERVAL,
    )


def regression_forest(
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 32,
    subset: str = "auto",
    seed: int = DEFAULT_SEED,
    features: str = "features",
    label: str = "label",
) -> RandomForestRegressor:
    """Mean of bagged regression trees; ``auto`` tries a third of the slots per split."""
    return RandomForestRegressor(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy=subset,
        seed=seed,
        checkpointInterval=CHECKPOINT_INTERVAL,
    )


def logistic(
    max_iter: int = 10,
    reg: float = 0.0,
    tol: float = 1e-6,
    features: str = "features",
    label: str = "label_index",
) -> LogisticRegression:
    """Logistic regression: two classes give the binomial model, more give softmax."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg, tol=tol, family="auto"
    )


def ridge_param(df: DataFrame, label: str, reg: float) -> float:
    """Spark ``regParam`` that makes ``LinearRegression`` minimise

        (1/2n) sum (y - b - w.x)^2 + (reg/2) sum (w_j s_j / s_y)^2

    with s_j, s_y population standard deviations. Spark's normal-equation
    solver scales its penalty by s_y once more, so the parameter is reg / s_y.
    """
    row = df.agg(F.stddev_pop(F.col(label).cast("double")).alias("s")).first()
    s_y = row["s"] if row is not None else None
    if not s_y:
        return reg
    return reg / s_y


def linear(
    reg_param: float,
    max_iter: int = 10,
    features: str = "features",
    label: str = "label_index",
) -> LinearRegression:
    """Ridge regression solved from the normal equations; see ``ridge_param``."""
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        solver="normal",
    )
