"""Saving, loading and inspecting fitted pipelines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import PCAModel, StringIndexerModel, VectorIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage


#: File that is written into a model's folder last; a model without it was not saved to the end.
SAVED = "_SAVED"


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline to ``path``, replacing what is there."""
    model.write().overwrite().save(path)
    storage.create_marker(SparkSession.active(), f"{path}/{SAVED}")
    return path


def model_saved(spark: SparkSession, path: str) -> bool:
    """True when ``save_model`` finished at ``path``."""
    return storage.path_exists(spark, f"{path}/{SAVED}")


def newest_model(spark: SparkSession, name: str, source: str, train: Callable[[], DataFrame]) -> str:
    """Folder of the newest complete model that the job ``name`` saved for ``source``; ``train`` runs first if there is none."""
    root = storage.job_path(spark, "models", name, source)
    with storage.path_lock(root):
        path = storage.newest_run(spark, root, SAVED)
        if path is None:
            train().collect()
            path = storage.newest_run(spark, root, SAVED)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a fitted pipeline with the given session."""
    return PipelineModel.read().session(spark).load(path)


def save_pipeline(pipeline: Pipeline, path: str) -> str:
    """Save unfitted stages to ``path``, replacing what is there."""
    pipeline.write().overwrite().save(path)
    return path


def load_pipeline(spark: SparkSession, path: str) -> Pipeline:
    return Pipeline.read().session(spark).load(path)


def find_stage(model: PipelineModel, kind: type) -> Transformer:
    """The first stage of a given type; stages are found by type, never by position."""
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    raise ValueError(f"the model has no {kind.__name__} stage")


def has_stage(model: PipelineModel, kind: type) -> bool:
    return any(isinstance(s, kind) for s in model.stages)


def label_dictionary(model: PipelineModel) -> list[str]:
    """Labels in index order, from the model's label indexer."""
    return list(find_stage(model, StringIndexerModel).labels)


def model_width(model: PipelineModel) -> int:
    """Vector width the model takes, from its first vector stage."""
    for stage in model.stages:
        if isinstance(stage, VectorIndexerModel):
            return int(stage.numFeatures)
        if isinstance(stage, PCAModel):
            return int(stage.pc.numRows)
        if isinstance(stage, (DecisionTreeClassificationModel, RandomForestClassificationModel)):
            return int(stage.numFeatures)
        if hasattr(stage, "numFeatures"):
            return int(stage.numFeatures)
    raise ValueError("the model has no vector stage")


def _stage_data_path(model: PipelineModel, path: str, kind: type) -> str:
    for i, stage in enumerate(model.stages):
        if isinstance(stage, kind):
            return f"{path.rstrip('/')}/stages/{i}_{stage.uid}/data"
    raise ValueError(f"the model has no {kind.__name__} stage")


def _node_columns() -> list:
    leaf = F.col("leftChild") < 0
    return [
        F.col("id").cast("int").alias("node_id"),
        F.col("prediction").cast("double").alias("prediction"),
        F.col("impurity").cast("double").alias("impurity"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(~leaf & (F.col("split.numCategories") < 0), F.get(F.col("split.leftCategoriesOrThreshold"), 0))
        .cast("double")
        .alias("threshold"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_child"),
        F.col("rawCount").cast("long").alias("rows"),
    ]


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Splits and leaves of the tree in a saved pipeline, one row per node.

    Reads the node table Spark stores with the model. A leaf has null
    feature, threshold and children; ``rows`` counts training rows reaching
    the node. Categorical splits have a null threshold.
    """
    model = load_model(spark, model_path)
    data = spark.read.parquet(_stage_data_path(model, model_path, DecisionTreeClassificationModel))
    return data.select(*_node_columns())


def forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The same for every tree of a saved forest, with ``tree_id``; ``rows``
    counts the tree's bootstrap sample, a row drawn twice counting twice."""
    model = load_model(spark, model_path)
    data = spark.read.parquet(_stage_data_path(model, model_path, RandomForestClassificationModel))
    nodes = data.select(F.col("treeID").cast("int").alias("tree_id"), "nodeData.*")
    return nodes.select("tree_id", *_node_columns())


def feature_importances(spark: SparkSession, model: PipelineModel, names: list[str], model_name: str) -> DataFrame:
    """Importance of each input feature in a fitted tree or forest, one row per feature.

    Importances are the gain-weighted split counts Spark keeps with the
    model, normalised to sum to 1; a feature never used scores 0.
    """
    for kind in (DecisionTreeClassificationModel, RandomForestClassificationModel):
        if has_stage(model, kind):
            values = find_stage(model, kind).featureImportances.toArray().tolist()
            rows = [(model_name, i, n, float(v)) for i, (n, v) in enumerate(zip(names, values))]
            return spark.createDataFrame(rows, "model string, position int, feature string, importance double")
    raise ValueError("the model has no tree or forest stage")
