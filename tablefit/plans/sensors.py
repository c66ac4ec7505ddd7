"""Flow-meter feature vectors (``sensor_vectors``).

A row stores a vector densely (``indices`` null, one value per slot) or
sparsely (0-based ``indices`` with one value each). Vectors are validated,
expanded to full width, projected on principal components, used to train a
forest, and written as LIBSVM text.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.functions.split import holdout_flag
from tablefit.functions.vectors import dense_from_pairs, libsvm_text
from tablefit.operators import learners, metrics
from tablefit.operators.features import fit_label_index, pca
from tablefit.operators.models import save_model
from tablefit.sources.tables import read_table

TABLE = "sensor_vectors"


def sensors(spark: SparkSession, tables: str) -> DataFrame:
    raw = read_table(spark, tables, TABLE)
    return raw.withColumn("recorded_at", F.col("recorded_at").cast("timestamp"))


def _no_nulls(arr: Column) -> Column:
    return ~F.exists(arr, lambda x: x.isNull())


def well_formed(df: DataFrame) -> Column:
    """A dense row has exactly ``size`` values; a sparse row has as many distinct,
    in-range indices as values. Null value lists or null elements are not."""
    vals, idx, size = F.col("values"), F.col("indices"), F.col("size")
    base = vals.isNotNull() & size.isNotNull() & (size >= 0) & _no_nulls(vals)
    dense = idx.isNull() & (F.size(vals) == size)
    sparse = (
        idx.isNotNull()
        & _no_nulls(idx)
        & (F.size(idx) == F.size(vals))
        & (F.size(F.array_distinct(idx)) == F.size(idx))
        & ~F.exists(idx, lambda i: (i < 0) | (i >= size))
    )
    return base & (dense | sparse)


def make_vectors(df: DataFrame) -> DataFrame:
    """Well-formed rows with ``vector``: the full-width dense array (NaN kept)."""
    vector = F.when(F.col("indices").isNull(), F.col("values")).otherwise(
        dense_from_pairs(F.col("size"), "indices", "values")
    )
    return df.where(well_formed(df)).withColumn("vector", vector.cast("array<double>"))


def meter_vectors(df: DataFrame, meter: str, width: int) -> DataFrame:
    """Vectors of one meter of exactly ``width`` slots without NaN."""
    v = make_vectors(df.where(F.col("meter") == meter))
    return v.where((F.col("size") == width) & ~F.exists("vector", lambda x: F.isnan(x)))


def fit_pca(vectors: DataFrame, k: int) -> PCAModel:
    return pca("features", "pca", k=k).fit(vectors.withColumn("features", array_to_vector("vector")))


def project(vectors: DataFrame, k: int = 3) -> DataFrame:
    """Uncentred projection on the top ``k`` principal components of the same vectors."""
    rows = vectors.select("vec_id", "vector").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_pca(rows, k)
    finally:
        rows.unpersist()
    out = model.transform(vectors.select("vec_id", array_to_vector("vector").alias("features")))
    return out.select("vec_id", vector_to_array("pca").alias("pca"))


def components(vectors: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` unit eigenvectors of the covariance matrix with each one's share of
    the total variance. The fit aggregates a width x width matrix across the
    cluster; only that matrix reaches the driver."""
    model = fit_pca(vectors.select("vector"), k)
    pc = model.pc.toArray()
    explained = model.explainedVariance.toArray()
    rows = [(i, float(explained[i]), [float(x) for x in pc[:, i]]) for i in range(pc.shape[1])]
    return vectors.sparkSession.createDataFrame(rows, "component int, explained double, vector array<double>")


def train_pca_forest(df: DataFrame, meter: str, width: int, model_path: str, k: int = 10) -> DataFrame:
    """Forest of 10 depth-5 Gini trees on the top ``k`` components of one meter's vectors.

    PCA, like the trees, is fitted on the training part of the keyed split by
    ``vec_id``; the label dictionary on all labelled vectors.
    """
    rows = meter_vectors(df.where(F.col("label").isNotNull()), meter, width)
    rows = rows.select(
        "vec_id",
        F.col("label").cast("double").alias("label"),
        array_to_vector("vector").alias("raw_features"),
        holdout_flag("vec_id").alias("holdout"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_model = fit_label_index(rows, "label")
        pipeline = Pipeline(
            stages=[
                label_model,
                pca("raw_features", "features", k=min(k, width)),
                learners.forest(num_trees=10, max_depth=5),
            ]
        )
        model = pipeline.fit(rows.where(~F.col("holdout")))
        save_model(model, model_path)
        scored = model.transform(rows.where(F.col("holdout")))
        report = metrics.holdout_accuracy(scored, num_classes=len(label_model.labels))
        return metrics.materialize(report.select("total", "correct", "accuracy", "majority_share"))
    finally:
        rows.unpersist()


def writable(df: DataFrame) -> Column:
    """Rows that can be written: a label, values without NaN, and for sparse rows one
    index per value."""
    vals, idx = F.col("values"), F.col("indices")
    return (
        F.col("label").isNotNull()
        & vals.isNotNull()
        & ~F.exists(vals, lambda x: x.isNull() | F.isnan(x))
        & (idx.isNull() | (F.size(idx) == F.size(vals)))
    )


def to_libsvm(df: DataFrame, text_path: str, quarantine_path: str) -> DataFrame:
    """Write each writable row as a LIBSVM line (dense rows write every slot, sparse
    rows their stored entries) and the other rows to quarantine. Returns
    ``vec_id, text, entries``."""
    ok = writable(df)
    good = df.where(ok).select(
        "vec_id", libsvm_text("label", "indices", "values").alias("text"), F.size("values").alias("entries")
    )
    good.select("text").write.mode("overwrite").text(text_path)
    df.where(~ok | ok.isNull()).write.mode("overwrite").parquet(quarantine_path)
    return good


# ---------------------------------------------------------------- jobs over a tables folder


def sensor_make_vectors(spark: SparkSession, tables: str) -> DataFrame:
    return make_vectors(sensors(spark, tables)).select("vec_id", "vector")


def sensor_pca_project(spark: SparkSession, tables: str) -> DataFrame:
    return project(meter_vectors(sensors(spark, tables), "A", 36), k=3)


def sensor_pca_components(spark: SparkSession, tables: str) -> DataFrame:
    return components(meter_vectors(sensors(spark, tables), "A", 36), k=3)


def sensor_meter_forest_train(spark: SparkSession, tables: str) -> DataFrame:
    path = storage.new_run(spark, "models", "meter_d_pca_forest", tables)
    return train_pca_forest(sensors(spark, tables), "D", 42, path, k=10)


def sensor_libsvm_write(spark: SparkSession, tables: str) -> DataFrame:
    text = storage.new_run(spark, "text", "sensor_libsvm", tables)
    quarantine = storage.new_run(spark, "quarantine", "sensor_libsvm", tables)
    return to_libsvm(sensors(spark, tables), text, quarantine)
