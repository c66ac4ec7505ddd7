"""Malignancy from cell measurements (``tumor_samples``).

Measurements are scores, mostly 1..10; ``bare_nuclei`` arrives as text with
'?' for unknown. Samples keep their id across re-examinations, so the keyed
split by ``sample_id`` keeps all examinations of a sample on one side.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.functions.split import holdout_flag, split_bucket
from tablefit.operators import learners, metrics
from tablefit.operators.clean import check_features
from tablefit.operators.features import assembler, fit_label_index, label_index_table
from tablefit.operators.models import save_model
from tablefit.sources.tables import read_table

TABLE = "tumor_samples"
# The nine cell scores, in model order.
MEASUREMENTS = [
    "clump_thickness",
    "cell_size",
    "cell_shape",
    "adhesion",
    "epithelial_size",
    "bare_nuclei",
    "bland_chromatin",
    "normal_nucleoli",
    "mitoses",
]
LABEL = "diagnosis"
COLUMNS = ["sample_id", *MEASUREMENTS, LABEL]


def samples(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, TABLE)


def whole_number(text: Column) -> Column:
    """Trimmed text read as an integer; anything else ('?', words, blanks) is null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def typed(raw: DataFrame) -> DataFrame:
    """``bare_nuclei`` as an integer, other columns unchanged, in table order."""
    return raw.select(*[whole_number(F.col(c)).alias(c) if c == "bare_nuclei" else F.col(c) for c in COLUMNS])


def complete_rows(df: DataFrame) -> DataFrame:
    cond = F.col(LABEL).isNotNull()
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def clean_table(raw: DataFrame) -> DataFrame:
    """Typed rows with every measurement and the diagnosis present, each distinct row once.

    Re-examinations with other values stay; scores of 0 stay.
    """
    return complete_rows(typed(raw)).distinct()


def write_clean_table(raw: DataFrame, path: str) -> DataFrame:
    """Write the clean table as Parquet at ``path`` and return it as written."""
    clean_table(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def train_forest(raw: DataFrame, model_path: str, features: list[str] | None = None) -> DataFrame:
    """Ten depth-3 Gini trees predicting the diagnosis; holdout accuracy and error.

    The feature list is checked first: unknown, repeated, non-numeric and
    label columns are rejected before any work starts.
    """
    rows = typed(raw.distinct())
    features = check_features(rows, features or MEASUREMENTS, LABEL)
    rows = complete_rows(rows).withColumn("holdout", holdout_flag("sample_id"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_model = fit_label_index(rows, LABEL)
        pipeline = Pipeline(
            stages=[
                label_model,
                assembler(features, "features"),
                learners.forest(num_trees=10, max_depth=3),
            ]
        )
        model = pipeline.fit(rows.where(~F.col("holdout")))
        save_model(model, model_path)
        scored = model.transform(rows.where(F.col("holdout")))
        return metrics.materialize(metrics.holdout_accuracy(scored).select("total", "correct", "accuracy", "error"))
    finally:
        rows.unpersist()


def review_diagnoses(clean: DataFrame, folds: int = 3) -> DataFrame:
    """Add the ``probability`` of each row's own diagnosis by a forest that never saw that patient.

    Patients are dealt into ``folds`` by their id, and each fold is judged by a
    forest of the others. ``doubtful`` marks probabilities below a half; both
    are null where the other folds lack a diagnosis.
    """
    rows = clean.withColumn("_fold", split_bucket("sample_id", "fold", folds)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged = []
        for fold in range(folds):
            rest, own = rows.where(F.col("_fold") != fold), rows.where(F.col("_fold") == fold)
            probability = F.lit(None).cast("double")
            known = sorted(r[LABEL] for r in rest.select(LABEL).distinct().collect())
            if len(known) > 1:
                index = F.array_position(F.array(*map(F.lit, known)), F.col(LABEL)).cast("int") - 1
                stages = [assembler(MEASUREMENTS, "features"), learners.forest(num_trees=10, max_depth=3)]
                own = Pipeline(stages=stages).fit(rest.withColumn("label_index", index.cast("double"))).transform(own)
                probability = F.get(vector_to_array("probability"), index)
            judged.append(own.select(*clean.columns, probability.alias("probability")))
    finally:
        rows.unpersist()
    return reduce(DataFrame.unionByName, judged).withColumn("doubtful", F.col("probability") < 0.5)


# ---------------------------------------------------------------- jobs over a tables folder


def tumor_table_clean(spark: SparkSession, tables: str) -> DataFrame:
    path = storage.new_run(spark, "tables", "tumor_clean", tables)
    return write_clean_table(samples(spark, tables), path)


def tumor_forest_train(spark: SparkSession, tables: str) -> DataFrame:
    path = storage.new_run(spark, "models", "tumor_forest", tables)
    return train_forest(samples(spark, tables), path)


def tumor_label_index(spark: SparkSession, tables: str) -> DataFrame:
    """Diagnosis labels as decimal text with their row counts and frequency index."""
    raw = samples(spark, tables)
    return label_index_table(raw.select(F.col(LABEL).cast("double").alias(LABEL)), LABEL)


def tumor_diagnosis_review(spark: SparkSession, tables: str) -> DataFrame:
    """All diagnoses with their probabilities; the doubtful ones are also written to a review table."""
    judged = review_diagnoses(clean_table(samples(spark, tables)))
    judged.where("doubtful").write.parquet(storage.new_run(spark, "tables", "tumor_review", tables))
    return judged
