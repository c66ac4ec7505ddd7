"""From raw delimited files to tested models, and what test lines that repeat training lines hide."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.functions.split import holdout_flag
from tablefit.operators import metrics
from tablefit.operators.features import fit_label_index
from tablefit.plans import conversion
from tablefit.plans.libsvm import fit_recipe, holdout_scores, parsed_lines, recipe_model, score_lines
from tablefit.sources import delimited, libsvm

REPORT = (
    "group string, lines long, converted long, usable long, total long, correct long, accuracy double, majority_share double"
)


def group_of(file_name: str) -> Column:
    """The file name up to its last '-', or all of it without one."""
    return F.regexp_replace(file_name, "-[^-]*$", "")


def train_group(rows: DataFrame, group: str, model_path: str) -> tuple:
    """total, correct, accuracy and majority_share on the holdout of a forest fitted on the other lines and saved."""
    rows = rows.withColumn("holdout", holdout_flag("line_id"))
    width = libsvm.width_of(rows)
    rows = libsvm.with_vector(rows, width).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = rows.where("holdout").groupBy("label").count()
        held = labels.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total"), F.max("count").alias("top")).first()
        share = held.top / held.total if held.total else None
        if width == 0 or rows.where("not holdout").isEmpty():
            return held.total, None, None, share
        model = fit_recipe(rows, "indexed_forest", group, width, model_path, fit_label_index(rows, "label"))
        report = metrics.holdout_accuracy(holdout_scores(rows, model)).first()
        return held.total, report.correct, report.accuracy, share
    finally:
        rows.unpersist()


def train_files(files: DataFrame, root: str) -> DataFrame:
    """Convert label-first files, set lines aside that are no valid LIBSVM, and train a forest for each group of files.

    Everything is written below ``root``: the converted text, the valid lines,
    the ``quarantine`` and a model for each group. Returns one row for each group.
    """
    spark = files.sparkSession
    files = files.where(F.col("file_name").endswith(".csv") | F.col("file_name").endswith(".tsv"))
    converted = delimited.delimited_to_libsvm(files)
    delimited.write_per_file(converted, f"{root}/text")
    parsed = libsvm.parse_lines(converted, "text").withColumn("group", group_of("file_name"))
    parsed.withColumn("usable", F.col("reason").isNull()).write.parquet(f"{root}/lines")
    parsed = spark.read.parquet(f"{root}/lines")
    parsed.where("not usable").select("line_id", "file_name", "text", "reason").write.parquet(f"{root}/quarantine")
    raw = files.groupBy(group_of("file_name").alias("group")).agg(F.count("*").alias("lines"))
    kept = parsed.groupBy("group").agg(F.count("*").alias("converted"), F.count_if("usable").alias("usable"))
    counts = raw.join(kept, "group", "left").na.fill(0).orderBy("group").collect()
    usable = parsed.where("usable")
    report = [
        (*row, *train_group(usable.where(F.col("group") == row.group), row.group, f"{root}/models/{row.group}"))
        for row in counts
    ]
    return spark.createDataFrame(report, REPORT)


def seen_accuracy(lines_df: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Accuracy of each dataset's model on test lines that it was fitted on (``seen``) and on others.

    Lines are equal when their labels and vectors are; written zeros and the
    spelling of numbers don't matter.
    """
    entries = F.filter(F.arrays_zip("indices", "values"), lambda e: e["values"] != 0)
    scored = []
    for dataset, model in models.items():
        tested = score_lines(lines_df, dataset, model, extra=("indices", "values"))
        right = (F.col("predicted_label").cast("double") == F.col("label")).alias("right")
        scored.append(tested.select(F.lit(dataset).alias("dataset"), "label", entries.alias("entries"), right))
    fitted = libsvm.valid_lines(lines_df).where((F.col("kind") == "train") & ~holdout_flag("line_id"))
    fitted = fitted.select("dataset", "label", entries.alias("entries")).distinct().withColumn("_seen", F.lit(True))
    # Copies among the test lines are counted before the join, so a line that is repeated often moves once.
    tested = reduce(DataFrame.unionByName, scored).groupBy("dataset", "label", "entries", "right").count()
    found = tested.join(fitted, ["dataset", "label", "entries"], "left")
    sums = found.groupBy("dataset", F.coalesce("_seen", F.lit(False)).alias("seen")).agg(
        F.sum("count").alias("lines"), F.sum(F.when(F.col("right"), F.col("count")).otherwise(0)).alias("correct")
    )
    return sums.withColumn("accuracy", F.col("correct") / F.col("lines"))


# ---------------------------------------------------------------- jobs over a tables folder


def raw_file_training(spark: SparkSession, tables: str) -> DataFrame:
    return train_files(conversion.lines(spark, tables), storage.new_run(spark, "models", "raw_files", tables))


def seen_line_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """``seen_accuracy`` of the saved trees of all datasets that have training and test files."""
    lines_df = parsed_lines(spark, tables)
    kinds = lines_df.where("kind is not null").groupBy("dataset").agg(F.count_distinct("kind").alias("kinds"))
    datasets = sorted(r.dataset for r in kinds.where("kinds = 2").collect())
    return seen_accuracy(lines_df, {d: recipe_model(spark, tables, d, "indexed_tree") for d in datasets})
