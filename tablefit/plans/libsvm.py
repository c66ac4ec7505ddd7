"""Labelled vectors from LIBSVM files: training recipes, scoring and profiles.

Input is the ``libsvm_lines`` table, one row per line of a file named
``<dataset>/train-NNNNN.txt`` or ``<dataset>/test-NNNNN.txt``. Invalid lines
are left out everywhere (see ``tablefit.sources.libsvm``).

Six recipes combine a feature stage with a learner:

- ``indexed_*``: slots with few distinct values become categorical
  (``VectorIndexer``, at most 4 values, or 10 for the forest);
- ``pca_*``: uncentred projection on the top principal components.

and a learner: a depth-5 Gini tree, ten such trees, or logistic regression
(10 iterations, softmax with more than two labels). Each recipe indexes the
label by falling frequency over the dataset's training files, fits every
other stage on the training part of a keyed split by ``line_id``, saves the
fitted pipeline and reports holdout accuracy.
"""

from __future__ import annotations

import contextlib
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.functions.split import holdout_flag
from tablefit.functions.vectors import dense_from_pairs
from tablefit.operators import learners, metrics
from tablefit.operators.features import fit_label_index, label_decoder, pca, vector_indexer
from tablefit.operators.models import load_model, model_width, newest_model, save_model
from tablefit.sources import libsvm
from tablefit.sources.tables import read_table, table_path

TABLE = "libsvm_lines"
RECIPES = ("indexed_tree", "indexed_forest", "indexed_logistic", "pca_tree", "pca_forest", "pca_logistic")
# Principal components kept per dataset; other datasets keep 10.
PCA_COMPONENTS = {"tumor": 5, "vintage": 6}
DEFAULT_COMPONENTS = 10
# Largest distinct-value count of a categorical slot, per learner family.
INDEX_LIMIT = {"tree": 4, "forest": 10, "logistic": 4}
# PCA finishes its fit with an SVD on the driver whose LAPACK routines are not
# safe to run from several threads at once; concurrent fits take turns there.
_PCA_FIT_LOCK = threading.Lock()


def lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, TABLE)


def parsed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines of every file, parsed once and kept as Parquet under the session's
    checkpoint folder (per state of the table's files and code version).

    Every LIBSVM job reads this columnar table instead of validating the text
    again; the write also cuts the lineage back to the text. A folder left
    without Spark's ``_SUCCESS`` marker by an interrupted write is rewritten.
    """
    source = storage.input_state(spark, table_path(tables, TABLE))
    path = storage.job_path(spark, "tables", "libsvm_valid_lines", source)
    with storage.path_lock(path):
        if not storage.path_exists(spark, f"{path}/_SUCCESS"):
            libsvm.valid_lines(lines(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- training sets


def training_set(lines_df: DataFrame, dataset: str) -> tuple[DataFrame, int]:
    """Valid lines of the dataset's training files with a ``raw_features`` vector and a
    ``holdout`` flag, and the vector width (the largest index over those lines)."""
    parsed = libsvm.valid_lines(lines_df, dataset, "train")
    width = libsvm.width_of(parsed)
    rows = libsvm.with_vector(parsed, width).withColumn("holdout", holdout_flag("line_id"))
    return rows.select("line_id", "file_name", "label", "indices", "values", "raw_features", "holdout"), width


def components_for(dataset: str, width: int) -> int:
    """Principal components for a dataset, never more than its width."""
    return min(PCA_COMPONENTS.get(dataset, DEFAULT_COMPONENTS), width)


def recipe_stages(recipe: str, dataset: str, width: int, max_categories: int | None = None, **settings) -> list:
    """Feature stage and learner of a recipe, reading ``raw_features``.

    ``max_categories`` replaces the recipe's limit for categorical slots;
    ``settings`` go to its learner, such as num_trees, max_bins, subset or tol.
    """
    prep, family = recipe.split("_", 1)
    if prep == "indexed":
        limit = max_categories or INDEX_LIMIT[family]
        feature_stage = vector_indexer("raw_features", "features", max_categories=limit)
    elif prep == "pca":
        feature_stage = pca("raw_features", "features", k=components_for(dataset, width))
    else:
        raise ValueError(f"unknown recipe {recipe}")
    if family == "tree":
        learner = learners.tree(**settings)
    elif family == "forest":
        learner = learners.forest(**settings)
    elif family == "logistic":
        learner = learners.logistic(**settings)
    else:
        raise ValueError(f"unknown recipe {recipe}")
    return [feature_stage, learner]


def fit_recipe(rows: DataFrame, recipe: str, dataset: str, width: int, model_path: str,
               label_model: StringIndexerModel | None = None, fit_on: str = "train", **settings) -> PipelineModel:
    """Fit a recipe on the non-holdout rows and save it to ``model_path``.

    The label dictionary comes from all rows of the training files. With
    ``fit_on="all"`` the feature stage sees the holdout too; the learner never
    does. ``settings`` are those of ``recipe_stages``.
    """
    if fit_on not in ("train", "all"):
        raise ValueError(f"fit_on must be train or all, not {fit_on}")
    label_model = label_model or fit_label_index(rows, "label")
    features, learner = recipe_stages(recipe, dataset, width, **settings)
    train = rows.where(~F.col("holdout"))
    with _PCA_FIT_LOCK if recipe.startswith("pca_") else contextlib.nullcontext():
        features = features.fit(rows if fit_on == "all" else train)
    decoder = label_decoder("prediction", "predicted_label", label_model.labels)
    model = Pipeline(stages=[label_model, features, learner, decoder]).fit(train)
    save_model(model, model_path)
    return model


def holdout_scores(rows: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(rows.where(F.col("holdout")))


def train_recipe(lines_df: DataFrame, dataset: str, recipe: str, model_path: str, **settings) -> DataFrame:
    """Train one recipe on one dataset, save it, and report holdout accuracy; ``settings`` as in ``fit_recipe``."""
    rows, width = training_set(lines_df, dataset)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_recipe(rows, recipe, dataset, width, model_path, **settings)
        report = metrics.holdout_accuracy(holdout_scores(rows, model))
        return metrics.materialize(
            report.select(F.lit(dataset).alias("dataset"), "total", "correct", "accuracy", "error", "error_percent")
        )
    finally:
        rows.unpersist()


def recipe_accuracy_matrix(lines_df: DataFrame, model_root: str, datasets: list[str] | None = None,
                           parallelism: int = 4) -> DataFrame:
    """Holdout accuracy of every recipe on every dataset, each model saved in its own folder.

    Fits are independent Spark jobs, submitted from a few driver threads so
    that small fits overlap; each dataset's parsed lines are cached once for
    its six fits.
    """
    if datasets is None:
        datasets = sorted(
            r["dataset"]
            for r in lines_df.select(libsvm.dataset_of("file_name").alias("dataset")).distinct().collect()
        )

    def run_dataset(dataset: str) -> list[DataFrame]:
        rows, width = training_set(lines_df, dataset)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        out = []
        try:
            label_model = fit_label_index(rows, "label")
            k = len(label_model.labels)
            for recipe in RECIPES:
                path = f"{model_root}/{dataset}/{recipe}"
                model = fit_recipe(rows, recipe, dataset, width, path, label_model)
                row = metrics.holdout_accuracy(holdout_scores(rows, model), num_classes=k).first()
                out.append((dataset, recipe, row["total"], row["correct"], row["accuracy"], row["majority_share"]))
        finally:
            rows.unpersist()
        return out

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = [r for chunk in pool.map(run_dataset, datasets) for r in chunk]
    schema = "dataset string, recipe string, total long, correct long, accuracy double, majority_share double"
    return lines_df.sparkSession.createDataFrame(results, schema)


def multiclass_confusion(lines_df: DataFrame, dataset: str, model: PipelineModel) -> DataFrame:
    """Holdout lines per (label, predicted label) pair, both as decimal label text."""
    rows, _ = training_set(lines_df, dataset)
    scored = holdout_scores(rows, model).withColumn("label_text", F.col("label").cast("string"))
    return metrics.confusion_matrix(scored, "label_text", "predicted_label")


# ---------------------------------------------------------------- scoring


def score_lines(lines_df: DataFrame, dataset: str, model: PipelineModel, kind: str = "test",
                on_invalid: str = "skip", extra: tuple[str, ...] = ()) -> DataFrame:
    """Class probabilities, predicted index and decoded label for each valid line.

    The vector width comes from the model. Lines with an index beyond it, or
    with a category value the model never saw, are skipped; with
    ``on_invalid="error"`` they fail the job instead. ``extra`` names further
    columns of the parsed lines to return.
    """
    if on_invalid not in ("skip", "error"):
        raise ValueError(f"on_invalid must be skip or error, not {on_invalid}")
    width = model_width(model)
    for stage in model.stages:
        if isinstance(stage, VectorIndexerModel):
            stage.set(stage.handleInvalid, on_invalid)
    parsed = libsvm.valid_lines(lines_df, dataset, kind)
    fits = F.coalesce(F.array_max("indices"), F.lit(-1)) < F.lit(width)
    if on_invalid == "error":
        message = F.concat(F.lit(f"an index is beyond the model's {width} slots in line "), F.col("line_id").cast("string"))
        fits = F.when(fits, True).otherwise(F.raise_error(message).cast("boolean"))
    rows = libsvm.with_vector(parsed.where(fits), width).withColumnRenamed("label", "line_label")
    scored = model.transform(rows)
    return scored.select(
        "line_id",
        F.col("line_label").alias("label"),
        vector_to_array("probability").alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
        "predicted_label",
        *extra,
    )


def export_lines(lines_df: DataFrame, dataset: str, kind: str, path: str, width: int | None = None) -> None:
    """Write a dataset's valid lines of one kind as LIBSVM text files under ``path``;
    with ``width``, only lines that fit it."""
    parsed = libsvm.valid_lines(lines_df, dataset, kind)
    if width is not None:
        parsed = parsed.where(F.coalesce(F.array_max("indices"), F.lit(-1)) < F.lit(width))
    libsvm.write_text(parsed.select(libsvm.to_text(parsed).alias("text")), path)


def score_files(spark: SparkSession, path: str, model: PipelineModel) -> DataFrame:
    """Score LIBSVM files read with Spark's LIBSVM source at the model's width.

    Lines with a category value the model never saw are skipped. Each row
    keeps its source file, the label as written, class probabilities, the
    predicted index and the decoded label.
    """
    width = model_width(model)
    for stage in model.stages:
        if isinstance(stage, VectorIndexerModel):
            stage.set(stage.handleInvalid, "skip")
    rows = libsvm.read_files(spark, path, width).select(
        F.input_file_name().alias("file"),
        F.col("label").alias("line_label"),
        F.col("features").alias("raw_features"),
    )
    scored = model.transform(rows)
    return scored.select(
        "file",
        F.col("line_label").alias("label"),
        vector_to_array("probability").alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
        "predicted_label",
    )


def fit_all_lines(lines_df: DataFrame, dataset: str, learner) -> DataFrame:
    """Fit ``learner`` on every valid line of the dataset's training files (no holdout)
    and return each line's label index, class probabilities and prediction."""
    parsed = libsvm.valid_lines(lines_df, dataset, "train")
    width = libsvm.width_of(parsed)
    rows = libsvm.with_vector(parsed, width, "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_model = fit_label_index(rows, "label")
        indexed = label_model.transform(rows)
        model = learner.fit(indexed)
    finally:
        rows.unpersist()
    scored = model.transform(label_model.transform(libsvm.with_vector(parsed, width, "features")))
    return scored.select(
        "line_id",
        "label_index",
        vector_to_array("probability").alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


# ---------------------------------------------------------------- profiles


def read_dataset(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Valid lines of every file of a dataset, with ``size`` = the largest index over them."""
    parsed = libsvm.valid_lines(lines_df, dataset)
    width = libsvm.width_of(parsed)
    return parsed.select("line_id", "file_name", "label", F.lit(width).alias("size"), "indices", "values")


def _widths(parsed: DataFrame) -> DataFrame:
    """Width per dataset: one row per dataset."""
    return parsed.groupBy("dataset").agg((F.max(F.array_max("indices")) + 1).alias("width"))


def with_dataset_dense(parsed: DataFrame) -> DataFrame:
    """Add ``dense``: each line as a dense array of its dataset's width.

    The width table has one row per dataset, so the join broadcasts it.
    """
    widths = F.broadcast(_widths(parsed))
    joined = parsed.join(widths, "dataset")
    return joined.withColumn("dense", dense_from_pairs(F.col("width"), "indices", "values"))


def _slot_values(parsed_train: DataFrame) -> DataFrame:
    dense = with_dataset_dense(parsed_train)
    exploded = dense.select("dataset", F.posexplode("dense").alias("pos", "value"))
    # 0 and -0 are one value.
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))
    return exploded.select("dataset", (F.col("pos") + 1).alias("slot"), value.alias("value"))


def slot_category_profile(lines_df: DataFrame) -> DataFrame:
    """Distinct values, min and max of each slot of each dataset's training lines, and
    whether the slot counts as categorical at limits 4 and 10.

    Distinct (dataset, slot, value) triples are found first, combining
    duplicates in each task, then counted per slot.
    """
    train = libsvm.valid_lines(lines_df).where(F.col("kind") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_value = _slot_values(train).groupBy("dataset", "slot", "value").agg(F.count(F.lit(1)).alias("n"))
        prof = per_value.groupBy("dataset", "slot").agg(
            F.count(F.lit(1)).alias("distinct"), F.min("value").alias("min"), F.max("value").alias("max")
        )
        report = prof.select(
            "dataset",
            F.col("slot").cast("int").alias("slot"),
            "distinct",
            "min",
            "max",
            (F.col("distinct") <= 4).alias("categorical_4"),
            (F.col("distinct") <= 10).alias("categorical_10"),
        )
        # One row per dataset and slot: small, computed while the lines are cached.
        return metrics.materialize(report)
    finally:
        train.unpersist()


def approx_slot_cardinality(lines_df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct values per slot from a mergeable HLL sketch per slot.

    Sketches are built in each task and merged, so cost is one pass with a
    few kilobytes of state per slot, whatever the row count. Small counts
    are exact: the sketch keeps individual values until it holds many.
    """
    train = libsvm.valid_lines(lines_df).where(F.col("kind") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        est = _slot_values(train).groupBy("dataset", "slot").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("value").cast("string"), lg_k)).alias("approx_distinct")
        )
        report = est.select(
            "dataset",
            F.col("slot").cast("int").alias("slot"),
            F.col("approx_distinct").cast("long").alias("approx_distinct"),
            (F.col("approx_distinct") <= 4).alias("categorical_4"),
            (F.col("approx_distinct") <= 10).alias("categorical_10"),
        )
        return metrics.materialize(report)
    finally:
        train.unpersist()


def label_distribution(lines_df: DataFrame) -> DataFrame:
    """Lines per label for every dataset and file kind, with each label's share."""
    parsed = libsvm.valid_lines(lines_df)
    counts = parsed.groupBy("dataset", "kind", "label").agg(F.count(F.lit(1)).alias("lines"))
    group = Window.partitionBy("dataset", "kind")
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(group))


def train_test_overlap(lines_df: DataFrame) -> DataFrame:
    """Per dataset: test lines, how many equal a training line (label and vector),
    and how many share a training line's vector under another label.

    Training lines are reduced to one row per distinct vector with its set
    of labels (bounded by the class count) before the join, so a vector
    repeated many times costs one row.
    """
    lines = libsvm.valid_lines(lines_df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed = with_dataset_dense(lines)
        train = (
            parsed.where(F.col("kind") == "train")
            .groupBy("dataset", "dense")
            .agg(F.collect_set("label").alias("train_labels"))
        )
        test = parsed.where(F.col("kind") == "test").select("dataset", "line_id", "label", "dense")
        joined = test.join(train, ["dataset", "dense"], "left")
        agg = joined.groupBy("dataset").agg(
            F.count(F.lit(1)).alias("test_lines"),
            F.count_if(F.coalesce(F.array_contains("train_labels", F.col("label")), F.lit(False))).alias("shared"),
            F.count_if(
                F.coalesce(F.exists("train_labels", lambda l: l != F.col("label")), F.lit(False))
            ).alias("conflicting"),
        )
        report = agg.select(
            "dataset",
            "test_lines",
            "shared",
            metrics.ratio(F.col("shared"), F.col("test_lines")).alias("shared_share"),
            "conflicting",
        )
        # One row per dataset, computed while the parsed lines are cached.
        return metrics.materialize(report)
    finally:
        lines.unpersist()


def scoring_input_drift(lines_df: DataFrame, dataset: str, max_categories: int = 4) -> DataFrame:
    """Test lines a model trained on the dataset's training lines could not take.

    Reasons: ``too_wide`` (an index beyond the training width) and
    ``unseen_category`` (a value of a categorical slot never seen in
    training; absent slots read as 0). The categorical slots and their
    values form a table of at most width x max_categories rows.
    """
    train = libsvm.valid_lines(lines_df, dataset, "train")
    width = libsvm.width_of(train)
    train_values = libsvm.with_dense(train, width).select(F.posexplode("dense").alias("slot", "value"))
    train_values = train_values.withColumn("value", F.when(F.col("value") == 0, 0.0).otherwise(F.col("value")))
    distinct = train_values.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("n"))
    # Value sets are gathered only for slots already known to be categorical,
    # so no set holds more than max_categories values.
    small = distinct.groupBy("slot").agg(F.count(F.lit(1)).alias("distinct")).where(
        F.col("distinct") <= max_categories
    )
    categorical = (
        distinct.join(small.select("slot"), "slot")
        .groupBy("slot")
        .agg(F.collect_set("value").alias("seen"))
    )

    test = libsvm.valid_lines(lines_df, dataset, "test")
    too_wide = F.coalesce(F.array_max("indices"), F.lit(-1)) >= F.lit(width)
    test_values = libsvm.with_dense(test, width).select(
        "line_id", F.posexplode("dense").alias("slot", "value")
    )
    unseen = (
        test_values.join(categorical, "slot")
        .where(~F.array_contains("seen", F.when(F.col("value") == 0, 0.0).otherwise(F.col("value"))))
        .select("line_id")
        .distinct()
        .select(F.lit("unseen_category").alias("reason"), "line_id")
    )
    wide = test.where(too_wide).select(F.lit("too_wide").alias("reason"), "line_id")
    return (
        wide.unionByName(unseen)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("example_line_id"))
    )


def vector_index_lines(lines_df: DataFrame, dataset: str, max_categories: int = 4) -> DataFrame:
    """Training lines with small-cardinality slots recoded as categories."""
    parsed = libsvm.valid_lines(lines_df, dataset, "train")
    width = libsvm.width_of(parsed)
    rows = libsvm.with_vector(parsed, width)
    model = vector_indexer("raw_features", "features", max_categories=max_categories).fit(rows)
    return model.transform(rows).select("line_id", vector_to_array("features").alias("features"))


def changed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """lines in ``before`` by dataset, and changed: those that ``after`` lacks, by label, indices and values with repeats counted."""
    line = ["dataset", "label", "indices", "values"]
    b = before.groupBy(*line).agg(F.count(F.lit(1)).alias("nb"))
    a = after.groupBy(*line).agg(F.count(F.lit(1)).alias("na"))
    missing = F.greatest(F.col("nb") - F.coalesce("na", F.lit(0)), F.lit(0))
    return b.join(a, line, "left").groupBy("dataset").agg(F.sum("nb").alias("lines"), F.sum(missing).alias("changed"))


def roundtrip_check(lines_df: DataFrame, out_path: str) -> DataFrame:
    """Write every dataset's valid lines as LIBSVM text, read the text again, and count lines that changed.

    A line is changed when its label, indices and values occur fewer times
    after the trip, so a written zero that is lost counts. The text is read as
    lines of the table are, as Spark's LIBSVM source leaves out written zeros.
    """
    parsed = libsvm.valid_lines(lines_df)
    text = parsed.select("dataset", libsvm.to_text(parsed).alias("text"))
    libsvm.write_text(text, out_path, partition_by="dataset")
    written = lines_df.sparkSession.read.schema("value string, dataset string").text(out_path)
    return changed_lines(parsed, libsvm.parse_lines(written, "value"))


# ---------------------------------------------------------------- jobs over a tables folder


def _train_job(dataset: str, recipe: str):
    def job(spark: SparkSession, tables: str) -> DataFrame:
        path = storage.new_run(spark, "models", f"libsvm_{dataset}_{recipe}", tables)
        return train_recipe(parsed_lines(spark, tables), dataset, recipe, path)

    return job


def recipe_model(spark: SparkSession, tables: str, dataset: str, recipe: str) -> PipelineModel:
    """The saved model of a recipe on a dataset, trained first when it is not there yet."""
    train = _train_job(dataset, recipe)
    return load_model(spark, newest_model(spark, f"libsvm_{dataset}_{recipe}", tables, lambda: train(spark, tables)))


def libsvm_indexed_tree_train(spark: SparkSession, tables: str) -> DataFrame:
    return _train_job("tumor", "indexed_tree")(spark, tables)


def libsvm_indexed_forest_train(spark: SparkSession, tables: str) -> DataFrame:
    return _train_job("tumor", "indexed_forest")(spark, tables)


def libsvm_indexed_logistic_train(spark: SparkSession, tables: str) -> DataFrame:
    return _train_job("tumor", "indexed_logistic")(spark, tables)


def libsvm_pca_tree_train(spark: SparkSession, tables: str) -> DataFrame:
    return _train_job("tumor", "pca_tree")(spark, tables)


def libsvm_pca_forest_train(spark: SparkSession, tables: str) -> DataFrame:
    return _train_job("tumor", "pca_forest")(spark, tables)


def libsvm_pca_logistic_train(spark: SparkSession, tables: str) -> DataFrame:
    return _train_job("tumor", "pca_logistic")(spark, tables)


def libsvm_model_score(spark: SparkSession, tables: str) -> DataFrame:
    model = recipe_model(spark, tables, "tumor", "indexed_tree")
    return score_lines(parsed_lines(spark, tables), "tumor", model)


def libsvm_multiclass_confusion(spark: SparkSession, tables: str) -> DataFrame:
    model = recipe_model(spark, tables, "heart", "indexed_tree")
    return multiclass_confusion(parsed_lines(spark, tables), "heart", model)


def libsvm_recipe_matrix(spark: SparkSession, tables: str) -> DataFrame:
    root = storage.new_run(spark, "models", "libsvm_matrix", tables)
    return recipe_accuracy_matrix(parsed_lines(spark, tables), root)


def libsvm_decision_tree(spark: SparkSession, tables: str) -> DataFrame:
    return fit_all_lines(parsed_lines(spark, tables), "tumor", learners.tree(max_depth=5, max_bins=32))


def libsvm_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    return fit_all_lines(parsed_lines(spark, tables), "tumor", learners.forest(num_trees=10, max_depth=5, subset="sqrt"))


def libsvm_logistic_binary(spark: SparkSession, tables: str) -> DataFrame:
    return fit_all_lines(parsed_lines(spark, tables), "tumor", learners.logistic(max_iter=10, tol=1e-6))


def libsvm_logistic_multiclass(spark: SparkSession, tables: str) -> DataFrame:
    return fit_all_lines(parsed_lines(spark, tables), "heart", learners.logistic(max_iter=10))


def libsvm_read(spark: SparkSession, tables: str) -> DataFrame:
    return read_dataset(parsed_lines(spark, tables), "lung")


def libsvm_line_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid lines with their first failing check, also written to a quarantine table."""
    bad = libsvm.invalid_lines(lines(spark, tables))
    path = storage.new_run(spark, "quarantine", "libsvm_lines", tables)
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def libsvm_vector_index(spark: SparkSession, tables: str) -> DataFrame:
    return vector_index_lines(parsed_lines(spark, tables), "heart", 4)


def libsvm_label_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return label_distribution(parsed_lines(spark, tables))


def libsvm_slot_profile(spark: SparkSession, tables: str) -> DataFrame:
    return slot_category_profile(parsed_lines(spark, tables))


def libsvm_approx_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    return approx_slot_cardinality(parsed_lines(spark, tables))


def libsvm_train_test_overlap(spark: SparkSession, tables: str) -> DataFrame:
    return train_test_overlap(parsed_lines(spark, tables))


def libsvm_scoring_drift(spark: SparkSession, tables: str) -> DataFrame:
    return scoring_input_drift(parsed_lines(spark, tables), "heart", 4)


def libsvm_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    return roundtrip_check(parsed_lines(spark, tables), storage.run_path(spark, "text", "libsvm_roundtrip"))



def libsvm_file_score(spark: SparkSession, tables: str) -> DataFrame:
    """Export the tumour test lines as LIBSVM files and score the files with the saved
    indexed-tree model, as a deployment that receives files would."""
    model = recipe_model(spark, tables, "tumor", "indexed_tree")
    path = storage.run_path(spark, "text", "libsvm_tumor_test")
    export_lines(parsed_lines(spark, tables), "tumor", "test", path, model_width(model))
    return score_files(spark, path, model)
