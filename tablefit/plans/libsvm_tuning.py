"""Choosing settings for LIBSVM recipes, and checking what their feature stages may see."""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.functions.split import split_bucket
from tablefit.operators import metrics
from tablefit.operators.features import fit_label_index
from tablefit.plans.libsvm import fit_recipe, holdout_scores, parsed_lines, recipe_stages, training_set
from tablefit.sources import libsvm

FOLDS = 3
TREES, BINS, MAX_CATEGORIES = (5, 10), (20, 32), (4, 10)
FORESTS = list(itertools.product(TREES, BINS))


def _correct(prediction: str) -> Column:
    return F.count_if(F.col(prediction) == F.col("label_index")).alias(prediction)


def fold_correct(train: DataFrame, dataset: str, width: int, fold: int, max_categories: int) -> dict[tuple[int, int], int]:
    """Lines of ``fold`` that forests fitted on the other folds predict right, for each number of trees and bins.

    The slots are indexed once for all forests, which then score the fold in one pass.
    """
    rest, scored, names = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold), {}
    index, _ = recipe_stages("indexed_forest", dataset, width, max_categories=max_categories)
    index = index.fit(rest)
    rest, scored = index.transform(rest), index.transform(scored)
    for trees, bins in FORESTS:
        _, learner = recipe_stages("indexed_forest", dataset, width, num_trees=trees, max_bins=bins)
        name = names[trees, bins] = f"right_{trees}_{bins}"
        learner.setPredictionCol(name).setProbabilityCol(f"probability_{name}").setRawPredictionCol(f"raw_{name}")
        scored = learner.fit(rest).transform(scored)
    right = scored.agg(*map(_correct, names.values())).first()
    return {setting: right[name] for setting, name in names.items()}


def tune_forest(lines_df: DataFrame, dataset: str, model_path: str, parallelism: int = 4) -> DataFrame:
    """Cross-validate every setting on the training lines, then refit the best, save it and test it on the holdout.

    A line's fold depends on its ``line_id`` alone. Of equal accuracies, fewer
    trees win, then fewer bins, then the lower category limit. Folds are
    fitted as separate Spark jobs from a few threads.
    """
    rows, width = training_set(lines_df, dataset)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = fit_label_index(rows, "label")
        train = labels.transform(rows.where(~F.col("holdout"))).withColumn("fold", split_bucket("line_id", "fold", FOLDS))
        lines = train.count()
        jobs = list(itertools.product(range(FOLDS), MAX_CATEGORIES))
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            found = list(pool.map(lambda job: fold_correct(train, dataset, width, *job), jobs))
        right = {
            (*forest, limit): sum(f[forest] for (_, of), f in zip(jobs, found, strict=True) if of == limit)
            for forest in FORESTS
            for limit in MAX_CATEGORIES
        }
        best = min(right, key=lambda setting: (-right[setting], setting))
        trees, bins, limit = best
        model = fit_recipe(
            rows, "indexed_forest", dataset, width, model_path, labels, num_trees=trees, max_bins=bins, max_categories=limit
        )
        accuracy = metrics.holdout_accuracy(holdout_scores(rows, model)).first()["accuracy"]
    finally:
        rows.unpersist()
    table = [
        (*setting, lines, n / lines if lines else None, setting == best, accuracy if setting == best else None)
        for setting, n in sorted(right.items())
    ]
    schema = "trees int, bins int, max_categories int, lines long, cv_accuracy double, chosen boolean, holdout_accuracy double"
    return lines_df.sparkSession.createDataFrame(table, schema)


def compare_feature_scope(lines_df: DataFrame, model_root: str, parallelism: int = 4) -> DataFrame:
    """Holdout lines that trees predict right when their feature stage saw training lines only, or all lines.

    One row for each dataset with training files and each kind of feature
    stage; ``differing`` counts lines on which the two models disagree.
    """
    files = lines_df.select(libsvm.dataset_of("file_name").alias("dataset"), libsvm.kind_of("file_name").alias("kind"))
    datasets = sorted(r["dataset"] for r in files.where("kind = 'train'").select("dataset").distinct().collect())

    def compare(dataset: str) -> list[tuple]:
        rows, width = training_set(lines_df, dataset)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            labels, out = fit_label_index(rows, "label"), []
            for prep in ("indexed", "pca"):
                scored = rows.where(F.col("holdout"))
                for scope in ("train", "all"):
                    path = f"{model_root}/{dataset}/{prep}-{scope}"
                    model = fit_recipe(rows, f"{prep}_tree", dataset, width, path, labels, fit_on=scope)
                    kept = [c for c in scored.columns if c != "label_index"]
                    scored = model.transform(scored.select(*kept))
                    scored = scored.select(*kept, "label_index", F.col("prediction").alias(f"by_{scope}"))
                differing = F.count_if(F.col("by_train") != F.col("by_all"))
                counts = scored.agg(F.count(F.lit(1)), _correct("by_train"), _correct("by_all"), differing).first()
                out.append((dataset, prep, *counts))
        finally:
            rows.unpersist()
        return out

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = [row for found in pool.map(compare, datasets) for row in found]
    schema = "dataset string, prep string, total long, correct_train_fit long, correct_all_fit long, differing long"
    return lines_df.sparkSession.createDataFrame(results, schema)


# ---------------------------------------------------------------- jobs over a tables folder


def libsvm_forest_tuning(spark: SparkSession, tables: str, dataset: str = "rain") -> DataFrame:
    path = storage.new_run(spark, "models", f"libsvm_{dataset}_tuned_forest", tables)
    return tune_forest(parsed_lines(spark, tables), dataset, path)


def feature_scope_check(spark: SparkSession, tables: str) -> DataFrame:
    return compare_feature_scope(parsed_lines(spark, tables), storage.new_run(spark, "models", "libsvm_scope", tables))
