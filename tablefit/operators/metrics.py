"""Evaluation of scored rows.

Every metric is one aggregate: Spark computes partial counts in each task and
merges them after a single small shuffle, instead of one job per number.
Ratios are null when there are no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def accuracy_error(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """accuracy, error and both as percents."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_c(label) == _c(prediction)).alias("correct"),
    )
    acc = ratio(F.col("correct"), F.col("total"))
    return agg.select(
        acc.alias("accuracy"),
        (F.lit(1.0) - acc).alias("error"),
        (acc * 100).alias("accuracy_percent"),
        ((F.lit(1.0) - acc) * 100).alias("error_percent"),
    )


def outcome_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """total, correct, wrong and the two ratios."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_c(label) == _c(prediction)).alias("correct"),
    )
    wrong = F.col("total") - F.col("correct")
    return agg.select(
        "total",
        "correct",
        wrong.alias("wrong"),
        ratio(F.col("correct"), F.col("total")).alias("ratio_correct"),
        ratio(wrong, F.col("total")).alias("ratio_wrong"),
    )


def _confusion_counts(label: Column, prediction: Column, positive: float) -> list[Column]:
    pos = F.lit(float(positive))
    return [
        F.count_if((prediction == pos) & (label == pos)).alias("n_tp"),
        F.count_if((prediction == pos) & (label != pos)).alias("n_fp"),
        F.count_if((prediction == label) & (label != pos)).alias("n_tn"),
        F.count_if((prediction != pos) & (label == pos)).alias("n_fn"),
    ]


def _confusion_ratios(total: Column) -> list[Column]:
    return [ratio(F.col(f"n_{c}"), total).alias(c) for c in ("tp", "fp", "tn", "fn")]


def confusion_ratios(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", positive: float = 1.0
) -> DataFrame:
    """The four binary confusion cells, each divided by all scored rows (not per-class rates)."""
    agg = scored.agg(F.count(F.lit(1)).alias("total"), *_confusion_counts(_c(label), _c(prediction), positive))
    return agg.select(*_confusion_ratios(F.col("total")))


def holdout_summary(
    scored: DataFrame, label: str = "label_index", prediction: str = "prediction", positive: float = 1.0
) -> DataFrame:
    """total, correct, wrong, accuracy, error and the four confusion ratios, in one pass."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_c(label) == _c(prediction)).alias("correct"),
        *_confusion_counts(_c(label), _c(prediction), positive),
    )
    total = F.col("total")
    wrong = total - F.col("correct")
    return agg.select(
        "total",
        "correct",
        wrong.alias("wrong"),
        ratio(F.col("correct"), total).alias("accuracy"),
        ratio(wrong, total).alias("error"),
        *_confusion_ratios(total),
    )


def holdout_accuracy(
    scored: DataFrame,
    label: str = "label_index",
    prediction: str = "prediction",
    num_classes: int | None = None,
) -> DataFrame:
    """total, correct, accuracy, error, error_percent and, given the class count,
    majority_share (share of the commonest label), all in one pass."""
    cols = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(_c(label) == _c(prediction)).alias("correct"),
    ]
    if num_classes:
        cols += [F.count_if(_c(label) == F.lit(float(k))).alias(f"n_class_{k}") for k in range(num_classes)]
    agg = scored.agg(*cols)
    total = F.col("total")
    acc = ratio(F.col("correct"), total)
    out = [
        "total",
        "correct",
        acc.alias("accuracy"),
        (F.lit(1.0) - acc).alias("error"),
        ((F.lit(1.0) - acc) * 100).alias("error_percent"),
    ]
    if num_classes:
        top = F.greatest(*[F.col(f"n_class_{k}") for k in range(num_classes)]) if num_classes > 1 else F.col("n_class_0")
        out.append(ratio(top, total).alias("majority_share"))
    return agg.select(*out)


def amount_errors(scored: DataFrame, label: str, predictions: Sequence[str]) -> DataFrame:
    """total, rmse and mae of each prediction column, as one row with its name (``model``), in one pass."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for p in predictions:
        miss = _c(p) - _c(label)
        aggs += [F.sqrt(F.avg(miss * miss)).alias(f"rmse_{p}"), F.avg(F.abs(miss)).alias(f"mae_{p}")]
    rows = [
        F.struct(F.lit(p).alias("model"), F.col("total"), F.col(f"rmse_{p}").alias("rmse"), F.col(f"mae_{p}").alias("mae"))
        for p in predictions
    ]
    return scored.agg(*aggs).select(F.inline(F.array(*rows)))


def split_counts(df: DataFrame, part: str = "part", parts: Sequence[str] = ("train", "holdout")) -> DataFrame:
    """Rows in each part; every part appears, with 0 when empty."""
    agg = df.agg(*[F.count_if(F.col(part) == p).alias(f"n{i}") for i, p in enumerate(parts)])
    rows = F.array(*[F.struct(F.lit(p).alias("part"), F.col(f"n{i}").alias("rows")) for i, p in enumerate(parts)])
    return agg.select(F.inline(rows))


def outcome_filter(
    scored: DataFrame,
    correct: bool = False,
    predicted: float | None = None,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Rows predicted right (``correct=True``) or wrong, optionally for one predicted class."""
    cond = (_c(label) == _c(prediction)) == F.lit(bool(correct))
    if predicted is not None:
        cond = cond & (_c(prediction) == F.lit(float(predicted)))
    return scored.where(cond)


def confusion_matrix(scored: DataFrame, label: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """Rows per (label, predicted) pair that occurs."""
    return scored.groupBy(F.col(label).alias("label"), F.col(predicted).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def materialize(report: DataFrame) -> DataFrame:
    """Compute a small report now and return it as a local DataFrame.

    Training jobs call this while their input is still cached, so the
    report does not re-run the input pipeline after the cache is released.
    Use it only for results bounded by classes, features or parts, never by
    rows.
    """
    return report.sparkSession.createDataFrame(report.collect(), report.schema)
