"""Profiles that guide cleaning and training: missing values, label leaks,
split thresholds, per-group quantiles, copies and a one-row preview.

Each profile is a small number of aggregates. Wide per-column statistics are
computed in one pass and turned into rows afterwards, and per-group
statistics use mergeable partial aggregates, so a dominant group does not
concentrate its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from tablefit.operators.clean import one_per_key
from tablefit.operators.metrics import ratio


# What a value is in a profile of missing values.
KNOWN, NULL, NAN, NA_TEXT = range(4)


def _missing_kind(f: StructField) -> Column:
    """``NULL``, ``NAN`` (floating columns), ``NA_TEXT`` ('NA' when trimmed, any case) or ``KNOWN``, as a small number."""
    c = F.col(f.name)
    kind = F.when(c.isNull(), NULL)
    if isinstance(f.dataType, (DoubleType, FloatType)):
        kind = kind.when(F.isnan(c), NAN)
    if isinstance(f.dataType, StringType):
        kind = kind.when(F.upper(F.trim(c)) == "NA", NA_TEXT)
    return kind.otherwise(KNOWN).cast("tinyint")


def missing_value_profile(df: DataFrame, rows_label: str = "rows", key: str | None = None) -> DataFrame:
    """Per column: nulls, NaNs (floating columns), 'NA' texts (trimmed, any case) and
    their share of the rows, from one aggregate over ``df``.

    With ``key``, copies of a row, which are equal in ``key``, count once. To
    find them, only the key and the kinds of missing values are moved.
    """
    kinds = F.array(*[_missing_kind(f) for f in df.schema.fields]).alias("_kinds")
    marked = df.select(kinds) if key is None else one_per_key(df.select(key, kinds), key)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i in range(len(df.columns)):
        for name, kind in (("n", NULL), ("x", NAN), ("t", NA_TEXT)):
            aggs.append(F.count_if(F.col("_kinds")[i] == kind).alias(f"{name}{i}"))
    agg = marked.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"x{i}").alias("nans"),
                F.col(f"t{i}").alias("na_text"),
                F.col("_rows").alias(rows_label),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    out = agg.select(F.inline(rows))
    return out.withColumn(
        "missing_share", ratio(F.col("nulls") + F.col("nans") + F.col("na_text"), F.col(rows_label))
    )


def _long_values(df: DataFrame, features: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (row, feature): ``feature`` name and ``value`` as a double."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*extra, F.inline(pairs))


def running_totals(df: DataFrame, group: str, order: str, cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` (sum of ``c`` over rows of the same ``group`` with ``order`` at or
    below this row's) and ``all_<c>`` (the group's total) for each column ``c``.

    Exact prefix sums that never put a whole group in one task. Each group's
    ``order`` values are cut into ``buckets`` ranges at approximate quantiles
    (a table of groups x buckets, computed once and broadcast); running sums
    are taken within each (group, range) window, and the totals of the
    earlier ranges of the group are added back.
    """
    spark = df.sparkSession
    n = buckets or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cols = list(cols)
    probs = [i / n for i in range(1, n)]
    cuts = df.groupBy(group).agg(F.percentile_approx(order, probs, 10000).alias("_cuts")).collect()
    cut_table = spark.createDataFrame(
        [(r[group], [float(v) for v in (r["_cuts"] or [])]) for r in cuts],
        StructType([df.schema[group], StructField("_cuts", ArrayType(DoubleType()), False)]),
    )
    bucketed = df.join(F.broadcast(cut_table), group).withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda b: b < F.col(order)))
    ).drop("_cuts")
    within = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select(*df.columns, "_bucket", *[F.sum(c).over(within).alias(f"_local_{c}") for c in cols])
    per_bucket = bucketed.groupBy(group, "_bucket").agg(*[F.sum(c).alias(f"_part_{c}") for c in cols])
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = per_bucket.select(
        group,
        "_bucket",
        *[F.coalesce(F.sum(f"_part_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols],
        *[F.sum(f"_part_{c}").over(whole).alias(f"all_{c}") for c in cols],
    )
    joined = local.join(F.broadcast(offsets), [group, "_bucket"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols],
        *[F.col(f"all_{c}") for c in cols],
    )


def label_leak_scan(df: DataFrame, features: Sequence[str], label: str, leak_at: float = 0.99) -> DataFrame:
    """For each feature, the best accuracy of a one-threshold rule on it alone.

    Rules are 'positive when feature > t' and 'positive when feature <= t';
    ``label`` is 1 for positive. Rows are first reduced to counts per
    (feature, value); distributed running sums over the sorted distinct
    values then give every threshold's accuracy, so no task holds a whole
    feature and the work grows with distinct values, not with rows.
    """
    long = _long_values(df, features, [label])
    per_value = long.groupBy("feature", "value").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    # The (feature, value) counts feed three passes; keep them while the
    # one-row-per-feature result is computed.
    per_value = per_value.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = _best_rules(running_totals(per_value, "feature", "value", ["pos", "neg"]), leak_at).collect()
    finally:
        per_value.unpersist()
    schema = StructType(
        [
            StructField("feature", StringType(), False),
            StructField("best_accuracy", DoubleType(), True),
            StructField("best_threshold", DoubleType(), True),
            StructField("leak", BooleanType(), True),
        ]
    )
    return df.sparkSession.createDataFrame([tuple(r) for r in result], schema)


def _best_rules(scored: DataFrame, leak_at: float) -> DataFrame:
    n = F.col("all_pos") + F.col("all_neg")
    scored = scored.select(
        "feature",
        "value",
        ((F.col("cum_neg") + F.col("all_pos") - F.col("cum_pos")) / n).alias("acc_above"),
        ((F.col("cum_pos") + F.col("all_neg") - F.col("cum_neg")) / n).alias("acc_below"),
    )
    best = scored.groupBy("feature").agg(
        F.max("acc_above").alias("best_above"),
        F.max("acc_below").alias("best_below"),
        F.min_by("value", F.struct(-F.col("acc_above"), F.col("value"))).alias("t_above"),
        F.min_by("value", F.struct(-F.col("acc_below"), F.col("value"))).alias("t_below"),
    )
    best_acc = F.greatest("best_above", "best_below")
    return best.select(
        "feature",
        best_acc.alias("best_accuracy"),
        F.when(F.col("best_above") >= F.col("best_below"), F.col("t_above"))
        .otherwise(F.col("t_below"))
        .alias("best_threshold"),
        (best_acc >= F.lit(leak_at)).alias("leak"),
    )


def bin_edges(df: DataFrame, features: Sequence[str], bins: int = 32, accuracy: int = 10000) -> DataFrame:
    """Candidate split thresholds per feature: ``bins - 1`` approximate quantiles, in cut order.

    A value that many rows share is the edge of several cuts. Quantiles come
    from sketches that are merged across tasks (relative rank error 1/accuracy).
    """
    values = _long_values(df, features).where(F.col("value").isNotNull() & ~F.isnan("value"))
    probs = [i / bins for i in range(1, bins)]
    quantiles = values.groupBy("feature").agg(F.percentile_approx("value", probs, accuracy).alias("q"))
    return quantiles.select("feature", F.posexplode("q").alias("pos", "edge")).select(
        "feature", (F.col("pos") + 1).cast("int").alias("cut"), "edge"
    )


def quantiles_by_group(
    df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``group``, ignoring null and NaN.

    ``percentile_approx`` keeps a small sketch per group in each task and
    merges sketches after the shuffle, so a group with a large share of the
    rows costs one sketch per task rather than all its rows in one place.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    agg = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.col(value), list(probs), accuracy).alias("_q"),
    )
    return agg.select(group, "rows", *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)])


def copy_groups(df: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """Groups of exactly equal texts held by two or more keys.

    Texts are compared through their SHA-256 digest, computed before the
    shuffle, so only (key, digest, label) rows move between tasks; group
    statistics are combinable, so a very common text costs one partial row
    per task.
    """
    rows = df.where(F.col(text).isNotNull()).select(
        key, F.sha2(F.col(text), 256).alias("_digest"), F.col(label).alias("_label")
    )
    rows = rows.dropDuplicates([key])
    groups = rows.groupBy("_digest").agg(
        F.min(key).alias(f"first_{key}"),
        F.count(F.lit(1)).alias("docs"),
        F.count("_label").alias("labelled"),
        (F.coalesce(F.max("_label") == 1.0, F.lit(False)) & F.coalesce(F.min("_label") == 0.0, F.lit(False))).alias(
            "labels_disagree"
        ),
    )
    return groups.where(F.col("docs") >= 2).drop("_digest")


def column_preview(df: DataFrame, key: str) -> DataFrame:
    """Position, name, type and the value as text of every column, for the row with
    the smallest ``key``. The row is found by a top-1, without sorting the table."""
    first = df.orderBy(key).limit(1)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("name"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f.name).cast("string").alias("value"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return first.select(F.inline(entries))
