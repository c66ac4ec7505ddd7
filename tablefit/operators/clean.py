"""Row and column cleaning before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` in the order given; Catalyst prunes the rest at the scan."""
    return df.select(*cols)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, among ``subset`` (all columns if None)."""
    return df.na.drop("any", subset=list(subset) if subset is not None else None)


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with an equal key are exact copies.

    ``dropDuplicates`` aggregates partially before the shuffle, so a key
    repeated many times costs one row per task, not one per copy.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def complete(df: DataFrame, cols: Sequence[str]) -> F.Column:
    """Condition: none of ``cols`` is null, and none of the floating ones is NaN."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            cond = cond & ~F.isnan(F.col(c))
    return cond


def check_features(df: DataFrame, features: Sequence[str], label: str | None = None) -> list[str]:
    """Validate a feature list before building a pipeline.

    Rejects unknown, repeated and non-numeric columns, and the label itself,
    so that a mistyped list fails at once instead of deep inside a fit.
    """
    names = {f.name: f.dataType for f in df.schema.fields}
    seen: set[str] = set()
    for f in features:
        if f not in names:
            raise ValueError(f"unknown feature column: {f}")
        if f in seen:
            raise ValueError(f"feature listed twice: {f}")
        if label is not None and f == label:
            raise ValueError(f"the label cannot be a feature: {f}")
        if not isinstance(names[f], NumericType):
            raise ValueError(f"feature {f} is not numeric ({names[f].simpleString()})")
        seen.add(f)
    return list(features)
