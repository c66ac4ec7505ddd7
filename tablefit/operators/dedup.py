"""Keeping the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest (compared in order).

    Implemented as a grouped ``max`` of each row as a struct that begins with
    ``order``, which Spark aggregates partially in each task before the
    shuffle: a key delivered many times sends one candidate per task, so hot
    keys do not pile up in one task. Rows that are equal in ``order`` are
    compared by their other columns, so the result does not depend on the
    order of arrival; a map, which has no order, cannot be among them. Column
    order of ``df`` is kept.
    """
    keys = list(keys)
    first = [c for c in dict.fromkeys(order) if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in first]
    out = df.groupBy(*keys).agg(F.max(F.struct(*first, *rest)).alias("_best")).select(*keys, "_best.*")
    return out.select(*df.columns)
