"""Reproducible train/holdout split by a hash of the row key.

``randomSplit`` picks different rows when the partitioning changes. Hashing
the key instead makes a row's part depend only on its key: the same in any
session, partitioning or order, and with no shuffle. The bucket is the first
eight hex digits of ``md5('<seed>:<key>')`` read as an integer, modulo 100;
buckets at or above the train share (in percent) form the holdout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 12345
DEFAULT_TRAIN_PERCENT = 70


def split_bucket(key: Column | str, seed: int | str = DEFAULT_SEED, buckets: int = 100) -> Column:
    """Bucket 0..``buckets`` - 1 of a key, from the md5 of ``'<seed>:<key as decimal text>'``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def holdout_flag(
    key: Column | str, seed: int = DEFAULT_SEED, train_percent: int = DEFAULT_TRAIN_PERCENT
) -> Column:
    """True for holdout rows: bucket >= train_percent."""
    return split_bucket(key, seed) >= F.lit(train_percent)


def split_part(
    key: Column | str, seed: int = DEFAULT_SEED, train_percent: int = DEFAULT_TRAIN_PERCENT
) -> Column:
    """'train' or 'holdout' for each row."""
    return F.when(holdout_flag(key, seed, train_percent), F.lit("holdout")).otherwise(F.lit("train"))


def split_rows(
    df: DataFrame,
    key: str | None = None,
    seed: int = DEFAULT_SEED,
    train_percent: int = DEFAULT_TRAIN_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """(train, holdout) parts of ``df``, about ``train_percent`` / rest.

    With a ``key`` the parts come from the keyed hash and are reproducible
    anywhere. Without one, ``randomSplit`` with ``seed`` is used; its parts
    depend on the partitioning, so prefer a key whenever rows have one.
    """
    if key is not None:
        flag = holdout_flag(key, seed, train_percent)
        return df.where(~flag), df.where(flag)
    train, holdout = df.randomSplit([train_percent / 100.0, 1 - train_percent / 100.0], seed=seed)
    return train, holdout
