"""How observations change: every delivered version of a day, and how a year's measurements differ from earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefit import storage
from tablefit.operators.dedup import latest_per_key
from tablefit.plans.weather import (
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    observation_schema,
    split_quarantine,
    weather,
)
from tablefit.plans.weather_history import MEASUREMENTS, known, latest_observations
from tablefit.sources.keyed_table import SnapshotTable

VALUES = [c for c in OBSERVATION_COLUMNS if c not in (*OBSERVATION_KEY, "loaded_at")]


def versions(deliveries: DataFrame) -> DataFrame:
    """Number the deliveries of each station and day by arrival, each valid until the next one arrives.

    Of deliveries that arrive at the same moment, the one with the largest obs_id counts.
    """
    each = latest_per_key(deliveries, [*OBSERVATION_KEY, "loaded_at"], ["obs_id"])
    order = Window.partitionBy(*OBSERVATION_KEY).orderBy("loaded_at")
    return each.select(
        *OBSERVATION_KEY,
        F.row_number().over(order).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(order).alias("valid_to"),
        *VALUES,
    )


def merge_versions(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Merge a delivery of observations into the history at ``table_path``, also when it arrives late.

    Rows with unreadable dates go to ``quarantine_path``. Versions are numbered
    anew from all deliveries, so merging the same rows twice changes nothing.
    """
    table = SnapshotTable(raw.sparkSession, table_path)
    good, bad = split_quarantine(raw)
    bad.write.mode("overwrite").parquet(quarantine_path)
    current = table.latest_version()
    if current is not None:
        columns = {f.name: f for f in observation_schema(raw).fields}
        kept = StructType([columns[c] for c in (*OBSERVATION_KEY, *VALUES)]).add("valid_from", "timestamp")
        good = good.unionByName(table.read(kept).withColumnRenamed("valid_from", "loaded_at"))
    table.write(versions(good), 0 if current is None else current + 1)
    return table.read()


def at_time(history: DataFrame, moment) -> DataFrame:
    """The versions that were current at ``moment``: the observation table as it was then."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def yearly_drift(latest: DataFrame) -> DataFrame:
    """Largest gap between the distribution of a measurement in a year and in all earlier years.

    That is the two-sample Kolmogorov-Smirnov distance. Equal values are
    counted before anything is sorted, so a window holds a measurement's
    distinct values, not its rows.
    """
    years = sorted(r["year"] for r in latest.select(F.year("day").alias("year")).distinct().collect())
    columns = [F.struct(F.lit(c).alias("measurement"), known(c).alias("value")) for c in MEASUREMENTS]
    counts = latest.select(F.year("day").alias("of"), F.inline(F.array(*columns))).groupBy("of", "measurement", "value").count()
    later = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y >= F.col("of"))
    own = F.when(F.col("of") == F.col("year"), F.col("count")).otherwise(0)
    sides = (
        counts.withColumn("year", F.explode(later))
        .groupBy("year", "measurement", "value")
        .agg(F.sum(own).alias("own"), F.sum(F.col("count") - own).alias("earlier"))
    )
    group = Window.partitionBy("year", "measurement")
    share = lambda side: F.try_divide(
        F.sum(F.when(F.col("value").isNotNull(), F.col(side))).over(group.orderBy("value")),
        F.sum(F.when(F.col("value").isNotNull(), F.col(side))).over(group),
    )
    count = lambda side, known_ones: F.coalesce(F.sum(F.when(F.col("value").isNotNull() == known_ones, F.col(side))), F.lit(0))
    return (
        sides.withColumn("gap", F.abs(share("own") - share("earlier")))
        .groupBy("year", "measurement")
        .agg(
            count("own", True).alias("known"),
            count("own", False).alias("missing"),
            count("earlier", True).alias("earlier_known"),
            F.max("gap").alias("distance"),
        )
    )


# ---------------------------------------------------------------- jobs over a tables folder


def weather_revision_history(spark: SparkSession, tables: str) -> DataFrame:
    table_path = storage.job_path(spark, "tables", "weather_versions", tables)
    quarantine = storage.new_run(spark, "quarantine", "weather_version_dates", tables)
    return merge_versions(weather(spark, tables), table_path, quarantine)


def weather_yearly_drift(spark: SparkSession, tables: str) -> DataFrame:
    return yearly_drift(latest_observations(weather(spark, tables)))
