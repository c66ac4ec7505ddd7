"""Weather observations as a stream: keeping the clean table current, and
tracking a saved model's accuracy per observation day.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from tablefit.functions.text import yes_no
from tablefit.operators.clean import complete
from tablefit.operators.dedup import latest_per_key
from tablefit.plans import weather as weather_plan
from tablefit.sources.keyed_table import SnapshotTable
from tablefit.storage import list_dirs
from tablefit.streaming.scoring import score_stream, scored_rows
from tablefit.streaming.sinks import BATCH_DIR, read_stream, run_until_caught_up

JUDGED_ROWS = StructType(
    [StructField("obs_id", LongType()), StructField("day", DateType()), StructField("right", BooleanType())]
)


def upsert_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    compact_every: int = 10,
) -> DataFrame:
    """Merge each micro-batch of deliveries into the clean observation table.

    The table is a base snapshot plus per-batch deltas (merge on read). Batch
    ``n`` writes only its own latest delivery per (station_id, day) to the
    delta folder of ``n``, so its cost grows with the batch, not the table;
    rows with unreadable dates go to the batch's quarantine folder. Every
    ``compact_every`` batches the deltas since the last base are folded into
    a new base snapshot numbered ``n``. The merge keeps the latest delivery
    whatever order rows arrive in, and a replayed batch rewrites the same
    delta (and base) from the same inputs, so stops and restarts leave the
    same final table.
    """
    layout = weather_plan.observation_schema(spark.createDataFrame([], schema))
    base = SnapshotTable(spark, f"{table_path}/base")
    deltas = f"{table_path}/deltas"

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
        good, bad = weather_plan.split_quarantine(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH_DIR.format(batch_id)}")
        weather_plan.merge_observations(None, good).write.mode("overwrite").parquet(
            f"{deltas}/{BATCH_DIR.format(batch_id)}"
        )
        if (batch_id + 1) % compact_every == 0:
            folded = _merged_view(spark, base, deltas, layout, upto=batch_id)
            base.write(folded, batch_id)

    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob)
    run_until_caught_up(stream.writeStream.foreachBatch(each), checkpoint)
    return current_table(spark, table_path, layout)


def _merged_view(spark: SparkSession, base: SnapshotTable, deltas: str, layout: StructType, upto: int | None = None) -> DataFrame:
    """Latest row per (station_id, day) over the newest base (older than ``upto`` when
    given) and the deltas written after it, up to batch ``upto``."""
    since = base.latest_version(before=upto)
    start = -1 if since is None else since
    existing = base.read(layout, before=upto) if since is not None else None
    recent = None
    if any(d.startswith("batch=") for d in list_dirs(spark, deltas)):
        rows = spark.read.parquet(deltas).where(F.col("batch") > start)
        if upto is not None:
            rows = rows.where(F.col("batch") <= upto)
        recent = rows.select(*layout.fieldNames())
    if recent is None:
        return existing if existing is not None else spark.createDataFrame([], layout)
    return weather_plan.merge_observations(existing, recent)


def current_table(spark: SparkSession, table_path: str, layout: StructType) -> DataFrame:
    """The table as of the last committed batch: base snapshot merged with newer deltas."""
    return _merged_view(spark, SnapshotTable(spark, f"{table_path}/base"), f"{table_path}/deltas", layout)


def daily_accuracy_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    model: PipelineModel,
    out: str,
    checkpoint: str,
    late_days: int = 2,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Accuracy of a saved rain model per observation day, over everything read so far.

    Rows delivered ``late_days`` or more days after their day (at or after
    midnight of day + late_days + 1) are dropped before anything else, so a
    late row never changes a day. Each batch writes whether its rows were
    predicted right, under its own folder in ``out``. The report keeps one row
    per observation and counts by day, so it is the same in whatever order
    rows arrive and however far apart their copies do.
    """

    def judged(batch: DataFrame) -> DataFrame:
        rows = (
            batch.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
            .withColumn("day", weather_plan.parse_day("obs_date"))
            .where(F.col("loaded_at") < F.col("day").cast("timestamp") + F.expr(f"INTERVAL {late_days + 1} DAYS"))
            .withColumn("rain", yes_no("rain_tomorrow"))
        )
        rows = rows.where(F.col("rain").isNotNull() & complete(rows, weather_plan.FEATURES))
        right = F.col("label_index") == F.col("prediction")
        return model.transform(rows).select("obs_id", "day", right.alias("right"))

    score_stream(spark, source, schema, judged, out, checkpoint, max_files_per_trigger, file_glob)
    per_day = scored_rows(spark, out, JUDGED_ROWS, "obs_id").groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("right").alias("correct")
    )
    return per_day.withColumn("accuracy", F.col("correct") / F.col("rows"))
