"""A Spark session configured the way the jobs are designed to run.

- Adaptive execution re-plans at run time: it merges small shuffle
  partitions, splits skewed join partitions, and turns a join into a
  broadcast only when one side's measured size is below the threshold.
- Shuffle partitions are sized for the data: about one per 128 MB of
  shuffled input (``advisoryPartitionSizeInBytes``), with AQE merging the
  excess, so a fixed count does not have to match every job.
- Time stamps are read and printed in UTC.
- ``spark.checkpoint.dir`` must name shared storage on a cluster; jobs write
  models, converted text, tables and stream state under it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app: str = "tablefit",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``SETTINGS`` applied.

    ``shuffle_partitions`` is the upper bound AQE starts from; on a cluster a
    few times the total executor cores is a good start. ``checkpoint_dir``
    is applied only when given; otherwise the session's own setting stands.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
