"""Stream sources and idempotent micro-batch sinks.

Streaming jobs read a table with ``readStream`` and write each micro-batch
from ``foreachBatch`` into a folder named after the batch id. Spark replays
a batch whose commit it did not record, with the same id and the same rows;
the replay overwrites that batch's folder, so after any stop and restart
each batch is present exactly once. The checkpoint folder records offsets
and commits, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablefit.storage import list_dirs

BATCH_DIR = "batch={:012d}"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream; ``file_glob`` restricts which
    file names belong to it. New files are picked up as they land."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(folder)


def batch_writer(out: str, fmt: str = "parquet", partition_by: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``out/batch=<id>``, replacing a
    previous attempt at the same batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite").format(fmt)
        if partition_by:
            w = w.partitionBy(partition_by)
        w.save(f"{out}/{BATCH_DIR.format(batch_id)}")

    return write


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source allows, then stop.

    A scheduled deployment runs this on a timer; a long-running one replaces
    the trigger with a processing-time trigger.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All batch folders written by ``batch_writer`` as one table of ``schema``;
    empty when no batch has been written."""
    if not any(d.startswith("batch=") for d in list_dirs(spark, out)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out).select(*schema.fieldNames())
