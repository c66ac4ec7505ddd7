"""Convert delimited lines to LIBSVM text as they arrive.

Each micro-batch is converted by the same rules as the batch converters
(comma files: headers and rows with '?' or 'NA' skipped; tab files: empty
lines skipped) and written twice under the batch's own folder: as LIBSVM
text, one sub-folder per input file, and as ``line_id, file_name, text``
rows for lookups. Conversion is per line, so it needs no state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablefit.sources import delimited
from tablefit.streaming.sinks import BATCH_DIR, read_batches, read_stream, run_until_caught_up

ROWS_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("text", StringType()),
    ]
)


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        converted = delimited.delimited_to_libsvm(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            name = BATCH_DIR.format(batch_id)
            delimited.write_per_file(converted, f"{out}/text/{name}")
            converted.write.mode("overwrite").parquet(f"{out}/rows/{name}")
        finally:
            converted.unpersist()

    return write


def convert_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Run the conversion over everything available at ``source`` and return all
    converted rows written so far."""
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob)
    run_until_caught_up(stream.writeStream.foreachBatch(_write_batch(out)), checkpoint)
    return converted_rows(spark, out)


def converted_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rows", ROWS_SCHEMA)
