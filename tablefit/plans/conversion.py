"""Converting label-first delimited files (``delimited_lines``) to LIBSVM text.

Comma-separated clinic files skip headers and rows with '?' or 'NA'; tab
separated meter dumps keep every non-empty row. Each job writes its text to
a folder, one sub-folder per input file, and returns the converted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.sources import delimited
from tablefit.sources.tables import read_table

TABLE = "delimited_lines"


def lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, TABLE)


def convert_and_write(converted: DataFrame, path: str) -> DataFrame:
    delimited.write_per_file(converted, path)
    return converted


def comma_rows_to_libsvm(spark: SparkSession, tables: str) -> DataFrame:
    out = storage.new_run(spark, "text", "comma_libsvm", tables)
    return convert_and_write(delimited.comma_rows_to_libsvm(lines(spark, tables)), out)


def tab_rows_to_libsvm(spark: SparkSession, tables: str) -> DataFrame:
    out = storage.new_run(spark, "text", "tab_libsvm", tables)
    return convert_and_write(delimited.tab_rows_to_libsvm(lines(spark, tables)), out)


def tumor_rows_without_sentinel(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of the tumour clinic files split on commas, without rows holding an exact '?'."""
    rows = lines(spark, tables).where(F.col("file_name").startswith("clinic/tumor-"))
    rows = rows.select("line_id", "file_name", delimited.fields_of("line", ",").alias("fields"))
    return delimited.drop_sentinel_rows(rows, "fields", ("?",))
