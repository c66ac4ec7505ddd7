"""Reading the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown available to every job.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, schema=None, header: bool = True) -> DataFrame:
    """Read CSV with a header. Pass ``schema`` to skip the extra inference pass.

    Text keeps its leading and trailing spaces; an empty field is null.
    """
    reader = spark.read.option("header", header).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, overwriting, keeping spaces around text values."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
