"""Tables stored as folders of files, growing between runs, and lines of any width and number."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablefit.functions.vectors import format_number
from tablefit.plans import libsvm
from tablefit.sources.libsvm import parse_lines
from tablefit.streaming import jobs


def test_conversion_stream_reads_a_folder_of_files(spark, tables, scratch):
    rows = spark.read.parquet(f"{tables}/delimited_lines.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/delimited_lines.parquet")
    whole = jobs.libsvm_stream_convert(spark, tables)
    assert jobs.libsvm_stream_convert(spark, scratch).count() == whole.count() > 0


def test_libsvm_jobs_see_appended_lines(spark, tables, scratch):
    rows = spark.read.parquet(f"{tables}/libsvm_lines.parquet")
    path = f"{scratch}/libsvm_lines.parquet"
    rows.write.parquet(path)
    before = libsvm.parsed_lines(spark, scratch).count()
    rows.write.mode("append").parquet(path)
    assert libsvm.parsed_lines(spark, scratch).count() == 2 * before > 0


def test_wide_lines_and_extreme_numbers(spark):
    wide = "1 " + " ".join(f"{i}:0.5" for i in range(1, 100_001))
    lines = spark.createDataFrame([(wide,), (wide + " x",)], "line string")
    got = parse_lines(lines).select("reason", F.size("values").alias("n")).collect()
    assert (got[0].reason, got[0].n) == (None, 100_000) and got[1].reason is not None
    numbers = [1e20, -0.0, 1e-300, 2.0, -3.5, 9.3e18]
    texts = spark.createDataFrame([(x,) for x in numbers], "x double").select(format_number("x").alias("t")).collect()
    assert [float(r.t) for r in texts] == numbers and math.copysign(1, float(texts[1].t)) == -1
