"""LIBSVM lines: validation, parsing into label and sparse entries, dense
vectors, and writing.

A line is ``label index:value ...`` with indices counted from 1. Lines are
trimmed and split on runs of spaces or tabs. Validation runs the checks below
in order and records the first failure as the line's ``reason``:

- ``empty``      nothing left after trimming
- ``bad_label``  the first token is not a decimal number
- ``bad_token``  a later token does not have exactly one ``:``
- ``bad_index``  an index is not an integer of at least 1
- ``bad_value``  a value is not a decimal number (``.5`` and ``-.5`` are; ``?`` is not)
- ``unordered``  indices are not strictly increasing

All of it is Spark SQL expressions, so parsing runs inside generated code with
no Python in the data path. Lines are files' rows in a table
(``line_id, file_name, line``); ``file_name`` is ``<dataset>/<kind>-NNNNN.txt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.vectors import dense_from_pairs, libsvm_text, sparse_vector

# A decimal number: optional sign, digits with an optional fraction or a bare
# fraction, optional exponent.
NUMBER_BODY = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER = f"^{NUMBER_BODY}$"
INDEX = r"^[0-9]+$"
# A whole well-formed line after trimming: a number, then index:number tokens
# separated by runs of spaces or tabs. The possessive repeat keeps lines of any width
# from filling the matcher's stack.
WELL_FORMED = f"^{NUMBER_BODY}([ \t]+[0-9]+:{NUMBER_BODY})*+$"

REASONS = ("empty", "bad_label", "bad_token", "bad_index", "bad_value", "unordered")
# Columns of parsed valid lines.
PARSED_COLUMNS = ("line_id", "file_name", "dataset", "kind", "label", "indices", "values")


def dataset_of(file_name: Column | str) -> Column:
    """Dataset name: the part of the file name before the first '/'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def kind_of(file_name: Column | str) -> Column:
    """'train' or 'test' from the file part of the name; null otherwise."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.substring_index(c, "/", -1)
    return F.when(base.startswith("train-"), F.lit("train")).when(base.startswith("test-"), F.lit("test"))


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def _malformed_reason(trimmed: Column) -> Column:
    """First failed check of a line that is not well formed, token by token."""
    toks = F.split(trimmed, "[ \t]+")
    n = F.size(toks)
    pairs = F.transform(F.slice(toks, 2, F.greatest(n - 1, F.lit(0))), lambda e: F.split(e, ":", -1))
    return (
        F.when(trimmed == "", F.lit("empty"))
        .when(~F.get(toks, 0).rlike(NUMBER), F.lit("bad_label"))
        .when(F.exists(pairs, lambda p: F.size(p) != 2), F.lit("bad_token"))
        .when(
            F.exists(
                pairs,
                lambda p: ~F.get(p, 0).rlike(INDEX)
                | F.get(p, 0).try_cast("int").isNull()
                | (F.get(p, 0).try_cast("int") < 1),
            ),
            F.lit("bad_index"),
        )
        .when(F.exists(pairs, lambda p: ~F.get(p, 1).rlike(NUMBER)), F.lit("bad_value"))
        .otherwise(F.lit("bad_token"))
    )


def _unordered(idx: Column) -> Column:
    m = F.size(idx)
    later = F.slice(idx, 2, F.greatest(m - 1, F.lit(0)))
    earlier = F.slice(idx, 1, F.greatest(m - 1, F.lit(0)))
    return F.exists(F.zip_with(later, earlier, lambda a, b: a <= b), lambda x: x)


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason`` (null for valid lines), ``label``, ``indices`` (0-based) and ``values``.

    A well-formed line is recognised by one regular expression and its
    indices and values are pulled out with two more; the token-by-token
    checks that name a reason run only for lines that fail that test.
    ``label``, ``indices`` and ``values`` are null for invalid lines.
    """
    t = _trimmed(F.col(line))
    parsed = df.withColumn("_t", t).withColumn("_ok", F.col("_t").rlike(WELL_FORMED))
    idx = F.transform(F.regexp_extract_all(F.col("_t"), F.lit("[ \t]([0-9]+):"), 1), lambda s: s.try_cast("int"))
    vals = F.transform(F.regexp_extract_all(F.col("_t"), F.lit(":([^ \t]+)"), 1), lambda s: s.try_cast("double"))
    parsed = parsed.withColumn("_idx", F.when(F.col("_ok"), idx))
    reason = F.when(
        F.col("_ok"),
        F.when(F.exists("_idx", lambda i: i.isNull() | (i < 1)), F.lit("bad_index")).when(
            _unordered(F.col("_idx")), F.lit("unordered")
        ),
    ).otherwise(_malformed_reason(F.col("_t")))
    valid = F.col("reason").isNull()
    return (
        parsed.withColumn("reason", reason)
        .withColumn("label", F.when(valid, F.regexp_extract(F.col("_t"), r"^([^ \t]+)", 1).try_cast("double")))
        .withColumn("indices", F.when(valid, F.transform("_idx", lambda i: i - 1)))
        .withColumn("values", F.when(valid, vals))
        .drop("_t", "_ok", "_idx")
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, with the first reason found."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason")


def valid_lines(lines: DataFrame, dataset: str | None = None, kind: str | None = None) -> DataFrame:
    """Valid lines as ``line_id, file_name, dataset, kind, label, indices, values``.

    ``dataset`` and ``kind`` ('train' or 'test') restrict the files read; the
    restriction is a prefix filter on ``file_name`` that reaches the Parquet
    scan. Validity is tested directly (well-formed text, then indices of at
    least 1 in increasing order), so no reason is computed for valid lines.
    Input that is already parsed (it has ``indices``) is only filtered.
    """
    if dataset is not None:
        prefix = f"{dataset}/{kind}-" if kind else f"{dataset}/"
        lines = lines.where(F.col("file_name").startswith(prefix))
    if "indices" in lines.columns:
        # Already parsed (a stored table of valid lines): only select.
        return lines.select(*PARSED_COLUMNS)
    rows = lines.select("line_id", "file_name", _trimmed(F.col("line")).alias("_t"))
    rows = rows.where(F.col("_t").rlike(WELL_FORMED))
    idx = F.transform(F.regexp_extract_all(F.col("_t"), F.lit("[ \t]([0-9]+):"), 1), lambda s: s.try_cast("int"))
    vals = F.transform(F.regexp_extract_all(F.col("_t"), F.lit(":([^ \t]+)"), 1), lambda s: s.try_cast("double"))
    rows = rows.select(
        "line_id",
        "file_name",
        F.regexp_extract(F.col("_t"), r"^([^ \t]+)", 1).try_cast("double").alias("label"),
        idx.alias("_idx"),
        vals.alias("values"),
    )
    rows = rows.where(~F.exists("_idx", lambda i: i.isNull() | (i < 1)) & ~_unordered(F.col("_idx")))
    return rows.select(
        "line_id",
        "file_name",
        dataset_of("file_name").alias("dataset"),
        kind_of("file_name").alias("kind"),
        "label",
        F.transform("_idx", lambda i: i - 1).alias("indices"),
        "values",
    )


def width_of(parsed: DataFrame) -> int:
    """Vector width: the largest 1-based index over the lines (0 when there are none)."""
    row = parsed.agg(F.max(F.array_max("indices")).alias("w")).first()
    return 0 if row is None or row["w"] is None else int(row["w"]) + 1


def with_dense(parsed: DataFrame, width: int, out: str = "dense") -> DataFrame:
    """Add a dense array of ``width`` doubles; absent slots are 0."""
    return parsed.withColumn(out, dense_from_pairs(width, "indices", "values"))


def with_vector(parsed: DataFrame, width: int, out: str = "raw_features") -> DataFrame:
    """Add a sparse ML vector column of ``width`` slots."""
    return parsed.withColumn(out, sparse_vector(width, "indices", "values"))


def to_text(df: DataFrame, label: str = "label", indices: str | None = "indices", values: str = "values") -> Column:
    """LIBSVM text of each row (1-based indices, written zeros kept)."""
    return libsvm_text(label, indices, values)


def write_text(df: DataFrame, path: str, text: str = "text", partition_by: str | None = None) -> None:
    """Write one LIBSVM line per row as text files under ``path``, overwriting."""
    writer = df.select(text, *([partition_by] if partition_by else [])).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def read_files(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM text files with Spark's LIBSVM source (``label``, sparse ``features``).

    Give ``num_features`` to skip the pass that finds the width and to read
    files narrower than a model.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)
