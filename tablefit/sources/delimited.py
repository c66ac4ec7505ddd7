"""Label-first delimited text: dropping sentinel rows and converting to LIBSVM.

Each input row is one raw line of a file (``line_id, file_name, line``). The
label is the first field; later fields become ``i:field`` entries numbered
from 1, keeping each field's text exactly. An empty field is omitted without
shifting the numbers of the fields after it.

Conversion is one narrow pass with no shuffle: every line is converted on its
own, and the output is written partitioned by source file, so each input file
maps to one output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Missing-value tokens of the comma-separated clinic files.
COMMA_MISSING = ("?", "NA")
# Header lines of the lung clinic files start with this text.
LUNG_HEADER = ("clinic/lung-", "status,")


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fields_of(line: Column | str, sep: str) -> Column:
    """All fields of a line, split on ``sep`` exactly, empty trailing fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, sep, -1)


def drop_sentinel_rows(df: DataFrame, fields: str = "fields", tokens: Sequence[str] = ("?",)) -> DataFrame:
    """Drop rows where any field equals one of ``tokens`` exactly (no trimming).

    Null fields never match, so a null is not mistaken for a sentinel.
    """
    toks = list(tokens)
    hit = F.exists(F.col(fields), lambda f: F.coalesce(f.isin(toks), F.lit(False)))
    return df.where(~F.coalesce(hit, F.lit(False)))


def libsvm_from_fields(fields: Column) -> Column:
    """LIBSVM text from trimmed fields: the label, then ``i:field`` for non-empty later fields."""
    n = F.size(fields)
    rest = F.slice(fields, 2, F.greatest(n - 1, F.lit(0)))
    entries = F.filter(
        F.transform(
            rest,
            lambda f, i: F.when(f != "", F.concat((i + 1).cast("string"), F.lit(":"), f)),
        ),
        lambda e: e.isNotNull(),
    )
    return F.concat_ws(" ", F.get(fields, 0), entries)


def convert_to_libsvm(
    lines: DataFrame,
    sep: str,
    missing: Sequence[str] = (),
    header: tuple[str, str] | None = None,
    strip_cr: bool = False,
) -> DataFrame:
    """Convert label-first delimited lines to LIBSVM text.

    ``sep`` is the field separator (a regular expression matching one
    separator). Lines that are empty after trimming are skipped, as are header
    lines: those of files whose name starts with ``header[0]`` and whose text
    starts with ``header[1]``. Fields are trimmed; a line with a field in
    ``missing`` (label included) is skipped. With ``strip_cr`` one trailing
    carriage return is removed first.

    Returns ``line_id, file_name, text``.
    """
    line = F.col("line")
    if strip_cr:
        line = F.regexp_replace(line, "\r$", "")
    out = lines.select("line_id", "file_name", line.alias("line")).where(_trim(F.col("line")) != "")
    if header is not None:
        files, prefix = header
        out = out.where(~(F.col("file_name").startswith(files) & F.col("line").startswith(prefix)))
    out = out.withColumn("fields", F.transform(fields_of("line", sep), _trim))
    if missing:
        out = out.where(~F.exists("fields", lambda f: f.isin(list(missing))))
    return out.select("line_id", "file_name", libsvm_from_fields(F.col("fields")).alias("text"))


def comma_rows_to_libsvm(lines: DataFrame) -> DataFrame:
    """Convert ``.csv`` lines: strip one trailing CR, skip headers, skip rows with '?' or 'NA'."""
    csv = lines.where(F.col("file_name").endswith(".csv"))
    return convert_to_libsvm(csv, ",", missing=COMMA_MISSING, header=LUNG_HEADER, strip_cr=True)


def tab_rows_to_libsvm(lines: DataFrame) -> DataFrame:
    """Convert ``.tsv`` lines split on single tabs, with no missing-value filter."""
    tsv = lines.where(F.col("file_name").endswith(".tsv"))
    return convert_to_libsvm(tsv, "\t")


def delimited_to_libsvm(lines: DataFrame) -> DataFrame:
    """Convert every line by its file type: ``.csv`` and ``.tsv`` rules together, one pass."""
    return comma_rows_to_libsvm(lines).unionByName(tab_rows_to_libsvm(lines))


def write_per_file(converted: DataFrame, path: str) -> None:
    """Write converted text to ``path``, one folder per input file, overwriting.

    Rows are sorted by ``line_id`` within each task so files read in line
    order; there is no shuffle.
    """
    (
        converted.sortWithinPartitions("file_name", "line_id")
        .select("text", "file_name")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(path)
    )
