"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import pathlib
from collections import Counter

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view under its name."""
    con = duckdb.connect()
    for path in sorted(pathlib.Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value, digits: int = 9):
    """A hashable, order-free spelling of a value; doubles rounded to ``digits`` significant digits."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, int):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def _close(a, b) -> bool:
    """Equal but for the last digits of doubles."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=2e-8)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(canonical(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canonical(v) for v in row) for row in cur.fetchall()]


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between the two results as readable lines; empty when they agree."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_sql(con, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} sql {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} sql {len(d_rows)}")
    s_count = Counter(s_rows)
    d_count = Counter(d_rows)
    only_s = sorted((s_count - d_count).elements(), key=_sort_key)
    only_d = sorted((d_count - s_count).elements(), key=_sort_key)
    if len(only_s) == len(only_d) and all(map(_close, only_s, only_d)):
        only_s = only_d = []  # sums in another order may round to the neighbouring digit
    if only_s or only_d:
        problems.append(f"{len(only_s)} rows only in spark, {len(only_d)} only in sql")
    for r in only_s[:3]:
        problems.append(f"only in spark: {str(r)[:300]}")
    for r in only_d[:3]:
        problems.append(f"only in sql: {str(r)[:300]}")
    return problems
