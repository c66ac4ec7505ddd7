"""Expressions and storage shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit import storage

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bits of one bitmap that ``bitmap_construct_agg`` builds, and bits for each value that ``divide`` looks for.
BITMAP, SPREAD = 32768, 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; letters outside ASCII keep their case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def words(text: Column) -> Column:
    """The runs of characters between spaces, tabs, line feeds, form feeds and returns."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def unit_interval(*parts: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the parts' values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0**-53)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh table in the session's shared folder and read it back.

    Later steps then neither repeat the work behind it nor depend on executors
    that may be lost.
    """
    path = storage.run_path(df.sparkSession, "tables", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def divide(rows: DataFrame, column: str, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``column`` is surely none of ``values`` (one column), and the others.

    The others hold every row with one of the values, and about one in SPREAD
    of the rest. Tasks get two bytes for each value and no row is moved, so a
    join that needs few of many wide rows can move just the others.
    """
    maps = values.count() * SPREAD // BITMAP + 1
    place = lambda c: F.pmod(F.xxhash64(c, F.lit(maps)), F.lit(maps * BITMAP))
    places = values.select(place(F.col(values.columns[0])).alias("place"))
    bitmaps = places.groupBy(F.floor(F.col("place") / BITMAP).alias("_map")).agg(
        F.bitmap_construct_agg(F.col("place") % BITMAP).alias("_bits")
    )
    own = place(F.col(column))
    byte = F.substring(F.col("_bits"), (F.floor(own % BITMAP / 8) + 1).cast("int"), F.lit(1))
    found = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (own % 8).cast("int")) == 1
    match = (F.floor(own / BITMAP) == F.col("_map")) & found
    return tuple(rows.join(F.broadcast(bitmaps), match, how) for how in ("left_anti", "left_semi"))
