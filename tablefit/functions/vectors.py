"""Vectors as arrays at the edges of the API, and their LIBSVM spelling."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sparse_vector(size: Column | str | int, indices: Column | str, values: Column | str) -> Column:
    """ML vector of ``size`` slots from its entries: ``values[i]`` at ``indices[i]`` (0-based), 0 elsewhere.

    Indices must rise and be below ``size``. Time and memory grow with the
    entries, not with the size. Spark has no cast to vectors, but reads one
    from JSON, which keeps every double exactly.
    """
    size_c = F.lit(size) if isinstance(size, int) else _col(size)
    fields = F.struct(
        F.lit(0).cast("tinyint").alias("type"),  # sparse
        size_c.cast("int").alias("size"),
        _col(indices).cast("array<int>").alias("indices"),
        _col(values).cast("array<double>").alias("values"),
    )
    known = _col(indices).isNotNull() & _col(values).isNotNull()
    text = F.to_json(F.struct(F.when(known, fields).alias("v")))
    return F.from_json(text, StructType([StructField("v", VectorUDT())]))["v"]


def dense_from_pairs(size: Column | str | int, indices: Column | str, values: Column | str) -> Column:
    """Dense array of ``size`` doubles: ``values[i]`` at ``indices[i]`` (0-based), 0 elsewhere.

    Indices may come in any order but not twice; entries beyond ``size`` are left out.
    """
    size_c = F.lit(size) if isinstance(size, int) else _col(size)
    entries = F.array_sort(F.arrays_zip(_col(indices).alias("i"), _col(values).alias("v")))
    entries = F.filter(entries, lambda e: e["i"] < size_c)
    return vector_to_array(sparse_vector(size, entries["i"], entries["v"]))


def format_number(x: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double (Java's spelling).

    Whole numbers print without a fraction, so labels read ``2`` rather than ``2.0``.
    """
    c = _col(x).cast("double")
    as_long = c.try_cast("long")
    whole = (c == as_long.cast("double")) & (F.abs(c) < F.lit(1e15)) & (c.cast("string") != "-0.0")
    return F.when(whole, as_long.cast("string")).otherwise(c.cast("string"))


def libsvm_text(label: Column | str, indices: Column | str | None, values: Column | str) -> Column:
    """One LIBSVM line: the label then ``i:value`` with 1-based ``i``.

    With ``indices`` null (or not given) every value is written at its position;
    otherwise each stored entry is written at ``indices[k] + 1``.
    """
    vals = _col(values)
    dense = F.transform(vals, lambda v, i: F.concat((i + 1).cast("string"), F.lit(":"), format_number(v)))
    if indices is None:
        entries = dense
    else:
        idx = _col(indices)
        sparse = F.transform(
            F.arrays_zip(idx.alias("i"), vals.alias("v")),
            lambda e: F.concat((e["i"] + 1).cast("string"), F.lit(":"), format_number(e["v"])),
        )
        entries = F.when(idx.isNull(), dense).otherwise(sparse)
    return F.concat_ws(" ", format_number(label), entries)
