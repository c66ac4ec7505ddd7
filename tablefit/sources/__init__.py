"""Readers and writers: Parquet tables, LIBSVM text, label-first delimited text,
and versioned keyed tables for upserts."""

from tablefit.sources.tables import read_table

__all__ = ["read_table"]
