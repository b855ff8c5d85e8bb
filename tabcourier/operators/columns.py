"""Projections and filters: keep, drop and insert columns, equality, membership and filter sets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcourier.functions.filters import filter_condition
from tabcourier.runtime import broadcast_if_small


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep and order columns; names with spaces or dots are quoted."""
    return df.select(*[_q(c) for c in cols])


def drop_columns(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Remove columns; with ``strict`` an unknown name is an error, otherwise it is ignored."""
    cols = list(cols)
    unknown = [c for c in cols if c not in df.columns]
    if strict and unknown:
        raise ValueError(f"unknown columns: {unknown}")
    gone = set(cols)
    return df.select(*[_q(c) for c in df.columns if c not in gone])


def insert_column_after(df: DataFrame, name: str, next_to: str, value: Column | None = None, dtype: str = "string") -> DataFrame:
    """Add ``name`` right after ``next_to``; a typed NULL unless ``value`` is given.

    Fails if ``next_to`` is missing or ``name`` already exists.
    """
    if next_to not in df.columns:
        raise ValueError(f"column {next_to!r} is missing")
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    new = (value if value is not None else F.lit(None)).cast(dtype).alias(name)
    out = []
    for c in df.columns:
        out.append(_q(c))
        if c == next_to:
            out.append(new)
    return df.select(*out)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals ``value``."""
    return df.where(_q(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose column is in ``values``: a Python list, or a one-column DataFrame (semi join)."""
    if isinstance(values, DataFrame):
        keys = values.select(values.columns[0]).distinct().withColumnRenamed(values.columns[0], "_in_key")
        return df.join(broadcast_if_small(keys), _q(col) == F.col("_in_key"), "left_semi")
    return df.where(_q(col).isin(list(values)))


def apply_filter_set(df: DataFrame, filters: Sequence[tuple[str, str | None]]) -> DataFrame:
    """Rows that meet one ordered filter set; pairs AND, a comma list means IN, ``none`` is no filter."""
    return df.where(filter_condition(filters, df.columns))
