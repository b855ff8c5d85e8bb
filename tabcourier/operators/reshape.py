"""Grouping and reshaping: distinct values, first/last per group, measure order and pivots.

Long measure tables hold one cell per row.  Pivots here are grouped per export
(or per dimension tuple), so no group is larger than the number of measures of
one cell row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcourier.functions.text import parse_formatted_number
from tabcourier.runtime import ensure_checkpoint_dir


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of one or more columns."""
    return df.select(*[_q(c) for c in cols]).distinct()


def distinct_in_order(df: DataFrame, col: str, order_by: str, name: str = "position") -> DataFrame:
    """Distinct values of ``col`` (NULL included) with their 1-based position of first appearance.

    A value's first appearance is its least ``order_by`` (partial aggregation
    before the shuffle); positions come from ``number_rows`` over
    (first appearance, value), so no task holds all values.
    """
    from tabcourier.operators.numbering import number_rows

    ensure_checkpoint_dir(df.sparkSession)
    first = df.groupBy(_q(col)).agg(F.min(_q(order_by)).alias("_first")).checkpoint()  # numbering reads it several times
    return number_rows(first, ["_first", col], name).drop("_first")


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in ascending order of ``cols`` (NULLs last), as a range-partitioned global sort."""
    return df.orderBy(*[_q(c).asc_nulls_last() for c in cols])


def pick_per_group(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], order_by: str, which: str = "first"
) -> DataFrame:
    """First (least ``order_by``) or last value of each column per group, among non-NULL values.

    Uses ``min_by``/``max_by``, which aggregate partially before the shuffle.
    """
    pick = F.min_by if which == "first" else F.max_by
    aggs = [pick(_q(c), F.when(_q(c).isNotNull(), _q(order_by))).alias(c) for c in cols]
    return df.groupBy(*[_q(k) for k in keys]).agg(*aggs)


def measure_order(df: DataFrame, group: str, names: str, order_by: str) -> DataFrame:
    """Distinct measure names per group with their 1-based rank of first appearance."""
    from pyspark.sql import Window

    first = df.groupBy(_q(group), _q(names)).agg(F.min(_q(order_by)).alias("_first"))
    w = Window.partitionBy(_q(group)).orderBy("_first", _q(names))
    return first.select(_q(group), _q(names), F.row_number().over(w).cast("int").alias("position"))


def measure_lists(df: DataFrame, group: str, names: str, order_by: str) -> DataFrame:
    """Per group, the ordered array of distinct measure names (order of first appearance)."""
    first = df.groupBy(_q(group), _q(names)).agg(F.min(_q(order_by)).alias("_first"))
    return first.groupBy(_q(group)).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_first", _q(names)))), lambda s: s[names]).alias("measures")
    )


def duplicate_cells(df: DataFrame, keys: Sequence[str], line_col: str, value_col: str) -> DataFrame:
    """Cells (equal ``keys``, NULL equal to NULL) that occur in two or more rows, with their values."""
    return (
        df.groupBy(*[_q(k) for k in keys])
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_list(_q(line_col))).alias("line_nos"),
            F.array_sort(F.collect_set(_q(value_col))).alias("values"),
        )
        .where(F.col("n_rows") >= 2)
    )


def pivot_measures(
    df: DataFrame, dims: Sequence[str], names: str, values: str, measures: Sequence[str]
) -> DataFrame:
    """Strict long-to-wide pivot with a given measure list: a duplicate cell raises.

    Missing cells are NULL, NULL dimensions are kept.  The duplicate check sits
    in the aggregate, so it fires even when later columns are pruned.
    """
    grouped = df.groupBy(*[_q(d) for d in dims], _q(names)).agg(
        F.count(F.lit(1)).alias("_n"), F.first(_q(values)).alias("_v")
    )
    checked = grouped.withColumn(
        "_v", F.when(F.col("_n") > 1, F.raise_error(F.lit("duplicate cell in strict pivot"))).otherwise(F.col("_v"))
    )
    return checked.groupBy(*[_q(d) for d in dims]).pivot(names, list(measures)).agg(F.first("_v"))


def pivot_measures_mean(df: DataFrame, dims: Sequence[str], names: str, values: str, measures: Sequence[str]) -> DataFrame:
    """Mean pivot: values are parsed, NULL dimensions and unparsable values are dropped."""
    parsed = df.withColumn("_x", parse_formatted_number(_q(values)))
    kept = parsed.where(F.col("_x").isNotNull())
    for d in dims:
        kept = kept.where(_q(d).isNotNull())
    return kept.groupBy(*[_q(d) for d in dims]).pivot(names, sorted(measures)).agg(F.avg("_x"))
