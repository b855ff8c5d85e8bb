"""Reconciliation of two versions of many exports: lines one side has that the other lacks.

The diff is an anti join on (pair, line text), not ``EXCEPT``: every repeat of
a one-sided line is kept, so old [1] and new [1,1,2,2] give [2,2].  The lookup
side is reduced to distinct (pair, text) keys before the shuffle, so a line
repeated many times costs one key, and AQE can split a skewed probe side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcourier.functions.text import csv_fields
from tabcourier.runtime import broadcast_if_small


def without_trailing_cr(col: Column) -> Column:
    """Remove one trailing CR; nothing else is trimmed."""
    return F.regexp_replace(col, "\r\\z", "")


def diff_rows(new: DataFrame, old: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``new`` whose ``on`` values occur nowhere in ``old`` (NULL equal to NULL); repeats kept."""
    keys = old.select(*on).distinct()
    cond = [new[c].eqNullSafe(keys[c]) for c in on]
    return new.join(keys, cond, "left_anti")


def diff_both_ways(lines: DataFrame, pair: str = "pair", side: str = "side", value: str = "value") -> DataFrame:
    """One-sided lines of every pair: ``new_only`` and ``old_only``, with ``value`` CR-normalised.

    ``lines`` has one row per line with columns pair, side ('old' or 'new'),
    line_no and value.
    """
    norm = lines.select(
        F.col(pair).alias("pair"), F.col(side).alias("side"), "line_no", without_trailing_cr(F.col(value)).alias("value")
    )
    old = norm.where(F.col("side") == "old")
    new = norm.where(F.col("side") == "new")
    new_only = diff_rows(new, old, ["pair", "value"]).withColumn("side", F.lit("new_only"))
    old_only = diff_rows(old, new, ["pair", "value"]).withColumn("side", F.lit("old_only"))
    return new_only.unionByName(old_only).select("pair", "side", "line_no", "value")


def reconciliation_summary(lines: DataFrame) -> DataFrame:
    """Per pair: line counts per side, one-sided counts, header change and sameness."""
    norm = lines.withColumn("value", without_trailing_cr(F.col("value")))
    counts = norm.groupBy("pair").agg(
        F.count_if(F.col("side") == "old").alias("n_old"),
        F.count_if(F.col("side") == "new").alias("n_new"),
        F.max(F.when((F.col("side") == "old") & (F.col("line_no") == 1), F.col("value"))).alias("_old_head"),
        F.max(F.when((F.col("side") == "new") & (F.col("line_no") == 1), F.col("value"))).alias("_new_head"),
    )
    one_sided = diff_both_ways(lines).groupBy("pair").agg(
        F.count_if(F.col("side") == "old_only").alias("n_old_only"),
        F.count_if(F.col("side") == "new_only").alias("n_new_only"),
    )
    out = counts.join(one_sided, "pair", "left").fillna(0, ["n_old_only", "n_new_only"])
    return out.select(
        "pair",
        "n_old",
        "n_new",
        "n_old_only",
        "n_new_only",
        F.when((F.col("n_old") > 0) & (F.col("n_new") > 0), ~F.col("_old_head").eqNullSafe(F.col("_new_head"))).alias(
            "header_changed"
        ),
        ((F.col("n_old_only") == 0) & (F.col("n_new_only") == 0)).alias("same"),
    )


def export_headers(lines: DataFrame, key: str) -> DataFrame:
    """(pair, old_names, new_names) of every pair of exports.

    A first line without the field ``key`` is no header; that side takes the other side's names.
    Where both sides lack a header, the names are null.
    """
    first = lines.where(F.col("line_no") == 1).select("pair", "side", csv_fields(without_trailing_cr(F.col("value"))).alias("names"))
    own = {s: F.max(F.when((F.col("side") == s) & F.array_contains("names", key), F.col("names"))) for s in ("old", "new")}
    found = lines.select("pair").distinct().join(first, "pair", "left").groupBy("pair").agg(*[c.alias(s) for s, c in own.items()])
    return found.select("pair", F.coalesce("old", "new").alias("old_names"), F.coalesce("new", "old").alias("new_names"))


def field_changes(lines: DataFrame, headers: DataFrame, key: str = "order_id") -> DataFrame:
    """What changed between two versions of many exports, per record key and column.

    ``lines`` is as for :func:`diff_both_ways` and ``headers`` comes from
    :func:`export_headers`.  Each column's distinct texts are compared, so neither
    the order of records or columns nor repeated records count.  Records without a
    key, and pairs without a header, are left out.  Returns (pair, ``key``,
    column_name, change, old_values, new_values), with change 'added', 'removed'
    or 'changed' for the whole record.

    Equal records of a pair become one row before anything is taken apart by
    column, and only keys with a one-sided record go on from there.
    """
    named = lines.where(F.col("side").isin("old", "new")).join(broadcast_if_small(headers.where("old_names is not null")), "pair")
    parsed = named.select(
        "pair",
        "side",
        "line_no",
        F.when(F.col("side") == "old", F.col("old_names")).otherwise(F.col("new_names")).alias("names"),
        csv_fields(without_trailing_cr(F.col("value"))).alias("fields"),
    )
    records = parsed.where((F.col("line_no") != 1) | ~F.array_contains("fields", key)).select(
        "pair",
        "side",
        F.get("fields", F.array_position("names", key).cast("int") - 1).alias(key),
        F.filter(
            F.zip_with("names", "fields", lambda n, f: F.struct(n.alias("name"), f.alias("text"))),
            lambda c: (c["name"] != key) & c["text"].isNotNull(),
        ).alias("cells"),
    )
    sides = [F.bool_or(F.col("side") == s).alias(s) for s in ("old", "new")]
    distinct = records.where(F.col(key) != "").groupBy("pair", key, "cells").agg(*sides)
    differing = (
        distinct.groupBy("pair", key)
        .agg(F.bool_or("old").alias("in_old"), F.bool_or("new").alias("in_new"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
        .where("differs")
        .select("pair", key, F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed").alias("change"))
    )
    cells = distinct.join(differing, ["pair", key]).select("pair", key, "change", "old", "new", F.inline("cells"))
    texts = cells.groupBy("pair", key, "change", "name", "text").agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"))
    values = [F.sort_array(F.collect_list(F.when(F.col(s), F.col("text")))).alias(f"{s}_values") for s in ("old", "new")]
    changes = texts.groupBy("pair", key, "change", "name").agg(*values).where("old_values <> new_values")
    return changes.select("pair", key, F.col("name").alias("column_name"), "change", "old_values", "new_values")
