"""Filter sets: ordered key/value pairs, their overrides, title suffixes and URL encoding.

A filter set is an ``array<struct<key string, value string>>``.  The pairs are
ANDed; a value is a comma-separated list of items and the row matches when its
column equals one item exactly; NULL matches nothing; key ``none`` imposes
nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_FILTER_KEY = "none"


def filter_condition(pairs: Sequence[tuple[str, str | None]], columns: Iterable[str]) -> Column:
    """Column predicate for one filter set given as ordered (key, value) pairs.

    A key that names no column raises; an empty set or only ``none`` keeps all rows.
    """
    known = set(columns)
    cond = F.lit(True)
    for key, value in pairs:
        if key == NO_FILTER_KEY:
            continue
        if key not in known:
            raise ValueError(f"filter key {key!r} names no column")
        items = [] if value is None else value.split(",")
        cond = cond & F.col(f"`{key}`").cast("string").isin(items)
    return cond


def override_filters(base: Column, overrides: Column) -> Column:
    """Replace values of ``base`` (a map) only for keys it already has.

    The override for a key is its last pair in ``overrides``; no key is added.
    """
    return F.transform_values(
        base,
        lambda k, v: F.when(
            F.exists(overrides, lambda p: p["key"] == k),
            F.element_at(F.filter(overrides, lambda p: p["key"] == k), -1)["value"],
        ).otherwise(v),
    )


def unapplied_keys(base: Column, overrides: Column) -> Column:
    """Sorted distinct override keys, other than ``none``, that ``base`` lacks."""
    keys = F.transform(overrides, lambda p: p["key"])
    missing = F.filter(
        keys, lambda k: k.isNotNull() & (k != F.lit(NO_FILTER_KEY)) & ~F.map_contains_key(base, k)
    )
    return F.array_sort(F.array_distinct(missing))


def filter_values(filters: Column) -> Column:
    """Values of the pairs whose key is not ``none`` and value not NULL, in order."""
    kept = F.filter(filters, lambda p: ~(p["key"].eqNullSafe(F.lit(NO_FILTER_KEY))) & p["value"].isNotNull())
    return F.transform(kept, lambda p: p["value"])


def filter_suffix(title: Column, filters: Column, sep: str) -> Column:
    """The title followed by each filter value in order, joined with ``sep``."""
    return F.concat_ws(sep, title, filter_values(filters))


def form_encode(col: Column) -> Column:
    """UTF-8 form encoding: letters, digits and _ . - ~ stay, space is '+', other bytes %XX.

    Java's encoder keeps '*' and escapes '~'; both are switched to the form rule.
    """
    enc = F.url_encode(col)
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def encode_filters(filters: Column) -> Column:
    """The filter set as a URL query string; ``none`` pairs are dropped, NULL values are empty."""
    kept = F.filter(filters, lambda p: ~(p["key"].eqNullSafe(F.lit(NO_FILTER_KEY))))
    parts = F.transform(
        kept,
        lambda p: F.concat(
            form_encode(F.coalesce(p["key"], F.lit(""))), F.lit("="), form_encode(F.coalesce(p["value"], F.lit("")))
        ),
    )
    return F.array_join(parts, "&")
