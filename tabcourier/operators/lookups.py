"""Lookups that replace per-key API calls: status verdicts, readiness, profile merge and read-back.

Every lookup is an aggregate plus a join.  Aggregates use ``max_by``/``min_by``
and counts, which combine partially before the shuffle, so a key that holds a
third of the rows is reduced map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READY_STATUS = "FINALIZED"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_status(statuses: DataFrame, keys: Sequence[str] = ("project", "dataset", "table_name")) -> DataFrame:
    """Latest check per table (greatest checked_at, then check_id) and whether it says ready.

    Status wins over error and compares without case; a NULL status is not ready.
    """
    order = F.struct("checked_at", "check_id")
    latest = statuses.groupBy(*keys).agg(
        F.max_by(F.struct("check_id", "status", "error", "checked_at"), order).alias("_l"),
        F.count(F.lit(1)).alias("n_checks"),
    )
    return latest.select(
        *keys,
        "_l.check_id",
        "_l.status",
        "_l.error",
        "_l.checked_at",
        F.coalesce(F.upper(F.col("_l.status")) == F.lit(READY_STATUS), F.lit(False)).alias("ready"),
        "n_checks",
    )


def readiness(inputs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per consumer ``name``: number of inputs, whether all are ready, and the sorted blockers.

    ``inputs`` has name, schema, dataset, table_name (one row per input); an
    input without checks or with a NULL part is not ready.
    """
    latest = latest_status(statuses).select(
        F.col("project").alias("schema"), "dataset", "table_name", F.col("ready").alias("_ready")
    )
    joined = inputs.join(latest, ["schema", "dataset", "table_name"], "left")
    ready = F.coalesce(F.col("_ready"), F.lit(False))
    label = F.concat_ws(
        ".", F.coalesce("schema", F.lit("")), F.coalesce("dataset", F.lit("")), F.coalesce("table_name", F.lit(""))
    )
    return joined.groupBy("name").agg(
        F.count(F.lit(1)).cast("int").alias("n_inputs"),
        F.bool_and(ready).alias("ready"),
        F.array_sort(F.collect_set(F.when(~ready, label))).alias("blockers"),
    )


def upsert_profiles(
    current: DataFrame,
    updates: DataFrame,
    key: str,
    update_key: str,
    attributes: Sequence[str],
    order_by: Sequence[str] = ("updated_at", "received_at", "update_id"),
    time_col: str = "updated_at",
    before: str | None = None,
) -> DataFrame:
    """Merge sparse updates into a profile table; per attribute the latest supplied value wins.

    NULL in an update means "not supplied".  A current value, when a key has
    several profile rows, is the greatest non-NULL one.  Rows with a NULL key
    are dropped.  Output: one row per key in either table, with ``updated_at``
    (latest update time) and ``is_new``.  With ``before``, the attributes' values
    before the updates are added under their names with that prefix.
    """
    cur_cols = [c for c in current.columns if c != key]
    cur = (
        current.where(_q(key).isNotNull())
        .groupBy(_q(key).alias("_k"))
        .agg(*[F.max(_q(c)).alias(c) for c in cur_cols], F.lit(True).alias("_known"))
    )
    order = F.struct(*[_q(c) for c in order_by])
    upd = (
        updates.where(_q(update_key).isNotNull())
        .groupBy(_q(update_key).alias("_k"))
        .agg(
            *[F.max_by(_q(a), F.when(_q(a).isNotNull(), order)).alias(f"_u_{a}") for a in attributes],
            F.max(_q(time_col)).alias("_updated_at"),
        )
    )
    merged = cur.join(upd, "_k", "full_outer")
    out = [F.col("_k").alias(key)]
    for c in cur_cols:
        if c in attributes:
            out.append(F.coalesce(F.col(f"_u_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col("_updated_at").alias("updated_at"), F.col("_known").isNull().alias("is_new")]
    out += [_q(a).alias(f"{before}{a}") for a in attributes if before is not None]
    return merged.select(*out)


def lookup_profiles(keys: DataFrame, profiles: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """For each key: found flag, number of profile rows and the greatest non-NULL of ``cols``."""
    agg = profiles.where(_q(key).isNotNull()).groupBy(_q(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("n_profiles"), *[F.max(_q(c)).alias(c) for c in cols]
    )
    joined = keys.select(_q(key).alias("_k")).join(agg, "_k", "left")
    return joined.select(
        F.col("_k").alias(key),
        F.col("n_profiles").isNotNull().alias("found"),
        F.coalesce("n_profiles", F.lit(0)).cast("long").alias("n_profiles"),
        *cols,
    )


def key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Keys found in two or more rows: row count, distinct rows and the columns that differ.

    NULL equals NULL and NaN equals NaN when rows are compared.  A column
    differs when the least and greatest of ``struct(column)`` differ, which
    aggregates partially instead of expanding rows per distinct count.
    """
    others = [c for c in df.columns if c != key]
    keyed = df.where(_q(key).isNotNull())
    per_key = keyed.groupBy(_q(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[(F.min(F.struct(_q(c))) != F.max(F.struct(_q(c)))).alias(f"_d_{i}") for i, c in enumerate(others)],
    )
    exact = keyed.groupBy(_q(key).alias("_k"), *[_q(c) for c in others]).agg(F.lit(1).alias("_one"))
    n_distinct = exact.groupBy("_k").agg(F.count(F.lit(1)).alias("n_distinct"))
    differing = F.array_sort(
        F.filter(F.array(*[F.when(F.col(f"_d_{i}"), F.lit(c)) for i, c in enumerate(others)]), lambda x: x.isNotNull())
    )
    return (
        per_key.where(F.col("n_rows") >= 2)
        .join(n_distinct, "_k", "inner")
        .select(F.col("_k").alias(key), "n_rows", "n_distinct", differing.alias("differing"))
    )


def resolve_names(requests: DataFrame, catalog: DataFrame, name: str, cat_name: str, cat_id: str) -> DataFrame:
    """Resolve requested names to ids by Unicode lower-case equality: found, missing or ambiguous."""
    cat = catalog.select(F.lower(_q(cat_name)).alias("_lk"), _q(cat_id).alias("_id")).distinct()
    per = cat.groupBy("_lk").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_id"))
    req = requests.select(_q(name).alias("requested_name")).distinct()
    joined = req.join(per, F.lower(F.col("requested_name")) == F.col("_lk"), "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        "requested_name",
        n.alias("n_matches"),
        F.when(n == 1, F.lit("found")).when(n == 0, F.lit("missing")).otherwise(F.lit("ambiguous")).alias("status"),
        F.when(n == 1, F.col("_id")).alias("dashboard_id"),
    )


@dataclass(frozen=True)
class Level:
    """One level of a nested name lookup: the requested name, and the catalog's name and id columns.

    ``policy`` says what several ids of one name mean: ``unique`` resolves none of
    them, ``first`` and ``last`` take the one that comes first or last by ``order``, then by id.
    """

    requested: str
    name: str
    id: str
    policy: str = "unique"
    order: Sequence[str] = ()


def resolve_nested(
    requests: DataFrame, catalog: DataFrame, levels: Sequence[Level], same: Callable[[Column], Column] = lambda name: name
) -> DataFrame:
    """Resolve names level by level; a name is searched only inside what the levels above it resolved to.

    Appends to every request, for each level, the resolved id and ``<id>_matches``, the
    distinct ids of that name: 0 if it is missing, NULL if a level above is not resolved.
    Names are equal when ``same`` makes them equal; NULL ids are not counted.
    """
    found, above = requests, []
    for level in levels:
        if level.policy not in ("unique", "first", "last"):
            raise ValueError(f"unknown policy {level.policy!r}")
        own, matches, name = _q(level.id), f"{level.id}_matches", f"_{level.id}_name"
        order = F.when(own.isNotNull(), F.struct(*[_q(c) for c in level.order], own))
        pick = F.max_by(own, order) if level.policy == "last" else F.min_by(own, order)
        scope = [_q(c).alias(f"_in_{c}") for c in above]
        ids = catalog.groupBy(*scope, same(_q(level.name)).alias(name)).agg(F.count_distinct(own).alias("_n"), pick.alias("_id"))
        inside = same(_q(level.requested)) == _q(name)
        for c in above:
            inside = inside & (_q(c) == _q(f"_in_{c}"))
        joined = found.join(ids, inside, "left")
        searched = F.lit(True)
        for c in above:
            searched = searched & _q(c).isNotNull()
        n = F.when(searched, F.coalesce("_n", F.lit(0)))
        resolved = F.when(n == 1, F.col("_id")) if level.policy == "unique" else F.col("_id")
        found = joined.select(*[_q(c) for c in found.columns], resolved.alias(level.id), n.alias(matches))
        above.append(level.id)
    return found
