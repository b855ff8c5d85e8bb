"""Tag fact rows with every filter set (audience) they meet, instead of one run per audience.

A filter set is ordered (key, value) pairs: pairs AND, a value is a
comma-separated IN list, NULL matches nothing, key ``none`` imposes nothing.

Plan: the filter sets are exploded into (set, key, item) rows; a key repeated
within a set keeps only the items every repeat allows.  Sets are grouped by
the columns they filter; for each group the facts meet the items of one column
in an equi-join (broadcast when its table is proven small) and every matched row
is checked against the set's other lists, so long lists are never multiplied
with each other.  Sets that filter nothing take every row
through ``explode`` of their ids.  The facts are therefore scanned once per
distinct set of filtered columns, a number fixed by configuration, never once
per audience, and an OR of per-audience predicates (a nested-loop join) never
appears.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcourier.functions.filters import NO_FILTER_KEY
from tabcourier.runtime import BROADCAST_ROW_LIMIT, all_pairs, ensure_checkpoint_dir

# Sets without filters are written into the plan as a literal id array up to
# this many; more go through a hashed equi-join, keeping the plan small.
LITERAL_ID_LIMIT = 1_000


def _set_items(sets: DataFrame, id_col: str, filters_col: str, empty_means_all: bool) -> DataFrame:
    pairs = sets.select(F.col(id_col).alias("_id"), F.posexplode(filters_col).alias("_pos", "_p")).select(
        "_id", "_pos", F.col("_p.key").alias("_key"), F.col("_p.value").alias("_value")
    )
    pairs = pairs.where(F.col("_key").isNotNull() & (F.col("_key") != F.lit(NO_FILTER_KEY)))
    if empty_means_all:
        pairs = pairs.where(~F.coalesce(F.col("_value") == F.lit(""), F.lit(False)))
    n_pairs = pairs.groupBy("_id", "_key").agg(F.count_distinct("_pos").alias("_np"))
    items = pairs.select(
        "_id", "_pos", "_key", F.explode(F.array_distinct(F.split(F.col("_value"), ",", -1))).alias("_item")
    )
    kept = (
        items.groupBy("_id", "_key", "_item")
        .agg(F.count_distinct("_pos").alias("_n"))
        .join(n_pairs, ["_id", "_key"])
        .where(F.col("_n") == F.col("_np"))
    )
    return pairs.select("_id", "_key").distinct(), kept.select("_id", "_key", "_item")


def tag_by_filter_sets(
    facts: DataFrame,
    sets: DataFrame,
    id_col: str,
    filters_col: str = "filters",
    *,
    empty_means_all: bool = False,
    tag: str = "audience",
) -> DataFrame:
    """Every (fact row, set id) where the row meets the set's filters; repeated rows kept.

    With ``empty_means_all`` an empty value filters nothing (effective report
    filters); otherwise '' is an item like any other.
    """
    columns = set(facts.columns)
    ensure_checkpoint_dir(facts.sparkSession)
    keys, items = _set_items(sets, id_col, filters_col, empty_means_all)
    # The filter tables are small (sizes set by configuration); they are
    # materialised once so no branch below recomputes their shuffles.
    items = items.checkpoint(eager=True)
    keysets = keys.groupBy("_id").agg(F.array_sort(F.collect_set("_key")).alias("_ks")).checkpoint(eager=True)
    all_ids = sets.select(F.col(id_col).alias("_id"))
    # The distinct sets of filtered columns: bounded metadata (at most one per set).
    distinct_keysets = [tuple(r["_ks"]) for r in keysets.select("_ks").distinct().collect()]
    for ks in distinct_keysets:
        unknown = [k for k in ks if k not in columns]
        if unknown:
            raise ValueError(f"filter keys name no column: {unknown}")

    parts = []
    unfiltered = all_ids.join(keysets, "_id", "left_anti")
    few = unfiltered.limit(LITERAL_ID_LIMIT + 1).collect()
    if few and len(few) <= LITERAL_ID_LIMIT:
        parts.append(facts.withColumn(tag, F.explode(F.array(*[F.lit(r["_id"]) for r in few]))))
    elif few:
        pairs = all_pairs(unfiltered.select(F.col("_id").alias(tag)), facts)
        parts.append(pairs.select(*[F.col(f"`{c}`") for c in facts.columns], F.col(tag)))
    if distinct_keysets:
        # The column with the most listed items is joined on: it leaves the fewest rows to check.
        listed = {r["_key"]: r["n"] for r in items.groupBy("_key").agg(F.count_distinct("_item").alias("n")).collect()}
        joined_on = [max(ks, key=lambda k: (listed.get(k, 0), k)) for ks in distinct_keysets]
        lists = []
        for i, (ks, first) in enumerate(zip(distinct_keysets, joined_on)):
            members = keysets.where(F.col("_ks") == F.array(*[F.lit(k) for k in ks])).select("_id")
            per_set = items.join(members, "_id", "left_semi").groupBy("_id").pivot("_key", list(ks)).agg(F.collect_set("_item"))
            others = F.array(*[F.col(f"`{k}`") for k in ks if k != first]).cast("array<array<string>>")
            lists.append(
                per_set.select(F.lit(i).alias("_set"), F.col("_id").alias(tag), others.alias("_others"), F.explode(F.col(f"`{first}`")).alias("_item"))
            )
        every = reduce(lambda a, b: a.unionByName(b), lists).checkpoint(eager=True)
        # One job counts the items in every filter table before any is broadcast.
        n_items = F.sum(1 + F.coalesce(F.size(F.flatten("_others")), F.lit(0)))
        counts = {r["_set"]: r["n"] for r in every.groupBy("_set").agg(n_items.alias("n")).collect()}
        for i, (ks, first) in enumerate(zip(distinct_keysets, joined_on)):
            side = every.where(F.col("_set") == i).drop("_set")
            if counts.get(i, 0) <= BROADCAST_ROW_LIMIT:
                side = F.broadcast(side)
            cond = facts[f"`{first}`"].cast("string") == side["_item"]
            for j, k in enumerate(k for k in ks if k != first):
                cond = cond & F.array_contains(side["_others"][j], facts[f"`{k}`"].cast("string"))
            joined = facts.join(side, cond, "inner")
            parts.append(joined.select(*[facts[f"`{c}`"] for c in facts.columns], F.col(tag)))
    if not parts:
        return facts.withColumn(tag, F.lit(None).cast(sets.schema[id_col].dataType)).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
