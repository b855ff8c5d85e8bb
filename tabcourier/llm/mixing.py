"""Mix document sources to target weights by repeating whole documents.

Tokens are summed per source, a target number of tokens is set for each source
and the quotient is its repetition rate.  Every document is emitted
``floor(rate)`` times, plus once more if a hash of its key and a seed falls
below the rate's fraction.  A few heavy documents can pull such a draw off its
target, so every source uses the one of several seeds whose draw comes nearest;
all draws are summed in a single pass.  Everything is a DataFrame expression and
a rerun over the same rows takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcourier.llm.stored import stored
from tabcourier.operators.numbering import number_rows
from tabcourier.runtime import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 48


def n_words(text: str = "text") -> Column:
    """Words of a text; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _documents(df: DataFrame, key: str, *more: Column) -> DataFrame:
    """(row, source, size) of every document; ``row`` is a hash of key and text, as keys may be missing or repeat."""
    return df.select(F.xxhash64(F.col(f"`{key}`"), "text").alias("row"), "source", n_words().alias("size"), *more)


def _draw(seed: Column) -> Column:
    """A number from 0 up to 1, fixed by the row's hash and the seed."""
    return F.shiftrightunsigned(F.xxhash64("row", seed), 11) / F.lit(float(1 << 53))


def _copies(rate: Column, seed: Column) -> Column:
    whole = F.floor(rate)
    return (whole + F.when(_draw(seed) < rate - whole, 1).otherwise(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for a table of (source, size).

    The targets add up to ``share`` of all sizes and follow ``weights``, dealt in
    turn to the sources in code point order, null last.  No target exceeds
    ``most`` times its source's size; what lies above is shared again by weight
    among the others until none is above.
    """
    per_source = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    ordered = number_rows(per_source.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "_place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = stored(
        ordered.select("source", "source_size", weight.alias("_weight"), (F.col("source_size") * most).alias("_most")), "mix-weights"
    )
    total = table.agg(F.sum("source_size") * share, F.sum("_weight")).first()
    level = total[0] / total[1] if total[1] else 0.0
    while total[1]:
        above = F.col("_weight") * level >= F.col("_most")
        full, free = table.agg(
            F.coalesce(F.sum(F.when(above, F.col("_most"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~above, F.col("_weight"))), F.lit(0.0))
        ).first()
        raised = (total[0] - full) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return table.select("source", "source_size", F.least(F.col("_most"), F.col("_weight") * level).alias("target"))


def repetition_rates(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target, rate, seed) for a table of (row, source, size)."""
    targets = source_targets(sizes, weights, share, most)
    rates = stored(
        targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "mix-rates"
    )
    joined = with_rates(sizes.select("row", "source", "size"), rates)
    taken = [F.sum(F.col("size") * _copies(F.col("rate"), F.lit(k))) for k in range(SEEDS)]
    off = [F.struct(F.abs(t - F.first("target")).alias("off"), F.lit(k).alias("seed")) for k, t in enumerate(taken)]
    seeds = joined.groupBy("source").agg(F.least(*off)["seed"].alias("seed"))
    return stored(rates.join(seeds.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-plan")


def with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join the table of sources to its documents; it is broadcast if it is small."""
    own = rates.withColumnRenamed("source", "_source")
    return df.join(broadcast_if_small(own), df["source"].eqNullSafe(own["_source"])).drop("_source")


def mix(
    df: DataFrame, key: str = "doc_id", weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The documents of the mix: every row of ``df`` as often as its source's rate says, with its columns.

    Documents without words weigh nothing and follow their source's rate; a null
    source is a source of its own.
    """
    docs = _documents(df, key, F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc"))
    plan = repetition_rates(stored(docs.drop("doc"), "mix-sizes"), weights, share, most)
    repeated = with_rates(docs, plan.select("source", "rate", "seed")).withColumn("copies", _copies(F.col("rate"), F.col("seed")))
    return repeated.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def document_mix(spark, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document: weights 5, 2, 1, half as much again as there is, none over twice."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = stored(_documents(docs, "doc_id", F.col("doc_id")), "mix-sizes")
    plan = repetition_rates(sizes, (5, 2, 1), 1.5, 2.0)
    taken = F.col("size") * _copies(F.col("rate"), F.col("seed"))
    return with_rates(sizes, plan).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
