"""Quality rules from robust multivariate outliers (minimum covariance determinant).

Each document gets a vector of transformed text statistics.  For every language
and source, the centre and the covariance of the most concentrated half of its
documents are found by concentration steps: estimate, measure all distances,
keep the nearest half, estimate again.  Such steps can end in a poor half, so they
begin at several points, and the covariance with the smallest determinant counts.  Documents whose Mahalanobis distance
from their group exceeds a cutoff are rejected.  Statistics and estimates are
DataFrame expressions; groups meet only as sums and quantile sketches, so a
group with a third of all rows is no more work for one task than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcourier.llm.stored import stored
from tabcourier.runtime import broadcast_if_small

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# Share of a group that its estimate rests on, and the concentration steps that find it.
# Outliers of one kind stay out of the core as long as they are less than half of the group.
CORE = 0.5
STEPS = 3
# The steps begin once at each of these quantiles of all components.
STARTS = (0.25, 0.5, 0.75)
# The covariance of the nearest half of a four-dimensional normal distribution
# is smaller than that of the whole by this factor.
CORE_SCALE = 2.11
# The chi-squared distribution of four degrees of freedom exceeds this once in 100,000 times.
CUTOFF = 28.5
# A group's estimate counts as if it held this many rows of its whole language besides its own.
PRIOR_ROWS = 50.0

# Vector components: name, statistic per word, smallest standard deviation.  Most
# texts have no symbol, repeated line or repeated window at all, so their spread alone
# would reject the first one that has.
COMPONENTS: dict[str, tuple[Callable[[], Column], float]] = {
    "x0": (lambda: F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)), 0.35),
    "x1": (lambda: F.sqrt(F.col("n_symbols") / F.greatest(F.col("n_words"), F.lit(1))), 0.07),
    "x2": (lambda: F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_words"), F.lit(1))), 0.07),
    "x3": (lambda: F.sqrt(F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1))), 0.12),
}
DIMS = list(COMPONENTS)
GROUP = ["_lang", "_source"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur more than once in an array of words."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(
            ordered,
            lambda s: _let(
                F.sort_array(
                    F.transform(
                        F.filter(s, lambda x, k: F.coalesce((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), F.get(s, k - 1)["h"] == x["h"], F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
                        lambda x: x["i"],
                    )
                ),
                lambda p: F.aggregate(
                    F.transform(p, lambda q, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - q, F.lit(WINDOW)))),
                    F.lit(0),
                    lambda a, b: a + b,
                ),
            ),
        )

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    found = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(found)


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; a null text has none of them."""
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.array_remove(F.split(t, SPACES), "")
    lines = F.filter(F.split(t, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    counted = F.struct(
        _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("r"))).alias("w"),
        _let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).alias("dup"),
        F.length(F.regexp_replace(t, SPACES, "")).alias("chars"),
        F.regexp_count(t, F.lit(SYMBOLS)).alias("symbols"),
    )
    names = {"n_words": "w.n", "word_chars": "chars", "n_symbols": "symbols", "n_dup_lines": "dup", "n_repeat_words": "w.r"}
    kept = [c for c in df.columns if c != text and c.lower() not in names]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), counted.alias("text"))
    return rows.select(*[F.col(f"row.`{c}`") for c in kept], *[F.col(f"text.{v}").cast("long").alias(k) for k, v in names.items()])


def base_failed() -> Column:
    """Too short, or too much of it repeats: not worth a closer look."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _moments(rows: DataFrame) -> DataFrame:
    """Count, sums and sums of products of the vectors of every group and start."""
    pairs = [(a, b) for i, a in enumerate(DIMS) for b in DIMS[: i + 1]]
    return rows.groupBy(*GROUP, "_start").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        *[F.sum(a).alias(f"s_{a}") for a in DIMS],
        *[F.sum(F.col(a) * F.col(b)).alias(f"s_{a}{b}") for a, b in pairs],
    )


def _estimates(moments: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of every group's covariance, from its own moments and its language's."""
    sums = [c for c in moments.columns if c not in (*GROUP, "_start", "n")]
    lang = Window.partitionBy("_lang", "_start")
    pooled = moments.withColumns({"n_all": F.sum("n").over(lang), **{f"{c}_all": F.sum(c).over(lang) for c in sums}})
    mean = {c: (F.col(c) + PRIOR_ROWS * F.col(f"{c}_all") / F.col("n_all")) / (F.col("n") + PRIOR_ROWS) for c in sums}
    out = pooled.select(*GROUP, "_start", *[m.alias(c) for c, m in mean.items()])
    for i, a in enumerate(DIMS):
        for j, b in enumerate(DIMS[: i + 1]):
            cell = (F.col(f"s_{a}{b}") - F.col(f"s_{a}") * F.col(f"s_{b}")) * CORE_SCALE
            for c in DIMS[:j]:
                cell = cell - F.col(f"l_{a}{c}") * F.col(f"l_{b}{c}")
            if i == j:
                least = COMPONENTS[a][1] ** 2
                out = out.withColumn(f"l_{a}{a}", F.sqrt(F.greatest(cell, F.lit(0.0)) + least))
            else:
                out = out.withColumn(f"l_{a}{b}", cell / F.col(f"l_{b}{b}"))
    return out.select(*GROUP, "_start", *[F.col(f"s_{a}").alias(f"m_{a}") for a in DIMS], *[c for c in out.columns if c.startswith("l_")])


def _smallest(estimates: DataFrame) -> DataFrame:
    """Of each group's estimates, the one whose covariance has the smallest determinant."""
    size = sum((F.log(F.col(f"l_{a}{a}")) for a in DIMS), F.lit(0.0))
    values = [c for c in estimates.columns if c not in GROUP]
    best = estimates.groupBy(*GROUP).agg(F.min(F.struct(size.alias("size"), *values)).alias("best"))
    return best.select(*GROUP, *[f"best.{c}" for c in values])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Append ``_start`` and the squared Mahalanobis distance, once for each estimate of the row's group.

    Rows of a group without an estimate get null.
    """
    own = estimates.withColumnsRenamed({"_lang": "_l", "_source": "_s"})
    same = rows["_lang"].eqNullSafe(own["_l"]) & rows["_source"].eqNullSafe(own["_s"])
    out = rows.join(broadcast_if_small(own), same, "left")
    for i, a in enumerate(DIMS):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in DIMS[:i]:
            rest = rest - F.col(f"l_{a}{b}") * F.col(f"z_{b}")
        out = out.withColumn(f"z_{a}", rest / F.col(f"l_{a}{a}"))
    return out.withColumn("distance", sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in DIMS), F.lit(0.0))).select(*rows.columns, "_start", "distance")


def outlier_distances(rows: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Append ``distance``, the squared robust distance from the row's language and source.

    ``rows`` holds the statistics of :func:`with_statistics` in a stored table.
    Rows that fail the base rule shape no estimate; null languages and sources
    form groups of their own, and a group without any passing row gets null.
    """
    kept = [c for c in rows.columns if c.lower() != "distance"]
    vectors = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
        (~base_failed()).alias("_sound"),
        F.col(f"`{lang}`").alias("_lang"),
        F.col(f"`{source}`").alias("_source"),
        *[make().alias(k) for k, (make, _) in COMPONENTS.items()],
    )
    sound = vectors.where("_sound").select(*GROUP, *DIMS)
    # The first cores lie around points of the group, with each component by itself.
    points = sound.groupBy(*GROUP).agg(*[F.percentile_approx(a, list(STARTS), 1000).alias(a) for a in DIMS])
    centres = points.select(*GROUP, F.posexplode(F.arrays_zip(*DIMS)).alias("_start", "at")).select(*GROUP, "_start", *[F.col(f"at.{a}").alias(f"m_{a}") for a in DIMS])
    flat = [F.lit(COMPONENTS[a][1] if a == b else 0.0).alias(f"l_{a}{b}") for i, a in enumerate(DIMS) for b in DIMS[: i + 1]]
    estimates = stored(centres.select("*", *flat), "quality-estimates")
    for _ in range(STEPS):
        measured = _with_distance(sound, estimates)
        limits = measured.groupBy(*GROUP, "_start").agg(F.percentile_approx("distance", CORE, 1000).alias("_limit"))
        limits = stored(limits, "quality-limits").withColumnsRenamed({"_lang": "_l", "_source": "_s", "_start": "_from"})
        same = measured["_lang"].eqNullSafe(limits["_l"]) & measured["_source"].eqNullSafe(limits["_s"]) & (measured["_start"] == limits["_from"])
        core = measured.join(broadcast_if_small(limits), same & (measured["distance"] <= limits["_limit"])).select(*GROUP, "_start", *DIMS)
        estimates = stored(_estimates(_moments(core)), "quality-estimates")
    found = _with_distance(vectors, stored(_smallest(estimates), "quality-estimates"))
    return found.select(*[F.col(f"_row.`{c}`") for c in kept], "distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = stored(with_statistics(docs.select("doc_id", "lang", "source", "text")), "quality-statistics")
    kept = ~base_failed() & (F.coalesce(F.col("distance"), F.lit(0.0)) <= CUTOFF)
    return outlier_distances(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed().alias("base_failed"), kept.alias("kept"), "distance"
    )
