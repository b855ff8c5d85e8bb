"""Report bursting: run every dashboard tile for every audience, in one pass over the facts.

Tiles are small queries (dimensions, summed measures, default filters).  For
each (tile, audience) pair the audience's values replace tile defaults only
for keys the tile already has; a pair whose audience filters a key the tile
lacks is skipped and reported, never exported unfiltered.  The distinct effective
filter sets tag fact rows (see ``operators.audiences``), the tagged rows are
aggregated by (pair, dimension values) with partial aggregation, and every
pair's CSV is written by one write.  The facts are first summed once per
distinct combination of the dimension and filter columns any tile uses, so
each pair repeats aggregated rows, not raw fact rows.  The fact table is scanned a bounded
number of times, never once per audience.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcourier.functions.filters import NO_FILTER_KEY, encode_filters, filter_suffix, override_filters, unapplied_keys
from tabcourier.functions.records import csv_line_of_array
from tabcourier.functions.text import slug_full
from tabcourier.operators.audiences import tag_by_filter_sets
from tabcourier.operators.columns import apply_filter_set
from tabcourier.runtime import all_pairs, broadcast_if_small, ensure_checkpoint_dir, run_folder, use_utc
from tabcourier.sinks.files import write_line_files
from tabcourier.sources.readers import load_table

BURST_COLUMNS = [
    "date_day",
    "site",
    "content_source",
    "product_type",
    "priority",
    "page",
    "placement",
    "advertiser_category",
    "campaign_target",
    "total_impressions",
]

# Rows of one report file that one task writes.
ROWS_PER_PART = 1_000_000

# The filter set used when a single filter set is applied by itself.
SAMPLE_FILTER_SET = [("site", "portal-sur,tienda-centro"), ("advertiser_category", "Retail")]

JOINED_RECIPIENTS_SQL = """
SELECT audience, array_to_string(emails, ', ') AS recipients, CAST(len(emails) AS INTEGER) AS n_addresses
FROM audiences
"""


# A row meets an audience when, for every pair whose key is not 'none', its
# column text is one of the comma-separated items.
_AUDIENCE_MATCH_SQL = """
WITH a AS (SELECT audience, filters, emails FROM audiences),
     p AS (SELECT audience, unnest(filters) AS f FROM a),
     rows AS (SELECT row_number() OVER () AS rid, * FROM ad_performance),
     checks AS (SELECT r.rid, p.audience,
                       list_contains(string_split(p.f.value, ','),
                           CASE p.f.key WHEN 'site' THEN r.site WHEN 'content_source' THEN r.content_source
                                WHEN 'product_type' THEN r.product_type WHEN 'priority' THEN r.priority
                                WHEN 'page' THEN r.page WHEN 'placement' THEN r.placement
                                WHEN 'advertiser_category' THEN r.advertiser_category
                                WHEN 'campaign_target' THEN r.campaign_target END) AS ok
                FROM rows r, p WHERE p.f.key <> 'none'),
     failed AS (SELECT DISTINCT rid, audience FROM checks WHERE NOT coalesce(ok, false)),
     tagged AS (SELECT r.*, a.audience FROM rows r, a
                WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.rid = r.rid AND f.audience = a.audience))
"""

BURST_SQL = _AUDIENCE_MATCH_SQL + """
SELECT audience, date_day, site, content_source, product_type, priority, page, placement, advertiser_category,
       campaign_target, total_impressions FROM tagged
"""

COVERAGE_SQL = _AUDIENCE_MATCH_SQL + """
, stats AS (SELECT audience, count(*) AS n_rows, count(DISTINCT site) AS n_sites, sum(total_impressions) AS ti
            FROM tagged GROUP BY 1)
SELECT a.audience, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_sites, 0) AS n_sites, s.ti AS total_impressions,
       len(list_distinct(a.emails)) AS n_recipients
FROM a LEFT JOIN stats s USING (audience)
"""

FILTER_SET_SQL = """
SELECT * FROM ad_performance WHERE site IN ('portal-sur', 'tienda-centro') AND advertiser_category IN ('Retail')
"""

FILTER_SUFFIX_SQL = """
WITH t AS (SELECT tile_id, title FROM report_tiles WHERE title IS NOT NULL),
     v AS (SELECT audience, [f.value FOR f IN filters IF f.key <> 'none' AND f.value IS NOT NULL] AS vals FROM audiences)
SELECT tile_id, audience,
       CASE WHEN len(vals) = 0 THEN title ELSE title || ' - ' || array_to_string(vals, ' - ') END AS name_dash,
       CASE WHEN len(vals) = 0 THEN title ELSE title || '_' || array_to_string(vals, '_') END AS name_underscore
FROM t, v
"""


def tile_audience_pairs(tiles: DataFrame, audiences: DataFrame, require: str = "tile_id") -> DataFrame:
    """Every (tile, audience) pair with effective filters, unapplied keys and file titles."""
    t = tiles.where(F.col(require).isNotNull()).select(
        "dashboard_id", "dashboard_name", "tile_id", "title", "dims", "measures", F.col("filters").alias("tile_filters")
    )
    a = audiences.select("audience", F.col("filters").alias("audience_filters"), "emails")
    pairs = all_pairs(t, a)
    return pairs.select(
        "*",
        override_filters(F.col("tile_filters"), F.col("audience_filters")).alias("effective"),
        unapplied_keys(F.col("tile_filters"), F.col("audience_filters")).alias("unapplied"),
        filter_suffix(F.col("title"), F.col("audience_filters"), " - ").alias("name_dash"),
        filter_suffix(F.col("title"), F.col("audience_filters"), "_").alias("name_underscore"),
    )


def burst_report(tiles: DataFrame, audiences: DataFrame, facts: DataFrame, root: str) -> DataFrame:
    """Write ``root/<dashboard_id>/<slug>.csv`` per titled tile and audience; returns the manifest.

    Skipped pairs are written to ``root/_skipped`` with their unapplied keys.
    Two pairs with one path fail the job before anything is written.
    """
    spark = facts.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = (
        tile_audience_pairs(tiles, audiences, require="title")
        .withColumn("object_key", F.concat(F.col("dashboard_id"), F.lit("/"), slug_full(F.col("name_dash")), F.lit(".csv")))
        .withColumn("pair_id", F.xxhash64("tile_id", "audience"))
        .checkpoint(eager=True)
    )
    run = pairs.where(F.size("unapplied") == 0)
    clash = run.groupBy("object_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).first()
    if clash is not None:
        raise ValueError(f"two tile/audience pairs share the path {clash['object_key']!r}")
    pairs.where(F.size("unapplied") > 0).select("dashboard_id", "tile_id", "audience", "unapplied").write.mode(
        "overwrite"
    ).parquet(root.rstrip("/") + "/_skipped")
    written = write_tiles(run, facts, root)
    manifest = run.join(written, "pair_id").select("dashboard_id", "tile_id", "audience", "object_key", "n_rows")
    path = root.rstrip("/") + "/_manifest"
    manifest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tile_columns(filters: str = "filters") -> Column:
    """All column names that a tile's dimensions, measures and filters (a map) use."""
    keys = F.filter(F.map_keys(filters), lambda k: k != F.lit(NO_FILTER_KEY))
    return F.array_distinct(F.concat("dims", "measures", keys))


def write_tiles(run: DataFrame, facts: DataFrame, root: str) -> DataFrame:
    """Run tiles under their filters and write one CSV each; returns (pair_id, n_rows).

    ``run`` has a row per file: pair_id, dims, measures, effective (filter values by
    column name) and object_key.  Each distinct set of filters meets the facts once,
    and its matches serve every tile and audience that uses it.  A file with more
    than ``ROWS_PER_PART`` rows is written by several tasks.
    """
    # The dimension, measure and filter names any tile uses: bounded by the tile configuration.
    used = run.agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("dims")))),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("measures")))),
        F.max(F.size("dims")),
        F.max(F.size("measures")),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("effective"))))),
    ).first()
    dim_names, measure_names = list(used[0] or []), list(used[1] or [])
    n_dims, n_measures = used[2] or 0, used[3] or 0
    unknown = [c for c in dim_names + measure_names if c not in facts.columns]
    if unknown:
        raise ValueError(f"tiles name columns the facts lack: {unknown}")
    filter_names = [k for k in (used[4] or []) if k in facts.columns]
    facts = _partial_sums(facts, dim_names + filter_names, measure_names)
    # Filters that let every row pass don't tell sets apart.
    filters = F.array_sort(F.filter(F.map_entries("effective"), lambda e: (e["key"] != F.lit(NO_FILTER_KEY)) & ~e["value"].eqNullSafe(F.lit(""))))
    run = run.withColumn("_filters", filters).withColumn("set_id", F.xxhash64(F.to_json("_filters", {"ignoreNullFields": "false"})))
    sets = run.select("set_id", F.col("_filters").alias("filters")).dropDuplicates(["set_id"])
    tagged = tag_by_filter_sets(facts, sets, "set_id", "filters", empty_means_all=True, tag="set_id")
    # Per file, the positions of its dimensions and measures among the used names.
    dim_lookup = F.array(*[F.lit(n) for n in dim_names]) if dim_names else F.array().cast("array<string>")
    measure_lookup = F.array(*[F.lit(n) for n in measure_names]) if measure_names else F.array().cast("array<string>")
    shape = run.select(
        "pair_id",
        "set_id",
        "dims",
        "measures",
        F.transform("dims", lambda d: (F.array_position(dim_lookup, d) - 1).cast("int")).alias("_di"),
        F.transform("measures", lambda m: (F.array_position(measure_lookup, m) - 1).cast("int")).alias("_mi"),
    )
    dim_values = F.array(*[F.col(f"`{c}`").cast("string") for c in dim_names]) if dim_names else None
    measure_values = F.array(*[F.col(f"`{c}`").cast("double") for c in measure_names]) if measure_names else None
    with_shape = tagged.join(broadcast_if_small(shape), "set_id", "inner")
    dv = (
        F.slice(F.array(*[F.get(dim_values, F.get("_di", p)) for p in range(n_dims)]), 1, F.size("dims"))
        if n_dims
        else F.array().cast("array<string>")
    )
    mv = (
        F.array(*[F.get(measure_values, F.get("_mi", p)) for p in range(n_measures)])
        if n_measures
        else F.array().cast("array<double>")
    )
    keyed = with_shape.select("pair_id", dv.alias("_dv"), mv.alias("_mv"))
    sums = keyed.groupBy("pair_id", "_dv").agg(*[F.sum(F.get("_mv", i)).alias(f"_s{i}") for i in range(n_measures)])
    # The aggregate (one row per file and dimension group) feeds several branches below.
    sums = sums.checkpoint(eager=True)
    sizes = sums.groupBy("pair_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_PART).cast("int").alias("parts"))
    shape = shape.join(sizes, "pair_id", "left").select("pair_id", "dims", "measures", F.coalesce("parts", F.lit(1)).alias("parts")).checkpoint(eager=True)
    measure_text = F.slice(F.array(*[F.col(f"_s{i}").cast("string") for i in range(n_measures)]), 1, F.size("measures")) if n_measures else F.array().cast("array<string>")
    data_lines = sums.join(broadcast_if_small(shape), "pair_id").select(
        "pair_id", csv_line_of_array(F.concat("_dv", measure_text)).alias("line"), F.pmod(F.xxhash64("_dv"), "parts").alias("_spread")
    )
    # A tile without dimensions gives one row even when nothing matches.
    empty_totals = shape.where(F.size("dims") == 0).join(sums.select("pair_id"), "pair_id", "left_anti").select(
        "pair_id", csv_line_of_array(F.transform("measures", lambda m: F.lit(None).cast("string"))).alias("line"), F.lit(0).cast("long").alias("_spread")
    )
    body = data_lines.unionByName(empty_totals).withColumnRenamed("pair_id", "slot")
    targets = run.join(shape.select("pair_id", "parts"), "pair_id").select(
        F.col("pair_id").alias("slot"), "object_key", csv_line_of_array(F.concat("dims", "measures")).alias("header"), "parts"
    )
    placed = write_line_files(body, targets, root, part=F.col("_spread"))
    return placed.select(F.col("slot").alias("pair_id"), F.col("n_lines").cast("long").alias("n_rows"))


def _partial_sums(facts: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Facts summed per distinct (dimension and filter columns) before they meet the pairs.

    A tile's figures are sums, and a sum of partial sums is the sum (NULL
    partials are skipped, so a group stays NULL only when no value was
    present).  Each (tile, audience) pair then repeats one aggregated row per
    distinct key combination instead of every fact row; the aggregation
    combines map-side before its shuffle.  A measure that is also a key is
    left unaggregated (rows pass through as they are).
    """
    group = list(dict.fromkeys(keys))
    if set(measures) & set(group) or not (measures or group):
        return facts
    if not measures:
        summed = facts.select(*[F.col(f"`{c}`") for c in group]).distinct()
    else:
        summed = facts.groupBy(*[F.col(f"`{c}`") for c in group]).agg(*[F.sum(F.col(f"`{m}`")).alias(m) for m in measures])
    return _spread(summed)


def _spread(df: DataFrame) -> DataFrame:
    """Keep a small aggregate over a fixed number of partitions.

    Each aggregated row is repeated for every pair or audience it matches, so
    the rows must not be coalesced by size into a few tasks.
    """
    spark = df.sparkSession
    width = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(width)


def recipient_outbox(audiences: DataFrame, manifest: DataFrame) -> DataFrame:
    """One message per audience and distinct address, listing the files written for the audience."""
    files = manifest.groupBy("audience").agg(F.array_sort(F.collect_list("object_key")).alias("attachments"))
    people = audiences.select("audience", F.explode(F.array_distinct("emails")).alias("recipient"))
    out = people.join(files, "audience", "left")
    att = F.coalesce(F.col("attachments"), F.array().cast("array<string>"))
    return out.select("audience", "recipient", att.alias("attachments"), F.size(att).cast("int").alias("n_attachments"))


def audience_coverage(audiences: DataFrame, facts: DataFrame) -> DataFrame:
    """Per audience: matching rows, distinct sites, summed impressions and distinct recipients.

    The facts are first counted and summed per distinct (filter columns, site);
    audiences then match those groups, and their figures are sums of the
    groups' counts and sums.
    """
    # The filtered column names: bounded by the audience configuration.
    keys = [r[0] for r in audiences.select(F.explode(F.col("filters.key"))).distinct().collect()]
    group = list(dict.fromkeys([k for k in keys if k in facts.columns] + ["site"]))
    if "total_impressions" in group:
        counted = facts.withColumn("_rows", F.lit(1).cast("long"))
    else:
        counted = _spread(
            facts.groupBy(*[F.col(f"`{c}`") for c in group]).agg(
                F.count(F.lit(1)).alias("_rows"), F.sum("total_impressions").alias("total_impressions")
            )
        )
    tagged = tag_by_filter_sets(counted, audiences, "audience", "filters")
    stats = tagged.groupBy("audience").agg(
        F.sum("_rows").alias("n_rows"),
        F.count_distinct("site").alias("n_sites"),
        F.sum("total_impressions").alias("total_impressions"),
    )
    out = audiences.select("audience", F.size(F.array_distinct("emails")).cast("long").alias("n_recipients")).join(
        stats, "audience", "left"
    )
    return out.select(
        "audience",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_sites", F.lit(0)).cast("long").alias("n_sites"),
        "total_impressions",
        "n_recipients",
    )


# Jobs.


def burst_by_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = load_table(spark, tables_dir, "ad_performance")
    tagged = tag_by_filter_sets(facts, load_table(spark, tables_dir, "audiences"), "audience", "filters")
    return tagged.select("audience", *BURST_COLUMNS)


def apply_filter_set_job(spark: SparkSession, tables_dir: str, filters=None) -> DataFrame:
    return apply_filter_set(load_table(spark, tables_dir, "ad_performance"), filters or SAMPLE_FILTER_SET)


def override_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = tile_audience_pairs(load_table(spark, tables_dir, "report_tiles"), load_table(spark, tables_dir, "audiences"))
    return pairs.select("tile_id", "audience", "effective", "unapplied")


def filter_suffix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = tile_audience_pairs(
        load_table(spark, tables_dir, "report_tiles"), load_table(spark, tables_dir, "audiences"), require="title"
    )
    return pairs.select("tile_id", "audience", "name_dash", "name_underscore")


def encode_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "audiences").select("audience", encode_filters(F.col("filters")).alias("query"))


def join_recipients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = load_table(spark, tables_dir, "audiences")
    return a.select(
        "audience",
        F.coalesce(F.array_join("emails", ", "), F.lit("")).alias("recipients"),
        F.coalesce(F.size("emails"), F.lit(0)).cast("int").alias("n_addresses"),
    )


def audience_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience_coverage(load_table(spark, tables_dir, "audiences"), load_table(spark, tables_dir, "ad_performance"))


def report_burst_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, "report_burst")
    return burst_report(
        load_table(spark, tables_dir, "report_tiles"),
        load_table(spark, tables_dir, "audiences"),
        load_table(spark, tables_dir, "ad_performance"),
        root,
    )


def outbox_per_recipient_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    manifest = report_burst_job(spark, tables_dir, root)
    return recipient_outbox(load_table(spark, tables_dir, "audiences"), manifest)
