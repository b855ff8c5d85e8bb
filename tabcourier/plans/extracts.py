"""Typed extracts: declared-schema loads, published tables, schema evolution, exports and scrubs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from tabcourier.functions.dates import date_spine
from tabcourier.functions.text import strip_line_breaks
from tabcourier.operators.columns import insert_column_after
from tabcourier.runtime import run_folder, use_utc
from tabcourier.sinks.files import csv_body, csv_header_line, write_line_files
from tabcourier.sinks.exports import spread_part
from tabcourier.sinks.tables import publish_table, read_published
from tabcourier.sources.readers import load_csv_typed, load_table, read_csv_inferred

# The declared typed extract: one date, eight texts and 29 measures, all nullable, in this order.
EXTRACT_TEXT_COLUMNS = [
    "site",
    "content_source",
    "product_type",
    "priority",
    "page",
    "placement",
    "advertiser_category",
    "campaign_target",
]
EXTRACT_MEASURE_COLUMNS = [
    "total_impressions",
    "impression_cost_lc",
    "impression_cost_usd",
    "total_impressions_view",
    "total_empty_impressions",
    "clicks",
    "orders_att",
    "orders_print_att",
    "orders_views_att",
    "orders_click_att",
    "orders_total_amount_lc_att",
    "orders_total_amount_usd_att",
    "orders_cre",
    "orders_print_cre",
    "orders_views_cre",
    "orders_click_cre",
    "orders_total_amount_lc_cre",
    "orders_total_amount_usd_cre",
    "total_advertisers_day",
    "total_advertisers_day_all_contents",
    "total_advertisers_week",
    "total_advertisers_week_all_contents",
    "total_advertisers_month",
    "total_advertisers_month_all_contents",
    "total_campaigns_day",
    "total_campaigns_week",
    "total_campaigns_month",
    "campaign_budget_real_lc",
    "campaign_budget_real_usd",
]
EXTRACT_SCHEMA = StructType(
    [StructField("date_day", DateType(), True)]
    + [StructField(c, StringType(), True) for c in EXTRACT_TEXT_COLUMNS]
    + [StructField(c, DoubleType(), True) for c in EXTRACT_MEASURE_COLUMNS]
)

GZIP_TABLES = ["ad_performance", "tracked_profiles", "measure_cells"]

DATE_SPINE_SQL = """
WITH a AS (SELECT DISTINCT date_day AS anchor FROM ad_performance WHERE date_day IS NOT NULL)
SELECT anchor, CAST(anchor + o * INTERVAL 1 DAY AS DATE) AS day, CAST(o AS INTEGER) AS offset,
       CAST(isodow(anchor + o * INTERVAL 1 DAY) AS INTEGER) AS weekday
FROM a, range(-7, 7) AS r(o)
"""


def load_extract(spark: SparkSession, csv_path: str, target: str, schema: StructType = EXTRACT_SCHEMA) -> DataFrame:
    """Load a CSV export by position into the declared schema and publish it; a bad line fails first.

    The load is written to a new version folder; the published pointer moves
    only after every line parsed, so a failed load replaces nothing.
    """
    loaded = load_csv_typed(spark, csv_path, schema)
    publish_table(loaded, target)
    return read_published(spark, target)


def evolve_extract(source: DataFrame, target: str, source_name: str, target_name: str, name: str, next_to: str) -> dict:
    """Publish a copy of ``source`` under a new name with one typed-NULL column after ``next_to``."""
    if target_name == source_name:
        raise ValueError("the new table name equals the old one")
    evolved = insert_column_after(source, name, next_to)
    return publish_table(evolved, target)


def inferred_types(spark: SparkSession, csv_path: str) -> DataFrame:
    """Per column of a headered CSV read with inferred types: position, name, Spark type and NULL count."""
    df = read_csv_inferred(spark, csv_path)
    fields = df.schema.fields
    nulls = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("spark_type"),
                F.col(f"_n{i}").cast("long").alias("n_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return nulls.select(F.inline(rows))


def export_tables_gzip(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Each table as one ``<name>.csv.gz``, compressed in parallel parts that are concatenated.

    gzip members concatenate into one valid gzip file, so the single object per
    table does not force one task to compress the whole table: each table is
    hashed into at least as many parts as the cluster runs tasks at once.
    Rows are counted by an observation of the same write, not by a second scan.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        key = f"{name}.csv.gz"
        observed = Observation(f"rows_{name}")
        parts = max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
        spread = spread_part(df.columns, F.lit(parts))
        data = df.observe(observed, F.count(F.lit(1)).alias("n")).withColumn("_input_part", spread)
        targets = spark.createDataFrame([(0, key, parts)], "slot long, object_key string, parts int")
        targets = targets.withColumn("header", csv_header_line(df.columns))
        body, line = csv_body(data, F.lit(0), df.columns, keep=["_input_part"])
        write_line_files(body, targets, root, line=line, part=F.col("_input_part"), compression="gzip")
        rows.append((name, key, int(observed.get["n"])))
    return spark.createDataFrame(rows, "table_name string, object_key string, n_rows long")


# Jobs.


def publish_extract_job(spark: SparkSession, tables_dir: str, table_name: str = "ad_performance_extract", target: str | None = None) -> DataFrame:
    target = target or f"{run_folder(spark, 'publish_extract')}/{table_name}"
    info = publish_table(load_table(spark, tables_dir, "ad_performance"), target)
    return spark.createDataFrame([(table_name, info["n_rows"], info["n_columns"])], "table_name string, n_rows long, n_columns int")


def extract_evolution_job(
    spark: SparkSession, tables_dir: str, new_name: str = "ad_performance_v2", target: str | None = None
) -> DataFrame:
    target = target or f"{run_folder(spark, 'extract_evolution')}/{new_name}"
    evolve_extract(load_table(spark, tables_dir, "ad_performance"), target, "ad_performance", new_name, "new_column_test", "campaign_target")
    return read_published(spark, target)


def gzip_table_export_job(
    spark: SparkSession, tables_dir: str, tables: Sequence[str] = GZIP_TABLES, root: str | None = None
) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, "gzip_table_export")
    out = export_tables_gzip({t: load_table(spark, tables_dir, t) for t in tables}, root)
    path = root.rstrip("/") + "/_manifest"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def strip_line_breaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_line_breaks(load_table(spark, tables_dir, "ad_performance"))


def date_spine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_spine(load_table(spark, tables_dir, "ad_performance"), "date_day")
