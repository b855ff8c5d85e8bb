"""Profile preparation: numbering, even batches, JSON records, merges, read-back and key checks.

Rows are numbered once for all splits (never re-queried per split), so splits
neither overlap nor miss rows.  Batch files carry ``row_num``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcourier.functions.records import json_record, wrap_payload
from tabcourier.operators.lookups import key_conflicts, lookup_profiles, upsert_profiles
from tabcourier.operators.numbering import number_rows, number_rows_counted, split_even, split_of
from tabcourier.runtime import run_folder, use_utc
from tabcourier.sinks.files import csv_body, csv_header_line, write_line_files
from tabcourier.sinks.tables import publish_table, read_published
from tabcourier.sources.readers import load_table

PROFILE_ATTRIBUTES = ["plan", "country", "lifetime_value", "last_seen_at", "opted_in"]
DEFAULT_SPLITS = 10
# Rows per part when one split file is written by several tasks in parallel.
ROWS_PER_PART = 2_000_000


MERGED_PROFILES_SQL = """
WITH cur AS (SELECT external_id, max(table_partition) AS table_partition, max(first_name) AS first_name,
                    max(email) AS email, max(country) AS country, max(plan) AS plan, max(lifetime_value) AS lifetime_value,
                    max(last_seen_at) AS last_seen_at, max(signup_date) AS signup_date, max(opted_in) AS opted_in
             FROM tracked_profiles WHERE external_id IS NOT NULL GROUP BY 1),
     upd AS (SELECT user_id AS external_id,
                    arg_max(plan, (updated_at, received_at, update_id)) FILTER (WHERE plan IS NOT NULL) AS plan,
                    arg_max(country, (updated_at, received_at, update_id)) FILTER (WHERE country IS NOT NULL) AS country,
                    arg_max(lifetime_value, (updated_at, received_at, update_id)) FILTER (WHERE lifetime_value IS NOT NULL) AS lifetime_value,
                    arg_max(last_seen_at, (updated_at, received_at, update_id)) FILTER (WHERE last_seen_at IS NOT NULL) AS last_seen_at,
                    arg_max(opted_in, (updated_at, received_at, update_id)) FILTER (WHERE opted_in IS NOT NULL) AS opted_in,
                    max(updated_at) AS updated_at
             FROM profile_updates WHERE user_id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.external_id, u.external_id) AS external_id, c.table_partition, c.first_name, c.email,
       coalesce(u.country, c.country) AS country, coalesce(u.plan, c.plan) AS plan,
       coalesce(u.lifetime_value, c.lifetime_value) AS lifetime_value,
       coalesce(u.last_seen_at, c.last_seen_at) AS last_seen_at, c.signup_date,
       coalesce(u.opted_in, c.opted_in) AS opted_in, u.updated_at, c.external_id IS NULL AS is_new
FROM cur c FULL OUTER JOIN upd u ON c.external_id = u.external_id
"""

REPLIED_PROFILES_SQL = """
WITH k AS (SELECT DISTINCT external_id FROM api_replies WHERE external_id IS NOT NULL),
     p AS (SELECT external_id, count(*) AS n, max(plan) AS plan, max(country) AS country
           FROM tracked_profiles WHERE external_id IS NOT NULL GROUP BY 1)
SELECT k.external_id, p.n IS NOT NULL AS found, coalesce(p.n, 0) AS n_profiles, p.plan, p.country
FROM k LEFT JOIN p USING (external_id)
"""

NUMBERED_CELLS_SQL = """
SELECT export_id, line_no, row_number() OVER (ORDER BY export_id, line_no) AS row_num FROM measure_cells
"""

EVEN_SPLITS_SQL = """
SELECT export_id, line_no, CAST(ntile(10) OVER (ORDER BY export_id, line_no) - 1 AS INTEGER) AS split_id FROM measure_cells
"""


def numbered_splits(df: DataFrame, splits: int = DEFAULT_SPLITS) -> DataFrame:
    """Rows ordered by all columns (ascending, NULLs first), numbered 1..n, with 0-based ``split_id``."""
    return _numbered_splits(df, splits)[0]


def _numbered_splits(df: DataFrame, splits: int) -> tuple[DataFrame, int]:
    rows, total = number_rows_counted(df, df.columns)
    return rows.withColumn("split_id", split_of(F.col("row_num"), total, splits)), total


def split_manifest(spark: SparkSession, total: int, splits: int, ext: str) -> DataFrame:
    """One row per non-empty split of ``total`` numbered rows: object_key, n_rows and the row_num range.

    The ranges follow from the row count alone (see ``split_of``), so the rows are not read again.
    """
    small, larger = divmod(total, splits)
    rows, first = [], 1
    for split in range(splits):
        n = small + (split < larger)
        if n:
            rows.append((split, n, first, first + n - 1, f"split_{split}{ext}"))
        first += n
    return spark.createDataFrame(rows, "split_id int, n_rows long, first_row_num long, last_row_num long, object_key string")


def _row_part(total: int, splits: int) -> Column:
    """A row's part of its split file, counted from the split's first row.

    Parts are contiguous row_num ranges, so concatenating them in order keeps row_num order.
    """
    small, larger = divmod(total, splits)
    first = F.col("slot") * F.lit(small) + F.least(F.col("slot"), F.lit(larger)) + 1
    return F.floor((F.col("row_num") - first) / F.lit(ROWS_PER_PART)).cast("int")


def write_split_files(df: DataFrame, root: str, splits: int = DEFAULT_SPLITS, fmt: str = "csv") -> DataFrame:
    """Number once; write one CSV (with header) or NDJSON file per non-empty split in row_num order.

    Returns split_id, object_key, n_rows, first_row_num, last_row_num.
    """
    numbered, total = _numbered_splits(df, splits)
    manifest = split_manifest(df.sparkSession, total, splits, ".csv" if fmt == "csv" else ".ndjson")
    names = df.columns + ["row_num"]
    parts = F.ceil(F.col("n_rows") / F.lit(ROWS_PER_PART)).cast("int")
    if fmt == "csv":
        body, line = csv_body(numbered, F.col("split_id"), names, keep=["row_num"])
        header = csv_header_line(names)
    else:
        body = numbered.select(F.col("split_id").cast("long").alias("slot"), *names)
        line = json_record(numbered.select(*names).schema, names)
        header = F.lit(None).cast("string")
    targets = manifest.select(
        F.col("split_id").cast("long").alias("slot"), "object_key", header.alias("header"), parts.alias("parts")
    )
    write_line_files(body, targets, root, line=line, order=["row_num"], part=_row_part(total, splits))
    out = manifest.select("split_id", "object_key", "n_rows", "first_row_num", "last_row_num")
    path = root.rstrip("/") + "/_manifest"
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def profile_records(df: DataFrame, key: str = "external_id") -> DataFrame:
    """Key and JSON record of every row, repeated rows kept."""
    return df.select(F.col(key), json_record(df.schema).alias("record"))


def profile_payloads(df: DataFrame, key: str = "external_id") -> DataFrame:
    """Key and tracking envelope of every row."""
    return df.select(F.col(key), wrap_payload(json_record(df.schema)).alias("payload"))


def merge_profiles(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Profile table with sparse updates applied: per attribute the latest supplied value wins."""
    return upsert_profiles(current, updates, "external_id", "user_id", PROFILE_ATTRIBUTES)


def replied_profiles(replies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profiles read back for every id the sync runs replied about."""
    keys = replies.where(F.col("external_id").isNotNull()).select("external_id").distinct()
    return lookup_profiles(keys, profiles, "external_id", ["plan", "country"])


# Jobs: (spark, tables_dir) entry points.


def split_batch_files_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, "split_batch_files")
    return write_split_files(load_table(spark, tables_dir, "tracked_profiles"), root, DEFAULT_SPLITS, "csv")


def profile_bulk_ndjson_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, "profile_bulk_ndjson")
    return write_split_files(load_table(spark, tables_dir, "tracked_profiles"), root, DEFAULT_SPLITS, "ndjson")


def to_json_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_records(load_table(spark, tables_dir, "tracked_profiles"))


def wrap_payload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_payloads(load_table(spark, tables_dir, "tracked_profiles"))


def profile_upsert_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the updates and publish the merged table, replacing the previous version whole."""
    target = target or run_folder(spark, "profile_upsert")
    merged = merge_profiles(load_table(spark, tables_dir, "tracked_profiles"), load_table(spark, tables_dir, "profile_updates"))
    publish_table(merged, target)
    return read_published(spark, target)


def profile_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replied_profiles(load_table(spark, tables_dir, "api_replies"), load_table(spark, tables_dir, "tracked_profiles"))


def profile_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_conflicts(load_table(spark, tables_dir, "tracked_profiles"), "external_id")


def number_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = load_table(spark, tables_dir, "measure_cells").select("export_id", "line_no")
    return number_rows(cells, ["export_id", "line_no"])


def split_even_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = load_table(spark, tables_dir, "measure_cells").select("export_id", "line_no")
    return split_even(cells, DEFAULT_SPLITS, ["export_id", "line_no"]).select("export_id", "line_no", "split_id")
