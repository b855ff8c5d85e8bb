"""Fragment exports: one CSV per account in a folder named by the data, plus pre-export checks.

The number of scans of the fact table does not depend on the number of
fragments: one aggregate finds names, counts and the week folder; one write
places every file; the manifest is written after all files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcourier.functions.dates import previous_sunday
from tabcourier.functions.paths import object_key
from tabcourier.functions.text import strip_breaks
from tabcourier.operators.reshape import distinct_in_order, pick_per_group
from tabcourier.runtime import broadcast_if_small, ensure_checkpoint_dir, run_folder, use_utc
from tabcourier.sinks.exports import DEFAULT_ROWS_PER_PART, write_keyed_csv
from tabcourier.sources.readers import count_csv_rows, load_table


CLEAN_DESCRIPTIONS_SQL = r"""
SELECT line_id, billing_info_id, regexp_replace(description, '\\[tnr]|[\t\n\r]', '', 'g') AS description
FROM billing_rows
"""

LATE_ROWS_SQL = """
SELECT billing_info_id, list_sort(list_distinct(list(folder_name) FILTER (WHERE folder_name IS NOT NULL))) AS folders,
       count(*) AS n_rows, count(*) FILTER (WHERE folder_name IS NULL) AS n_null_folder, max(created_at) AS last_created_at
FROM billing_rows WHERE billing_info_id IS NOT NULL GROUP BY billing_info_id
HAVING count(DISTINCT folder_name) >= 2 OR count(*) FILTER (WHERE folder_name IS NULL) > 0
"""

WEEK_FOLDERS_SQL = """
SELECT invoice_date, CAST(invoice_date - isodow(invoice_date) * INTERVAL 1 DAY AS DATE) AS week_folder,
       strftime(invoice_date - (isodow(invoice_date)) * INTERVAL 1 DAY, '%Y-%m-%d') AS week_text
FROM (SELECT DISTINCT invoice_date FROM billing_rows)
"""

FIRST_AND_LAST_SQL = """
SELECT billing_info_id, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       arg_min(folder_name, line_id) FILTER (WHERE folder_name IS NOT NULL) AS first_folder,
       arg_max(folder_name, line_id) FILTER (WHERE folder_name IS NOT NULL) AS last_folder,
       arg_min(anonymized_file_name, line_id) FILTER (WHERE anonymized_file_name IS NOT NULL) AS first_name,
       arg_max(anonymized_file_name, line_id) FILTER (WHERE anonymized_file_name IS NOT NULL) AS last_name
FROM billing_rows WHERE billing_info_id IS NOT NULL GROUP BY billing_info_id
"""

# Accounts numbered by their first billing line, ties broken by account id.
ACCOUNT_ORDER_SQL = """
SELECT billing_info_id, row_number() OVER (ORDER BY min(line_id) NULLS FIRST, billing_info_id) AS position
FROM billing_rows WHERE billing_info_id IS NOT NULL GROUP BY billing_info_id
"""

ORDERS_WEEKLY_SQL = """
WITH src AS (SELECT o_custkey % 20 AS account_id, CAST(o_orderdate AS DATE) AS d FROM orders),
     wk AS (SELECT max(d) - CAST(isodow(max(d)) AS INTEGER) AS week FROM src)
SELECT 'exports/orders/' || strftime(week, '%Y-%m-%d') || '/' || md5(CAST(account_id AS VARCHAR)) || '.csv' AS object_key,
       count(*) AS n_rows
FROM src, wk GROUP BY 1
"""

WEEKLY_MANIFEST_SQL = """
WITH wk AS (SELECT max(folder_name) AS week FROM billing_rows),
     acc AS (SELECT billing_info_id, max(anonymized_file_name) AS name, count(*) AS n_rows
             FROM billing_rows WHERE billing_info_id IS NOT NULL GROUP BY 1),
     keyed AS (SELECT acc.*, wk.week || '/' || acc.name AS object_key FROM acc, wk WHERE acc.name IS NOT NULL),
     uses AS (SELECT object_key, count(*) AS u FROM keyed GROUP BY 1)
SELECT k.object_key, k.billing_info_id, k.n_rows FROM keyed k JOIN uses USING (object_key) WHERE u = 1
"""


QUARANTINE_SQL = """
WITH wk AS (SELECT max(folder_name) AS week FROM billing_rows),
     acc AS (SELECT billing_info_id, max(anonymized_file_name) AS name FROM billing_rows
             WHERE billing_info_id IS NOT NULL GROUP BY 1),
     keyed AS (SELECT acc.billing_info_id, wk.week || '/' || acc.name AS object_key FROM acc, wk),
     uses AS (SELECT object_key, count(*) AS u FROM keyed WHERE object_key IS NOT NULL GROUP BY 1),
     reasons AS (SELECT k.billing_info_id, CASE WHEN k.object_key IS NULL THEN 'no_file_name'
                                                WHEN u.u > 1 THEN 'shared_path' END AS reason, k.object_key
                 FROM keyed k LEFT JOIN uses u USING (object_key))
SELECT b.line_id, b.billing_info_id, 'null_fragment' AS reason, CAST(NULL AS VARCHAR) AS object_key
FROM billing_rows b WHERE b.billing_info_id IS NULL
UNION ALL
SELECT b.line_id, b.billing_info_id, r.reason, r.object_key
FROM billing_rows b JOIN reasons r USING (billing_info_id) WHERE r.reason IS NOT NULL
"""


def _write_manifest(manifest: DataFrame, root: str) -> DataFrame:
    path = root.rstrip("/") + "/_manifest"
    manifest.write.mode("overwrite").parquet(path)
    return manifest.sparkSession.read.parquet(path)


def export_fragments(
    df: DataFrame,
    root: str,
    fragment_col: str = "billing_info_id",
    folder_col: str = "folder_name",
    name_col: str = "anonymized_file_name",
    except_cols: Sequence[str] = ("folder_name", "anonymized_file_name"),
    rows_per_part: int = DEFAULT_ROWS_PER_PART,
) -> DataFrame:
    """Weekly fragment export: every account's rows to ``root/<week>/<name>``, with a manifest.

    week is the greatest non-NULL folder of the whole table; name is the
    account's greatest non-NULL file name.  Rows with a NULL account, and all
    rows of accounts whose path is NULL or shared with another account, go to
    ``root/_quarantine`` with a reason.  Returns (object_key, <fragment>, n_rows).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    per = (
        df.groupBy(fragment_col)
        .agg(F.max(name_col).alias("_name"), F.max(folder_col).alias("_folder"), F.count(F.lit(1)).alias("n_rows"))
        .checkpoint(eager=True)
    )
    week = per.agg(F.max("_folder")).first()[0]
    if week is None:
        raise ValueError(f"no row has a {folder_col}; the week folder is unknown")
    keyed = per.where(F.col(fragment_col).isNotNull()).withColumn("object_key", object_key(F.lit(week), F.col("_name")))
    shared = keyed.groupBy("object_key").agg(F.count(F.lit(1)).alias("_uses"))
    status = keyed.join(shared, "object_key", "left").withColumn(
        "_reason",
        F.when(F.col("object_key").isNull(), F.lit("no_file_name")).when(F.col("_uses") > 1, F.lit("shared_path")),
    )
    targets = status.where(F.col("_reason").isNull()).select(fragment_col, "object_key", "n_rows")
    rejected = status.where(F.col("_reason").isNotNull()).select(fragment_col, "_reason")

    columns = [c for c in df.columns if c not in set(except_cols)]
    good_rows = df.join(broadcast_if_small(rejected.select(fragment_col)), fragment_col, "left_anti")
    write_keyed_csv(
        good_rows,
        fragment_col,
        targets,
        root,
        columns,
        counts=targets.select(fragment_col, "n_rows"),
        rows_per_part=rows_per_part,
    )
    quarantine = df.where(F.col(fragment_col).isNull()).withColumn("reason", F.lit("null_fragment")).unionByName(
        df.join(broadcast_if_small(rejected), fragment_col, "inner").withColumnRenamed("_reason", "reason")
    )
    quarantine.write.mode("overwrite").parquet(root.rstrip("/") + "/_quarantine")
    return _write_manifest(targets.select("object_key", fragment_col, "n_rows"), root)


def export_fragments_by_ids(
    df: DataFrame,
    root: str,
    ids: Sequence[int] | DataFrame,
    fragment_col: str = "billing_info_id",
    folder_col: str = "folder_name",
    name_col: str = "anonymized_file_name",
    order_col: str = "line_id",
    except_cols: Sequence[str] = ("folder_name", "anonymized_file_name"),
    rows_per_part: int = DEFAULT_ROWS_PER_PART,
) -> DataFrame:
    """Script-form export for listed ids: ``root/<folder>/<name>.csv`` per id with rows.

    folder and name come from the id's row with the least ``order_col`` among
    rows where that column is non-NULL.  Two ids with one path fail the job
    before anything is written.
    """
    if isinstance(ids, DataFrame):
        chosen = df.join(broadcast_if_small(ids.select(F.col(ids.columns[0]).alias(fragment_col)).distinct()), fragment_col, "left_semi")
    else:
        chosen = df.where(F.col(fragment_col).isin(list(ids)))
    ensure_checkpoint_dir(df.sparkSession)
    firsts = pick_per_group(chosen, [fragment_col], [folder_col, name_col], order_col, "first")
    counts = chosen.groupBy(fragment_col).agg(F.count(F.lit(1)).alias("n_rows"))
    targets = (
        firsts.join(counts, fragment_col)
        .withColumn("object_key", object_key(F.col(folder_col), F.col(name_col), ext=".csv"))
        .where(F.col("object_key").isNotNull())
        .select(fragment_col, "object_key", "n_rows")
        .checkpoint(eager=True)
    )
    clash = targets.groupBy("object_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).first()
    if clash is not None:
        raise ValueError(f"two listed ids share the path {clash['object_key']!r}")
    columns = [c for c in df.columns if c not in set(except_cols)]
    write_keyed_csv(chosen, fragment_col, targets, root, columns, counts=targets, rows_per_part=rows_per_part)
    return _write_manifest(targets.select(fragment_col, "object_key", "n_rows"), root)


def export_named_table(
    df: DataFrame,
    root: str,
    folder_col: str = "folder_name",
    suffix_col: str = "material",
    rows_per_part: int = DEFAULT_ROWS_PER_PART,
) -> DataFrame:
    """The whole table as ``root/<folder>/<folder>_<suffix>.csv``, without the folder column.

    (folder, suffix) is the greatest pair among rows where both are non-NULL.
    The single file is written as parallel parts concatenated in order.
    """
    both = F.col(folder_col).isNotNull() & F.col(suffix_col).isNotNull()
    best = df.agg(
        F.max(F.when(both, F.struct(folder_col, suffix_col))).alias("b"), F.count(F.lit(1)).alias("n")
    ).first()
    if best["b"] is None:
        raise ValueError(f"no row has both {folder_col} and {suffix_col}; nothing is written")
    folder, suffix = best["b"][0], best["b"][1]
    key = f"{folder}/{folder}_{suffix}.csv"
    if {".", ".."} & set(key.split("/")):
        raise ValueError(f"{key!r} would leave the export's folder")
    spark = df.sparkSession
    n_rows = best["n"]
    tagged = df.withColumn("_one", F.lit(0).cast("long"))
    targets = spark.createDataFrame([(0, key)], "_one long, object_key string")
    counts = spark.createDataFrame([(0, n_rows)], "_one long, n_rows long")
    columns = [c for c in df.columns if c != folder_col]
    write_keyed_csv(tagged, "_one", targets, root, columns, counts=counts, rows_per_part=rows_per_part)
    manifest = spark.createDataFrame([(key, n_rows)], "object_key string, n_rows long")
    return _write_manifest(manifest, root)


def export_orders_weekly(orders: DataFrame, root: str, accounts: int = 20) -> DataFrame:
    """Orders as one CSV per account (o_custkey mod ``accounts``) in the last complete week's folder.

    Counts come from reading the written files back.
    """
    spark = orders.sparkSession
    last = orders.agg(F.max(F.to_date("o_orderdate")).alias("d")).select(previous_sunday("d")).first()[0]
    if last is None:
        raise ValueError("orders is empty; no week folder")
    week = last.isoformat()
    tagged = orders.withColumn("account_id", F.pmod(F.col("o_custkey"), F.lit(accounts)))
    folder = f"exports/orders/{week}"
    targets = (
        tagged.groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("account_id").isNotNull())
        .withColumn("object_key", F.concat(F.lit(folder + "/"), F.md5(F.col("account_id").cast("string")), F.lit(".csv")))
    )
    placed = write_keyed_csv(tagged, "account_id", targets, root, counts=targets)
    # At most one file per account number; anything else in the folder is not part of this export.
    files = [f"{root.rstrip('/')}/{r['object_key']}" for r in placed.select("object_key").collect()]
    counted = count_csv_rows(spark, files).select(
        F.concat(F.lit(folder + "/"), F.regexp_extract("file", r"([^/]+)$", 1)).alias("object_key"), "n_rows"
    )
    return _write_manifest(counted, root)


def fragment_quarantine(
    df: DataFrame,
    fragment_col: str = "billing_info_id",
    folder_col: str = "folder_name",
    name_col: str = "anonymized_file_name",
    line_col: str = "line_id",
) -> DataFrame:
    """Rows the weekly export would quarantine, with the reason and the contested path.

    ``null_fragment``: the row has no account; ``no_file_name``: the account has
    no file name; ``shared_path``: another account's file has the same path.
    Repeated rows are listed as often as they occur.
    """
    ensure_checkpoint_dir(df.sparkSession)
    per = (
        df.groupBy(fragment_col)
        .agg(F.max(name_col).alias("_name"), F.max(folder_col).alias("_folder"))
        .checkpoint(eager=True)
    )
    week = per.agg(F.max("_folder")).first()[0]
    keyed = per.where(F.col(fragment_col).isNotNull()).withColumn(
        "object_key", object_key(F.lit(week).cast("string"), F.col("_name"))
    )
    uses = keyed.where(F.col("object_key").isNotNull()).groupBy("object_key").agg(F.count(F.lit(1)).alias("_uses"))
    reasons = (
        keyed.join(uses, "object_key", "left")
        .select(
            fragment_col,
            "object_key",
            F.when(F.col("object_key").isNull(), F.lit("no_file_name"))
            .when(F.col("_uses") > 1, F.lit("shared_path"))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
    missing = df.where(F.col(fragment_col).isNull()).select(
        line_col, fragment_col, F.lit("null_fragment").alias("reason"), F.lit(None).cast("string").alias("object_key")
    )
    contested = df.join(reasons, fragment_col, "inner").select(line_col, fragment_col, "reason", "object_key")
    return missing.unionByName(contested)


def late_rows_by_account(df: DataFrame, fragment_col: str = "billing_info_id", folder_col: str = "folder_name") -> DataFrame:
    """Accounts whose rows span two or more week folders or lack one."""
    per = df.where(F.col(fragment_col).isNotNull()).groupBy(fragment_col).agg(
        F.array_sort(F.collect_set(folder_col)).alias("folders"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(folder_col).isNull()).alias("n_null_folder"),
        F.max("created_at").alias("last_created_at"),
    )
    return per.where((F.size("folders") >= 2) | (F.col("n_null_folder") > 0))


def first_and_last(df: DataFrame, fragment_col: str = "billing_info_id", order_col: str = "line_id") -> DataFrame:
    """Per account: least and greatest line id, and first and last folder and file name by line order."""
    keyed = df.where(F.col(fragment_col).isNotNull())
    o = F.col(order_col)
    return keyed.groupBy(fragment_col).agg(
        F.min(o).alias("first_line_id"),
        F.max(o).alias("last_line_id"),
        F.min_by("folder_name", F.when(F.col("folder_name").isNotNull(), o)).alias("first_folder"),
        F.max_by("folder_name", F.when(F.col("folder_name").isNotNull(), o)).alias("last_folder"),
        F.min_by("anonymized_file_name", F.when(F.col("anonymized_file_name").isNotNull(), o)).alias("first_name"),
        F.max_by("anonymized_file_name", F.when(F.col("anonymized_file_name").isNotNull(), o)).alias("last_name"),
    )


def clean_descriptions(df: DataFrame) -> DataFrame:
    """Partner id and scrubbed description per billed line, repeated rows kept."""
    return df.select("line_id", "billing_info_id", strip_breaks("description").alias("description"))


def week_folders(df: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Each distinct date with the previous Sunday's date and its YYYY-MM-DD text."""
    dates = df.select(F.col(date_col).alias("invoice_date")).distinct()
    wf = previous_sunday("invoice_date")
    return dates.select("invoice_date", wf.alias("week_folder"), F.date_format(wf, "yyyy-MM-dd").alias("week_text"))


# Jobs: (spark, tables_dir) entry points that read the tables and run one export or check.


def fragment_export_weekly_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, "fragment_export_weekly")
    return export_fragments(load_table(spark, tables_dir, "billing_rows"), root)


def fragment_export_by_ids_job(
    spark: SparkSession, tables_dir: str, ids: Sequence[int] | None = None, root: str | None = None
) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, "fragment_export_by_ids")
    billing = load_table(spark, tables_dir, "billing_rows")
    chosen = ids if ids is not None else billing.select("billing_info_id").where(F.col("billing_info_id").isNotNull())
    return export_fragments_by_ids(billing, root, chosen)


def named_table_export_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, "named_table_export")
    return export_named_table(load_table(spark, tables_dir, "billing_rows"), root)


def orders_weekly_fragments_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    use_utc(spark)
    root = root or run_folder(spark, "orders_weekly_fragments")
    return export_orders_weekly(load_table(spark, tables_dir, "orders"), root)


def late_rows_by_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows_by_account(load_table(spark, tables_dir, "billing_rows"))


def fragment_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fragment_quarantine(load_table(spark, tables_dir, "billing_rows"))


def pick_per_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_and_last(load_table(spark, tables_dir, "billing_rows"))


def account_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with its position in order of first billing line: the order fragments appear in."""
    billing = load_table(spark, tables_dir, "billing_rows").where(F.col("billing_info_id").isNotNull())
    return distinct_in_order(billing, "billing_info_id", "line_id")


def partner_description_cleanup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_descriptions(load_table(spark, tables_dir, "billing_rows"))


def previous_sunday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return week_folders(load_table(spark, tables_dir, "billing_rows"))
