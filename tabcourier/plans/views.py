"""View exports: long measure cells pivoted to one column per measure, one CSV per export.

Every export has its own measure list, so files differ in columns.  Rows are
grouped per (export, country, date_label) - a group holds at most one cell per
measure - and encoded as CSV text in the JVM, so all exports are written by
one write whatever their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcourier.functions.records import csv_line_of_array
from tabcourier.functions.text import parse_formatted_number, slug_full, slug_lower, slug_short
from tabcourier.operators.reshape import duplicate_cells, measure_lists, measure_order
from tabcourier.runtime import broadcast_if_small, ensure_checkpoint_dir, run_folder
from tabcourier.sinks.files import write_line_files
from tabcourier.sources.readers import load_table

CELL_KEYS = ["country", "date_label", "measure_name"]
# Rows of one file that one task writes, and rows drawn to find where a larger file is split.
ROWS_PER_PART = 1_000_000
SAMPLES_PER_PART = 50

MEASURE_ORDER_SQL = """
WITH f AS (SELECT export_id, measure_name, min(line_no) AS first_line FROM measure_cells GROUP BY 1, 2)
SELECT export_id, measure_name,
       CAST(row_number() OVER (PARTITION BY export_id ORDER BY first_line, measure_name) AS INTEGER) AS position
FROM f
"""

PARSED_NUMBERS_SQL = """
WITH v AS (SELECT DISTINCT measure_value FROM measure_cells WHERE measure_value IS NOT NULL),
     t AS (SELECT measure_value, trim(regexp_replace(measure_value, '[,$%]', '', 'g'), ' \t\n\r\f' || chr(11)) AS s FROM v)
SELECT measure_value,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(s AS DOUBLE) END AS number,
       regexp_full_match(s, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AS valid
FROM t
"""

SLUGS_SQL = """
WITH v AS (SELECT DISTINCT view_name FROM measure_cells),
     f AS (SELECT view_name,
                  replace(replace(replace(replace(replace(view_name, '/', '_and_'), '''', ''), '(', ''), ')', ''), ' ', '_') AS slug_full
           FROM v)
SELECT view_name, slug_full, lower(slug_full) AS slug_lower, replace(view_name, ' ', '_') AS slug_short FROM f
"""


CELL_CONFLICTS_SQL = """
SELECT export_id, country, date_label, measure_name, count(*) AS n_rows, list_sort(list(line_no)) AS line_nos,
       list_sort(list_distinct(list(measure_value) FILTER (WHERE measure_value IS NOT NULL))) AS "values"
FROM measure_cells GROUP BY export_id, country, date_label, measure_name HAVING count(*) >= 2
"""


FIGURE_HISTORY_SQL = """
WITH twice AS (SELECT export_id FROM measure_cells GROUP BY export_id, country, date_label, measure_name HAVING count(*) > 1),
     c AS (SELECT e.workbook_id, e.view_name, m.country, m.date_label, m.measure_name, m.measure_value, e.export_id, e.exported_at
           FROM measure_cells m JOIN view_exports e ON m.export_id = e.export_id WHERE m.export_id NOT IN (SELECT export_id FROM twice)),
     newest AS (SELECT workbook_id, view_name, export_id AS newest_id FROM c
                QUALIFY row_number() OVER (PARTITION BY workbook_id, view_name ORDER BY exported_at DESC, export_id DESC) = 1),
     w AS (SELECT *, row_number() OVER f AS k, lag(measure_value) OVER f AS before, count(*) OVER g AS n FROM c
           WINDOW g AS (PARTITION BY workbook_id, view_name, country, date_label, measure_name),
                  f AS (PARTITION BY workbook_id, view_name, country, date_label, measure_name ORDER BY exported_at, export_id)),
     h AS (SELECT workbook_id, view_name, country, date_label, measure_name, max(CASE WHEN k = n THEN measure_value END) AS latest_value,
                  max(CASE WHEN k = n THEN export_id END) AS latest_export_id, max(CASE WHEN k = 1 THEN export_id END) AS first_export_id,
                  count(*) AS n_exports, count(*) FILTER (WHERE k > 1 AND measure_value IS DISTINCT FROM before) AS n_restated
           FROM w GROUP BY 1, 2, 3, 4, 5)
SELECT h.*, latest_export_id <> newest_id AS withdrawn
FROM h JOIN newest ON h.workbook_id = newest.workbook_id AND h.view_name = newest.view_name
"""


def _export_names(cells: DataFrame) -> DataFrame:
    return cells.groupBy("export_id").agg(F.min_by("view_name", "line_no").alias("view_name"))


def checked_exports(cells: DataFrame) -> DataFrame:
    """(export_id, view_name, measures, n_rows, duplicated) of every export; a duplicate cell makes it unfit for a strict pivot.

    ``n_rows`` estimates the rows of the export's file from its cells.
    """
    measures = measure_lists(cells, "export_id", "measure_name", "line_no")
    counted = cells.groupBy("export_id", *CELL_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    per_export = counted.groupBy("export_id").agg(F.bool_or(F.col("_n") > 1).alias("duplicated"), F.count(F.lit(1)).alias("_cells"))
    found = _export_names(cells).join(measures, "export_id").join(per_export, "export_id")
    return found.select("export_id", "view_name", "measures", F.ceil(F.col("_cells") / F.size("measures")).alias("n_rows"), "duplicated")


def _place() -> Column:
    """Orders the rows of a file: by country, then date label, NULLs last."""
    return F.struct(F.col("country").isNull(), "country", F.col("date_label").isNull(), "date_label")


def _with_bounds(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``bounds``, the places at which a large file is split so that several tasks write it in order."""
    parts = F.ceil(F.col("n_rows") / ROWS_PER_PART)
    large = files.where(parts > 1).select("export_id", parts.alias("parts"), "n_rows").distinct()
    if large.isEmpty():
        return files.withColumn("bounds", F.array().cast(cells.select(F.array(_place()).alias("p")).schema["p"].dataType))
    # A row is drawn by its hash, so a task that runs again draws the same ones.
    drawn = F.pmod(F.xxhash64("country", "date_label"), F.lit(1_000_000)) < SAMPLES_PER_PART * 1_000_000 * F.col("parts") / F.col("n_rows")
    sample = cells.join(broadcast_if_small(large), "export_id").where(drawn).select("export_id", "parts", _place().alias("place")).distinct()
    ordered = sample.groupBy("export_id", "parts").agg(F.array_sort(F.collect_list("place")).alias("_s"))
    cuts = F.transform(F.sequence(F.lit(1), F.col("parts") - 1), lambda k: F.get("_s", F.floor(k * F.size("_s") / F.col("parts")).cast("int")))
    bounds = ordered.select("export_id", F.array_distinct(cuts).alias("bounds"))
    found = files.join(bounds, "export_id", "left")
    return found.withColumn("bounds", F.coalesce("bounds", F.array().cast(bounds.schema["bounds"].dataType))).checkpoint()


def write_view_files(cells: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Write exports as wide CSV files, one column per measure; returns (slot, n_rows).

    ``files`` has a row per file: slot, object_key, and the export_id, measures and
    n_rows that ``checked_exports`` tells.  One export may go to several files.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    files = _with_bounds(files, cells)
    wanted = broadcast_if_small(files.select("export_id").distinct())
    rows = cells.join(wanted, "export_id", "left_semi").groupBy("export_id", "country", "date_label").agg(
        F.map_from_entries(F.collect_list(F.struct("measure_name", "measure_value"))).alias("_cells")
    )
    rows = rows.join(files.select("slot", "export_id", "measures", "bounds"), "export_id").withColumn("_place", _place())
    body = rows.select(
        "slot",
        csv_line_of_array(
            F.concat(F.array("country", "date_label"), F.transform("measures", lambda m: F.element_at(F.col("_cells"), m)))
        ).alias("line"),
        "country",
        "date_label",
        F.size(F.filter("bounds", lambda b: b <= F.col("_place"))).alias("_spread"),
    )
    header = csv_line_of_array(F.concat(F.array(F.lit("country"), F.lit("date_label")), "measures"))
    targets = files.select("slot", "object_key", header.alias("header"), (F.size("bounds") + 1).alias("parts"))
    order = [F.col("country").asc_nulls_last(), F.col("date_label").asc_nulls_last()]
    placed = write_line_files(body, targets, root, order=order, part=F.col("_spread"))
    return placed.select("slot", F.col("n_lines").cast("long").alias("n_rows"))


def export_views(cells: DataFrame, root: str) -> DataFrame:
    """Strict pivot per export: a duplicate cell rejects the export; others write root/<id>/<slug>.csv."""
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    path = F.concat(F.col("export_id").cast("string"), F.lit("/"), slug_full(F.col("view_name")), F.lit(".csv"))
    exports = (
        checked_exports(cells)
        .withColumn("status", F.when(F.col("duplicated"), F.lit("duplicate_cell")).otherwise(F.lit("written")))
        .withColumn("object_key", F.when(~F.col("duplicated"), path))
        .checkpoint()  # one row per export, used for the rows, the headers and the manifest
    )
    files = exports.where("not duplicated").select(F.col("export_id").alias("slot"), "export_id", "object_key", "measures", "n_rows")
    placed = write_view_files(cells, files, root).withColumnRenamed("slot", "export_id")
    manifest = exports.drop("n_rows").join(placed, "export_id", "left").select(
        "export_id", "status", "object_key", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "measures"
    )
    path = root.rstrip("/") + "/_manifest"
    manifest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_view_means(cells: DataFrame, root: str) -> DataFrame:
    """Mean pivot per export: parsed values, measures in code-point order, one CSV per export with values.

    Values that do not parse go to ``root/_quarantine`` with export_id and line_no.
    """
    spark = cells.sparkSession
    parsed = cells.withColumn("_x", parse_formatted_number(F.col("measure_value")))
    parsed.where(F.col("_x").isNull()).select("export_id", "line_no", "measure_value").write.mode("overwrite").parquet(
        root.rstrip("/") + "/_quarantine"
    )
    kept = parsed.where(F.col("_x").isNotNull() & F.col("country").isNotNull() & F.col("date_label").isNotNull())
    means = kept.groupBy("export_id", "country", "date_label", "measure_name").agg(F.avg("_x").alias("_mean"))
    measures = means.groupBy("export_id").agg(F.array_sort(F.collect_set("measure_name")).alias("measures"))
    rows = means.groupBy("export_id", "country", "date_label").agg(
        F.map_from_entries(F.collect_list(F.struct("measure_name", "_mean"))).alias("_cells")
    ).join(measures, "export_id")
    exports = _export_names(cells).join(measures, "export_id", "left")
    exports = exports.withColumn(
        "object_key",
        F.when(
            F.col("measures").isNotNull(),
            F.concat(F.col("export_id").cast("string"), F.lit("/"), slug_full(F.col("view_name")), F.lit(".csv")),
        ),
    )
    body = rows.select(
        F.col("export_id").alias("slot"),
        csv_line_of_array(
            F.concat(
                F.array("country", "date_label"),
                F.transform("measures", lambda m: F.element_at(F.col("_cells"), m).cast("string")),
            )
        ).alias("line"),
        "country",
        "date_label",
    )
    targets = exports.where(F.col("object_key").isNotNull()).select(
        F.col("export_id").alias("slot"),
        "object_key",
        csv_line_of_array(F.concat(F.array(F.lit("country"), F.lit("date_label")), "measures")).alias("header"),
    )
    placed = write_line_files(body, targets, root, order=["country", "date_label"])
    counts = placed.select(F.col("slot").alias("export_id"), F.col("n_lines").alias("_rows"))
    manifest = exports.join(counts, "export_id", "left").select(
        "export_id",
        "object_key",
        F.coalesce("_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("measures", F.array().cast("array<string>")).alias("measures"),
    )
    path = root.rstrip("/") + "/_manifest"
    manifest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def figure_history(cells: DataFrame, exports: DataFrame, root: str) -> DataFrame:
    """One row per figure of every view: its newest value, how often it was restated, and whether it is gone.

    A view is a workbook and view name of the export log ``exports``; a figure is a
    country, date label and measure of it.  Exports with a duplicate cell or
    without cells don't count; they are listed in ``root/_left_out`` with the reason.
    """
    checked = checked_exports(cells).select("export_id", "duplicated")
    logged = exports.select("workbook_id", "view_name", "export_id", "exported_at").join(checked, "export_id", "left").checkpoint()
    reason = F.when(F.col("duplicated"), F.lit("duplicate_cell")).otherwise(F.lit("no_cells"))
    left_out = logged.where("duplicated is null or duplicated").select("export_id", "workbook_id", "view_name", reason.alias("reason"))
    left_out.write.mode("overwrite").parquet(f"{root.rstrip('/')}/_left_out")

    kept = logged.where("not duplicated").drop("duplicated")
    order = F.struct("exported_at", "export_id")
    newest = kept.groupBy("workbook_id", "view_name").agg(F.max(order)["export_id"].alias("newest_id"))
    kept = kept.join(newest, ["workbook_id", "view_name"])
    figure = ["workbook_id", "view_name", *CELL_KEYS]
    found = cells.drop("view_name").join(broadcast_if_small(kept), "export_id")
    earlier = Window.partitionBy(*figure).orderBy("exported_at", "export_id")
    restated = F.lag("export_id").over(earlier).isNotNull() & ~F.col("measure_value").eqNullSafe(F.lag("measure_value").over(earlier))
    history = found.withColumn("restated", restated).groupBy(*figure).agg(
        F.max_by(F.struct("measure_value", "export_id"), order).alias("latest"),
        F.min(order)["export_id"].alias("first_export_id"),
        F.count(F.lit(1)).alias("n_exports"),
        F.count_if("restated").alias("n_restated"),
        F.first("newest_id").alias("newest_id"),
    )
    return history.select(
        *figure,
        F.col("latest.measure_value").alias("latest_value"),
        F.col("latest.export_id").alias("latest_export_id"),
        "first_export_id",
        "n_exports",
        "n_restated",
        (F.col("latest.export_id") != F.col("newest_id")).alias("withdrawn"),
    )


def parsed_numbers(cells: DataFrame) -> DataFrame:
    values = cells.where(F.col("measure_value").isNotNull()).select("measure_value").distinct()
    n = parse_formatted_number(F.col("measure_value"))
    return values.select("measure_value", n.alias("number"), n.isNotNull().alias("valid"))


def slugs(cells: DataFrame) -> DataFrame:
    names = cells.select("view_name").distinct()
    return names.select(
        "view_name",
        slug_full(F.col("view_name")).alias("slug_full"),
        slug_lower(F.col("view_name")).alias("slug_lower"),
        slug_short(F.col("view_name")).alias("slug_short"),
    )


# Jobs.


def view_export_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "view_export")
    return export_views(load_table(spark, tables_dir, "measure_cells"), root)


def view_export_mean_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "view_export_mean")
    return export_view_means(load_table(spark, tables_dir, "measure_cells"), root)


def measure_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_order(load_table(spark, tables_dir, "measure_cells"), "export_id", "measure_name", "line_no")


def measure_cell_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = load_table(spark, tables_dir, "measure_cells")
    return duplicate_cells(cells, ["export_id", *CELL_KEYS], "line_no", "measure_value")


def parse_formatted_number_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_numbers(load_table(spark, tables_dir, "measure_cells"))


def slugify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slugs(load_table(spark, tables_dir, "measure_cells"))



def view_figure_history_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    tables = (load_table(spark, tables_dir, name) for name in ("measure_cells", "view_exports"))
    return figure_history(*tables, root or run_folder(spark, "view_figure_history"))
