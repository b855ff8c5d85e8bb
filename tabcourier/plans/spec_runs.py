"""Report runs driven by the delivery specs in the bucket.

A spec names a dashboard or the views of a workbook, the filters, the folder for the
files and the people who get them.  All specs run together, in one pass over the data.
What stops a spec or a view is a status in the manifest, never an error: the others
are written all the same.  When the files are there, one message for each spec is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcourier.functions.filters import NO_FILTER_KEY, filter_suffix, override_filters, unapplied_keys
from tabcourier.functions.text import slug_full
from tabcourier.operators.lookups import Level, resolve_nested
from tabcourier.plans.reports import tile_columns, write_tiles
from tabcourier.plans.views import checked_exports, write_view_files
from tabcourier.runtime import broadcast_if_small, ensure_checkpoint_dir, run_folder, use_utc
from tabcourier.sources.readers import load_table
from tabcourier.sources.specs import read_report_specs

CSV_FORMATS = ["CSV", "PDF_and_CSV"]
WRITTEN = "written"


def _no_csv(files_format: str) -> Column:
    return ~F.coalesce(F.col(files_format).isin(CSV_FORMATS), F.lit(False))


def _bad_folder() -> Column:
    """Whether a spec's folder is missing or leads out of the output root."""
    folder = F.coalesce("bucket_folder", F.lit(""))
    return (folder == "") | F.array_contains(F.split(folder, "/"), "..")


def _with_clashes(files: DataFrame) -> DataFrame:
    """Files without a status are written, unless several have one path: then none of them is."""
    open_path = F.when(F.col("status").isNull(), F.col("object_key"))
    others = F.count(open_path).over(Window.partitionBy(open_path))
    return files.withColumn("status", F.coalesce("status", F.when(others > 1, F.lit("path_clash")).otherwise(F.lit(WRITTEN))))


def _store(manifest: DataFrame, specs: DataFrame, root: str) -> DataFrame:
    """Store the manifest of written files, then one message per spec with its recipients and files."""
    spark = manifest.sparkSession
    base = root.rstrip("/")
    manifest.write.mode("overwrite").parquet(f"{base}/_manifest")
    stored = spark.read.parquet(f"{base}/_manifest")
    files = stored.where(F.col("object_key").isNotNull()).groupBy("spec_path").agg(F.array_sort(F.collect_list("object_key")).alias("files"))
    attachments = F.coalesce("files", F.array().cast("array<string>"))
    messages = specs.dropDuplicates(["spec_path"]).join(files, "spec_path", "left").select(
        "spec_path",
        "dag_id",
        F.coalesce(F.array_join("emails", ", "), F.lit("")).alias("recipients"),
        F.col("email_subject").alias("subject"),
        attachments.alias("attachments"),
        F.size(attachments).alias("n_attachments"),
    )
    messages.write.mode("overwrite").parquet(f"{base}/_outbox")
    return stored


def run_dashboard_specs(objects: DataFrame, tiles: DataFrame, facts: DataFrame, root: str) -> DataFrame:
    """Run the titled tiles of every dashboard spec under the spec's own filters; one CSV per tile in the spec's folder.

    Returns (spec_path, dashboard_id, tile_id, status, object_key, n_rows).  A spec that
    cannot run is one row without a tile: ``missing`` (no such dashboard), ``no_csv``,
    ``bad_folder`` or ``no_tiles``.  A tile is ``written``, or not: ``unapplied`` (it lacks
    a filter of the spec, or the filter has no value), ``unknown_column`` (the facts lack
    a column that it uses) or ``path_clash``.  Messages are stored in ``root/_outbox``.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    catalog, _ = read_report_specs(objects)
    specs = catalog.where("kind = 'looker'").dropDuplicates(["spec_path"]).checkpoint()
    named = resolve_nested(specs, tiles, [Level("report_name", "dashboard_name", "dashboard_id", "first")], F.lower)
    status = F.when(F.col("dashboard_id").isNull(), "missing").when(_no_csv("files_format"), "no_csv").when(_bad_folder(), "bad_folder")
    filters = F.transform("filters", lambda p: F.struct(F.substring_index(p["key"], ".", -1).alias("key"), p["value"].alias("value")))
    ready = named.select("spec_path", "dashboard_id", "bucket_folder", filters.alias("filters"), status.alias("spec_status"))

    titled = tiles.where(F.col("title").isNotNull()).select(
        F.col("dashboard_id").alias("_dashboard"), "tile_id", "title", "dims", "measures", F.col("filters").alias("tile_filters")
    )
    runs = ready.join(titled, F.col("spec_status").isNull() & (F.col("dashboard_id") == F.col("_dashboard")), "left")
    no_value = F.exists("filters", lambda p: (p["key"] != F.lit(NO_FILTER_KEY)) & p["value"].isNull())
    unapplied = no_value | (F.size(unapplied_keys(F.col("tile_filters"), F.col("filters"))) > 0)
    unknown = F.size(F.array_except(tile_columns("tile_filters"), F.array(*[F.lit(c) for c in facts.columns]))) > 0
    stopped = (
        F.when(F.col("spec_status").isNotNull(), F.col("spec_status"))
        .when(F.col("_dashboard").isNull(), "no_tiles")
        .when(unapplied, "unapplied")
        .when(unknown, "unknown_column")
    )
    path = F.concat("bucket_folder", F.lit("/"), slug_full(filter_suffix(F.col("title"), F.col("filters"), " - ")), F.lit(".csv"))
    files = runs.select(
        "spec_path", "dashboard_id", "tile_id", "dims", "measures",
        override_filters(F.col("tile_filters"), F.col("filters")).alias("effective"),
        stopped.alias("status"),
        path.alias("object_key"),
        F.xxhash64("spec_path", "tile_id").alias("pair_id"),
    )
    files = _with_clashes(files).checkpoint()
    written = write_tiles(files.where(F.col("status") == WRITTEN), facts, root)
    out = files.join(written, "pair_id", "left").select(
        "spec_path", "dashboard_id", "tile_id", "status", F.when(F.col("status") == WRITTEN, F.col("object_key")).alias("object_key"), "n_rows"
    )
    return _store(out, specs, root)


def run_workbook_specs(objects: DataFrame, exports: DataFrame, cells: DataFrame, root: str) -> DataFrame:
    """Write the latest export of every view that a workbook spec asks for as a CSV in the spec's folder.

    Returns (spec_path, view_pos, status, export_id, object_key, n_rows), a row per
    requested view.  It is ``written``, or the first of these holds: ``missing_workbook``,
    ``ambiguous_workbook``, ``missing_view`` (no export with cells), ``no_csv``,
    ``bad_folder``, ``duplicate_cell``, ``path_clash``.  Messages are stored in ``root/_outbox``.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    catalog, _ = read_report_specs(objects)
    specs = catalog.where("kind = 'tableau'").checkpoint()
    # The newest export that has cells, for all requests at once.
    filled = cells.select("export_id").distinct().withColumn("_filled", F.lit(True))
    logged = exports.join(filled, "export_id", "left").withColumn("export_id", F.when(F.col("_filled"), F.col("export_id")))
    levels = [
        Level("report_name", "workbook_name", "workbook_id"),
        Level("view_name", "view_name", "export_id", "last", ["exported_at"]),
    ]
    asked = specs.where(F.col("view_name").isNotNull()).select("spec_path", "view_pos", "report_name", "view_name", "view_format", "bucket_folder")
    found = resolve_nested(asked, logged, levels).checkpoint()
    chosen = broadcast_if_small(found.select("export_id").dropna().distinct())
    checked = checked_exports(cells.join(chosen, "export_id", "left_semi")).drop("view_name")
    status = (
        F.when(F.col("workbook_id_matches") == 0, "missing_workbook")
        .when(F.col("workbook_id_matches") > 1, "ambiguous_workbook")
        .when(F.col("export_id").isNull(), "missing_view")
        .when(_no_csv("view_format"), "no_csv")
        .when(_bad_folder(), "bad_folder")
        .when(F.col("duplicated"), "duplicate_cell")
    )
    files = found.join(checked, "export_id", "left").select(
        "spec_path", "view_pos", "export_id", "measures", "n_rows",
        status.alias("status"),
        F.concat("bucket_folder", F.lit("/"), slug_full(F.col("view_name")), F.lit(".csv")).alias("object_key"),
        F.xxhash64("spec_path", "view_pos").alias("slot"),
    )
    files = _with_clashes(files).checkpoint()
    written = write_view_files(cells, files.where(F.col("status") == WRITTEN).select("slot", "export_id", "object_key", "measures", "n_rows"), root)
    out = files.drop("n_rows").join(written, "slot", "left").select(
        "spec_path", "view_pos", "status", "export_id", F.when(F.col("status") == WRITTEN, F.col("object_key")).alias("object_key"), "n_rows"
    )
    return _store(out, specs, root)


def dashboard_spec_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    use_utc(spark)
    tables = (load_table(spark, tables_dir, name) for name in ("bucket_objects", "report_tiles", "ad_performance"))
    return run_dashboard_specs(*tables, root or run_folder(spark, "dashboard_specs"))


def workbook_spec_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    tables = (load_table(spark, tables_dir, name) for name in ("bucket_objects", "view_exports", "measure_cells"))
    return run_workbook_specs(*tables, root or run_folder(spark, "workbook_specs"))
