"""The dependency sheet: dashboards, their input tables, refresh-job configs and readiness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcourier.functions.text import slug_lower
from tabcourier.operators.lookups import latest_status, readiness
from tabcourier.runtime import run_folder
from tabcourier.sinks.files import write_line_files
from tabcourier.sources.readers import load_table
from tabcourier.sources.sheets import dependency_rows

# Table-reference templates by schema: text before the dataset, and text between
# the dataset and the table name.  Other schemas have no template.
SCHEMA_TEMPLATES = {
    "warehouse-prod": ("{{params.datasets.", "}}."),
    "warehouse-sandbox": ("{{params.datasets.", "_do}}."),
}

LATEST_TABLE_STATUS_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY project, dataset, table_name
                                        ORDER BY checked_at DESC, check_id DESC) AS rn,
                  count(*) OVER (PARTITION BY project, dataset, table_name) AS n_checks
           FROM etl_statuses)
SELECT project, dataset, table_name, check_id, status, error, checked_at,
       coalesce(upper(status) = 'FINALIZED', false) AS ready, n_checks
FROM l WHERE rn = 1
"""

TABLE_URI_SQL = """
WITH s AS (SELECT row_no, cells[1] AS name, cells[5] AS schema, cells[6] AS dataset, cells[7] AS table_name
           FROM sheet_cells WHERE row_no <> 0)
SELECT row_no, schema,
       CASE WHEN dataset IS NULL OR table_name IS NULL THEN NULL
            WHEN schema = 'warehouse-prod' THEN '{{params.datasets.' || dataset || '}}.' || table_name
            WHEN schema = 'warehouse-sandbox' THEN '{{params.datasets.' || dataset || '_do}}.' || table_name
       END AS table_uri
FROM s WHERE name IS NOT NULL AND name <> ''
"""


_SHEET_ROWS_SQL = """
WITH s AS (SELECT row_no, cells[1] AS name, cells[2] AS schedule_interval, cells[3] AS type, cells[4] AS project,
                  cells[5] AS schema, cells[6] AS dataset, cells[7] AS table_name
           FROM sheet_cells WHERE row_no <> 0)
"""

GROUPED_DEPENDENCIES_SQL = _SHEET_ROWS_SQL + """
SELECT name, arg_min(schedule_interval, row_no) AS schedule_interval, arg_min(type, row_no) AS type,
       arg_min(project, row_no) AS project,
       list({'schema': schema, 'dataset': dataset, 'table_name': table_name} ORDER BY row_no) AS inputs,
       CAST(count(*) AS INTEGER) AS n_inputs
FROM s WHERE name IS NOT NULL AND name <> '' GROUP BY name
"""

READINESS_SQL = _SHEET_ROWS_SQL + """
, l AS (SELECT project, dataset, table_name, arg_max(status, (checked_at, check_id)) AS status
        FROM etl_statuses GROUP BY 1, 2, 3),
  j AS (SELECT s.name, s.schema, s.dataset, s.table_name, coalesce(upper(l.status) = 'FINALIZED', false) AS ready
        FROM s LEFT JOIN l ON s.schema = l.project AND s.dataset = l.dataset AND s.table_name = l.table_name
        WHERE s.name IS NOT NULL AND s.name <> '')
SELECT name, CAST(count(*) AS INTEGER) AS n_inputs, bool_and(ready) AS ready,
       coalesce(list_sort(list_distinct(list(coalesce(schema, '') || '.' || coalesce(dataset, '') || '.'
                 || coalesce(table_name, '')) FILTER (WHERE NOT ready))), []) AS blockers
FROM j GROUP BY name
"""


def table_uri(
    schema: Column, dataset: Column, table: Column, templates: dict[str, tuple[str, str]] = SCHEMA_TEMPLATES
) -> Column:
    """The template chosen by schema, filled in; NULL for an unknown schema or a NULL part."""
    out = F.lit(None).cast("string")
    for name, (before, between) in templates.items():
        filled = F.concat(F.lit(before), dataset, F.lit(between), table)
        out = F.when(schema == F.lit(name), filled).otherwise(out)
    return F.when(dataset.isNotNull() & table.isNotNull(), out)


def group_dependencies(rows: DataFrame) -> DataFrame:
    """One row per dashboard: settings of its first row and its ordered inputs."""
    first = F.struct("schedule_interval", "type", "project")
    return rows.groupBy("name").agg(
        F.min_by(first, "row_no").alias("_first"),
        F.array_sort(F.collect_list(F.struct("row_no", F.struct("schema", "dataset", "table_name").alias("i")))).alias(
            "_inputs"
        ),
    ).select(
        "name",
        "_first.schedule_interval",
        "_first.type",
        "_first.project",
        F.transform("_inputs", lambda s: s["i"]).alias("inputs"),
        F.size("_inputs").cast("int").alias("n_inputs"),
    )


def refresh_configs(rows: DataFrame) -> DataFrame:
    """One extract-refresh job configuration per dashboard, with its input-table preconditions."""
    file_name = F.concat(F.lit("tableau_"), slug_lower(F.col("name")))
    pre = F.struct(
        F.concat(F.col("table_name"), F.lit("_loaded")).alias("name"),
        table_uri(F.col("schema"), F.col("dataset"), F.col("table_name")).alias("table_uri"),
    )
    first = F.struct("schedule_interval", "type", "project")
    grouped = rows.groupBy("name").agg(
        F.min_by(first, "row_no").alias("_first"),
        F.array_sort(F.collect_list(F.struct("row_no", pre.alias("p")))).alias("_pre"),
    )
    return grouped.select(
        "name",
        file_name.alias("file_name"),
        F.concat(F.lit("TABLEAU_"), file_name, F.lit("-refresh_extract")).alias("dag_name"),
        F.concat(F.lit("refresh_"), file_name, F.lit("_extract")).alias("step_name"),
        "_first.schedule_interval",
        "_first.type",
        "_first.project",
        F.transform("_pre", lambda s: s["p"]).alias("preconditions"),
    )


def write_configs(configs: DataFrame, root: str) -> DataFrame:
    """Write one JSON config document per dashboard at ``<file_name>.json``; two dashboards with one file name fail the job first."""
    clash = configs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("name")).alias("names")).where("n > 1").first()
    if clash is not None:
        raise ValueError(f"dashboards {clash['names']} share the file name {clash['file_name']!r}")
    with_slot = configs.withColumn("slot", F.xxhash64("file_name"))
    lines = with_slot.select("slot", F.to_json(F.struct(*[F.col(c) for c in configs.columns])).alias("line"))
    targets = with_slot.select("slot", F.concat("file_name", F.lit(".json")).alias("object_key"))
    return write_line_files(lines, targets, root)


def unknown_schema_inputs(rows: DataFrame) -> DataFrame:
    """Inputs whose schema has no template: reported, never guessed."""
    return rows.where(table_uri(F.col("schema"), F.col("dataset"), F.col("table_name")).isNull()).select(
        "row_no", "name", "schema", "dataset", "table_name"
    )


def group_dependencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_dependencies(dependency_rows(load_table(spark, tables_dir, "sheet_cells")))


def table_uri_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = dependency_rows(load_table(spark, tables_dir, "sheet_cells"))
    return rows.select(
        "row_no", "schema", table_uri(F.col("schema"), F.col("dataset"), F.col("table_name")).alias("table_uri")
    )


def extract_refresh_configs_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the configs, write one document per dashboard and return the config table."""
    rows = dependency_rows(load_table(spark, tables_dir, "sheet_cells"))
    configs = refresh_configs(rows)
    root = root or run_folder(spark, "extract_refresh_configs")
    write_configs(configs, root)
    unknown_schema_inputs(rows).write.mode("overwrite").parquet(root.rstrip("/") + "/_unknown_schema")
    return configs


def latest_table_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_status(load_table(spark, tables_dir, "etl_statuses"))


def readiness_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = dependency_rows(load_table(spark, tables_dir, "sheet_cells"))
    return readiness(rows.select("name", "schema", "dataset", "table_name"), load_table(spark, tables_dir, "etl_statuses"))
