"""Export reconciliation: one-sided lines of many export pairs, changes by field, summaries, and raw line reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcourier.operators.reconcile import diff_both_ways, export_headers, field_changes, reconciliation_summary
from tabcourier.runtime import ensure_checkpoint_dir, run_folder
from tabcourier.sources.readers import load_table, read_lines

ONE_SIDED_LINES_SQL = """
WITH n AS (SELECT pair, side, line_no,
                  CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS value
           FROM export_lines)
SELECT a.pair, 'new_only' AS side, a.line_no, a.value FROM n a
WHERE a.side = 'new' AND NOT EXISTS (SELECT 1 FROM n b WHERE b.side = 'old' AND b.pair = a.pair AND b.value = a.value)
UNION ALL
SELECT a.pair, 'old_only' AS side, a.line_no, a.value FROM n a
WHERE a.side = 'old' AND NOT EXISTS (SELECT 1 FROM n b WHERE b.side = 'new' AND b.pair = a.pair AND b.value = a.value)
"""


RECONCILIATION_SUMMARY_SQL = """
WITH n AS (SELECT pair, side, line_no,
                  CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS value
           FROM export_lines),
     one AS (SELECT a.pair, a.side FROM n a
             WHERE NOT EXISTS (SELECT 1 FROM n b WHERE b.side <> a.side AND b.pair = a.pair AND b.value = a.value)),
     c AS (SELECT pair, count(*) FILTER (WHERE side = 'old') AS n_old, count(*) FILTER (WHERE side = 'new') AS n_new,
                  max(value) FILTER (WHERE side = 'old' AND line_no = 1) AS oh,
                  max(value) FILTER (WHERE side = 'new' AND line_no = 1) AS nh
           FROM n GROUP BY pair),
     o AS (SELECT pair, count(*) FILTER (WHERE side = 'old') AS n_old_only,
                  count(*) FILTER (WHERE side = 'new') AS n_new_only FROM one GROUP BY pair)
SELECT c.pair, c.n_old, c.n_new, coalesce(o.n_old_only, 0) AS n_old_only, coalesce(o.n_new_only, 0) AS n_new_only,
       CASE WHEN c.n_old > 0 AND c.n_new > 0 THEN oh IS DISTINCT FROM nh END AS header_changed,
       coalesce(o.n_old_only, 0) = 0 AND coalesce(o.n_new_only, 0) = 0 AS same
FROM c LEFT JOIN o USING (pair)
"""

FIELD_CHANGES_SQL = r"""
WITH l AS (SELECT pair, side, line_no,
                  list_transform(regexp_extract_all(',' || regexp_replace(value, '\r$', ''),
                                                    ',("[^"]*(?:""[^"]*)*(?:"[^,]*|$)|[^,]*)', 1),
                                 lambda f: CASE WHEN f LIKE '"%' THEN replace(regexp_replace(f, '^"([^"]*(?:""[^"]*)*)"?', '\1'), '""', '"')
                                                ELSE f END) AS fields
           FROM export_lines),
     h AS (SELECT pair, side, fields AS names FROM l WHERE line_no = 1 AND list_contains(fields, 'order_id') GROUP BY ALL),
     r AS (SELECT l.pair, l.side, l.fields, coalesce(own.names, other.names) AS names
           FROM l LEFT JOIN h own ON own.pair = l.pair AND own.side = l.side
                  LEFT JOIN h other ON other.pair = l.pair AND other.side <> l.side
           WHERE NOT (l.line_no = 1 AND list_contains(l.fields, 'order_id'))),
     o AS (SELECT *, fields[list_position(names, 'order_id')] AS order_id FROM r WHERE names IS NOT NULL),
     known AS (SELECT pair, order_id, bool_or(side = 'old') AS in_old, bool_or(side = 'new') AS in_new
               FROM o WHERE order_id <> '' GROUP BY ALL),
     c AS (SELECT pair, side, order_id, names[i] AS column_name, fields[i] AS text
           FROM (SELECT *, unnest(range(1, least(len(names), len(fields)) + 1)) AS i FROM o WHERE order_id <> '')),
     v AS (SELECT pair, order_id, column_name,
                  coalesce(list_sort(list(DISTINCT text) FILTER (WHERE side = 'old')), []) AS old_values,
                  coalesce(list_sort(list(DISTINCT text) FILTER (WHERE side = 'new')), []) AS new_values
           FROM c WHERE column_name <> 'order_id' GROUP BY ALL)
SELECT pair, order_id, column_name,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change, old_values, new_values
FROM v JOIN known USING (pair, order_id) WHERE old_values <> new_values
"""


def lines_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Files stored as ``root/<side>/<pair>`` read back as numbered lines."""
    lines = read_lines(spark, root)
    return lines.select(
        F.substring_index("path", "/", 1).alias("side"),
        F.expr("substring(path, instr(path, '/') + 1)").alias("pair"),
        "line_no",
        "value",
    )


def export_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diff_both_ways(load_table(spark, tables_dir, "export_lines"))


def reconciliation_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation_summary(load_table(spark, tables_dir, "export_lines"))


def export_field_changes_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Orders added, removed or changed between two versions of many exports, field by field.

    Pairs whose names are unknown, because neither version has a header, are
    listed in ``root/_quarantine``.
    """
    root = root or run_folder(spark, "export-field-changes")
    lines = load_table(spark, tables_dir, "export_lines")
    ensure_checkpoint_dir(spark)
    headers = export_headers(lines, "order_id").checkpoint()
    unnamed = headers.where("old_names is null").select("pair", F.lit("no_header").alias("reason"))
    unnamed.write.mode("overwrite").parquet(root.rstrip("/") + "/_quarantine")
    return field_changes(lines, headers)
