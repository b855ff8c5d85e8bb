"""Reply logs of earlier sync runs: verdicts, run and split summaries, resend lists, notice times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcourier.functions.dates import format_run_time
from tabcourier.functions.records import classify_response
from tabcourier.operators.delivery import delivery_summary, resend_candidates, sync_coverage
from tabcourier.runtime import use_utc
from tabcourier.sources.readers import load_table

RUN_SUMMARY_COLUMNS = ["run_id", "endpoint", "n_replies", "n_ok", "n_fail", "run_ok", "first_sent_at", "last_sent_at"]

# DuckDB statement of the success rule, shared by the reference queries below.
REPLY_OK_SQL = """
(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
   CASE endpoint
     WHEN 'track' THEN coalesce(json_extract(body, '$.success') = 'true'::JSON, false)
                       OR coalesce(json_extract(body, '$.message') = '"success"'::JSON, false)
     WHEN 'import' THEN coalesce(try_cast(json_extract(body, '$.status') AS VARCHAR) = '202', false)
     WHEN 'patch' THEN coalesce(try_cast(json_extract(body, '$.status') AS VARCHAR) = '200', false)
     ELSE false END
 ELSE false END)
"""

CLASSIFIED_REPLIES_SQL = f"""
SELECT reply_id, endpoint, CASE WHEN {REPLY_OK_SQL} THEN 'OK' ELSE 'FAIL' END AS verdict
FROM (SELECT DISTINCT * FROM api_replies)
"""

RUN_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_replies), v AS (SELECT *, {REPLY_OK_SQL} AS ok FROM r)
SELECT run_id, endpoint, count(*) AS n_replies, count(*) FILTER (WHERE ok) AS n_ok,
       count(*) FILTER (WHERE NOT ok) AS n_fail, count(*) FILTER (WHERE NOT ok) = 0 AS run_ok,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM v GROUP BY run_id, endpoint
"""

SPLIT_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_replies), v AS (SELECT *, {REPLY_OK_SQL} AS ok FROM r)
SELECT run_id, endpoint, split_no, count(*) AS n_replies, count(*) FILTER (WHERE ok) AS n_ok,
       count(*) FILTER (WHERE NOT ok) AS n_fail, count(*) FILTER (WHERE NOT ok) = 0 AS split_ok
FROM v GROUP BY run_id, endpoint, split_no
"""

RESEND_CANDIDATES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_replies WHERE endpoint IN ('track', 'patch') AND external_id IS NOT NULL),
     l AS (SELECT *, row_number() OVER (PARTITION BY external_id, endpoint ORDER BY sent_at DESC, reply_id DESC) AS rn FROM r)
SELECT external_id, endpoint, reply_id, run_id, sent_at, http_status FROM l WHERE rn = 1 AND NOT {REPLY_OK_SQL}
"""

SYNC_COVERAGE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_replies WHERE endpoint = 'track'), v AS (SELECT *, {REPLY_OK_SQL} AS ok FROM r),
     runs AS (SELECT run_id, count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE NOT ok) AS n_fail,
                     count(*) FILTER (WHERE external_id IS NULL OR external_id NOT IN
                       (SELECT external_id FROM tracked_profiles WHERE external_id IS NOT NULL)) AS n_unmatched
              FROM v GROUP BY run_id),
     sent AS (SELECT k.run_id, count(*) AS n FROM (SELECT DISTINCT run_id, external_id FROM v) k
              JOIN tracked_profiles p ON p.external_id = k.external_id GROUP BY 1),
     t AS (SELECT count(*) AS n_profiles FROM tracked_profiles)
SELECT run_id, n_profiles, coalesce(sent.n, 0) AS n_sent, n_profiles - coalesce(sent.n, 0) AS n_never_sent, n_ok, n_fail, n_unmatched
FROM runs LEFT JOIN sent USING (run_id), t
"""

RUN_FINISH_TIMES_SQL = """
WITH l AS (SELECT run_id, max(sent_at) AS finished_at FROM api_replies GROUP BY 1)
SELECT run_id, finished_at, strftime(finished_at - INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S') AS finished_local,
       strftime(finished_at - INTERVAL 3 HOUR, '%H:%M:%S') AS time_of_day,
       strftime(CAST(finished_at - INTERVAL 3 HOUR AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d') AS report_date
FROM l
"""


def classified_replies(replies: DataFrame) -> DataFrame:
    """One verdict per distinct reply_id."""
    return replies.dropDuplicates(["reply_id"]).select(
        "reply_id", "endpoint", classify_response(F.col("body"), F.col("endpoint")).alias("verdict")
    )


def run_summary(replies: DataFrame) -> DataFrame:
    return delivery_summary(replies, ["run_id", "endpoint"]).select(*RUN_SUMMARY_COLUMNS)


def split_summary(replies: DataFrame) -> DataFrame:
    s = delivery_summary(replies, ["run_id", "endpoint", "split_no"])
    return s.select("run_id", "endpoint", "split_no", "n_replies", "n_ok", "n_fail", F.col("run_ok").alias("split_ok"))


def run_finish_times(replies: DataFrame, offset_hours: int = -3) -> DataFrame:
    """Per run: the last send time, shifted by a fixed offset and rendered for notices."""
    last = replies.groupBy("run_id").agg(F.max("sent_at").alias("finished_at"))
    parts = format_run_time(F.col("finished_at"), offset_hours)
    return last.select("run_id", "finished_at", *[c.alias(n) for n, c in parts.items()])


def classify_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classified_replies(load_table(spark, tables_dir, "api_replies"))


def delivery_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_summary(load_table(spark, tables_dir, "api_replies"))


def split_delivery_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_summary(load_table(spark, tables_dir, "api_replies"))


def resend_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resend_candidates(load_table(spark, tables_dir, "api_replies"))


def sync_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every tracking run, how many profile rows it reached and how its receipts came out."""
    return sync_coverage(load_table(spark, tables_dir, "tracked_profiles"), load_table(spark, tables_dir, "api_replies"))


def format_run_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return run_finish_times(load_table(spark, tables_dir, "api_replies"))
