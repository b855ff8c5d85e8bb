"""The per-run delivery summary kept current while replies stream in, across restarts.

Replies are de-duplicated by reply_id in streaming state (a repeat that lands
in a later batch still counts once), then aggregated per (run, endpoint) in
update mode; late replies update their run's figures whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabcourier.functions.records import reply_ok
from tabcourier.plans.replies import RUN_SUMMARY_COLUMNS
from tabcourier.streaming.changelog import latest_changes, newest_snapshot, run_to_end

KEYS = ["run_id", "endpoint"]


def _summary(replies: DataFrame) -> DataFrame:
    unique = replies.dropDuplicates(["reply_id"]).withColumn("ok", reply_ok(F.col("body"), F.col("endpoint")))
    return unique.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if("ok").alias("n_ok"),
        F.count_if(~F.col("ok")).alias("n_fail"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


def _summary_schema(replies_schema: StructType) -> StructType:
    ts = replies_schema["sent_at"].dataType
    return (
        StructType()
        .add("run_id", "string")
        .add("endpoint", "string")
        .add("n_replies", "long")
        .add("n_ok", "long")
        .add("n_fail", "long")
        .add("first_sent_at", ts)
        .add("last_sent_at", ts)
    )


def summarize_reply_stream(
    spark: SparkSession, replies_dir: str, replies_schema: StructType, table_dir: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Consume every reply file that has arrived and store the changed run summaries."""
    stream = spark.readStream.schema(replies_schema).option("maxFilesPerTrigger", files_per_batch).parquet(replies_dir)
    run_to_end(_summary(stream), table_dir, checkpoint, KEYS)


def current_summary(spark: SparkSession, table_dir: str, replies_schema: StructType) -> DataFrame:
    """The summary table now: each (run, endpoint) from its latest batch."""
    latest = latest_changes(spark, table_dir, KEYS, _summary_schema(replies_schema), newest_snapshot(table_dir))
    return latest.withColumn("run_ok", F.col("n_fail") == 0).select(*RUN_SUMMARY_COLUMNS)
