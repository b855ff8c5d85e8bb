"""Delivery receipts: verdicts per reply and summaries per run, endpoint and split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcourier.functions.records import reply_ok


def unique_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id (repeated log rows are exact copies) with its ``ok`` verdict."""
    return replies.withColumn("ok", reply_ok(F.col("body"), F.col("endpoint"))).drop("body").dropDuplicates(["reply_id"])


def delivery_summary(replies: DataFrame, by: Sequence[str] = ("run_id", "endpoint")) -> DataFrame:
    """Replies, successes and failures per group; the group is OK only when nothing failed."""
    r = unique_replies(replies)
    return r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if("ok").alias("n_ok"),
        F.count_if(~F.col("ok")).alias("n_fail"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    ).withColumn("run_ok", F.col("n_fail") == 0)


def sync_coverage(profiles: DataFrame, replies: DataFrame, endpoint: str = "track", key: str = "external_id") -> DataFrame:
    """Per sync run: profile rows with and without a receipt, and the receipts by verdict.

    A profile row counts as sent when any of the run's receipts has its key; a
    NULL key matches nothing.  Both sides are counted per key before they meet,
    so repeated receipts and repeated profiles do not multiply.
    """
    total = profiles.count()
    rows = profiles.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    receipts = unique_replies(replies.where(F.col("endpoint") == endpoint)).groupBy("run_id", key).agg(
        F.count_if("ok").alias("_ok"), F.count_if(~F.col("ok")).alias("_fail")
    )
    sent = F.coalesce(F.sum("_rows"), F.lit(0))
    return receipts.join(rows, key, "left").groupBy("run_id").agg(
        F.lit(total).cast("long").alias("n_profiles"),
        sent.alias("n_sent"),
        (F.lit(total) - sent).alias("n_never_sent"),
        F.sum("_ok").alias("n_ok"),
        F.sum("_fail").alias("n_fail"),
        F.sum(F.when(F.col("_rows").isNull(), F.col("_ok") + F.col("_fail")).otherwise(0)).alias("n_unmatched"),
    )


def resend_candidates(replies: DataFrame, endpoints: Sequence[str] = ("track", "patch")) -> DataFrame:
    """Ids whose latest reply (greatest sent_at, then reply_id) from a row-level endpoint failed."""
    r = replies.where(F.col("endpoint").isin(list(endpoints)) & F.col("external_id").isNotNull())
    latest = r.groupBy("external_id", "endpoint").agg(
        F.max_by(
            F.struct("reply_id", "run_id", "sent_at", "http_status", "body"), F.struct("sent_at", "reply_id")
        ).alias("_l")
    )
    return latest.where(~reply_ok(F.col("_l.body"), F.col("endpoint"))).select(
        "external_id", "endpoint", "_l.reply_id", "_l.run_id", "_l.sent_at", "_l.http_status"
    )
