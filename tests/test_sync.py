"""Profile syncs: nothing is sent before the source is ready, and every receipt is summarised."""

from __future__ import annotations

import os

import pytest

from tabcourier.plans import sync

READY, LATE = ("p", "d", "ready"), ("p", "d", "late")


@pytest.fixture()
def tables(spark, scratch) -> str:
    """Made-up profiles and status checks for the test."""
    spark.createDataFrame([(f"u{i}", i) for i in range(25)], "external_id string, n int").write.parquet(f"{scratch}/tracked_profiles.parquet")
    checks = [(1, *READY, "FINALIZED"), (2, *LATE, "RUNNING")]
    rows = spark.createDataFrame(checks, "check_id long, project string, dataset string, table_name string, status string")
    rows.selectExpr("*", "string(null) AS error", "timestamp '2025-12-28 08:00:00' AS checked_at").write.parquet(f"{scratch}/etl_statuses.parquet")
    return scratch


def test_bulk_sync_waits_for_its_source(spark, tables):
    accept = lambda text: '{"status": 202}'
    assert sync.profile_sync_bulk_job(spark, tables, accept, 3, LATE, f"{tables}/late").count() == 0
    assert os.listdir(f"{tables}/late") == ["summary"]
    sent = sync.profile_sync_bulk_job(spark, tables, accept, 3, READY, f"{tables}/ready").collect()
    assert sorted((r.split_id, r.n_rows, r.ok) for r in sent) == [(0, 9, True), (1, 8, True), (2, 8, True)]


def test_tracking_sync_stores_a_summary(spark, tables):
    reply = lambda payload: '{"message": "success"}' if '"u1' in payload else "no JSON"
    assert sync.profile_sync_tracking_job(spark, tables, LATE, reply, 2, f"{tables}/late").count() == 0
    assert sync.profile_sync_tracking_job(spark, tables, READY, reply, 2, f"{tables}/ready").count() == 25
    found = spark.read.parquet(f"{tables}/ready/summary").collect()
    assert sum(r.n_ok for r in found) == 11
    assert sorted((r.split_id, r.n_sent, r.n_ok + r.n_failed) for r in found) == [(0, 13, 13), (1, 12, 12)]
