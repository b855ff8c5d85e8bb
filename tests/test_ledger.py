"""Sends that keep a ledger: nothing with a receipt goes out again, and summaries read what was stored."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabcourier.plans import sync
from tabcourier.plans.profiles import PROFILE_ATTRIBUTES, merge_profiles, numbered_splits
from tabcourier.sinks.ledger import in_doubt, send_once
from tabcourier.sinks.tables import read_published
from tabcourier.sources.readers import load_table


def noting(path: str, reply):
    """A transport that notes every call in a file; made up for the test."""

    def send(*args: str) -> str:
        with open(path, "a") as f:
            f.write(json.dumps(args) + "\n")
        return reply(*args)

    return send


def calls(path: str) -> list[list[str]]:
    return [json.loads(line) for line in open(path)] if os.path.exists(path) else []


def test_a_task_that_dies_sends_stored_rows_once(spark, scratch):
    rows = spark.range(95).select("id", F.concat(F.lit("text "), "id").alias("body"))

    def dies_once(body: str) -> str:
        if body == "text 40" and not os.path.exists(f"{scratch}/died"):
            open(f"{scratch}/died", "w").close()
            os._exit(1)
        if body == "text 50":
            raise OSError("refused")
        return "fine"

    send = noting(f"{scratch}/calls", dies_once)
    with pytest.raises(Exception, match="(?i)python worker|crashed|EOF"):
        send_once(rows, "id", send, ["body"], f"{scratch}/ledger", chunk_rows=5, serial=True)
    assert [r.id for r in in_doubt(rows, f"{scratch}/ledger", "id").orderBy("id").collect()] == [40, 41, 42, 43, 44]
    receipts = send_once(rows, "id", send, ["body"], f"{scratch}/ledger", chunk_rows=5, serial=True)
    assert in_doubt(rows, f"{scratch}/ledger", "id").isEmpty()
    assert sorted((r.id, r.reply, r.error) for r in receipts.collect()) == [(k, None, "OSError: refused") if k == 50 else (k, "fine", None) for k in range(95)]
    sent = Counter(body for body, in calls(f"{scratch}/calls"))
    assert sent == {f"text {k}": 2 if k == 40 else 1 for k in range(95)}
    more = spark.range(90, 99).select("id", F.lit("new").alias("body"))
    assert send_once(more, "id", send, ["body"], f"{scratch}/ledger", serial=True).count() == 99
    assert len(calls(f"{scratch}/calls")) == 96 + 4


def test_bulk_runs_of_several_sources(spark, sf, scratch):
    ready, late, unknown = ("p", "d", "ready"), ("p", "d", "late"), ("p", "d", "never checked")
    checks = spark.createDataFrame([(1, *ready, "FINALIZED"), (2, *late, "RUNNING")], "check_id long, project string, dataset string, table_name string, status string")
    checks = checks.selectExpr("*", "string(null) AS error", "timestamp '2025-12-28 08:00:00' AS checked_at")
    profiles = spark.createDataFrame([(f"u{k:02d}", k) for k in range(25)], "external_id string, n int")

    def reply(text: str) -> str:
        if "u20" in text:
            raise OSError("no answer")
        return json.dumps({"status": 400 if "u00" in text else 202})

    send = noting(f"{scratch}/calls", reply)
    for _ in range(2):  # the second run finds everything in the ledger
        found = sync.sync_sources(profiles, checks, [ready, late, unknown, ready], send, scratch, splits=5)
        assert sorted(tuple(r)[2:] for r in found.collect()) == [
            ("late", False, 0, 0, 0, 0, 0, False),
            ("never checked", False, 0, 0, 0, 0, 0, False),
            ("ready", True, 5, 3, 2, 15, 10, False),
        ]
    assert [text.split("\n")[1][:3] for text, in calls(f"{scratch}/calls")] == ["u00", "u05", "u10", "u15", "u20"]


def test_failed_profiles_are_sent_again(spark, odd, scratch):
    profiles, replies = (load_table(spark, odd, t) for t in ("tracked_profiles", "api_replies"))
    send = noting(f"{scratch}/calls", lambda payload: json.dumps({"message": "success"}))
    out = sync.resend_failed(profiles, replies, send, scratch).collect()
    latest = {}
    for r in replies.where("endpoint = 'track' and external_id is not null").collect():
        latest[r.external_id] = max(latest.get(r.external_id, (r.sent_at, -1)), (r.sent_at, r.reply_id, r.body), key=lambda x: x[:2])

    def good(body: str | None) -> bool:
        try:
            j = json.loads(body or "")
        except ValueError:
            return False
        return isinstance(j, dict) and (j.get("success") is True or j.get("message") == "success")

    failed = {k: v[1] for k, v in latest.items() if not good(v[2])}
    want = {r.row_num: (r.split_id, r.external_id, failed[r.external_id]) for r in numbered_splits(profiles).collect() if r.external_id in failed}
    assert want and {r.row_num: (r.split_id, r.external_id, r.failed_reply_id) for r in out} == want
    assert all(r.ok and json.loads(r.payload)["attributes"][0]["row_num"] == r.row_num for r in out)
    assert sorted(p for p, in calls(f"{scratch}/calls")) == sorted(r.payload for r in out)
    unknown = {r.external_id for r in spark.read.parquet(f"{scratch}/_without_profile").collect()}
    assert unknown == failed.keys() - {r.external_id for r in profiles.collect()}


def test_only_real_changes_are_sent(spark, odd, scratch):
    profiles, updates = (load_table(spark, odd, t) for t in ("tracked_profiles", "profile_updates"))
    patch = lambda key, body: json.dumps({"status": 404 if key.endswith("7") else 200})
    first = {r.external_id: r for r in sync.sync_changes(profiles, updates, noting(f"{scratch}/calls", patch), f"{scratch}/a").collect()}
    before = {r.external_id: r for r in merge_profiles(profiles, updates.limit(0)).collect()}
    want = {}
    for r in merge_profiles(profiles, updates).collect():
        old = before.get(r.external_id)
        changed = [a for a in PROFILE_ATTRIBUTES if repr(r[a]) != repr(old[a] if old else None)]
        if changed:
            want[r.external_id] = (old is None, changed)
    assert {k: (r.is_new, r.changed) for k, r in first.items()} == want
    assert all(list(json.loads(r.body)) == r.changed and r.ok == (not k.endswith("7")) for k, r in first.items())
    assert sorted(k for k, _ in calls(f"{scratch}/calls")) == sorted(want)
    stored = read_published(spark, f"{scratch}/a/profiles")
    assert stored.columns == profiles.columns
    again = sync.sync_changes(stored, updates.union(updates), patch, f"{scratch}/b").collect()
    assert {r.external_id: r.body for r in again} == {k: r.body for k, r in first.items() if not r.ok} != {}
