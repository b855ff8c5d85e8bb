"""File-writing jobs: the written files are read back and compared with the tables."""

from __future__ import annotations

import gzip
import io
import json
import os
import zipfile
from collections import Counter

import pandas as pd

from tabcourier.plans import bucket, extracts, fragments, profiles, reports, views
from tests.compare import assert_same, norm, rows_of_duck


def read_csv(path: str) -> pd.DataFrame:
    return pd.read_csv(path, dtype=str, keep_default_na=False)


def test_orders_weekly_fragments(spark, sf, duck, scratch):
    out = fragments.orders_weekly_fragments_job(spark, sf, root=scratch)
    assert_same(out, duck, fragments.ORDERS_WEEKLY_SQL)
    for r in out.collect():
        frame = read_csv(os.path.join(scratch, r.object_key))
        assert len(frame) == r.n_rows
        assert list(frame.columns)[-1] == "account_id"


def test_fragment_export_weekly_files_hold_exact_rows(spark, sf, duck, scratch):
    out = fragments.fragment_export_weekly_job(spark, sf, root=scratch)
    assert_same(out, duck, fragments.WEEKLY_MANIFEST_SQL)
    manifest = out.collect()
    got = Counter()
    for r in manifest:
        frame = read_csv(os.path.join(scratch, r.object_key))
        assert len(frame) == r.n_rows
        assert "folder_name" not in frame.columns and "anonymized_file_name" not in frame.columns
        for line_id, acct, desc, amount in zip(frame.line_id, frame.billing_info_id, frame.description, frame.amount):
            got[(int(line_id), int(acct), desc, norm(float(amount)) if amount else None)] += 1
    want = Counter()
    keys = {r.billing_info_id for r in manifest}
    for line_id, acct, desc, amount in duck.execute(
        "SELECT line_id, billing_info_id, coalesce(description, ''), amount FROM billing_rows"
    ).fetchall():
        if acct in keys:
            want[(line_id, acct, desc, norm(amount))] += 1
    assert got == want
    # Law: every input row is in exactly one file or in quarantine.
    quarantined = spark.read.parquet(os.path.join(scratch, "_quarantine")).count()
    total = duck.execute("SELECT count(*) FROM billing_rows").fetchone()[0]
    assert sum(r.n_rows for r in manifest) + quarantined == total


def test_named_table_export(spark, sf, duck, scratch):
    out = fragments.named_table_export_job(spark, sf, root=scratch).collect()
    assert len(out) == 1
    folder, suffix = duck.execute(
        "SELECT folder_name, material FROM billing_rows WHERE folder_name IS NOT NULL AND material IS NOT NULL "
        "ORDER BY folder_name DESC, material DESC LIMIT 1"
    ).fetchone()
    assert out[0].object_key == f"{folder}/{folder}_{suffix}.csv"
    frame = read_csv(os.path.join(scratch, out[0].object_key))
    assert len(frame) == out[0].n_rows == duck.execute("SELECT count(*) FROM billing_rows").fetchone()[0]
    assert "material" in frame.columns and "folder_name" not in frame.columns


def test_gzip_table_export(spark, sf, duck, scratch):
    out = extracts.gzip_table_export_job(spark, sf, root=scratch).collect()
    assert {r.table_name for r in out} == set(extracts.GZIP_TABLES)
    for r in out:
        with gzip.open(os.path.join(scratch, r.object_key), "rt", encoding="utf-8") as fh:
            frame = pd.read_csv(fh, dtype=str, keep_default_na=False)
        cols = [c[0] for c in duck.execute(f"DESCRIBE {r.table_name}").fetchall()]
        assert list(frame.columns) == cols
        assert len(frame) == r.n_rows == duck.execute(f"SELECT count(*) FROM {r.table_name}").fetchone()[0]


def test_split_batch_files_follow_the_total_order(spark, sf, duck, scratch):
    out = profiles.split_batch_files_job(spark, sf, root=scratch).collect()
    n = duck.execute("SELECT count(*) FROM tracked_profiles").fetchone()[0]
    q, r = divmod(n, 10)
    assert sorted((m.split_id, m.n_rows) for m in out) == [(i, q + 1 if i < r else q) for i in range(10)]
    frames = [read_csv(os.path.join(scratch, m.object_key)) for m in sorted(out, key=lambda m: m.split_id)]
    merged = pd.concat(frames)
    assert list(merged.row_num.astype(int)) == list(range(1, n + 1))
    want = duck.execute(
        "SELECT external_id, row_number() OVER (ORDER BY external_id NULLS FIRST, table_partition NULLS FIRST, "
        "first_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST, plan NULLS FIRST, lifetime_value NULLS FIRST, "
        "last_seen_at NULLS FIRST, signup_date NULLS FIRST, opted_in NULLS FIRST) AS rn FROM tracked_profiles"
    ).fetchall()
    expected = {rn: (ext or "") for ext, rn in want}
    assert {int(rn): ext for ext, rn in zip(merged.external_id, merged.row_num)} == expected


def test_profile_bulk_ndjson_records(spark, sf, duck, scratch):
    out = profiles.profile_bulk_ndjson_job(spark, sf, root=scratch).collect()
    records = []
    for m in sorted(out, key=lambda m: m.split_id):
        with open(os.path.join(scratch, m.object_key), encoding="utf-8") as fh:
            lines = [json.loads(line) for line in fh]
        assert len(lines) == m.n_rows
        assert [x["row_num"] for x in lines] == list(range(m.first_row_num, m.last_row_num + 1))
        records += lines
    sample = records[0]
    assert list(sample) == [c[0] for c in duck.execute("DESCRIBE tracked_profiles").fetchall()] + ["row_num"]
    ms = {(x["external_id"], x["signup_date"]) for x in records}
    want = {
        (e, d) for e, d in duck.execute(
            "SELECT external_id, CAST(epoch_ms(CAST(signup_date AS TIMESTAMP)) AS BIGINT) FROM tracked_profiles"
        ).fetchall()
    }
    assert ms == want


def test_view_export_matches_a_pandas_pivot(spark, sf, duck, scratch):
    out = views.view_export_job(spark, sf, root=scratch).collect()
    cells = duck.execute("SELECT * FROM measure_cells").df()
    for r in out:
        part = cells[cells.export_id == r.export_id]
        dup = part.duplicated(["country", "date_label", "measure_name"], keep=False).any()
        assert (r.status == "duplicate_cell") == dup
        if dup:
            assert r.object_key is None and r.n_rows == 0
            continue
        order = list(part.sort_values("line_no").measure_name.drop_duplicates())
        assert r.measures == order
        wide = part.pivot(index=["country", "date_label"], columns="measure_name", values="measure_value")
        frame = read_csv(os.path.join(scratch, r.object_key))
        assert list(frame.columns) == ["country", "date_label"] + order
        assert len(frame) == len(wide) == r.n_rows


def test_view_export_mean_matches_a_pandas_mean(spark, sf, duck, scratch):
    out = views.view_export_mean_job(spark, sf, root=scratch).collect()
    cells = duck.execute(views.PARSED_NUMBERS_SQL).df()
    parsed = dict(zip(cells.measure_value, cells.number))
    table = duck.execute("SELECT * FROM measure_cells").df()
    table["x"] = table.measure_value.map(parsed)
    kept = table.dropna(subset=["x", "country", "date_label"])
    for r in out:
        part = kept[kept.export_id == r.export_id]
        if part.empty:
            assert r.object_key is None
            continue
        means = part.groupby(["country", "date_label", "measure_name"]).x.mean()
        frame = read_csv(os.path.join(scratch, r.object_key))
        assert list(frame.columns) == ["country", "date_label"] + sorted(part.measure_name.unique())
        for (c, d, m), v in means.items():
            cell = frame[(frame.country == c) & (frame.date_label == d)][m].iloc[0]
            assert abs(float(cell) - v) <= 1e-9 * max(1.0, abs(v))


def test_bundle_zip_members_are_exact(spark, sf, duck, scratch):
    out = bucket.bundle_zip_job(spark, sf, root=scratch).collect()
    objects = dict(duck.execute("SELECT path, content FROM bucket_objects").fetchall())
    for r in out:
        csvs = sorted(p for p in objects if p.startswith(r.folder + "/") and p.endswith(".csv"))
        assert r.members == sorted(p.rsplit("/", 1)[1] for p in csvs)
        if r.status != "written":
            continue
        with zipfile.ZipFile(os.path.join(scratch, r.object_key)) as zf:
            assert zf.namelist() == r.members
            for p in csvs:
                assert zf.read(p.rsplit("/", 1)[1]) == objects[p]


def test_bundle_zip_is_byte_stable(spark, sf, scratch):
    bucket.bundle_zip_job(spark, sf, root=scratch + "/a")
    bucket.bundle_zip_job(spark, sf, root=scratch + "/b")
    for base, _, files in os.walk(scratch + "/a"):
        for name in files:
            if name == "CSV_files.zip":
                left = os.path.join(base, name)
                right = left.replace(scratch + "/a", scratch + "/b", 1)
                assert open(left, "rb").read() == open(right, "rb").read()


def test_report_burst_files_match_a_pandas_groupby(spark, sf, duck, scratch):
    manifest = reports.report_burst_job(spark, sf, root=scratch).collect()
    facts = duck.execute("SELECT * FROM ad_performance").df()
    tiles = {r[0]: r for r in duck.execute("SELECT tile_id, dims, measures, filters FROM report_tiles WHERE title IS NOT NULL").fetchall()}
    auds = {a: f for a, f in duck.execute("SELECT audience, filters FROM audiences").fetchall()}
    assert manifest
    for m in manifest:
        _, dims, measures, tfilters = tiles[m.tile_id]
        eff = dict(tfilters)
        for p in auds[m.audience]:
            if p["key"] in eff:
                eff[p["key"]] = p["value"]
        mask = pd.Series(True, index=facts.index)
        for k, v in eff.items():
            if v:
                mask &= facts[k].astype("string").isin(v.split(","))
        part = facts[mask]
        frame = read_csv(os.path.join(scratch, m.object_key))
        assert list(frame.columns) == list(dims) + list(measures)
        if dims:
            grouped = part.groupby(list(dims), dropna=False)[list(measures)].sum(min_count=1)
            assert len(frame) == len(grouped) == m.n_rows
        else:
            assert len(frame) == 1
            for c in measures:
                want = part[c].sum(min_count=1)
                got = frame[c].iloc[0]
                assert (got == "" and pd.isna(want)) or abs(float(got) - want) <= 1e-6 * max(1, abs(want))


def test_stream_equals_batch_merge(spark, sf, duck, scratch, monkeypatch):
    from tabcourier.sources.readers import load_table
    from tabcourier.streaming import changelog
    from tabcourier.streaming.profiles import apply_update_stream, current_profiles

    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 2)
    updates = load_table(spark, sf, "profile_updates")
    landing = scratch + "/landing"
    updates.repartitionByRange(5, "received_at").write.parquet(landing)
    table, ck = scratch + "/table", scratch + "/ck"
    apply_update_stream(spark, landing, updates.schema, table, ck)
    # A restart with nothing new changes nothing.
    apply_update_stream(spark, landing, updates.schema, table, ck)
    result = current_profiles(spark, load_table(spark, sf, "tracked_profiles"), table, updates.schema)
    assert_same(result, duck, profiles.MERGED_PROFILES_SQL)
    # Five batches: the second snapshot covers four of them.
    assert sorted(os.listdir(f"{table}/snapshots")) == ["batch=1", "batch=3"]
    assert (changelog.newest_snapshot(table), changelog.newest_snapshot(table, before=3), changelog.newest_snapshot(table, before=1)) == (3, 1, None)


def test_reply_stream_equals_batch_summary(spark, sf, duck, scratch):
    from tabcourier.plans.replies import RUN_SUMMARY_SQL
    from tabcourier.sources.readers import load_table
    from tabcourier.streaming.replies import current_summary, summarize_reply_stream

    replies = load_table(spark, sf, "api_replies")
    landing = scratch + "/landing"
    replies.repartitionByRange(4, "sent_at").write.parquet(landing)
    table, ck = scratch + "/table", scratch + "/ck"
    summarize_reply_stream(spark, landing, replies.schema, table, ck)
    # A restart with nothing new changes nothing.
    summarize_reply_stream(spark, landing, replies.schema, table, ck)
    assert_same(current_summary(spark, table, replies.schema), duck, RUN_SUMMARY_SQL)
    # The reply-id state lives in the RocksDB state store.
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")


def test_publish_replaces_whole_table(spark, scratch):
    from tabcourier.sinks.tables import publish_table, read_published

    target = scratch + "/t"
    publish_table(spark.range(5), target)
    info = publish_table(spark.range(3), target)
    assert info["n_rows"] == 3
    assert sorted(r.id for r in read_published(spark, target).collect()) == [0, 1, 2]


def test_unreadable_archives_are_quarantined(spark):
    from tabcourier.sources.archives import unpack_archives

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.csv", b"x\n1\n")
        zf.writestr("dir/", b"")
    # Made-up objects for the test: one good archive, one corrupted, one not an archive.
    objects = spark.createDataFrame(
        [("ok.zip", buf.getvalue()), ("bad.zip", b"PK\x03\x04garbage"), ("x.csv", b"1")], "path string, content binary"
    )
    members, quarantine = unpack_archives(objects)
    assert [(r.archive_path, r.member_name, r.content) for r in members.collect()] == [("ok.zip", "a.csv", b"x\n1\n")]
    assert [r.archive_path for r in quarantine.collect()] == ["bad.zip"]


def test_reference_sql_rows(duck):
    assert rows_of_duck(duck, "SELECT 1")


def test_hot_accounts_spread_over_parts_read_back_the_same(spark, sf, duck, scratch, monkeypatch):
    from tabcourier.sinks import exports

    monkeypatch.setattr(exports, "MIN_ROWS_PER_PART", 100)
    monkeypatch.setattr(exports, "DEFAULT_ROWS_PER_PART", 100)
    out = fragments.export_fragments(
        fragments.load_table(spark, sf, "billing_rows"), scratch, rows_per_part=100
    )
    manifest = out.collect()
    biggest = max(manifest, key=lambda r: r.n_rows)
    assert biggest.n_rows > 300
    for r in manifest:
        text = open(os.path.join(scratch, r.object_key), encoding="utf-8").read()
        assert text.count("line_id,billing_info_id") == 1
        frame = read_csv(os.path.join(scratch, r.object_key))
        assert len(frame) == r.n_rows
        assert set(frame.billing_info_id.astype(int)) == {r.billing_info_id}
    ids = sorted(int(x) for x in read_csv(os.path.join(scratch, biggest.object_key)).line_id)
    want = sorted(x for (x,) in duck.execute(f"SELECT line_id FROM billing_rows WHERE billing_info_id = {biggest.billing_info_id}").fetchall())
    assert ids == want


def test_fragment_export_on_odd_rows(spark, odd, duck_odd, scratch):
    out = fragments.fragment_export_weekly_job(spark, odd, root=scratch)
    assert_same(out, duck_odd, fragments.WEEKLY_MANIFEST_SQL)
    quarantined = spark.read.parquet(os.path.join(scratch, "_quarantine")).count()
    total = duck_odd.execute("SELECT count(*) FROM billing_rows").fetchone()[0]
    written = 0
    for r in out.collect():
        frame = read_csv(os.path.join(scratch, r.object_key))
        assert len(frame) == r.n_rows
        written += len(frame)
    assert written + quarantined == total


def test_split_files_and_views_on_odd_rows(spark, odd, duck_odd, scratch):
    out = profiles.split_batch_files_job(spark, odd, root=scratch + "/splits").collect()
    n = duck_odd.execute("SELECT count(*) FROM tracked_profiles").fetchone()[0]
    assert sum(m.n_rows for m in out) == n
    merged = pd.concat([read_csv(os.path.join(scratch, "splits", m.object_key)) for m in out])
    assert sorted(merged.row_num.astype(int)) == list(range(1, n + 1))
    views_out = views.view_export_job(spark, odd, root=scratch + "/views").collect()
    exports = duck_odd.execute("SELECT count(DISTINCT export_id) FROM measure_cells").fetchone()[0]
    assert len(views_out) == exports
    for r in views_out:
        if r.status == "written":
            assert len(read_csv(os.path.join(scratch, "views", r.object_key))) == r.n_rows


def test_report_burst_on_odd_rows(spark, odd, scratch):
    manifest = reports.report_burst_job(spark, odd, root=scratch).collect()
    assert manifest
    for m in manifest:
        assert len(read_csv(os.path.join(scratch, m.object_key))) == m.n_rows


def test_copies_of_one_row_spread_over_parts(spark):
    from pyspark.sql import functions as F

    from tabcourier.sinks.exports import spread_part

    # Made-up rows for the test: one row repeated in every input partition.
    df = spark.range(4000).select(F.lit("same").alias("v")).repartition(16)
    parts = df.select(spread_part(["v"], F.lit(8)).alias("p")).groupBy("p").count().collect()
    assert len(parts) >= 4
    assert max(r["count"] for r in parts) <= 4000 // 2
