"""Exports and readers keep every row and file: small limits, odd names, leftovers and broken documents."""

from __future__ import annotations

import csv
import json
import os

import pytest
from pyspark.sql import functions as F

from tabcourier.functions.paths import object_key
from tabcourier.functions.records import is_json_object
from tabcourier.operators import numbering
from tabcourier.plans import dependencies, fragments, profiles
from tabcourier.sources import read_lines, read_report_specs, scan_objects


@pytest.mark.parametrize("splits", [3, 10])
def test_split_files_written_in_parts_hold_every_row(spark, scratch, monkeypatch, splits):
    monkeypatch.setattr(profiles, "ROWS_PER_PART", 7)
    df = spark.range(100).select(F.col("id"), F.concat(F.lit("a,b "), "id").alias("text"))
    manifest = sorted(profiles.write_split_files(df, f"{scratch}/csv", splits).collect())
    assert [r.n_rows for r in manifest] == [100 // splits + (k < 100 % splits) for k in range(splits)]
    records = {r.split_id: r for r in profiles.write_split_files(df, f"{scratch}/json", splits, "ndjson").collect()}
    seen = 0
    for r in manifest:
        with open(f"{scratch}/csv/{r.object_key}", newline="") as file:
            head, *rows = csv.reader(file)
        assert head == ["id", "text", "row_num"]
        assert rows == [[str(i), f"a,b {i}", str(i + 1)] for i in range(seen, seen + r.n_rows)]
        assert (r.first_row_num, r.last_row_num) == (seen + 1, seen + r.n_rows)
        with open(f"{scratch}/json/{records[r.split_id].object_key}") as file:
            assert [json.loads(line)["id"] for line in file] == list(range(seen, seen + r.n_rows))
        seen += r.n_rows
    assert seen == 100
    assert not [f for f in os.listdir(f"{scratch}/csv") if f.startswith("_staging")]


def test_files_are_found_whatever_their_names(spark, scratch):
    # Made-up files for the test.
    files = {"_x.csv": b"1\n2", ".x": b"", "a b.csv": b"\n\nlast\r\n", "d+%20/é_y": "first\nsecönd\nthird".encode(), "d+%20/_e/z": b"x" * 50 + b"\ny\n"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "wb") as file:
            file.write(content)
    assert {r.path: bytes(r.content) for r in scan_objects(spark, f"{scratch}/in").collect()} == files
    assert {r.path: r.size for r in scan_objects(spark, f"{scratch}/in", with_content=False).collect()} == {k: len(v) for k, v in files.items()}
    want = sorted((name, i, line.removesuffix("\r")) for name, content in files.items() if content for i, line in enumerate(content.decode().removesuffix("\n").split("\n"), 1))
    for size in (1, 7, 1000):
        assert sorted(tuple(r) for r in read_lines(spark, f"{scratch}/in", chunk_bytes=size).collect()) == want


def test_only_whole_json_objects_count(spark):
    # Made-up documents for the test, some broken on purpose.
    good = ['{"a": 1}', ' {} ', '{"a": {"b": [1]}}\n']
    bad = ['{"a": 1} trailing', '{"a": 1}{}', '{"a": 1},"b":2', '{"a": 1}} x {', "[1]", "1", "", '{"a":', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == good
    specs = spark.createDataFrame([("specs/a.json", b'{"dagId": "x"}'), ("specs/b.json", b'{"dagId": "x"} junk'), ("specs/c.json", b'{"dagId": "\xff"}')], "path string, content binary")
    catalog, quarantine = read_report_specs(specs)
    assert [r.spec_path for r in catalog.collect()] == ["specs/a.json"]
    assert sorted(r.spec_path for r in quarantine.collect()) == ["specs/b.json", "specs/c.json"]


def test_keys_stay_in_their_folder(spark):
    names = ["a.csv", "../x", "a/../../x", "..", "a/..", ".", "", None, "..a", "a..b/c."]
    df = spark.createDataFrame([(n,) for n in names], "n string").select("n", object_key(F.lit("2022"), F.col("n")).alias("k"))
    assert {r.n: r.k for r in df.collect() if r.k} == {"a.csv": "2022/a.csv", "..a": "2022/..a", "a..b/c.": "2022/a..b/c."}


def test_leftovers_are_not_counted_as_exports(spark, sf, scratch):
    before = sorted(fragments.orders_weekly_fragments_job(spark, sf, root=scratch).collect())
    folder = os.path.dirname(f"{scratch}/{before[0].object_key}")
    with open(f"{folder}/leftover.csv.tmp", "w") as file:  # as a killed run might leave it
        file.write("a\n1\n")
    assert sorted(fragments.orders_weekly_fragments_job(spark, sf, root=scratch).collect()) == before


def test_configs_with_one_file_name_are_refused(spark, scratch):
    configs = spark.createDataFrame([("Sales A", "tableau_sales_a"), ("sales_a", "tableau_sales_a")], "name string, file_name string")
    with pytest.raises(ValueError, match="share the file name"):
        dependencies.write_configs(configs, scratch)
    assert not os.listdir(scratch)


def test_one_key_buckets_are_numbered_with_any_column(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_BUCKET", 200)
    df = spark.range(3000).select(
        F.when(F.col("id") < 2000, 7).otherwise(F.col("id")).alias("k"),
        F.create_map(F.lit("m"), F.col("id") % 5).alias("m"),
        F.when(F.col("id") % 2 == 0, F.lit(0.0)).otherwise(-F.lit(0.0)).alias("z"),
    )
    rows = numbering.number_rows(df, ["k"]).collect()
    assert sorted(r.row_num for r in rows) == list(range(1, 3001))
    by_place = [r.k for r in sorted(rows, key=lambda r: r.row_num)]
    assert by_place == sorted(by_place)
    count = lambda found: sorted((r.k, r.m["m"], str(r.z)) for r in found)
    assert count(rows) == count(df.collect())
