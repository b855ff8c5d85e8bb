"""CSV exports whose fields may hold line breaks are read by many tasks, with the rows of a read in one task."""

from __future__ import annotations

from collections import Counter

import pytest

from tabcourier.plans.extracts import inferred_types
from tabcourier.sources import csv_pieces
from tabcourier.sources.readers import CSV_OPTIONS, count_csv_rows, read_csv_inferred

# Made-up rows: breaks, quotes and commas at every place of a quoted field, quotes within unquoted ones.
BROKEN = ['{n},"a\nb",{n}.5', '{n},"""\n,""x"",\n""",', '{n},5" pipe,1.0', '{n},"\n\n",2.0', '{n},plain,3.5', '{n},"x, ""y""",', '{n},"\r",4.5', '{n},"""",5.0']
PLAIN = ["{n},plain,{n}.5", '{n},"x, ""y""",', "{n},NA,1.0", '{n},5" pipe,2.0']


def write_csv(path: str, rows: list[str], n: int, end: str = "\n") -> str:
    lines = ["id,text,measure", *(rows[k * 7 % len(rows)].format(n=k) for k in range(n))]
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("".join(x + end for x in lines))
    return path


def in_one_task(spark, path: str):
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "true").csv(path)


@pytest.fixture()
def small_splits(spark, monkeypatch):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    monkeypatch.setattr(csv_pieces.cut_at_records, "__defaults__", (50,))
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("rows", [PLAIN, BROKEN, ["{n},plain,1.5"] * 3 + ['{n},"' + "line\n" * 100 + '",2.5']])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_read_by_many_tasks(spark, scratch, small_splits, rows, end):
    path = write_csv(f"{scratch}/export.csv", rows, 1000, end)
    got, want = read_csv_inferred(spark, path), in_one_task(spark, path)
    assert want.rdd.getNumPartitions() == 1 < got.rdd.getNumPartitions()
    assert got.schema == want.schema
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_repeated_headers_and_blank_rows_count(spark, scratch):
    for name, text in (("again", "a,b\n1,2\na,b\n3,4\n"), ("blank", "a\nx\n  \ny\n"), ("return", "a,b\n1,x\ry\n2,z\n")):
        path = f"{scratch}/{name}.csv"
        with open(path, "w", newline="") as file:
            file.write(text)
        got, want = read_csv_inferred(spark, path), in_one_task(spark, path)
        assert (got.schema, sorted(got.collect())) == (want.schema, sorted(want.collect()))


def test_null_counts_with_line_breaks(spark, scratch, small_splits):
    path = write_csv(f"{scratch}/export.csv", BROKEN, 800)
    assert sorted(map(tuple, inferred_types(spark, path).collect())) == [(1, "id", "int", 0), (2, "text", "string", 0), (3, "measure", "double", 200)]


def test_rows_are_counted_per_file(spark, scratch, small_splits):
    sizes = {"a": 700, "b": 1, "c": 90}
    for rows in (PLAIN, BROKEN):
        files = [write_csv(f"{scratch}/{name}.csv", rows, n) for name, n in sizes.items()]
        got = {r["file"].rsplit("/", 1)[1]: r["n_rows"] for r in count_csv_rows(spark, files).collect()}
        assert got == {f"{name}.csv": n for name, n in sizes.items()}
