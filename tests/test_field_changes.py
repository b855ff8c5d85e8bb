"""Field by field changes between two versions of an export."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from tabcourier.functions.text import csv_fields
from tabcourier.operators.reconcile import export_headers, field_changes
from tabcourier.plans import reconcile

LINES = "pair string, side string, line_no long, value string"


def lines(pair: str, side: str, text: str) -> list[tuple]:
    return [(pair, side, i, line) for i, line in enumerate(text.split("\n"), 1)]


def changes(spark, rows) -> dict[tuple, tuple]:
    df = spark.createDataFrame(rows, LINES)
    found = field_changes(df, export_headers(df, "order_id")).collect()
    return {(r.pair, r.order_id, r.column_name): (r.change, r.old_values, r.new_values) for r in found}


def test_fields_as_a_csv_reader_finds_them(spark):
    # Made-up records for the test, some broken on purpose.
    records = ["a,b", ",a,,", " a , b", '"a,b",c', '"a ""b""",""', '"",x', 'a"b,c', '"open,to the end', '"a"b,c', "é,漢", '"' + 'x""' * 3000 + '",z']
    got = spark.createDataFrame([(r,) for r in records], "r string").select("r", csv_fields(F.col("r")).alias("f")).collect()
    assert {r.r: r.f for r in got} == {r: next(csv.reader([r])) for r in records}


def test_each_kind_of_change(spark):
    old = "order_id,amount,status\r\n1,10,open\n2,20,open\n3,30,open\n3,31,open\n,99,lost\n5\n6,,x"
    new = "status,order_id,amount,note\nopen,1,10\nvoid,2,20\nopen,3,31,\nopen,3,30\nopen,3,30\nopen,4,40,hi\nx,6"
    assert changes(spark, lines("p", "old", old) + lines("p", "new", new)) == {
        ("p", "2", "status"): ("changed", ["open"], ["void"]),
        ("p", "3", "note"): ("changed", [], [""]),
        ("p", "4", "status"): ("added", [], ["open"]),
        ("p", "4", "amount"): ("added", [], ["40"]),
        ("p", "4", "note"): ("added", [], ["hi"]),
        ("p", "6", "amount"): ("changed", [""], []),
    }


def test_a_version_equals_itself_in_any_order(spark):
    text = ["1,a", "2,b", "2,b", "2,c"]
    rows = lines("p", "old", "\n".join(["order_id,x", *text])) + lines("p", "new", "\n".join(["order_id,x", *reversed(text), "1,a"]))
    assert changes(spark, rows) == {}


def test_lost_headers(spark, scratch):
    rows = lines("one", "old", "order_id,x\n1,a") + lines("one", "new", "1,b\n2,c")
    rows += lines("none", "old", "1,a") + lines("none", "new", "1,b") + lines("alone", "new", "order_id,x\n7,a")
    spark.createDataFrame(rows, LINES).write.parquet(f"{scratch}/export_lines.parquet")
    found = reconcile.export_field_changes_job(spark, scratch, f"{scratch}/out").collect()
    assert sorted((r.pair, r.order_id, r.change, r.old_values, r.new_values) for r in found) == [
        ("alone", "7", "added", [], ["a"]),
        ("one", "1", "changed", ["a"], ["b"]),
        ("one", "2", "added", [], ["c"]),
    ]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/_quarantine").collect()] == [("none", "no_header")]
