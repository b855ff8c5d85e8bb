"""Column functions and small operators on rows the tests build, including odd rows."""

from __future__ import annotations

import datetime
import json
from urllib.parse import urlencode

import pytest
from pyspark.sql import functions as F

from tabcourier.functions import (
    encode_filters,
    filter_suffix,
    override_filters,
    parse_formatted_number,
    previous_sunday,
    slug_full,
    slug_lower,
    slug_short,
    strip_breaks,
    unapplied_keys,
)
from tabcourier.functions.records import csv_field, json_record, reply_ok
from tabcourier.operators import diff_rows, insert_column_after, number_rows, pivot_measures, pivot_measures_mean, split_even
from tests.compare import norm


def test_strip_breaks_deletes_real_and_escaped_breaks(spark):
    rows = [("C:\\temp",), ("a\r\nb",), ("x\\ny\tz",), ("  keep  blanks ",), ("",), (None,), ("back\\slash",)]
    df = spark.createDataFrame(rows, "t string").select(strip_breaks("t").alias("t"))
    assert [r.t for r in df.collect()] == ["C:emp", "ab", "xyz", "  keep  blanks ", "", None, "back\\slash"]


def test_parse_formatted_number(spark):
    texts = ["$1,234.50", "12%", "(5)", "n/a", "", None, " 7 ", "-3.5", "+2", "1d", ".5", "1.2.3", "($3.10)"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_formatted_number("t").alias("n"))
    assert [r.n for r in df.collect()] == [1234.5, 12.0, None, None, None, None, 7.0, -3.5, 2.0, None, 0.5, None, None]


def test_parse_formatted_number_strict_raises(spark):
    df = spark.createDataFrame([("(5)",)], "t string").select(parse_formatted_number("t", strict=True))
    with pytest.raises(Exception):
        df.collect()


def test_slugs(spark):
    df = spark.createDataFrame([("Owner's Daily/Weekly (by site)",)], "v string")
    r = df.select(slug_full("v").alias("a"), slug_lower("v").alias("b"), slug_short("v").alias("c")).first()
    assert r.a == "Owners_Daily_and_Weekly_by_site"
    assert r.b == "owners_daily_and_weekly_by_site"
    assert r.c == "Owner's_Daily/Weekly_(by_site)"


def test_previous_sunday(spark):
    days = [datetime.date(2022, 5, 22), datetime.date(2022, 5, 23), datetime.date(2022, 5, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(previous_sunday("d").alias("w"))
    assert [r.w for r in df.collect()] == [datetime.date(2022, 5, 15), datetime.date(2022, 5, 22), datetime.date(2022, 5, 22)]


def test_override_filters_only_replaces_existing_keys(spark):
    df = spark.createDataFrame(
        [({"a": "1", "b": "2"}, [("b", "9"), ("c", "3"), ("b", "7"), ("none", None)])],
        "base map<string,string>, ov array<struct<key:string,value:string>>",
    )
    r = df.select(override_filters(F.col("base"), F.col("ov")).alias("e"), unapplied_keys(F.col("base"), F.col("ov")).alias("u")).first()
    assert r.e == {"a": "1", "b": "7"}
    assert r.u == ["c"]


def test_filter_suffix(spark):
    df = spark.createDataFrame(
        [("Sales", [("country", "Chile"), ("brand", "Acme")]), ("Sales", [("none", None)])],
        "t string, f array<struct<key:string,value:string>>",
    )
    rows = df.select(filter_suffix(F.col("t"), F.col("f"), " - ").alias("d"), filter_suffix(F.col("t"), F.col("f"), "_").alias("u")).collect()
    assert [(r.d, r.u) for r in rows] == [("Sales - Chile - Acme", "Sales_Chile_Acme"), ("Sales", "Sales")]


def test_encode_filters_matches_python_form_encoding(spark):
    pairs = [("a b", "x*~'á"), ("none", None), ("k", None), ("c", "1,2 &=/")]
    df = spark.createDataFrame([(pairs,)], "f array<struct<key:string,value:string>>")
    got = df.select(encode_filters(F.col("f")).alias("q")).first().q
    want = urlencode([(k, v or "") for k, v in pairs if k != "none"])
    assert got == want
    assert got.startswith("a+b=x%2A~%27%C3%A1")


def test_csv_field_quoting(spark):
    texts = ['plain', 'a,b', 'say "hi"', 'two\nlines', 'cr\rhere', '', None, ' pad ']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(csv_field(F.col("t")).alias("f"))
    assert [r.f for r in df.collect()] == ['plain', '"a,b"', '"say ""hi"""', '"two\nlines"', '"cr\rhere"', '', '', ' pad ']


def test_json_record_rules(spark):
    # Made-up profile row for the test: NaN, NULL, a date, a timestamp and a boolean.
    df = spark.createDataFrame(
        [("007", float("nan"), None, datetime.date(2022, 9, 19), datetime.datetime(2022, 9, 19, 0, 0, 1, 500000), True)],
        "id string, v double, s string, d date, t timestamp, b boolean",
    )
    rec = json.loads(df.select(json_record(df.schema).alias("r")).first().r)
    assert rec == {"id": "007", "v": None, "s": None, "d": 1663545600000, "t": 1663545601500, "b": True}
    assert list(rec) == ["id", "v", "s", "d", "t", "b"]


def test_reply_verdicts(spark):
    rows = [
        ('{"success": true}', "track", True),
        ('{"message": "success"}', "track", True),
        ('{"message": "succ', "track", False),
        ('{"success": false, "errors": ["x"]}', "track", False),
        ('{"status": 202, "title": "Accepted"}', "import", True),
        ('{"status": 200}', "import", False),
        ('{"status": 200}', "patch", True),
        ("", "patch", False),
        (None, "patch", False),
        ('["success"]', "track", False),
    ]
    df = spark.createDataFrame(rows, "body string, endpoint string, want boolean")
    got = df.select(reply_ok(F.col("body"), F.col("endpoint")).alias("ok"), "want").collect()
    assert all(r.ok == r.want for r in got)


def test_insert_column_after(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a int, b string, c double")
    out = insert_column_after(df, "n", "b")
    assert out.columns == ["a", "b", "n", "c"]
    assert out.schema["n"].dataType.simpleString() == "string"
    assert out.first().n is None
    with pytest.raises(ValueError):
        insert_column_after(df, "n", "missing")
    with pytest.raises(ValueError):
        insert_column_after(df, "a", "b")


def test_diff_keeps_repeats_like_an_anti_join(spark):
    old = spark.createDataFrame([("1",)], "v string")
    new = spark.createDataFrame([("1",), ("1",), ("2",), ("2",)], "v string")
    assert sorted(r.v for r in diff_rows(new, old, ["v"]).collect()) == ["2", "2"]
    assert diff_rows(new, new, ["v"]).count() == 0


@pytest.mark.parametrize("n,sizes", [(23, [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]), (3, [1, 1, 1]), (0, [])])
def test_split_sizes(spark, n, sizes):
    df = spark.range(n).repartition(5)
    out = split_even(df, 10, ["id"])
    counts = {r.split_id: r.c for r in out.groupBy("split_id").agg(F.count("*").alias("c")).collect()}
    assert [counts[k] for k in sorted(counts)] == sizes
    # Contiguous: every split holds a consecutive id range in order.
    ranges = out.groupBy("split_id").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("split_id").collect()
    assert all(a.hi + 1 == b.lo for a, b in zip(ranges, ranges[1:]))


def test_numbering_does_not_depend_on_partitioning(spark):
    base = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    a = {r.k: r.row_num for r in number_rows(base.repartition(7), ["k"]).collect()}
    b = {r.k: r.row_num for r in number_rows(base.coalesce(1), ["k"]).collect()}
    assert a == b == {k: k + 1 for k in range(1000)}


def test_strict_pivot(spark):
    rows = [("b", "z", "1"), ("b", "y", "2"), ("a", "z", "3"), (None, "z", "4")]
    df = spark.createDataFrame(rows, "d string, m string, v string")
    out = pivot_measures(df, ["d"], "m", "v", ["z", "y"]).orderBy(F.col("d").asc_nulls_last()).collect()
    assert [tuple(r) for r in out] == [("a", "3", None), ("b", "1", "2"), (None, "4", None)]
    dup = spark.createDataFrame(rows + [("b", "z", "9")], "d string, m string, v string")
    with pytest.raises(Exception):
        pivot_measures(dup, ["d"], "m", "v", ["z", "y"]).collect()


def test_mean_pivot(spark):
    rows = [("b", "z", "1"), ("b", "y", "2"), ("a", "z", "3"), (None, "z", "4"), ("b", "z", "3"), ("c", "z", None), ("a", "w", None)]
    df = spark.createDataFrame(rows, "d string, m string, v string")
    out = pivot_measures_mean(df, ["d"], "m", "v", ["y", "z"]).orderBy("d").collect()
    assert [tuple(r) for r in out] == [("a", None, 3.0), ("b", 2.0, 2.0)]


def test_numbering_with_many_buckets_matches_a_global_sort(spark, sf, duck, monkeypatch):
    from tabcourier.operators import numbering
    from tabcourier.sources.readers import load_table

    monkeypatch.setattr(numbering, "ROWS_PER_BUCKET", 100)
    profiles = load_table(spark, sf, "tracked_profiles")
    numbered = numbering.number_rows(profiles, profiles.columns)
    order = ", ".join(f"{c} NULLS FIRST" for c in profiles.columns)
    want = {r[0]: r[1:] for r in duck.execute(f"SELECT row_number() OVER (ORDER BY {order}), * FROM tracked_profiles").fetchall()}
    got = {r.row_num: tuple(r)[:-1] for r in numbered.collect()}
    assert sorted(got) == list(range(1, len(want) + 1))
    for k in (1, 2, 57, len(want) // 2, len(want)):
        assert norm(got[k]) == norm(want[k])


def test_projections_and_filters(spark):
    from tabcourier.operators import apply_filter_set, drop_columns, filter_equals, filter_in, select_columns

    # Made-up rows for the test, with a column name holding a space and a dot.
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", None), (3, "c", "z")], "`id` int, `Measure Names` string, `p.q` string")
    assert select_columns(df, ["p.q", "id"]).columns == ["p.q", "id"]
    assert drop_columns(df, ["Measure Names"]).columns == ["id", "p.q"]
    assert drop_columns(df, ["nope"], strict=False).columns == df.columns
    with pytest.raises(ValueError):
        drop_columns(df, ["nope"])
    assert [r.id for r in filter_equals(df, "Measure Names", "b").collect()] == [2]
    assert sorted(r.id for r in filter_in(df, "id", [1, 3]).collect()) == [1, 3]
    keys = spark.createDataFrame([(3,), (3,), (9,)], "k int")
    assert [r.id for r in filter_in(df, "id", keys).collect()] == [3]
    assert [r.id for r in apply_filter_set(df, [("p.q", "x,z"), ("none", None)]).orderBy("id").collect()] == [1, 3]
    assert apply_filter_set(df, [("none", None)]).count() == 3
    with pytest.raises(ValueError):
        apply_filter_set(df, [("missing", "1")])


def test_numbering_rebuilds_a_hot_repeated_row_in_parallel(spark, monkeypatch):
    from tabcourier.operators import numbering

    monkeypatch.setattr(numbering, "ROWS_PER_BUCKET", 50)
    rebuilt = []
    original = numbering._number_single_key_buckets
    monkeypatch.setattr(numbering, "_number_single_key_buckets", lambda *a: rebuilt.append(a[2]) or original(*a))
    # Made-up rows for the test: one row repeated for a third of the table, the rest distinct.
    hot = spark.range(600).select(F.lit(5).cast("long").alias("a"), F.lit("x").alias("b"))
    rest = spark.range(1200).select((F.col("id") * 7 % 1201).alias("a"), F.col("id").cast("string").alias("b"))
    df = hot.unionByName(rest).repartition(6)
    numbered = numbering.number_rows(df, ["a", "b"]).collect()
    assert sorted(r.row_num for r in numbered) == list(range(1, 1801))
    ordered = [(r.a, r.b) for r in sorted(numbered, key=lambda r: r.row_num)]
    assert ordered == sorted((r.a, r.b) for r in df.collect())
    assert rebuilt and sum(n for n, _ in rebuilt[0].values()) >= 100


def test_numbering_spreads_a_hot_key_under_a_partial_order(spark, monkeypatch):
    from collections import Counter

    from tabcourier.operators import numbering

    monkeypatch.setattr(numbering, "ROWS_PER_BUCKET", 40)
    spread = []
    original = numbering._number_single_key_buckets
    monkeypatch.setattr(numbering, "_number_single_key_buckets", lambda *a: spread.append(a[2]) or original(*a))
    # Made-up rows for the test: key 5 (and a NULL key) fill a third of the table with
    # different payloads, some payloads repeated, the rest of the keys unique.
    hot = spark.range(700).select(F.lit(5).cast("long").alias("a"), (F.col("id") % 150).cast("string").alias("b"))
    nulls = spark.range(100).select(F.lit(None).cast("long").alias("a"), F.lit(None).cast("string").alias("b"))
    rest = spark.range(1300).select((F.col("id") * 7 % 1301 + 10).alias("a"), F.col("id").cast("string").alias("b"))
    df = hot.unionByName(nulls).unionByName(rest).repartition(6)
    numbered = numbering.number_rows(df, ["a"]).collect()
    assert sorted(r.row_num for r in numbered) == list(range(1, 2101))
    keys = [r.a for r in sorted(numbered, key=lambda r: r.row_num)]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    assert Counter((r.a, r.b) for r in numbered) == Counter((r.a, r.b) for r in df.collect())
    assert spread and any(n >= 700 for n, _ in spread[0].values())


def test_tagging_matches_a_brute_force_with_many_unfiltered_sets(spark, monkeypatch):
    from collections import Counter

    from tabcourier.operators import audiences

    monkeypatch.setattr(audiences, "LITERAL_ID_LIMIT", 2)
    # Made-up facts and filter sets for the test, with a NULL column value and a repeated row.
    facts_rows = [("a", "x"), ("a", "x"), ("b", "y"), ("c", None), (None, "x"), ("b", "x")]
    facts = spark.createDataFrame(facts_rows, "site string, cat string")
    sets_rows = [
        ("all1", []),
        ("all2", [("none", "whatever")]),
        ("all3", []),
        ("all4", [("none", None)]),
        ("all5", []),
        ("ab", [("site", "a,b")]),
        ("bx", [("site", "b"), ("cat", "x,y"), ("cat", "x")]),
        ("nothing", [("cat", None)]),
    ]
    sets = spark.createDataFrame(sets_rows, "audience string, filters array<struct<key:string,value:string>>")
    got = Counter(tuple(r) for r in audiences.tag_by_filter_sets(facts, sets, "audience").collect())

    def meets(row, filters):
        cols = dict(zip(["site", "cat"], row))
        for key, value in filters:
            if key == "none":
                continue
            if value is None or cols[key] is None or cols[key] not in value.split(","):
                return False
        return True

    want = Counter(row + (name,) for name, filters in sets_rows for row in facts_rows if meets(row, filters))
    assert got == want


def test_long_lists_of_one_audience_are_not_multiplied(spark):
    from tabcourier.operators import audiences

    # Made-up facts; the product of the three lists would have a billion rows.
    facts_rows = [(f"v{i % 1500}", f"v{i * 7 % 1100}", f"v{i * 3 % 1300}") for i in range(3000)] + [("v1", None, "v1")]
    facts = spark.createDataFrame(facts_rows, "a string, b string, c string")
    thousand = [f"v{i}" for i in range(1000)]
    filters = {"long": {"a": thousand, "b": thousand, "c": thousand}, "mixed": {"a": ["v1", "v8"], "b": thousand, "c": thousand}, "none": {"a": thousand, "b": ["x"]}}
    sets = spark.createDataFrame(
        [(name, [(k, ",".join(v)) for k, v in f.items()]) for name, f in filters.items()],
        "audience string, filters array<struct<key:string,value:string>>",
    )
    got = sorted(tuple(r) for r in audiences.tag_by_filter_sets(facts, sets, "audience").collect())
    allowed = {name: {k: set(v) for k, v in f.items()} for name, f in filters.items()}
    want = sorted((*row, name) for name, f in allowed.items() for row in facts_rows if all(value in f[k] for k, value in zip("abc", row) if k in f))
    assert want and got == want


def test_distinct_in_order_and_sort_rows(spark):
    from tabcourier.operators import distinct_in_order, sort_rows

    # Made-up rows for the test: repeated values, a NULL value, out-of-order line numbers.
    rows = [(5, "b"), (1, "c"), (3, "b"), (2, None), (4, "a"), (0, "c"), (6, None)]
    df = spark.createDataFrame(rows, "line int, v string").repartition(3)
    got = sorted((r.position, r.v) for r in distinct_in_order(df, "v", "line").collect())
    seen = []
    for _, v in sorted(rows):
        if v not in seen:
            seen.append(v)
    assert got == list(enumerate(seen, start=1))
    ordered = [tuple(r) for r in sort_rows(df, ["v", "line"]).collect()]
    assert ordered == sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[0]))  # NULLs last
