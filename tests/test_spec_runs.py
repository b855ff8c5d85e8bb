"""Runs driven by delivery specs: every outcome, the files behind it, and the messages."""

from __future__ import annotations

import datetime
import json
import os

import pandas as pd
import pytest

from tabcourier.operators.lookups import Level, resolve_nested
from tabcourier.plans import reports, spec_runs, views
from tests.compare import assert_same
from tests.conftest import duck_for
from tests.test_exports import read_csv

TILES = "dashboard_id string, dashboard_name string, tile_id string, title string, dims array<string>, measures array<string>, filters map<string,string>"


def objects(spark, specs: dict[str, dict | bytes]):
    """Made-up delivery specs as bucket objects."""
    rows = [(f"specs/{name}.json", s if isinstance(s, bytes) else json.dumps(s).encode()) for name, s in specs.items()]
    return spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary")


@pytest.fixture()
def facts(spark):
    """Made-up facts; the site is missing in one row."""
    rows = [(s, p, float(n)) for n, (s, p) in enumerate([("north", "home"), ("north", "home"), ("south", "home"), ("south", "list"), (None, "list")])]
    return spark.createDataFrame(rows, "site string, page string, clicks double")


def looker(name: str | None, folder: str | None = "out/a", files: str | None = "CSV", filters: dict | None = None) -> dict:
    return {"dagId": "d", "lookerName": name, "csvFilter": filters or {"none": {}}, "filesFormat": files, "bucketFolder": folder, "emails": ["a@x.test", "b@x.test"], "emailSubject": "Hi"}


def test_every_outcome_of_a_dashboard_spec(spark, facts, scratch):
    tiles = [
        ("d2", "WEEKLY", "t0", "Other dashboard", ["site"], ["clicks"], {}),
        ("d1", "Weekly", "t1", "By site", ["site"], ["clicks"], {"site": ""}),
        ("d1", "Weekly", "t2", "Total", [], ["clicks"], {"site": "", "page": "home"}),
        ("d1", "Weekly", "t3", "No filter", ["page"], ["clicks"], {}),
        ("d1", "Weekly", "t4", None, ["page"], ["clicks"], {}),
        ("d3", "Bare", None, None, None, None, {}),
        ("d4", "Odd", "t5", "Lost column", ["nowhere"], ["clicks"], {}),
        ("d4", "Odd", "t6", "Fine", ["page"], ["clicks"], {}),
    ]
    specs = {
        "all": looker("weekly"),
        "north": looker("Weekly", "out/n", "PDF_and_CSV", {"perf.site": "north"}),
        "null": looker("Weekly", "out/v", filters={"perf.site": {}}),
        "missing": looker("Weekly "),
        "pdf": looker("Weekly", files="PDF"),
        "none": looker("Weekly", files=None, folder=None),
        "up": looker("Weekly", "out/../x"),
        "nowhere": looker("Weekly", ""),
        "bare": looker("Bare"),
        "odd": looker("odd", "out/o"),
        "twin1": looker("odd", "out/t"),
        "twin2": looker("odd", "out/t"),
        "broken": b'{"lookerName": "Weekly"',
    }
    out = spec_runs.run_dashboard_specs(objects(spark, specs), spark.createDataFrame(tiles, TILES), facts, scratch)
    found = {(r.spec_path[6:-5], r.tile_id): (r.dashboard_id, r.status, r.object_key, r.n_rows) for r in out.collect()}
    assert found == {
        ("all", "t1"): ("d1", "written", "out/a/By_site.csv", 3),
        ("all", "t2"): ("d1", "written", "out/a/Total.csv", 1),
        ("all", "t3"): ("d1", "written", "out/a/No_filter.csv", 2),
        ("north", "t1"): ("d1", "written", "out/n/By_site_-_north.csv", 1),
        ("north", "t2"): ("d1", "written", "out/n/Total_-_north.csv", 1),
        ("north", "t3"): ("d1", "unapplied", None, None),
        **{("null", t): ("d1", "unapplied", None, None) for t in ("t1", "t2", "t3")},
        ("missing", None): (None, "missing", None, None),
        ("pdf", None): ("d1", "no_csv", None, None),
        ("none", None): ("d1", "no_csv", None, None),
        ("up", None): ("d1", "bad_folder", None, None),
        ("nowhere", None): ("d1", "bad_folder", None, None),
        ("bare", None): ("d3", "no_tiles", None, None),
        **{(s, "t5"): ("d4", "unknown_column", None, None) for s in ("odd", "twin1", "twin2")},
        ("odd", "t6"): ("d4", "written", "out/o/Fine.csv", 2),
        **{(s, "t6"): ("d4", "path_clash", None, None) for s in ("twin1", "twin2")},
    }
    assert sorted(read_csv(f"{scratch}/out/a/By_site.csv").values.tolist()) == [["", "4.0"], ["north", "1.0"], ["south", "5.0"]]
    assert read_csv(f"{scratch}/out/a/Total.csv").values.tolist() == [["3.0"]]
    assert read_csv(f"{scratch}/out/n/By_site_-_north.csv").values.tolist() == [["north", "1.0"]]
    assert sorted(os.listdir(f"{scratch}/out")) == ["a", "n", "o"]
    messages = {r.spec_path[6:-5]: r for r in spark.read.parquet(f"{scratch}/_outbox").collect()}
    assert messages.keys() == specs.keys() - {"broken"}
    assert messages["north"].attachments == ["out/n/By_site_-_north.csv", "out/n/Total_-_north.csv"]
    assert (messages["pdf"].recipients, messages["pdf"].n_attachments) == ("a@x.test, b@x.test", 0)


def test_every_outcome_of_a_workbook_spec(spark, scratch):
    day = datetime.datetime(2025, 6, 2, 8, 30)
    log = [(1, "w1", "Sales", "By Country", day), (3, "w1", "Sales", "By Country", day), (2, "w1", "Sales", "By Country", day), (9, "w1", "Sales", "By Country", day + datetime.timedelta(1))]
    log += [(4, "w1", "Sales", "Twice", day), (5, "w2", "Twins", "V", day), (6, "w3", "Twins", "V", day), (7, "w4", "sales", "Elsewhere", day)]
    cells = [(e, n, c, "2025-06-02", m, f"{e}{c}{m}") for e in (1, 2, 3, 7) for n, (c, m) in enumerate([("MX", "b"), (None, "b"), ("AR", "b"), ("AR", "a")])]
    cells += [(4, n, "MX", None, "a", "1") for n in (0, 1)]
    asked = [("By Country", "CSV"), ("Twice", "CSV"), ("Elsewhere", "CSV"), ("by country", "CSV"), ("By Country", "PDF"), ("By Country", None)]

    def tableau(name: str, views: list[tuple], folder: str | None) -> dict:
        return {"workbookName": name, "viewNames": [{"view_name": v, "view_format": f} for v, f in views], "bucketFolder": folder}

    specs = {"a": tableau("Sales", asked, "a"), "b": tableau("Twins", [("V", "CSV")], "b"), "c": tableau("Gone", [("V", "CSV")], "c"), "d": tableau("Sales", [("By Country", "CSV")], None)}
    specs |= {"e": tableau("Sales", [("By Country", "CSV")] * 2, "e"), "f": tableau("Sales", [], "f"), "g": tableau("Sales", [("By Country", "PDF_and_CSV")], "g")}
    exports = spark.createDataFrame(log, "export_id long, workbook_id string, workbook_name string, view_name string, exported_at timestamp")
    table = spark.createDataFrame(cells, "export_id long, line_no long, country string, date_label string, measure_name string, measure_value string").selectExpr("*", "'any' AS view_name")
    out = spec_runs.run_workbook_specs(objects(spark, specs), exports, table, scratch)
    found = {(r.spec_path[6:-5], r.view_pos): (r.status, r.export_id, r.object_key, r.n_rows) for r in out.collect()}
    assert found == {
        # The newest export has no cells; of those at the same time the one with the largest id counts.
        ("a", 0): ("written", 3, "a/By_Country.csv", 3),
        ("a", 1): ("duplicate_cell", 4, None, None),
        ("a", 2): ("missing_view", None, None, None),
        ("a", 3): ("missing_view", None, None, None),
        ("a", 4): ("no_csv", 3, None, None),
        ("a", 5): ("no_csv", 3, None, None),
        ("b", 0): ("ambiguous_workbook", None, None, None),
        ("c", 0): ("missing_workbook", None, None, None),
        ("d", 0): ("bad_folder", 3, None, None),
        ("e", 0): ("path_clash", 3, None, None),
        ("e", 1): ("path_clash", 3, None, None),
        ("g", 0): ("written", 3, "g/By_Country.csv", 3),
    }
    frame = read_csv(f"{scratch}/a/By_Country.csv")
    assert list(frame.columns) == ["country", "date_label", "b", "a"]
    assert frame.values.tolist() == [["AR", "2025-06-02", "3ARb", "3ARa"], ["MX", "2025-06-02", "3MXb", ""], ["", "2025-06-02", "3Noneb", ""]]
    assert open(f"{scratch}/a/By_Country.csv", "rb").read() == open(f"{scratch}/g/By_Country.csv", "rb").read()
    messages = {r.spec_path[6:-5]: r.attachments for r in spark.read.parquet(f"{scratch}/_outbox").collect()}
    assert messages == {"a": ["a/By_Country.csv"], "b": [], "c": [], "d": [], "e": [], "f": [], "g": ["g/By_Country.csv"]}


def test_names_are_searched_inside_their_parent(spark):
    books = [("b1", "One", "v1", "Main", 3), ("b1", "One", "v2", "Main", 2), ("b1", "One", "v2", "Main", 1), ("b2", "Two", "v3", "Main", 1), ("b3", "Two", "v4", "Side", 1), ("b1", "One", None, "Empty", 1)]
    catalog = spark.createDataFrame(books, "book string, book_name string, view string, view_name string, at int")
    asked = spark.createDataFrame([("One", "Main"), ("One", "Side"), ("One", "Empty"), ("Two", "Main"), ("Gone", "Main"), (None, None)], "b string, v string")
    want = {
        # policy of both levels: (book, its matches, view, its matches)
        "unique": [("b1", 1, None, 2), ("b1", 1, None, 0), ("b1", 1, None, 0), (None, 2, None, None), (None, 0, None, None), (None, 0, None, None)],
        "first": [("b1", 1, "v2", 2), ("b1", 1, None, 0), ("b1", 1, None, 0), ("b2", 2, "v3", 1), (None, 0, None, None), (None, 0, None, None)],
        "last": [("b1", 1, "v1", 2), ("b1", 1, None, 0), ("b1", 1, None, 0), ("b3", 2, None, 0), (None, 0, None, None), (None, 0, None, None)],
    }
    for policy, rows in want.items():
        levels = [Level("b", "book_name", "book", policy), Level("v", "view_name", "view", policy, ["at"])]
        found = resolve_nested(asked, catalog, levels).select("b", "v", "book", "book_matches", "view", "view_matches")
        assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == dict(zip([tuple(r) for r in asked.collect()], rows, strict=True)), policy
    with pytest.raises(ValueError, match="policy"):
        resolve_nested(asked, catalog, [Level("b", "book_name", "book", "any")])


def test_a_large_export_is_written_in_order_by_several_tasks(spark, sf, duck, scratch, monkeypatch):
    cells = spark.read.parquet(f"{sf}/measure_cells.parquet")
    whole = views.export_views(cells, f"{scratch}/whole").collect()
    monkeypatch.setattr(views, "ROWS_PER_PART", 5)
    split = []
    write = views.write_line_files
    monkeypatch.setattr(views, "write_line_files", lambda body, targets, *a, **k: split.append(targets.agg({"parts": "max"}).first()[0]) or write(body, targets, *a, **k))
    assert sorted(views.export_views(cells, f"{scratch}/split").collect()) == sorted(whole)
    assert split[0] > 3
    for r in whole:
        if r.object_key:
            assert open(f"{scratch}/split/{r.object_key}", "rb").read() == open(f"{scratch}/whole/{r.object_key}", "rb").read()


def test_a_large_report_is_written_by_several_tasks(spark, facts, scratch, monkeypatch):
    monkeypatch.setattr(reports, "ROWS_PER_PART", 1)
    run = spark.createDataFrame([(1, ["site", "page"], ["clicks"], {"page": ""}, "x.csv"), (2, ["page"], ["clicks"], {"site": "gone"}, "y.csv")], "pair_id long, dims array<string>, measures array<string>, effective map<string,string>, object_key string")
    assert sorted(map(tuple, reports.write_tiles(run, facts, scratch).collect())) == [(1, 4), (2, 0)]
    frame = read_csv(f"{scratch}/x.csv")
    assert sorted(frame.values.tolist()) == [["", "list", "4.0"], ["north", "home", "1.0"], ["south", "home", "2.0"], ["south", "list", "3.0"]]
    assert pd.read_csv(f"{scratch}/y.csv").empty


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_figure_history_matches_its_reference_sql(spark, data_root, scratch, name):
    con = duck_for(f"{data_root}/{name}")
    assert_same(views.view_figure_history_job(spark, f"{data_root}/{name}", scratch), con, views.FIGURE_HISTORY_SQL)
    left_out = {r.export_id: r.reason for r in spark.read.parquet(f"{scratch}/_left_out").collect()}
    twice = con.execute("SELECT DISTINCT export_id FROM measure_cells GROUP BY export_id, country, date_label, measure_name HAVING count(*) > 1").fetchall()
    empty = con.execute("SELECT export_id FROM view_exports WHERE export_id NOT IN (SELECT export_id FROM measure_cells)").fetchall()
    logged = {e for e, in con.execute("SELECT export_id FROM view_exports").fetchall()}
    assert left_out == {e: "duplicate_cell" for e, in twice if e in logged} | {e: "no_cells" for e, in empty}
