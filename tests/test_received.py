"""Received CSV files and report requests on small made-up tables."""

from __future__ import annotations

import csv
import datetime as dt
import io

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ritma.plans import charts, received as jobs
from ritma.plans.requests import requested_reports, requested_series
from ritma.sources import received, snapshots
from tests.compare import assert_same_rows

FILES = "file_id long, owner_id long, filename string, content string, received_at timestamp_ntz"
DATASETS = (
    "dataset_id long, owner_id long, nama_dataset string, filename string, path_file string, sheet_name string, "
    "date_column string, uploaded_at timestamp_ntz"
)
DAY = dt.datetime(2026, 1, 1)


def _blank(record):
    return len(record) == 1 and not (record[0] or "").strip()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet='ab, "\n\r', max_size=30))
def test_records_equal_the_csv_module(text):
    found = [received.fields_of(m[0]) for m in received.RECORD.finditer(text) if m[0].strip()]
    expected = [[f or None for f in r] for r in csv.reader(io.StringIO(text, newline="")) if r]
    assert [r for r in found if not _blank(r)] == [r for r in expected if not _blank(r)]


def test_repeated_and_empty_headers():
    assert received.column_names(["a", None, "a", "a.1", "a"]) == ["a", "Unnamed: 1", "a.2", "a.1", "a.3"]


def test_pieces_number_records_as_one_text_does(spark, monkeypatch):
    text = "﻿d,n\r\n" + "".join(f'"a{i}\n""b"",",{i}\r\n\r\n' for i in range(500))
    monkeypatch.setattr(received, "PIECE_CHARACTERS", 100)
    cut = list(received._cut(text.removeprefix("﻿")))
    assert len(cut) > 50 and all(names == ["d", "n"] for names, _, _ in cut)
    pieces = spark.createDataFrame([(1, *c) for c in cut], "file_id long, names array<string>, first long, text string")
    rows = sorted((r["record_no"], r["fields"]) for r in received.read_records(pieces).collect())
    assert rows == [(i + 1, [f'a{i}\n"b",', str(i)]) for i in range(500)]


def _tables(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_cells_of_received_files(spark, tmp_path):
    rows = [
        (1, 1, "a.CSV", "x,,x\n1,n/a,\n 2.5 ,b,c,d\n-3\n \n,NaN,c\n", DAY),
        (2, 1, "b.txt", "x\n1\n", DAY), (3, 1, "c.csv", None, DAY), (4, 1, "d.csv", "only,header", DAY),
    ]
    _tables(spark, tmp_path, upload_files=(rows, FILES))
    out = str(tmp_path / "out")
    found = sorted(map(tuple, jobs.csv_scan(spark, str(tmp_path), out).collect()), key=lambda r: r[:3])
    values = {1: ["1", "n/a", None], 3: ["-3", None, None], 4: [None, "NaN", "c"]}
    names, numeric = ["x", "Unnamed: 1", "x.1"], [True, False, False]
    assert found == [(1, r, c + 1, names[c], v[c], numeric[c]) for r, v in values.items() for c in range(3)]
    aside = spark.read.parquet(snapshots.latest_snapshot(spark, f"{out}/set_aside")).collect()
    assert [(r["file_id"], r["record_no"]) for r in aside] == [(1, 2)]


def test_registration_gives_unique_names_once(spark, tmp_path):
    old = [(7, 1, "toko", "toko.csv", "p", None, None, DAY), (9, 1, "toko(2)", "t.csv", "p", None, None, DAY), (8, 2, None, "x.csv", "p", None, None, DAY)]
    body = "a,b\n1,2\n1,2,3\n"
    later = DAY + dt.timedelta(days=1)
    rows = [
        (1, 1, "toko.csv", body, later), (2, 1, "(toko).CSV", body, DAY), (3, 2, "toko.csv", body, DAY),
        (4, 1, " café/Été  1.csv", "a", DAY), (5, 1, "x.xlsx", body, DAY), (6, 1, "y.csv", "\n \n", DAY), (7, 1, "toko.csv", body, later),
    ]
    _tables(spark, tmp_path, upload_files=(rows, FILES), datasets=(old, DATASETS))
    out = str(tmp_path / "out")
    for _ in range(2):
        report = {r["file_id"]: tuple(r)[1:] for r in jobs.upload_registration(spark, str(tmp_path), out).collect()}
        names = {i: r[2] for i, r in report.items()}
        assert names == {1: "toko(3)", 2: "toko(1)", 3: "toko", 4: "cafe_Ete_1", 5: None, 6: None, 7: "toko(4)"}
        assert report[2] == ("registered", "toko.CSV", "toko(1)", "static/uploads/user1_toko(1).csv", 1, 2, 0.0)
        assert report[4][4:6] == (0, 1) and report[5] == ("rejected", *[None] * 6) and report[6][0] == "empty"
        registry = spark.read.parquet(snapshots.latest_snapshot(spark, f"{out}/datasets")).collect()
        assert len(registry) == len({r["dataset_id"] for r in registry}) == 8
        assert {tuple(r) for r in registry} >= set(old)


def _figures(values, threshold=1.5):
    y = np.array(values, float)
    d = np.diff(y)
    far = np.abs(d) > threshold * d.std() if len(y) >= 3 and d.std() else np.zeros(0)
    return [y.mean(), np.median(y), y.std(), y.min(), y.max(), len(y), int(far.sum())]


def test_reports_of_received_files(spark, tmp_path):
    values = [5, 7, 6, 30, 8, 9, 7]
    good = "When,Note,Amount\n" + "".join(f"2024-01-{9 - i:02d},n{i},{v}\n" for i, v in enumerate(values)) + "TOTAL,,99\n"
    two = "a,b,c\n" + "".join(f"2024-01-{i + 1:02d},2024-01-{i + 1:02d},1\n" for i in range(7))
    words = "a,b\n" + "".join(f"2024-01-{i + 1:02d},x\n" for i in range(7))
    contents = [good, two, words, "a,b\n", "a,b\n1,2\n", None]
    _tables(spark, tmp_path, upload_files=([(i, 1, "f.csv", c, DAY) for i, c in enumerate(contents)], FILES))
    rows = {r["file_id"]: tuple(r)[1:] for r in jobs.uploaded_file_reports(spark, str(tmp_path)).collect()}
    assert rows[0][:3] == ("ok", "When", "Amount")
    np.testing.assert_allclose(rows[0][3:10], _figures(values[::-1]))
    assert {i: r[:3] for i, r in rows.items() if i} == {
        1: ("no_date", None, "c"), 2: ("no_measure", "a", None), 3: ("empty", None, None), 4: ("no_date", None, "a"), 5: ("empty", None, None),
    }


def test_reports_on_request(spark, sf_small, tmp_path):
    lines = "dataset_id long, line_no long, tanggal string, id_produk string, kategori string, qty string, harga long, total double, banyak_penjualan long, penjualan_kotor long, diskon long, penjualan_bersih long, total_uang_diterima double, ingested_at timestamp_ntz"
    values = [3, 4, 9, 4, 4, 5, 20, 6, 6, 2]
    # 6 and 7 January 2024 are a weekend; the 9th is made a holiday.
    rows = [(1, i + 2, f"2024-01-{i + 1:02d}", None, None, str(v), None, None, None, None, None, None, None, DAY) for i, v in enumerate(values)]
    asked = [
        (1, 1, "qty", None, None), (2, 1, "qty", False, 0.1), (3, 1, "qty", True, 0.5), (4, 1, "qty", True, 0.5), (5, 1, "Qty", False, None),
        (6, 1, "total", False, None), (7, 99, "qty", False, None), (8, None, "qty", False, None), (9, 1, None, False, None),
    ]
    _tables(
        spark, tmp_path, sales_rows=([*rows, rows[0]], lines), datasets=([(1, 1, "a", "a.csv", "p", None, None, DAY)], DATASETS),
        report_requests=(asked, "request_id long, dataset_id long, column_name string, working_only boolean, threshold double"),
        holiday_calendar=([(dt.date(2024, 1, 9), "x")], "holiday_date date, holiday_name string"),
    )
    spark.read.parquet(f"{sf_small}/workbook_cells.parquet").limit(0).write.parquet(f"{tmp_path}/workbook_cells.parquet")
    found = {r["request_id"]: tuple(r)[1:] for r in requested_reports(spark, str(tmp_path)).collect()}
    working = [v for i, v in enumerate(values, 1) if i not in (6, 7, 9)]
    for request, expected in ((1, _figures(values)), (2, _figures(values, 0.1)), (3, _figures(working, 0.5)), (4, _figures(working, 0.5))):
        assert found[request][:2] == ("ok", "working_day" if request > 2 else "full")
        np.testing.assert_allclose(found[request][2:9], expected)
    assert {i: r[0] for i, r in found.items() if i > 4} == {5: "missing_column", 6: "no_data", 7: "not_found", 8: "not_found", 9: "missing_column"}


def test_requests_with_few_or_no_jumps(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/sales_rows.parquet").schema
    # Of upload 2, only the second measure varies; upload 3 has one value, upload 4 none.
    values = [(1, 10), (1, 20), (1, None), (1, 90), (1, 15)]
    rows = [(2, i, f"2024-01-{i + 1:02d}", None, None, str(a), b, *[None] * 6, DAY) for i, (a, b) in enumerate(values)]
    rows += [(3, 0, "2024-01-01", None, None, "7", *[None] * 7, DAY), (4, 0, "TOTAL", None, None, "7", *[None] * 7, DAY)]
    asked = [(1, 2, "qty", 1.0), (2, 2, "harga", 0.1), (3, 2, "harga", 1.0), (4, 2, "harga", 99.0), (5, 2, "harga", -1.0), (6, 3, "qty", 1.0), (7, 4, "qty", 1.0)]
    _tables(
        spark, tmp_path, sales_rows=([*rows, *rows], lines), datasets=([(i, 1, "a", "a.csv", "p", None, None, DAY) for i in (2, 3, 4)], DATASETS),
        report_requests=([(i, d, c, False, t) for i, d, c, t in asked], "request_id long, dataset_id long, column_name string, working_only boolean, threshold double"),
        holiday_calendar=([], "holiday_date date, holiday_name string"),
    )
    spark.read.parquet(f"{sf_small}/workbook_cells.parquet").limit(0).write.parquet(f"{tmp_path}/workbook_cells.parquet")
    found = {r["request_id"]: (r["status"], r["count"], r["anomaly_count"]) for r in requested_reports(spark, str(tmp_path)).collect()}
    assert found == {
        1: ("ok", 5, 0), 2: ("ok", 4, 3), 3: ("ok", 4, 2), 4: ("ok", 4, 0), 5: ("ok", 4, 3), 6: ("ok", 1, 0), 7: ("no_data", None, None),
    }


def test_requested_series_move_no_text_and_no_other_measure(spark, sf_small):
    upload = spark.read.parquet(f"{sf_small}/sales_rows.parquet").first()["dataset_id"]
    rows = requested_series(spark, sf_small, spark.createDataFrame([(upload, "total")], "dataset_id long, column_name string"))
    assert {tuple(r) for r in rows.select("dataset_id", "column_name").distinct().collect()} == {(upload, "total")}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "first(total" in plan and "first(tanggal" not in plan and "first(kategori" not in plan


def test_charts_keep_extremes_and_jumps(spark, sf_small):
    chart = charts.long_series_chart(spark, sf_small)
    assert_same_rows(chart, charts.LONG_SERIES_CHART_SQL, sf_small)
