"""Hand-written cases at the edges of some jobs; all lines are made up."""

from __future__ import annotations

import datetime as dt

from ritma.plans import lines, profiling, store

SALES = (
    "dataset_id long, line_no long, tanggal string, id_produk string, kategori string, qty string, harga long, total double, "
    "banyak_penjualan long, penjualan_kotor long, diskon long, penjualan_bersih long, total_uang_diterima double, ingested_at timestamp_ntz"
)
ARRIVAL = dt.datetime(2024, 1, 10, 12)


def _sales(spark, folder, rows):
    """``(dataset_id, line_no, tanggal, qty)`` rows as a sales table."""
    full = [(d, n, day, None, None, qty, *[None] * 7, ARRIVAL) for d, n, day, qty in rows]
    spark.createDataFrame(full, SALES).write.parquet(f"{folder}/sales_rows.parquet")


def test_uploads_without_dates_have_no_late_lines(spark, tmp_path):
    _sales(spark, tmp_path, [(1, 2, "2024-01-01", "1"), (1, 3, "2024-01-09", "1"), (1, 4, "TOTAL", "1"), (2, 2, None, "1")])
    assert sorted(map(tuple, lines.late_arrivals(spark, str(tmp_path)).collect())) == [(1, 2, 1, 9), (2, 0, 0, None)]


def test_blank_cells_are_missing(spark, tmp_path):
    _sales(spark, tmp_path, [(1, 2, None, "\t"), (1, 3, None, " \n"), (1, 4, None, " 5\t"), (2, 2, None, "\t"), (3, 2, None, "5"), (3, 3, None, "x")])
    rows = profiling.numeric_measures(spark, str(tmp_path)).where("column_name = 'qty'").collect()
    assert {r["dataset_id"]: (r["is_numeric"], r["is_default"]) for r in rows} == {1: (True, True), 2: (False, False), 3: (False, False)}


def test_refresh_resumes_after_new_uploads(spark, sf_small, tmp_path):
    for table in ("sales_rows", "holiday_calendar", "analysis_results"):
        spark.read.parquet(f"{sf_small}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    datasets = spark.read.parquet(f"{sf_small}/datasets.parquet").where("filename like '%.csv'").orderBy("dataset_id").toPandas()
    some, path = spark.createDataFrame(datasets[["dataset_id"]][:4]), f"{tmp_path}/datasets.parquet"
    some.write.parquet(path)
    assert store.refresh_results(spark, str(tmp_path), f"{tmp_path}/work", stop_after=1) is None
    # Uploads with larger ids come in; they move any ranges that are made anew.
    spark.createDataFrame(datasets[["dataset_id"]][4:]).write.mode("append").parquet(path)
    resumed = store.refresh_results(spark, str(tmp_path), f"{tmp_path}/work")
    whole = store.refresh_results(spark, str(tmp_path), f"{tmp_path}/other")
    keys = ["dataset_id", "column_name", "analysis_mode", "count", "trend"]
    assert sorted(map(str, resumed.select(*keys).collect())) == sorted(map(str, whole.select(*keys).collect()))
