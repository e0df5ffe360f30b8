"""Chart points and the upload-to-dashboard pass."""

from pyspark.sql import functions as F

from ritma.plans import dashboard, series
from ritma.sources import snapshots


def test_points_agree_with_the_kernel_jobs(spark, sf_small):
    points = dashboard.series_points(spark, sf_small)
    keys = ["dataset_id", "column_name", "line_no"]
    trend = series.trend_line(spark, sf_small)
    flags = series.anomaly_flags(spark, sf_small)
    joined = points.join(trend.withColumnRenamed("trend_value", "t2").drop("pos"), keys).join(
        flags.withColumnRenamed("is_anomaly", "a2").drop("pos"), keys)
    assert joined.count() == points.count() == trend.count()
    bad = joined.where((F.abs(F.col("trend_value") - F.col("t2")) > 1e-6) | (F.col("is_anomaly") != F.col("a2")))
    assert bad.count() == 0
    # A zero base gives 0, the first point gives null.
    assert points.where("pos = 0 AND pct_change IS NOT NULL").count() == 0
    assert points.where("working_index < 0").count() == 0


def test_resampled_working_points_fill_every_day(spark, sf_small):
    points = dashboard.series_points(spark, sf_small, resample=True, working_only=True)
    spans = points.groupBy("dataset_id", "column_name").agg(
        F.count("*").alias("n"), F.datediff(F.max("date"), F.min("date")).alias("span"),
        F.count_distinct("date").alias("days"))
    assert spans.where("n != span + 1 OR days != n").count() == 0
    # Filled days may fall on weekends; observed ones never do in this mode.
    assert points.where("NOT is_filled AND is_weekend").count() == 0
    assert points.where("x IS NULL").count() == 0


def test_dashboard_writes_store_and_layers(spark, sf_small, tmp_path):
    out = str(tmp_path / "store")
    layers = dashboard.dashboard_analysis(spark, sf_small, out_dir=out)
    kinds = {r[0] for r in layers.select("layer").distinct().collect()}
    assert {"data", "trend"} <= kinds
    assert snapshots.latest_snapshot(spark, out) is not None
    _, choice = dashboard.chosen_series(spark, sf_small)
    assert choice.where("status = 'ok'").count() > 0


def test_date_column_choice_order(spark):
    from ritma.plans.dashboard import resolve_columns

    # Two uploads made up for the test: both tanggal and kategori hold dates in upload 1.
    days = [f"2024-01-{d:02d}" for d in range(1, 11)]
    rows = [(1, i + 2, d, "P", d, "5", None, None, None, None, None, None, None) for i, d in enumerate(days)]
    rows += [(2, i + 2, d, "P", "x", "5", None, None, None, None, None, None, None) for i, d in enumerate(days)]
    lines = spark.createDataFrame(rows, "dataset_id long, line_no long, tanggal string, id_produk string, "
                                        "kategori string, qty string, harga long, total double, "
                                        "banyak_penjualan long, penjualan_kotor long, diskon long, "
                                        "penjualan_bersih long, total_uang_diterima double")
    registry = spark.createDataFrame([(1, None), (2, "Kategori")], "dataset_id long, date_column string")
    plain = {r["dataset_id"]: r["date_col"] for r in resolve_columns(lines, registry).collect()}
    assert plain == {1: None, 2: "kategori"}  # several candidates; a pin wins even if it does not parse
    chosen = {r["dataset_id"]: r["date_col"] for r in resolve_columns(lines, registry, "Tanggal").collect()}
    assert chosen == {1: "tanggal", 2: "kategori"}
