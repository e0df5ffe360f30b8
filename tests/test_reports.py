"""Report jobs against their expected-result SQL and hand-written values."""

import datetime as dt

import pytest

from ritma.plans import periods, series
from ritma.sources.sales import MEASURES


def _land(spark, path, rows):
    """Lines of one made-up upload: line number, date text, total and day of arrival."""
    columns = "dataset_id long, line_no long, tanggal string, id_produk string, kategori string, qty string, " + "".join(
        f"{m} double, " for m in MEASURES[1:]
    )
    none = (None,) * 5
    lines = [(1, n, day, "A", None, None, None, total, *none, arrived) for n, day, total, arrived in rows]
    spark.createDataFrame(lines, columns + "ingested_at timestamp_ntz").write.parquet(f"{path}/sales_rows.parquet")
    holidays = spark.createDataFrame([(dt.date(2024, 5, 1), "Holiday")], "holiday_date date, holiday_name string")
    holidays.write.parquet(f"{path}/holiday_calendar.parquet")
    return str(path)


def test_reports_of_a_short_series(spark, tmp_path):
    # Monday, Tuesday, Thursday, Saturday, and a line without a readable date.
    days = [("2024-01-01", 10.0), ("2024-01-02", 20.0), ("2024-01-04", 40.0), ("2024-01-06", 10.0), ("TOTAL", 80.0)]
    rows = [(n, day, total, dt.datetime(2024, 2, 1)) for n, (day, total) in enumerate(days, 2)]
    path = _land(spark, tmp_path, rows)

    stats = {r.analysis_mode: r for r in series.series_stats(spark, path).collect()}
    full, working = stats["full"], stats["working_day"]
    assert (full["count"], full.mean, full.median, full.std) == (4, 20.0, 15.0, 12.25)
    assert (full.total_increase, full.total_decrease, full.anomaly_indexes) == (30.0, -30.0, [])
    assert (full.completeness_pct, full.lines, full.dropped_rows) == (100.0, 5, 1)
    assert (working["count"], working.completeness_pct, working.dropped_rows) == (3, 75.0, 1)

    # Filled days: 30 on the 3rd and 25 on the 5th.
    month = periods.monthly_summary(spark, path).where("analysis_mode = 'full'").first()
    assert (month.mean, month.median, month.total_points) == (22.5, 22.5, 6)
    assert (month.valid_days, month.filled_days, month.completeness_pct) == (4, 2, 66.7)
    year = periods.yearly_filled_series(spark, path).first()
    assert (year.year, year.month, year.total, year.days_count, year.is_full) == (2024, 1, 135.0, 6, False)
    assert (year.trend_value, year.is_anomaly, year.trend) == (135.0, False, "Sideways")

    assert periods.yearly_series(spark, path).first().total == 80.0
    assert periods.yearly_series(spark, path, working_only=True).first().total == 70.0
