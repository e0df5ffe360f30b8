"""Streaming jobs over the stored sales lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ritma.plans.common import with_modes
from ritma.plans.sql_fragments import (
    HOLIDAYS_CTE,
    SERIES_CTE,
    STATS_CTE_TEMPLATE,
    STEPS_CTE,
    TYPED_LINES_CTE,
    anomaly_sql,
    trend_sql,
)
from ritma.plans.store import series_results
from ritma.session import work_path
from ritma.sources import snapshots
from ritma.sources.tables import read_table
from ritma.streaming import lines as streams


def _folder(spark: SparkSession, job: str) -> str:
    return work_path(spark, job, snapshots.new_snapshot_name())


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.read_line_stream(spark, f"{source_dir}/sales_rows.parquet")


def streaming_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, de-duplicated dated lines kept by the ingest stream."""
    out = _folder(spark, "streaming_ingest")
    streams.run_clean_ingest(_lines(spark, source_dir), f"{out}/lines", f"{out}/checkpoint")
    return streams.read_clean(spark, f"{out}/lines")


def streaming_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day totals of every series kept by the totals stream."""
    out = _folder(spark, "streaming_daily_totals")
    streams.run_daily_totals(_lines(spark, source_dir), out, f"{out}/checkpoint")
    return streams.read_daily_totals(spark, out).select(
        "dataset_id", "column_name", "date", "total", "row_count"
    )


def streaming_jump_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusual jumps in the daily totals of every series, kept current by the alert stream."""
    out = _folder(spark, "streaming_jump_alerts")
    streams.run_jump_alerts(_lines(spark, source_dir), out, f"{out}/checkpoint")
    return streams.read_jump_alerts(
        spark, out, read_table(spark, source_dir, "holiday_calendar"), read_table(spark, source_dir, "ramadan_periods")
    )


def streaming_results_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current full-mode summaries kept by the refresh stream."""
    out = _folder(spark, "streaming_results_refresh")
    streams.run_results_refresh(
        _lines(spark, source_dir),
        out,
        f"{out}/checkpoint",
        read_table(spark, source_dir, "analysis_results"),
        lambda series: series_results(series, ["dataset_id", "column_name"]),
    )
    return streams.read_current_summaries(spark, out).select(
        "dataset_id", "column_name", F.col("count").cast("bigint").alias("count"), "mean", "min", "max",
        F.col("anomaly_count").cast("bigint").alias("anomaly_count"), "trend",
    )


def _reports(spark: SparkSession, source_dir: str, job: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    out = _folder(spark, job)
    holidays = read_table(spark, source_dir, "holiday_calendar")

    def in_both_modes(days: DataFrame) -> DataFrame:
        return report(with_modes(days.withColumn("ts", F.col("date").cast("timestamp_ntz")), holidays))

    streams.run_report_refresh(_lines(spark, source_dir), out, f"{out}/checkpoint", in_both_modes)
    return streams.read_reports(spark, out)

STREAMING_INGEST_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, ts, id_produk, kategori, qty, harga, total, banyak_penjualan, penjualan_kotor,
  diskon, penjualan_bersih, total_uang_diterima, ingested_at FROM dated"""

STREAMING_DAILY_TOTALS_SQL = f"""WITH {SERIES_CTE}
SELECT dataset_id, column_name, CAST(ts AS DATE) AS date, sum(value) AS total, count(*) AS row_count
FROM series GROUP BY ALL"""

STREAMING_JUMP_ALERTS_SQL = f"""WITH {SERIES_CTE}, {HOLIDAYS_CTE},
t AS (SELECT dataset_id, column_name, CAST(ts AS DATE) AS date, sum(value) AS total FROM series GROUP BY ALL),
c AS (
  SELECT *, lag(date) OVER w AS prev_date, total - lag(total) OVER w AS change
  FROM t WINDOW w AS (PARTITION BY dataset_id, column_name ORDER BY date)
),
s AS (SELECT dataset_id, column_name, count(*) AS n, stddev_pop(change) AS sd FROM c GROUP BY ALL)
SELECT dataset_id, column_name, date, prev_date, total, change,
  isodow(date) < 6 AND h.hdate IS NULL AS is_working_day,
  isodow(prev_date) < 6 AND p.hdate IS NULL AS prev_is_working_day, coalesce(h.hname, '') AS holiday_name,
  EXISTS (SELECT 1 FROM ramadan_periods r WHERE c.date BETWEEN r.start_date AND r.end_date) AS is_ramadan
FROM c JOIN s USING (dataset_id, column_name) LEFT JOIN hol h ON h.hdate = date LEFT JOIN hol p ON p.hdate = prev_date
WHERE n >= 3 AND sd <> 0 AND abs(change) > 1.5 * sd"""

STREAMING_RESULTS_REFRESH_SQL = f"""WITH {SERIES_CTE}, {STEPS_CTE},
{STATS_CTE_TEMPLATE.format(keys="dataset_id, column_name")},
a AS (SELECT dataset_id, column_name, count(*) FILTER (WHERE {anomaly_sql()}) AS anomaly_count
      FROM steps JOIN stats USING (dataset_id, column_name) GROUP BY ALL)
SELECT dataset_id, column_name, n AS count, mean, min, max, anomaly_count, {trend_sql()} AS trend
FROM stats JOIN a USING (dataset_id, column_name)"""
