"""Period jobs: daily and monthly grains, coverage, completeness and comparisons.

Also the period reports: yearly series of monthly sums, yearly summaries,
monthly series of raw rows and monthly summaries of interpolated days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ritma.functions import calendar as cal
from ritma.functions.parsing import round_half_up
from ritma.operators import kernel, periods
from ritma.plans.common import SERIES, SERIES_MODE, Split, from_parts, load_series_modes_parts, load_series_parts
from ritma.plans.sql_fragments import (
    SERIES_CTE,
    TYPED_LINES_CTE,
    anomaly_sql,
    round_half_up_sql,
    trend_sql,
)
from ritma.sources.sales import distinct_lines, typed_lines
from ritma.sources.tables import read_table

MONTH = [*SERIES, "year", "month"]


def _totals(spark, source_dir) -> DataFrame:
    return from_parts(load_series_parts(spark, source_dir), lambda rows: periods.monthly_totals(rows, SERIES))


def monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum and row count of every series by calendar month (months without rows are absent)."""
    return _totals(spark, source_dir).select(
        *SERIES, F.col("year").cast("int"), F.col("month").cast("int"), "total", "row_count"
    )


MONTHLY_TOTALS_SQL = f"""WITH {SERIES_CTE}
SELECT dataset_id, column_name, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  sum(value) AS total, count(*) AS row_count
FROM series GROUP BY ALL"""


def resample_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every series on a daily grid from its first to last day; empty days null."""
    return from_parts(load_series_parts(spark, source_dir), lambda rows: periods.resample_mean(rows, SERIES))


_DAILY = """daily AS (
  SELECT dataset_id, column_name, CAST(ts AS DATE) AS d, avg(value) AS v, count(*) AS c
  FROM series GROUP BY ALL
)"""

RESAMPLE_MEAN_SQL = f"""WITH {SERIES_CTE}, {_DAILY},
span AS (SELECT dataset_id, column_name, min(d) AS a, max(d) AS b FROM daily GROUP BY ALL),
grid AS (SELECT dataset_id, column_name, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d
         FROM span)
SELECT g.dataset_id, g.column_name, g.d AS date, daily.v AS value, coalesce(daily.c, 0) AS row_count
FROM grid g LEFT JOIN daily USING (dataset_id, column_name, d)"""


def interpolate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every series filled to one value per day, straight lines across days without rows."""

    def fill(rows):
        daily = periods.daily_means(rows, SERIES)
        return periods.interpolate_daily(daily.select(*SERIES, "date", "value"), SERIES)

    return from_parts(load_series_parts(spark, source_dir), fill)


def _fill_sql(keys: str) -> str:
    return f"""nx AS (
  SELECT *, lead(d) OVER w AS nd, lead(v) OVER w AS nv FROM daily
  WINDOW w AS (PARTITION BY {keys} ORDER BY d)
),
ks AS (SELECT *, unnest(range(0, coalesce(nd - d, 1))) AS k FROM nx),
filled AS (
  SELECT {keys}, CAST(d + CAST(k AS INTEGER) AS DATE) AS date,
    CASE WHEN k = 0 THEN v ELSE v + (nv - v) * k / (nd - d) END AS value, k > 0 AS is_filled
  FROM ks
)"""


INTERPOLATE_DAILY_SQL = f"""WITH {SERIES_CTE}, {_DAILY}, {_fill_sql("dataset_id, column_name")}
SELECT dataset_id, column_name, date, value, is_filled FROM filled"""


def period_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months each upload covers and whether each is complete at both ends."""
    typed = typed_lines(read_table(spark, source_dir, "sales_rows")).where(F.col("ts").isNotNull())
    dated = distinct_lines(typed.select("dataset_id", "line_no", "ts"))
    return periods.period_coverage(dated, ["dataset_id"]).select(
        "dataset_id", F.col("year").cast("int"), F.col("month").cast("int"), "month_name", "is_full"
    )


PERIOD_COVERAGE_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  monthname(min(ts)) AS month_name,
  min(day(ts)) = 1 AND max(CAST(ts AS DATE)) = last_day(max(CAST(ts AS DATE))) AS is_full
FROM dated GROUP BY ALL"""


def monthly_filled_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sums after filling each month's missing days by interpolation inside the month."""
    out = from_parts(
        load_series_parts(spark, source_dir), lambda rows: periods.monthly_filled_totals(rows, SERIES)
    )
    return out.select(
        *SERIES, F.col("year").cast("int"), F.col("month").cast("int"), "total", "days_count", "is_full"
    )


_MONTH_DAILY = """daily AS (
  SELECT dataset_id, column_name, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    CAST(ts AS DATE) AS d, avg(value) AS v
  FROM series GROUP BY ALL
)"""

MONTHLY_FILLED_TOTALS_SQL = f"""WITH {SERIES_CTE}, {_MONTH_DAILY},
{_fill_sql("dataset_id, column_name, year, month")}
SELECT dataset_id, column_name, year, month, sum(value) AS total,
  CAST(max(date) - min(date) + 1 AS INTEGER) AS days_count,
  day(min(date)) = 1 AND max(date) = last_day(max(date)) AS is_full
FROM filled GROUP BY ALL"""


def completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of months with data per series and year, and of observed days per month."""
    out = from_parts(load_series_parts(spark, source_dir), lambda rows: periods.completeness(rows, SERIES))
    return out.select(
        *SERIES, F.col("year").cast("int"), F.col("month").cast("int"),
        "year_completeness", "month_completeness", "filled_days",
    )


COMPLETENESS_SQL = f"""WITH {SERIES_CTE},
m AS (
  SELECT dataset_id, column_name, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    count(DISTINCT CAST(ts AS DATE)) AS obs,
    max(CAST(ts AS DATE)) - min(CAST(ts AS DATE)) + 1 AS span
  FROM series GROUP BY ALL
)
SELECT dataset_id, column_name, year, month,
  {round_half_up_sql("count(*) OVER (PARTITION BY dataset_id, column_name, year) * 100.0 / 12", 1)}
    AS year_completeness,
  {round_half_up_sql("obs * 100.0 / span", 1)} AS month_completeness,
  CAST(span - obs AS INTEGER) AS filled_days
FROM m"""


def year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every series' monthly sums beside the same month a year earlier."""
    monthly = _totals(spark, source_dir).select(
        *SERIES, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "total"
    )
    return periods.year_over_year(monthly, SERIES).select(
        *SERIES, "year", "month", "total", "prev_total", "yoy_pct"
    )


_MONTHLY = """mt AS (
  SELECT dataset_id, column_name, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    sum(value) AS total
  FROM series GROUP BY ALL
)"""

YEAR_OVER_YEAR_SQL = f"""WITH {SERIES_CTE}, {_MONTHLY}
SELECT a.dataset_id, a.column_name, a.year, a.month, a.total, b.total AS prev_total,
  CASE WHEN b.total IS NULL OR b.total = 0 THEN NULL
       ELSE {round_half_up_sql("100.0 * (a.total - b.total) / b.total", 2)} END AS yoy_pct
FROM mt a LEFT JOIN mt b ON a.dataset_id = b.dataset_id AND a.column_name = b.column_name
  AND b.year = a.year - 1 AND b.month = a.month"""


def month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """All twelve months of every series-year with the change from the previous month."""
    monthly = _totals(spark, source_dir).select(
        *SERIES, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "total"
    )
    return periods.month_over_month(monthly, SERIES).select(
        *SERIES, "year", F.col("month").cast("int"), "total", "mom_pct"
    )


MONTH_OVER_MONTH_SQL = f"""WITH {SERIES_CTE}, {_MONTHLY},
grid AS (
  SELECT y.dataset_id, y.column_name, y.year, CAST(m AS INTEGER) AS month
  FROM (SELECT DISTINCT dataset_id, column_name, year FROM mt) y, range(1, 13) r(m)
),
g AS (
  SELECT grid.*, coalesce(mt.total, 0.0) AS total FROM grid
  LEFT JOIN mt USING (dataset_id, column_name, year, month)
)
SELECT dataset_id, column_name, year, month, total,
  CASE WHEN lag(total) OVER w IS NULL OR lag(total) OVER w = 0 THEN NULL
       ELSE {round_half_up_sql("100.0 * (total - lag(total) OVER w) / lag(total) OVER w", 2)} END AS mom_pct
FROM g WINDOW w AS (PARTITION BY dataset_id, column_name, year ORDER BY month)"""


# --- period reports ------------------------------------------------------------


def _monthly_points(spark, source_dir, working_only) -> DataFrame:
    def totals(rows):
        if working_only:
            rows = cal.working_days_only(rows, read_table(spark, source_dir, "holiday_calendar"))
        return periods.monthly_totals(rows, SERIES)

    monthly = from_parts(load_series_parts(spark, source_dir), totals)
    return monthly.select(
        *SERIES, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("total").alias("value"),
    )


def yearly_series(spark: SparkSession, source_dir: str, *, working_only: bool = False) -> DataFrame:
    """Per series and year: monthly sums with trend line, anomalies, percent changes and label.

    ``working_only`` sums the lines on working days only.
    """
    rows = kernel.annotate_bounded(_monthly_points(spark, source_dir, working_only), [*SERIES, "year"], ["month"])
    return rows.select(
        *SERIES, "year", "month", F.col("value").alias("total"), "trend_value", "is_anomaly",
        round_half_up(F.col("pct_change"), 2).alias("pct_change"), "trend",
    )


def _point_kernel_sql(points: str, keys: str, order: str) -> str:
    """Kernel CTEs (`pk`, `ps`) over a relation `{points}` of (keys, order, value)."""
    return f"""pk AS (
  SELECT *, row_number() OVER w - 1 AS pos, lag(value) OVER w AS prev, value - lag(value) OVER w AS diff
  FROM {points} WINDOW w AS (PARTITION BY {keys} ORDER BY {order})
),
ps AS (
  SELECT {keys}, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std, stddev_pop(diff) AS sd,
    median(value) AS median,
    CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(value, pos) END AS slope,
    CASE WHEN count(*) = 1 THEN avg(value) ELSE regr_intercept(value, pos) END AS intercept,
    coalesce(sum(diff) FILTER (WHERE diff > 0), 0.0) AS total_increase,
    coalesce(sum(diff) FILTER (WHERE diff < 0), 0.0) AS total_decrease,
    coalesce(avg(CASE WHEN prev = 0 THEN NULL ELSE diff / prev * 100 END), 0.0) AS avg_pct
  FROM pk GROUP BY {keys}
)"""


YEARLY_SERIES_SQL = f"""WITH {SERIES_CTE}, {_MONTHLY},
pts AS (SELECT dataset_id, column_name, year, month, total AS value FROM mt),
{_point_kernel_sql("pts", "dataset_id, column_name, year", "month")}
SELECT dataset_id, column_name, year, month, value AS total, slope * pos + intercept AS trend_value,
  {anomaly_sql()} AS is_anomaly,
  CASE WHEN prev = 0 THEN NULL ELSE {round_half_up_sql("diff / prev * 100", 2)} END AS pct_change,
  {trend_sql()} AS trend
FROM pk JOIN ps USING (dataset_id, column_name, year)"""


def yearly_summary(spark: SparkSession, source_dir: str, *, working_only: bool = False) -> DataFrame:
    """Per series and year: statistics of the monthly sums, label, anomalies and completeness.

    ``working_only`` sums the lines on working days only.
    """
    keys = [*SERIES, "year"]
    rows = kernel.annotate_bounded(_monthly_points(spark, source_dir, working_only), keys, ["month"])
    s = rows.groupBy(*keys).agg(
        F.count_if("is_anomaly").alias("anomaly_count"),
        F.median("value").alias("median"),
        *[F.first(c).alias(c) for c in ("n", "mean", "std", "total_increase", "total_decrease", "avg_pct_change", "trend")],
    )
    def r2(c):
        return round_half_up(F.col(c), 2).alias(c)

    return s.select(
        *keys, r2("mean"), r2("median"), r2("std"), r2("total_increase"), r2("total_decrease"),
        r2("avg_pct_change"), "trend", "anomaly_count", F.col("n").alias("valid_months"),
        round_half_up(F.col("n") * 100.0 / 12, 1).alias("completeness"),
    )


YEARLY_SUMMARY_SQL = f"""WITH {SERIES_CTE}, {_MONTHLY},
pts AS (SELECT dataset_id, column_name, year, month, total AS value FROM mt),
{_point_kernel_sql("pts", "dataset_id, column_name, year", "month")},
an AS (SELECT dataset_id, column_name, year, count(*) FILTER (WHERE {anomaly_sql()}) AS anomaly_count
       FROM pk JOIN ps USING (dataset_id, column_name, year) GROUP BY ALL)
SELECT dataset_id, column_name, year, {round_half_up_sql("mean", 2)} AS mean,
  {round_half_up_sql("median", 2)} AS median, {round_half_up_sql("std", 2)} AS std,
  {round_half_up_sql("total_increase", 2)} AS total_increase,
  {round_half_up_sql("total_decrease", 2)} AS total_decrease,
  {round_half_up_sql("avg_pct", 2)} AS avg_pct_change, {trend_sql()} AS trend, anomaly_count,
  n AS valid_months, {round_half_up_sql("n * 100.0 / 12", 1)} AS completeness
FROM ps JOIN an USING (dataset_id, column_name, year)"""


def yearly_filled_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series and year: monthly totals of interpolated days (with ``days_count`` and
    ``is_full``), trend line, anomalies, percent changes (2 places) and the year's label."""
    return from_parts(load_series_parts(spark, source_dir), _filled_years)


def _filled_years(series: DataFrame) -> DataFrame:
    filled = periods.monthly_filled_totals(series, SERIES).select(
        *SERIES, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("total").alias("value"), "days_count", "is_full",
    )
    rows = kernel.annotate_bounded(filled, [*SERIES, "year"], ["month"])
    return rows.select(
        *SERIES, "year", "month", F.col("value").alias("total"), "days_count", "is_full",
        "trend_value", "is_anomaly", round_half_up(F.col("pct_change"), 2).alias("pct_change"), "trend",
    )


def monthly_series(
    spark: SparkSession,
    source_dir: str,
    *,
    working_only: bool = False,
    hide_non_working: bool = False,
) -> DataFrame:
    """Per series and month: its raw rows with trend line, anomalies, percent changes and label.

    By default every row is kept.  With ``working_only`` the rows gain
    ``is_working_day`` and a running ``working_index`` of working-day rows (a
    compact x axis for charts); with ``hide_non_working`` as well, rows on
    weekends and holidays are dropped before the analysis.  Months of large
    uploads go through the balanced sequencer rather than one window per month.
    """
    parts = load_series_parts(spark, source_dir)
    holidays = read_table(spark, source_dir, "holiday_calendar")
    ym = {"year": F.year("ts").cast("int"), "month": F.month("ts").cast("int")}

    def prepare(df):
        if df is None:
            return None
        df = df.withColumns(ym)
        if working_only:
            df = cal.with_working_day(df, holidays).drop("date", "is_weekend", "is_holiday", "holiday_name")
            if hide_non_working:
                df = df.where("is_working_day")
            df = df.withColumn("_working", F.col("is_working_day").cast("long"))
        return df

    parts = Split(prepare(parts.small), prepare(parts.large))
    running = ["_working"] if working_only else []
    rows = kernel.annotate_parts(parts, MONTH, running=running)
    extra = []
    if working_only:
        extra = ["is_working_day", F.col("run__working").alias("working_index")]
    return rows.select(
        *MONTH, "line_no", "pos", "value", "trend_value", "is_anomaly",
        round_half_up(F.col("pct_change"), 2).alias("pct_change"), "trend", *extra,
    )


MONTHLY_SERIES_SQL = f"""WITH {SERIES_CTE},
pts AS (SELECT dataset_id, column_name, CAST(year(ts) AS INTEGER) AS year,
          CAST(month(ts) AS INTEGER) AS month, line_no, ts, value FROM series),
{_point_kernel_sql("pts", "dataset_id, column_name, year, month", "ts, line_no")}
SELECT dataset_id, column_name, year, month, line_no, pos, value, slope * pos + intercept AS trend_value,
  {anomaly_sql()} AS is_anomaly,
  CASE WHEN prev = 0 THEN NULL ELSE {round_half_up_sql("diff / prev * 100", 2)} END AS pct_change,
  {trend_sql()} AS trend
FROM pk JOIN ps USING (dataset_id, column_name, year, month)"""


def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series, mode and month: statistics of the month's interpolated daily values.

    The month's rows (all, or working days only) become daily means, which are
    filled by straight lines between the first and last observed day.  Reports
    mean, median, std, anomaly count, trend, step totals (2 places) and counts,
    percent-step mean (2 places), max and min, ``valid_days`` (observed days),
    ``filled_days``, ``total_points`` and ``completeness_pct`` (observed share
    of the filled days, 1 place).
    """
    return from_parts(load_series_modes_parts(spark, source_dir), _summarize_months)


def _summarize_months(modes: DataFrame) -> DataFrame:
    keys = [*SERIES_MODE, "year", "month"]
    daily = periods.daily_means(modes, SERIES_MODE).withColumns(
        {"year": F.year("date").cast("int"), "month": F.month("date").cast("int")}
    )
    filled = periods.interpolate_daily(daily.select(*keys, "date", "value"), keys)
    rows = kernel.annotate_bounded(filled, keys, ["date"])
    s = rows.groupBy(*keys).agg(
        F.count_if(kernel.filled_day_anomaly()).alias("anomaly_count"),
        F.median("value").alias("median"),
        F.count_if(~F.col("is_filled")).alias("valid_days"),
        *[F.first(c).alias(c) for c in (
            "n", "mean", "std", "trend", "total_increase", "total_decrease", "increase_count",
            "decrease_count", "avg_pct_change", "max_pct_change", "min_pct_change")],
    )
    return s.select(
        *keys, "mean", "median", "std", "anomaly_count", "trend",
        round_half_up(F.col("total_increase"), 2).alias("total_increase"),
        round_half_up(F.col("total_decrease"), 2).alias("total_decrease"),
        "increase_count", "decrease_count",
        round_half_up(F.col("avg_pct_change"), 2).alias("avg_pct"),
        F.col("max_pct_change").alias("max_pct"), F.col("min_pct_change").alias("min_pct"),
        "valid_days",
        (F.col("n") - F.col("valid_days")).alias("filled_days"),
        F.col("n").alias("total_points"),
        round_half_up(F.col("valid_days") * 100.0 / F.col("n"), 1).alias("completeness_pct"),
    )

