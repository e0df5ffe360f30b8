"""Business analyses over daily and monthly totals: trends per year and category,
product year-over-year revenue, and calendar effects (Ramadan, holidays, weekends).

Daily and monthly totals come from partial aggregation, so a large upload costs
one small shuffle; the kernel then runs over calendar-bounded groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ritma.functions import calendar as cal
from ritma.functions.parsing import trim_text
from ritma.operators import kernel, periods
from ritma.plans.common import SERIES, from_parts, load_series_parts
from ritma.plans.sql_fragments import (
    HOLIDAYS_CTE,
    SERIES_CTE,
    TYPED_LINES_CTE,
    anomaly_sql,
    round_half_up_sql,
    trend_sql,
)
from ritma.sources.sales import distinct_lines, typed_lines
from ritma.sources.tables import read_table


def _daily_totals(spark, source_dir) -> DataFrame:
    return from_parts(load_series_parts(spark, source_dir), lambda rows: periods.daily_totals(rows, SERIES))


def _daily_trend(points: DataFrame, keys: list[str]) -> DataFrame:
    """Trend label, anomaly count, day count, mean and sum of daily points per group."""
    rows = kernel.annotate_bounded(points, keys, ["date"])
    return rows.groupBy(*keys).agg(
        F.first("n").alias("days"),
        F.first("mean").alias("mean"),
        F.sum("value").alias("sum"),
        F.first("trend").alias("trend"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    )


def _daily_points_sql(points: str, keys: str) -> str:
    return f"""pk AS (
  SELECT *, row_number() OVER w - 1 AS pos, value - lag(value) OVER w AS diff
  FROM {points} WINDOW w AS (PARTITION BY {keys} ORDER BY date)
),
ps AS (
  SELECT {keys}, count(*) AS n, avg(value) AS mean, sum(value) AS total, stddev_pop(value) AS std,
    stddev_pop(diff) AS sd, CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(value, pos) END AS slope
  FROM pk GROUP BY {keys}
),
pa AS (
  SELECT {keys}, count(*) FILTER (WHERE {anomaly_sql()}) AS anomaly_count
  FROM pk JOIN ps USING ({keys}) GROUP BY {keys}
)"""


def yearly_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series and year: is the daily total rising, and how many abnormal jumps were there?"""
    daily = _daily_totals(spark, source_dir)
    points = daily.select(*SERIES, F.year("date").cast("int").alias("year"), "date", F.col("total").alias("value"))
    out = _daily_trend(points, [*SERIES, "year"])
    return out.select(*SERIES, "year", "days", "mean", "trend", "anomaly_count")


YEARLY_DAILY_TREND_SQL = f"""WITH {SERIES_CTE},
pts AS (SELECT dataset_id, column_name, CAST(year(ts) AS INTEGER) AS year, CAST(ts AS DATE) AS date,
          sum(value) AS value FROM series GROUP BY ALL),
{_daily_points_sql("pts", "dataset_id, column_name, year")}
SELECT dataset_id, column_name, year, n AS days, mean, {trend_sql()} AS trend, anomaly_count
FROM ps JOIN pa USING (dataset_id, column_name, year)"""


def category_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Across all product uploads: trend and jumps of daily revenue per category and year.

    Categories are compared trimmed and lower-cased; blank categories are left out.
    """
    typed = typed_lines(read_table(spark, source_dir, "sales_rows"))
    category = F.lower(trim_text("kategori"))
    lines = typed.where(
        F.col("ts").isNotNull() & F.col("total").isNotNull() & (category != "")
    ).select("dataset_id", "line_no", "ts", "total", category.alias("category"))
    lines = distinct_lines(lines)
    daily = lines.groupBy("category", F.to_date("ts").alias("date")).agg(F.sum("total").alias("value"))
    points = daily.withColumn("year", F.year("date").cast("int"))
    out = _daily_trend(points, ["category", "year"])
    return out.select("category", "year", "days", F.col("sum").alias("revenue"), "trend", "anomaly_count")


CATEGORY_DAILY_TREND_SQL = f"""WITH {TYPED_LINES_CTE},
pts AS (
  SELECT lower(trim(kategori)) AS category, CAST(year(ts) AS INTEGER) AS year, CAST(ts AS DATE) AS date,
    sum(total) AS value
  FROM dated WHERE total IS NOT NULL AND lower(trim(kategori)) <> '' GROUP BY ALL
),
{_daily_points_sql("pts", "category, year")}
SELECT category, year, n AS days, total AS revenue, {trend_sql()} AS trend, anomaly_count
FROM ps JOIN pa USING (category, year)"""


def product_monthly_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per product code across all uploads, against the same month a year earlier."""
    typed = typed_lines(read_table(spark, source_dir, "sales_rows"))
    lines = typed.where(
        F.col("ts").isNotNull() & F.col("total").isNotNull() & F.col("id_produk").isNotNull()
    ).select("dataset_id", "line_no", "ts", "total", F.upper(trim_text("id_produk")).alias("product"))
    lines = distinct_lines(lines)
    monthly = lines.groupBy(
        "product", F.year("ts").cast("int").alias("year"), F.month("ts").cast("int").alias("month")
    ).agg(F.sum("total").alias("revenue"))
    out = periods.year_over_year(monthly, ["product"], value="revenue")
    return out.select("product", "year", "month", "revenue", "prev_revenue", "yoy_pct")


PRODUCT_MONTHLY_YOY_SQL = f"""WITH {TYPED_LINES_CTE},
m AS (
  SELECT upper(trim(id_produk)) AS product, CAST(year(ts) AS INTEGER) AS year,
    CAST(month(ts) AS INTEGER) AS month, sum(total) AS revenue
  FROM dated WHERE total IS NOT NULL AND id_produk IS NOT NULL GROUP BY ALL
)
SELECT a.product, a.year, a.month, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
       ELSE {round_half_up_sql("100.0 * (a.revenue - b.revenue) / b.revenue", 2)} END AS yoy_pct
FROM m a LEFT JOIN m b ON a.product = b.product AND b.year = a.year - 1 AND b.month = a.month"""


def _compare_days(daily: DataFrame, flag: Column, other: Column, names: tuple[str, str]) -> DataFrame:
    """Count and mean of daily totals on flagged days and on the comparison days."""
    a, b = names
    out = daily.groupBy(*SERIES).agg(
        F.count_if(flag).alias(f"{a}_days"),
        F.avg(F.when(flag, F.col("total"))).alias(f"{a}_mean"),
        F.count_if(other).alias(f"{b}_days"),
        F.avg(F.when(other, F.col("total"))).alias(f"{b}_mean"),
    )
    uplift = F.try_divide(F.col(f"{a}_mean") - F.col(f"{b}_mean"), F.col(f"{b}_mean")) * F.lit(100.0)
    return out.withColumn("uplift_pct", uplift)


def ramadan_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series: mean daily total during Ramadan against all other days."""
    daily = _daily_totals(spark, source_dir)
    daily = cal.with_ramadan(daily, read_table(spark, source_dir, "ramadan_periods"))
    return _compare_days(daily, F.col("is_ramadan"), ~F.col("is_ramadan"), ("ramadan", "other"))


_DAILY_TOTALS = """dt AS (SELECT dataset_id, column_name, CAST(ts AS DATE) AS date, sum(value) AS total
       FROM series GROUP BY ALL)"""


def _compare_sql(flag: str, other: str, a: str, b: str) -> str:
    return f"""SELECT dataset_id, column_name,
  count(*) FILTER (WHERE {flag}) AS {a}_days, avg(total) FILTER (WHERE {flag}) AS {a}_mean,
  count(*) FILTER (WHERE {other}) AS {b}_days, avg(total) FILTER (WHERE {other}) AS {b}_mean,
  CASE WHEN avg(total) FILTER (WHERE {other}) = 0 THEN NULL
       ELSE 100.0 * (avg(total) FILTER (WHERE {flag}) - avg(total) FILTER (WHERE {other}))
            / avg(total) FILTER (WHERE {other}) END AS uplift_pct
FROM f GROUP BY dataset_id, column_name"""


RAMADAN_UPLIFT_SQL = f"""WITH {SERIES_CTE}, {_DAILY_TOTALS},
f AS (SELECT *, EXISTS (SELECT 1 FROM ramadan_periods r WHERE date BETWEEN r.start_date AND r.end_date)
        AS is_ramadan FROM dt)
{_compare_sql("is_ramadan", "NOT is_ramadan", "ramadan", "other")}"""


def holiday_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series: mean daily total on public holidays against working days.

    Weekend days that are not holidays belong to neither group.
    """
    daily = _daily_totals(spark, source_dir)
    daily = cal.with_holidays(daily, read_table(spark, source_dir, "holiday_calendar"))
    working = ~cal.is_weekend("date") & ~F.col("is_holiday")
    return _compare_days(daily, F.col("is_holiday"), working, ("holiday", "working"))


HOLIDAY_EFFECT_SQL = f"""WITH {SERIES_CTE}, {_DAILY_TOTALS}, {HOLIDAYS_CTE},
f AS (SELECT dt.*, hdate IS NOT NULL AS is_holiday, isodow(date) >= 6 AS is_weekend
      FROM dt LEFT JOIN hol ON date = hdate)
{_compare_sql("is_holiday", "NOT is_weekend AND NOT is_holiday", "holiday", "working")}"""


def weekend_vs_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series: mean daily total on weekends against weekdays (holidays count as weekdays)."""
    daily = _daily_totals(spark, source_dir)
    weekend = cal.is_weekend("date")
    return _compare_days(daily, weekend, ~weekend, ("weekend", "weekday"))


WEEKEND_VS_WEEKDAY_SQL = f"""WITH {SERIES_CTE}, {_DAILY_TOTALS},
f AS (SELECT *, isodow(date) >= 6 AS is_weekend FROM dt)
{_compare_sql("is_weekend", "NOT is_weekend", "weekend", "weekday")}"""


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series and day of the week: days with lines, mean and sum of daily totals.

    ``weekday`` runs from 1 (Monday) to 7 (Sunday); ``share_pct`` is the day's
    share of the series' sum of daily totals (null when that sum is 0).
    """
    daily = _daily_totals(spark, source_dir)
    per_day = daily.groupBy(*SERIES, (F.weekday("date") + 1).alias("weekday")).agg(
        F.first(F.date_format("date", "EEEE")).alias("day_name"),
        F.count(F.lit(1)).alias("days"),
        F.avg("total").alias("mean_total"),
        F.sum("total").alias("total"),
    )
    whole = F.sum("total").over(Window.partitionBy(*SERIES))
    return per_day.withColumn("share_pct", F.try_divide(F.col("total"), whole) * F.lit(100.0))


WEEKDAY_PROFILE_SQL = f"""WITH {SERIES_CTE}, {_DAILY_TOTALS},
w AS (SELECT dataset_id, column_name, CAST(isodow(date) AS INTEGER) AS weekday, dayname(min(date)) AS day_name,
        count(*) AS days, avg(total) AS mean_total, sum(total) AS total
      FROM dt GROUP BY ALL)
SELECT *, CASE WHEN sum(total) OVER (PARTITION BY dataset_id, column_name) = 0 THEN NULL
  ELSE total / sum(total) OVER (PARTITION BY dataset_id, column_name) * 100 END AS share_pct
FROM w"""
