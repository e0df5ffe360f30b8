"""Changes of grain: days, months and years of every series.

Series rows (``keys..., ts, value``) are rolled up to calendar grains with
partial aggregation, so a long series costs one small shuffle.  Windows are
used only over calendar-grain tables, whose groups the calendar bounds (at most
12 months per year, one row per day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ritma.functions.parsing import round_half_up


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def monthly_totals(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, year, month, total, row_count``: raw sums of months with rows."""
    return series.groupBy(*_keys(keys), F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("row_count")
    )


def daily_totals(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, date, total, row_count``: sums of days with rows."""
    return series.groupBy(*_keys(keys), F.to_date("ts").alias("date")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("row_count")
    )


def daily_means(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, date, value, row_count``: the mean of each day with rows."""
    return series.groupBy(*_keys(keys), F.to_date("ts").alias("date")).agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("row_count")
    )


def day_spine(frame: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """Every calendar day from each group's first to its last date."""
    span = frame.groupBy(*_keys(keys)).agg(
        F.min(date_col).alias("_first"), F.max(date_col).alias("_last")
    )
    return span.select(
        *_keys(keys), F.explode(F.sequence("_first", "_last")).alias(date_col)
    )


def resample_mean(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Daily grid from first to last day: the day's mean, null on empty days.

    Adds ``row_count`` (0 on empty days).  Empty days are not filled.
    """
    keys = _keys(keys)
    daily = daily_means(series, keys)
    grid = day_spine(daily, keys).join(daily, [*keys, "date"], "left")
    return grid.select(
        *keys, "date", "value", F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count")
    )


def interpolate_daily(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill a daily table (``keys, date, value``) to one value per day.

    A day ``k`` days after observed day ``a`` and before the next observed day
    ``b``, ``g`` days apart, gets ``v_a + (v_b - v_a) * k / g``.  Observed days
    keep their value.  Adds ``is_filled``.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    nxt = daily.select(
        *keys,
        "date",
        "value",
        F.lead("date").over(w).alias("_next_date"),
        F.lead("value").over(w).alias("_next_value"),
    )
    gap = F.date_diff("_next_date", "date")
    offsets = F.when(gap.isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), gap - 1))
    exploded = nxt.select(*keys, "date", "value", "_next_value", gap.alias("_gap"), F.explode(offsets).alias("_k"))
    k = F.col("_k")
    filled_value = F.col("value") + (F.col("_next_value") - F.col("value")) * k / F.col("_gap")
    return exploded.select(
        *keys,
        F.date_add("date", k).alias("date"),
        F.when(k == 0, F.col("value")).otherwise(filled_value).alias("value"),
        (k > 0).alias("is_filled"),
    )


def is_full_month(first_day: Column, last_date: Column) -> Column:
    """A month is full when its first and last calendar days both occur."""
    return (first_day == 1) & (last_date == F.last_day(last_date))


def monthly_filled_totals(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per month: daily means filled by interpolation inside the month, then summed.

    ``keys, year, month, total, days_count, is_full``; ``days_count`` spans the
    first to the last observed day of the month.
    """
    keys = _keys(keys)
    month_keys = [*keys, "year", "month"]
    daily = daily_means(series, keys).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )
    filled = interpolate_daily(daily.select(*month_keys, "date", "value"), month_keys)
    return filled.groupBy(*month_keys).agg(
        F.sum("value").alias("total"),
        (F.date_diff(F.max("date"), F.min("date")) + 1).cast("int").alias("days_count"),
        is_full_month(F.dayofmonth(F.min("date")), F.max("date")).alias("is_full"),
    )


def completeness(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per month with rows: share of the year's months with rows and of the month's
    days observed between its first and last observed day.

    ``keys, year, month, year_completeness, month_completeness, filled_days``;
    percentages to 1 place, ties toward +infinity.
    """
    keys = _keys(keys)
    daily = daily_totals(series, keys)
    months = daily.groupBy(*keys, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("_observed"),
        (F.date_diff(F.max("date"), F.min("date")) + 1).alias("_span"),
    )
    year_w = Window.partitionBy(*keys, "year")
    return months.select(
        *keys,
        "year",
        "month",
        round_half_up(F.count(F.lit(1)).over(year_w) * 100.0 / 12, 1).alias("year_completeness"),
        round_half_up(F.col("_observed") * 100.0 / F.col("_span"), 1).alias("month_completeness"),
        (F.col("_span") - F.col("_observed")).cast("int").alias("filled_days"),
    )


def pct_change_rounded(value: Column, base: Column, places: int = 2) -> Column:
    """``100 * (value - base) / base`` rounded; null when ``base`` is null or 0."""
    return round_half_up(F.try_divide(value - base, base) * F.lit(100.0), places)


def year_over_year(monthly: DataFrame, keys: Sequence[str], value: str = "total") -> DataFrame:
    """Each month beside the same month a year earlier (``prev_<value>``, ``yoy_pct``)."""
    keys = _keys(keys)
    prev = monthly.select(
        *keys,
        (F.col("year") + 1).alias("year"),
        "month",
        F.col(value).alias(f"prev_{value}"),
    )
    out = monthly.join(prev, [*keys, "year", "month"], "left")
    return out.withColumn("yoy_pct", pct_change_rounded(F.col(value), F.col(f"prev_{value}")))


def month_over_month(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All twelve months of every year with rows; absent months total 0.

    ``mom_pct`` compares with the previous month of the same year only, so it is
    null in January, and null when the previous month totals 0.
    """
    keys = _keys(keys)
    years = monthly.select(*keys, "year").distinct()
    spine = years.select(*keys, "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    grid = spine.join(monthly.select(*keys, "year", "month", "total"), [*keys, "year", "month"], "left")
    grid = grid.withColumn("total", F.coalesce(F.col("total"), F.lit(0.0)))
    w = Window.partitionBy(*keys, "year").orderBy("month")
    return grid.select(
        *keys, "year", "month", "total",
        pct_change_rounded(F.col("total"), F.lag("total").over(w)).alias("mom_pct"),
    )


def period_coverage(dated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Months with at least one dated line: ``year, month, month_name, is_full``."""
    keys = _keys(keys)
    months = dated.groupBy(*keys, F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.min(F.dayofmonth("ts")).alias("_first_day"), F.max(F.to_date("ts")).alias("_last")
    )
    return months.select(
        *keys,
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        is_full_month(F.col("_first_day"), F.col("_last")).alias("is_full"),
    )
