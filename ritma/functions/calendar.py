"""Calendar attributes: date parts, labels, weekends, holidays and Ramadan.

Holidays and Ramadan periods are input tables.  Both are reduced to one row
per calendar date before joining, so a date listed twice cannot repeat a line,
and both are broadcast only after their size has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ritma.session import broadcast_if_small

# Separator between the names of a date that carries several holidays.
HOLIDAY_NAME_SEPARATOR = ", "


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Date, year, month, day and the number of days in the month."""
    t = _c(ts)
    d = F.to_date(t)
    return {
        "date": d,
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "days_in_month": F.dayofmonth(F.last_day(d)),
    }


def day_label(ts: Column | str) -> Column:
    """ISO day text ``yyyy-MM-dd``."""
    return F.date_format(_c(ts), "yyyy-MM-dd")


def month_name(ts: Column | str) -> Column:
    """Full English month name, such as ``February``."""
    return F.date_format(_c(ts), "MMMM")


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_c(ts)) >= 5


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """One row per holiday date: ``date``, ``holiday_name`` (sorted names joined).

    Accepts ``holiday_date``/``holiday_name`` or ``date``/``holiday_name``.
    """
    date_col = "holiday_date" if "holiday_date" in holidays.columns else "date"
    return (
        holidays.where(F.col(date_col).isNotNull())
        .groupBy(F.col(date_col).cast("date").alias("date"))
        .agg(
            F.array_join(
                F.array_sort(F.collect_list("holiday_name")), HOLIDAY_NAME_SEPARATOR
            ).alias("holiday_name")
        )
    )


def ramadan_dates(periods: DataFrame) -> DataFrame:
    """Every date inside some Ramadan period (inclusive), once."""
    start, end = F.col("start_date").cast("date"), F.col("end_date").cast("date")
    return (
        periods.where(start.isNotNull() & end.isNotNull() & (start <= end))
        .select(F.explode(F.sequence(start, end)).alias("date"))
        .distinct()
    )


def with_holidays(df: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``is_holiday`` and ``holiday_name`` ('' on other days)."""
    table = broadcast_if_small(
        holiday_dates(holidays).withColumnRenamed("date", "_hdate")
        .withColumnRenamed("holiday_name", "_hname")
    )
    joined = df.join(table, F.col(date_col) == F.col("_hdate"), "left")
    return joined.withColumns(
        {
            "is_holiday": F.col("_hdate").isNotNull(),
            "holiday_name": F.coalesce(F.col("_hname"), F.lit("")),
        }
    ).drop("_hdate", "_hname")


def with_ramadan(df: DataFrame, periods: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``is_ramadan``; dates outside every listed period are false."""
    table = broadcast_if_small(ramadan_dates(periods).withColumnRenamed("date", "_rdate"))
    joined = df.join(table, F.col(date_col) == F.col("_rdate"), "left")
    return joined.withColumn("is_ramadan", F.col("_rdate").isNotNull()).drop("_rdate")


def with_working_day(df: DataFrame, holidays: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``date``, ``is_weekend``, ``is_holiday``, ``holiday_name`` and ``is_working_day``."""
    out = df.withColumns({"date": F.to_date(ts_col), "is_weekend": is_weekend(ts_col)})
    out = with_holidays(out, holidays)
    return out.withColumn("is_working_day", ~F.col("is_weekend") & ~F.col("is_holiday"))


def enrich_calendar(
    df: DataFrame, holidays: DataFrame, periods: DataFrame, ts_col: str = "ts"
) -> DataFrame:
    """All calendar flags; keeps every row.  Ramadan does not affect working days."""
    return with_ramadan(with_working_day(df, holidays, ts_col), periods)


def working_days_only(df: DataFrame, holidays: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Rows on working days: not Saturday or Sunday and not a holiday date."""
    table = broadcast_if_small(holiday_dates(holidays).select(F.col("date").alias("_hdate")))
    return df.where(~is_weekend(ts_col)).join(
        table, F.to_date(F.col(ts_col)) == F.col("_hdate"), "left_anti"
    )
