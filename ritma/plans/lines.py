"""Line-level jobs: parsing, cleaning, filters and calendar flags of dated lines.

Every job takes ``(spark, source_dir)``, reads the stored tables from
``source_dir`` and returns a lazy DataFrame.  Row-local filters run before the
de-duplication shuffle (copies of a line are equal in every column, so this
changes nothing but the amount of data shuffled).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ritma.functions import calendar as cal
from ritma.operators.positions import sequence_parts
from ritma.plans.common import large_uploads, split_by_upload
from ritma.plans.sql_fragments import HOLIDAYS_CTE, SERIES_CTE, TYPED_LINES_CTE
from ritma.sources.sales import (
    MEASURES,
    distinct_lines,
    long_measures,
    typed_lines,
)
from ritma.sources.tables import read_table


def _typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_lines(read_table(spark, source_dir, "sales_rows"))


def _dated(spark: SparkSession, source_dir: str, *cols: str) -> DataFrame:
    """Distinct dated lines with the given columns (``dataset_id, line_no`` always).

    The date is parsed once before the de-duplication shuffle and undated lines
    are dropped after it.
    """
    keep = ["dataset_id", "line_no", *[c for c in cols if c not in ("dataset_id", "line_no")]]
    if "ts" not in keep:
        keep.append("ts")
    lines = distinct_lines(_typed(spark, source_dir).select(*keep)).where(F.col("ts").isNotNull())
    return lines.select(*keep)


def _holidays(spark, source_dir):
    return read_table(spark, source_dir, "holiday_calendar")


def _ramadan(spark, source_dir):
    return read_table(spark, source_dir, "ramadan_periods")


def month_range(year: int, month: int | None = None) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp range of a calendar year or month."""
    if month is None:
        return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return dt.datetime(year, month, 1), end


def in_range(col: str, bounds: tuple[dt.datetime, dt.datetime]):
    """A half-open range predicate; on stored timestamps it reaches the Parquet scan."""
    lo, hi = (F.lit(b.isoformat(sep=" ")).cast("timestamp_ntz") for b in bounds)
    return (F.col(col) >= lo) & (F.col(col) < hi)


# --- parsing and cleaning -------------------------------------------------


def coerce_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date text of every distinct line beside its parsed timestamp (null if unreadable)."""
    return distinct_lines(_typed(spark, source_dir).select("dataset_id", "line_no", "tanggal", "ts"))


COERCE_TIMESTAMP_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, tanggal, ts FROM typed"""


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every measure cell of every distinct line parsed to double (eight rows per line)."""
    typed = distinct_lines(_typed(spark, source_dir).select("dataset_id", "line_no", *MEASURES))
    return typed.unpivot(["dataset_id", "line_no"], list(MEASURES), "column_name", "value")


COERCE_NUMERIC_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, column_name, value
FROM (SELECT dataset_id, line_no, qty, harga, total, banyak_penjualan, penjualan_kotor,
             diskon, penjualan_bersih, total_uang_diterima FROM typed)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (qty, harga, total, banyak_penjualan,
  penjualan_kotor, diskon, penjualan_bersih, total_uang_diterima))"""


def drop_invalid(spark: SparkSession, source_dir: str) -> DataFrame:
    """The series rows: line-measure pairs with both a valid date and a valid value."""
    dated = _dated(spark, source_dir, "ts", *MEASURES)
    return (
        long_measures(dated)
        .where(F.col("value").isNotNull())
        .select("dataset_id", "line_no", "column_name", "ts", "value")
    )


DROP_INVALID_SQL = f"""WITH {SERIES_CTE}
SELECT dataset_id, line_no, column_name, ts, value FROM series"""


def prepare_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each upload's dated lines in time order: ``seq`` is the 0-based position by (ts, line_no)."""
    dated = _dated(spark, source_dir, "ts")
    big, _ = large_uploads(read_table(spark, source_dir, "sales_rows"))
    parts = split_by_upload(dated, big)
    seq = sequence_parts(parts, ["dataset_id"], ["ts", "line_no"], pos_col="seq", size_col=None)
    return seq.select("dataset_id", "line_no", "ts", "seq")


PREPARE_SERIES_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, ts,
  row_number() OVER (PARTITION BY dataset_id ORDER BY ts, line_no) - 1 AS seq
FROM dated"""


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per upload: dated lines, lines that arrived more than a week late, largest delay in days."""
    lines = _typed(spark, source_dir).select("dataset_id", "line_no", "ts", "ingested_at")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ingested_at"))
    day_us = 86_400_000_000
    return distinct_lines(lines).groupBy("dataset_id").agg(
        F.count("ts").alias("dated_lines"),
        F.count_if(delay_us > 7 * day_us).alias("late_lines"),
        F.max(F.floor(delay_us / day_us)).cast("bigint").alias("max_delay_days"),
    )


LATE_ARRIVALS_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, count(ts) AS dated_lines,
  CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 7 * 86400000000) AS BIGINT)
    AS late_lines,
  CAST(max(floor((epoch_us(ingested_at) - epoch_us(ts)) / 86400000000)) AS BIGINT) AS max_delay_days
FROM typed GROUP BY dataset_id"""


# --- period filters --------------------------------------------------------


def filter_year(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Dated lines whose timestamp falls in calendar ``year``."""
    typed = _typed(spark, source_dir).where(in_range("ts", month_range(year)))
    return distinct_lines(typed.select("dataset_id", "line_no", "ts"))


FILTER_YEAR_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, ts FROM dated
WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'"""


def filter_month(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """Dated lines whose timestamp falls in one calendar month."""
    typed = _typed(spark, source_dir).where(in_range("ts", month_range(year, month)))
    return distinct_lines(typed.select("dataset_id", "line_no", "ts"))


FILTER_MONTH_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, ts FROM dated
WHERE ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-03-01'"""


def filter_working_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated lines on working days: not Saturday or Sunday and not a holiday."""
    typed = _typed(spark, source_dir).where(F.col("ts").isNotNull())
    working = cal.working_days_only(typed.select("dataset_id", "line_no", "ts"), _holidays(spark, source_dir))
    return distinct_lines(working)


FILTER_WORKING_DAYS_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, ts FROM dated
WHERE isodow(ts) < 6 AND CAST(ts AS DATE) NOT IN (SELECT holiday_date FROM holiday_calendar)"""


# --- calendar flags --------------------------------------------------------


def holiday_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dated line's date, whether it is a public holiday and the holiday names."""
    dated = _dated(spark, source_dir, "ts").withColumn("date", F.to_date("ts"))
    out = cal.with_holidays(dated, _holidays(spark, source_dir))
    return out.select("dataset_id", "line_no", "date", "is_holiday", "holiday_name")


HOLIDAY_FLAGS_SQL = f"""WITH {TYPED_LINES_CTE}, {HOLIDAYS_CTE}
SELECT dataset_id, line_no, CAST(ts AS DATE) AS date, hdate IS NOT NULL AS is_holiday,
  coalesce(hname, '') AS holiday_name
FROM dated LEFT JOIN hol ON CAST(ts AS DATE) = hdate"""


def ramadan_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dated line's date and whether it falls inside a listed Ramadan period."""
    dated = _dated(spark, source_dir, "ts").withColumn("date", F.to_date("ts"))
    out = cal.with_ramadan(dated, _ramadan(spark, source_dir))
    return out.select("dataset_id", "line_no", "date", "is_ramadan")


RAMADAN_FLAG_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, CAST(ts AS DATE) AS date,
  EXISTS (SELECT 1 FROM ramadan_periods r
          WHERE CAST(ts AS DATE) BETWEEN r.start_date AND r.end_date) AS is_ramadan
FROM dated"""


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dated line's date, year, month, day and days in its month."""
    dated = _dated(spark, source_dir, "ts")
    parts = cal.date_parts("ts")
    return dated.select(
        "dataset_id", "line_no", *[parts[k].alias(k) for k in ("date", "year", "month", "day", "days_in_month")]
    )


DATE_PARTS_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, CAST(ts AS DATE) AS date, CAST(year(ts) AS INTEGER) AS year,
  CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
  CAST(day(last_day(ts)) AS INTEGER) AS days_in_month
FROM dated"""


def date_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dated line's ISO day text and full English month name."""
    dated = _dated(spark, source_dir, "ts")
    return dated.select(
        "dataset_id", "line_no", cal.day_label("ts").alias("day_label"), cal.month_name("ts").alias("month_name")
    )


DATE_LABELS_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, strftime(ts, '%Y-%m-%d') AS day_label, monthname(ts) AS month_name
FROM dated"""


def weekend_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each dated line falls on a Saturday or Sunday."""
    dated = _dated(spark, source_dir, "ts")
    return dated.select("dataset_id", "line_no", cal.is_weekend("ts").alias("is_weekend"))


WEEKEND_FLAG_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT dataset_id, line_no, isodow(ts) >= 6 AS is_weekend FROM dated"""


def calendar_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dated line with weekend, holiday, Ramadan and working-day flags."""
    dated = _dated(spark, source_dir, "ts")
    out = cal.enrich_calendar(dated, _holidays(spark, source_dir), _ramadan(spark, source_dir))
    return out.select(
        "dataset_id", "line_no", "ts", "date", "is_weekend", "is_holiday",
        "holiday_name", "is_ramadan", "is_working_day",
    )


CALENDAR_ENRICH_SQL = f"""WITH {TYPED_LINES_CTE}, {HOLIDAYS_CTE}
SELECT dataset_id, line_no, ts, CAST(ts AS DATE) AS date, isodow(ts) >= 6 AS is_weekend,
  hdate IS NOT NULL AS is_holiday, coalesce(hname, '') AS holiday_name,
  EXISTS (SELECT 1 FROM ramadan_periods r
          WHERE CAST(ts AS DATE) BETWEEN r.start_date AND r.end_date) AS is_ramadan,
  isodow(ts) < 6 AND hdate IS NULL AS is_working_day
FROM dated LEFT JOIN hol ON CAST(ts AS DATE) = hdate"""


def calendar_overlay(
    spark: SparkSession, source_dir: str, year: int = 2024, month: int = 3
) -> DataFrame:
    """One month's dated lines of every upload with their calendar flags, hidden lines included."""
    typed = _typed(spark, source_dir).where(in_range("ts", month_range(year, month)))
    lines = distinct_lines(typed.select("dataset_id", "line_no", "ts"))
    out = cal.enrich_calendar(lines, _holidays(spark, source_dir), _ramadan(spark, source_dir))
    return out.select(
        "dataset_id", "line_no", "date", "is_weekend", "is_holiday", "is_ramadan", "holiday_name"
    )


CALENDAR_OVERLAY_SQL = f"""WITH {TYPED_LINES_CTE}, {HOLIDAYS_CTE}
SELECT dataset_id, line_no, CAST(ts AS DATE) AS date, isodow(ts) >= 6 AS is_weekend,
  hdate IS NOT NULL AS is_holiday,
  EXISTS (SELECT 1 FROM ramadan_periods r
          WHERE CAST(ts AS DATE) BETWEEN r.start_date AND r.end_date) AS is_ramadan,
  coalesce(hname, '') AS holiday_name
FROM dated LEFT JOIN hol ON CAST(ts AS DATE) = hdate
WHERE ts >= TIMESTAMP '2024-03-01' AND ts < TIMESTAMP '2024-04-01'"""


def working_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running count of working-day lines per upload, in (ts, line_no) order."""
    dated = _dated(spark, source_dir, "ts")
    flagged = cal.with_working_day(dated, _holidays(spark, source_dir)).withColumn(
        "_working", F.col("is_working_day").cast("long")
    )
    big, _ = large_uploads(read_table(spark, source_dir, "sales_rows"))
    parts = split_by_upload(flagged.select("dataset_id", "line_no", "ts", "is_working_day", "_working"), big)
    seq = sequence_parts(parts, ["dataset_id"], ["ts", "line_no"], running=["_working"], size_col=None)
    return seq.select(
        "dataset_id", "line_no", "ts", "is_working_day", F.col("run__working").alias("working_index")
    )


WORKING_INDEX_SQL = f"""WITH {TYPED_LINES_CTE}, {HOLIDAYS_CTE},
flagged AS (
  SELECT dataset_id, line_no, ts, isodow(ts) < 6 AND hdate IS NULL AS is_working_day
  FROM dated LEFT JOIN hol ON CAST(ts AS DATE) = hdate
)
SELECT dataset_id, line_no, ts, is_working_day,
  CAST(sum(CAST(is_working_day AS BIGINT)) OVER (PARTITION BY dataset_id ORDER BY ts, line_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS working_index
FROM flagged"""
