"""Loading the series of every upload and measure, in one or both analysis modes."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ritma.functions import calendar as cal
from ritma.session import BROADCAST_ROW_LIMIT, broadcast_if_small
from ritma.sources.sales import LINE_KEY, MEASURES, distinct_lines, long_measures, typed_lines
from ritma.sources.tables import read_table

# Uploads with at most this many raw lines have each series analysed with plain
# windows (one task per series, so the bound matters); larger uploads go through
# the balanced sequencer of ``ritma.operators.positions``.
WINDOW_GROUP_LIMIT = 1_000_000
# Small uploads are dealt to tasks of at most about TASK_LINES lines each, which bounds
# their memory, and to all tasks of a shuffle where each gets MIN_TASK_LINES.
TASK_LINES = 100_000
MIN_TASK_LINES = 20_000

SERIES = ["dataset_id", "column_name"]
SERIES_MODE = ["dataset_id", "column_name", "analysis_mode"]
FULL = "full"
WORKING_DAY = "working_day"


def series_from_lines(raw: DataFrame, by: tuple[int | str, ...] = LINE_KEY) -> DataFrame:
    """Series rows ``dataset_id, column_name, line_no, ts, value`` of raw sales lines.

    ``by`` tells which lines share a task (see ``distinct_lines``).

    Dates are parsed once, before the de-duplication shuffle; undated lines are
    dropped after it (filtering first would make Spark parse every date twice).
    """
    typed = typed_lines(raw).select("dataset_id", "line_no", "ts", *MEASURES)
    dated = distinct_lines(typed, by).where(F.col("ts").isNotNull())
    return (
        long_measures(dated)
        .where(F.col("value").isNotNull())
        .select("dataset_id", "column_name", "line_no", "ts", "value")
    )


def load_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series rows of every upload and measure."""
    return whole(load_series_parts(spark, source_dir))


def with_modes(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Series rows tagged ``analysis_mode``: all rows as 'full', working-day rows again as
    'working_day' (not Saturday, Sunday or a holiday date)."""
    dates = broadcast_if_small(cal.holiday_dates(holidays).select(F.col("date").alias("_hdate")))
    rows = series.join(dates, F.to_date("ts") == F.col("_hdate"), "left")
    is_working = ~cal.is_weekend("ts") & F.col("_hdate").isNull()
    # Made from one row, both keep the partitioning of the series.
    modes = F.when(is_working, F.array(F.lit(FULL), F.lit(WORKING_DAY))).otherwise(F.array(F.lit(FULL)))
    return rows.select(*series.columns, F.explode(modes).alias("analysis_mode"))


def load_series_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series rows in both analysis modes."""
    return with_modes(load_series(spark, source_dir), read_table(spark, source_dir, "holiday_calendar"))


class Split(NamedTuple):
    """Rows of uploads below the size limit (``small``) and of larger ones (``large``)."""

    small: DataFrame
    large: DataFrame | None


def whole(rows: DataFrame | Split) -> DataFrame:
    """The rows of both parts."""
    if isinstance(rows, DataFrame):
        return rows
    return rows.small if rows.large is None else rows.small.unionByName(rows.large)


def from_parts(parts: Split, job: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``job`` makes of the rows of each part, put together.

    The rows of a small upload share a task.  Once they are put together with those
    of large uploads, Spark no longer knows that and shuffles all of them for the next
    step, so whatever reduces series rows belongs in ``job``.
    """
    return whole(Split(*[None if rows is None else job(rows) for rows in parts]))


def large_uploads(lines: DataFrame, limit: int | None = None) -> tuple[DataFrame | None, int]:
    """``dataset_id`` of uploads with more than ``limit`` rows in ``lines``, or None, and the number of all rows.

    Only the ``dataset_id`` column is read, once for both, and counts are combined
    map-side.  The uploads are at most ``rows / limit``, so they are broadcast when
    they are few enough and joined by shuffle otherwise.
    """
    limit = WINDOW_GROUP_LIMIT if limit is None else limit
    counts = lines.select("dataset_id").groupBy("dataset_id").count()
    rows, found = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > limit)).first()
    if found == 0:
        return None, rows
    big = counts.where(F.col("count") > limit).select("dataset_id")
    return F.broadcast(big) if found <= BROADCAST_ROW_LIMIT else big, rows


def split_by_upload(rows: DataFrame, big: DataFrame | None) -> Split:
    """Split rows by whether their upload is in ``big``."""
    if big is None:
        return Split(rows, None)
    return Split(rows.join(big, "dataset_id", "left_anti"), rows.join(big, "dataset_id", "left_semi"))


def split_series(series: DataFrame, limit: int | None = None) -> Split:
    """Split series rows by the size of their upload (counted on ``series`` itself)."""
    big, _ = large_uploads(series, limit)
    return split_by_upload(series, big)


def deal_by_upload(lines: DataFrame) -> tuple[Split, tuple[int, str]]:
    """Sales lines split by upload size, and how to ``repartition`` those of small uploads,
    so that an upload's lines share a task and a task's lines are bounded."""
    big, count = large_uploads(lines)
    most = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(min(most, count // MIN_TASK_LINES), count // TASK_LINES) + 1
    return split_by_upload(lines, big), (tasks, "dataset_id")


def series_parts(raw: DataFrame) -> Split:
    """Series rows of raw sales lines, split by upload size (counted on the lines).

    The lines of a small upload go to one task, and everything that is done to
    its series can follow there: only lines are shuffled, and only once.
    """
    (small, large), by = deal_by_upload(raw)
    return Split(series_from_lines(small, by), None if large is None else series_from_lines(large))


def mode_parts(parts: Split, holidays: DataFrame) -> Split:
    """:func:`with_modes` of both parts."""
    return Split(*[None if part is None else with_modes(part, holidays) for part in parts])


def load_series_parts(spark: SparkSession, source_dir: str) -> Split:
    """Series rows of every upload, split by upload size."""
    return series_parts(read_table(spark, source_dir, "sales_rows"))


def load_series_modes_parts(spark: SparkSession, source_dir: str) -> Split:
    """Series rows in both analysis modes, split by upload size."""
    return mode_parts(load_series_parts(spark, source_dir), read_table(spark, source_dir, "holiday_calendar"))
