"""Dashboard jobs: annotated chart points of every series, and the whole
upload-to-dashboard pass (resolve columns, analyse, store, emit chart layers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ritma.functions import calendar as cal
from ritma.functions.parsing import measure_value, parse_date_text, round_half_up
from ritma.operators import kernel, periods
from ritma.plans.common import SERIES, Split, load_series_parts, split_series, whole
from ritma.plans.profiling import date_column_candidates, measure_types
from ritma.plans.series import trend_overlay_layers
from ritma.plans.store import output_dir, series_results
from ritma.session import broadcast_if_small, freeze
from ritma.sources import results as store_ops
from ritma.sources import snapshots
from ritma.sources.sales import MEASURES, TEXT_COLUMNS, distinct_lines
from ritma.sources.tables import read_table
from ritma.sources.workbooks import workbook_rows


def annotate_points(
    series: DataFrame | Split,
    holidays: DataFrame,
    ramadan: DataFrame,
    *,
    resample: bool = False,
    working_only: bool = False,
    hide_non_working: bool = False,
) -> DataFrame:
    """Chart points of every series (``dataset_id, column_name, line_no, ts, value``).

    ``series`` may be split by upload size already.

    ``working_only`` keeps working days; ``resample`` then turns the rows into
    daily means filled by interpolation (filled days may fall on weekends and
    carry ``is_filled``).  Each point gets its position, value, percent change
    (2 places, 0 on a zero base), fitted value, anomaly and sharp-move flags,
    calendar flags, a running ``working_index`` and the x label (the working
    index when ``working_only`` without ``hide_non_working``, else the ISO
    day), plus the series' min, max, mean, std and slope.
    """

    def points(rows: DataFrame | None) -> DataFrame | None:
        if rows is None:
            return None
        if working_only:
            rows = cal.working_days_only(rows, holidays)
        if resample:
            daily = periods.daily_means(rows, SERIES).select(*SERIES, "date", "value")
            filled = periods.interpolate_daily(daily, SERIES)
            rows = filled.select(
                *SERIES, F.lit(None).cast("bigint").alias("line_no"),
                F.col("date").cast("timestamp_ntz").alias("ts"), "value", "is_filled",
            )
        else:
            rows = rows.withColumn("is_filled", F.lit(False))
        rows = cal.enrich_calendar(rows, holidays, ramadan)
        return rows.withColumn("_working", F.col("is_working_day").cast("long"))

    if resample:
        annotated = kernel.annotate_bounded(points(whole(series)), SERIES, ["ts"])
        upto = Window.partitionBy(*SERIES).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
        annotated = annotated.withColumns(
            {"run__working": F.sum("_working").over(upto), "is_anomaly": kernel.filled_day_anomaly()}
        )
    else:
        parts = split_series(series) if isinstance(series, DataFrame) else series
        annotated = kernel.annotate_parts(Split(*map(points, parts)), SERIES, running=["_working"])
    pct = F.when(F.col("prev_value") == 0, F.lit(0.0)).otherwise(round_half_up(F.col("pct_change"), 2))
    working_axis = working_only and not hide_non_working
    x_label = F.col("run__working").cast("string") if working_axis else cal.day_label("ts")
    return annotated.select(
        *SERIES, "line_no", "date", "ts", x_label.alias("x"), "pos", "value",
        pct.alias("pct_change"), "trend_value", "is_anomaly", "sharp_up", "sharp_down",
        "is_weekend", "is_holiday", "is_ramadan", "holiday_name", "is_working_day",
        F.col("run__working").alias("working_index"), "is_filled",
        F.col("min").alias("series_min"), F.col("max").alias("series_max"),
        F.col("mean").alias("series_mean"), F.col("std").alias("series_std"), "slope",
    )


def series_points(
    spark: SparkSession,
    source_dir: str,
    *,
    resample: bool = False,
    working_only: bool = False,
    hide_non_working: bool = False,
) -> DataFrame:
    """Annotated chart points of every upload and measure (see :func:`annotate_points`)."""
    return annotate_points(
        load_series_parts(spark, source_dir),
        read_table(spark, source_dir, "holiday_calendar"),
        read_table(spark, source_dir, "ramadan_periods"),
        resample=resample,
        working_only=working_only,
        hide_non_working=hide_non_working,
    )


def resolve_columns(lines: DataFrame, datasets: DataFrame, user_selected: str | None = None) -> DataFrame:
    """Date column and default measure of every upload.

    A pinned ``date_column`` (compared without case) wins when it names one of
    the text columns; otherwise ``user_selected`` when it qualifies as a date
    column of that upload; otherwise the single detected candidate; otherwise
    none.  Columns: ``dataset_id, date_col, measure, status`` (``ok``,
    ``no_date``, ``no_measure``).
    """
    candidates = date_column_candidates(lines).where("is_candidate")
    cands = candidates.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("column_name").alias("_detected"),
        F.max(F.col("column_name") == F.lit((user_selected or "").lower())).alias("_user_ok"),
    )
    default = measure_types(lines).where("is_default").select("dataset_id", F.col("column_name").alias("measure"))
    pinned = F.lower(F.trim("date_column"))
    reg = datasets.select("dataset_id", F.when(pinned.isin(*TEXT_COLUMNS), pinned).alias("_pinned"))
    out = (
        lines.select("dataset_id").distinct()
        .join(reg, "dataset_id", "left")
        .join(cands, "dataset_id", "left")
        .join(default, "dataset_id", "left")
    )
    user = F.when(F.col("_user_ok"), F.lit((user_selected or "").lower()))
    date_col = F.coalesce(F.col("_pinned"), user, F.when(F.col("_n") == 1, F.col("_detected")))
    out = out.select("dataset_id", date_col.alias("date_col"), "measure")
    status = F.when(F.col("date_col").isNull(), "no_date").when(F.col("measure").isNull(), "no_measure")
    return out.withColumn("status", status.otherwise("ok"))


def _workbook_lines(spark: SparkSession, source_dir: str, datasets: DataFrame) -> DataFrame:
    """Workbook rows in the layout of CSV lines, and their date cells as ``_date_cell``."""
    rows = freeze(workbook_rows(read_table(spark, source_dir, "workbook_cells"), datasets))
    return rows.select(
        "dataset_id", F.col("row_idx").cast("bigint").alias("line_no"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("tanggal"), "id_produk", "kategori", *MEASURES,
        F.col("ts").alias("_date_cell"),
    )


def _chosen(lines: DataFrame, choice: DataFrame, dates: dict) -> DataFrame:
    """Series rows of each upload's chosen date column (``dates`` reads each one) and measure."""
    types = {f.name: f.dataType for f in lines.schema.fields}
    ts = F.coalesce(*[F.when(F.col("date_col") == c, date) for c, date in dates.items()])
    value = F.coalesce(*[F.when(F.col("measure") == m, measure_value(m, types[m])) for m in MEASURES])
    return lines.join(broadcast_if_small(choice.where("status = 'ok'")), "dataset_id").select(
        "dataset_id", F.col("measure").alias("column_name"), "line_no", ts.alias("ts"), value.alias("value")
    )


def chosen_series(
    spark: SparkSession, source_dir: str, user_selected: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Series rows of each upload's resolved date column and default measure.

    CSV and workbook uploads follow the same rules (see :func:`resolve_columns`).
    Returns the series rows and the per-upload choice table.
    """
    datasets = read_table(spark, source_dir, "datasets")
    raw = read_table(spark, source_dir, "sales_rows")
    lines = distinct_lines(raw.select("dataset_id", "line_no", *TEXT_COLUMNS, *MEASURES[1:]))
    book = _workbook_lines(spark, source_dir, datasets)
    choice, book_choice = (freeze(resolve_columns(x, datasets, user_selected)) for x in (lines, book))
    dates = {c: parse_date_text(F.col(c).cast("string")) for c in TEXT_COLUMNS}
    series = _chosen(lines, choice, dates).unionByName(
        _chosen(book, book_choice, dates | {"tanggal": F.col("_date_cell")})
    )
    return series.where("ts is not null and value is not null"), choice.unionByName(book_choice)


def dashboard_analysis(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, user_selected: str | None = None
) -> DataFrame:
    """The whole upload-to-dashboard pass for every upload.

    Resolves each upload's date column (pinned, else ``user_selected`` where it
    qualifies, else detected) and default measure, analyses that series in full mode, merges the results into the
    stored results (a new snapshot under ``out_dir``), and returns the chart
    layers of every analysed series.
    """
    series, _ = chosen_series(spark, source_dir, user_selected)
    parts = split_series(freeze(series))
    fresh = freeze(series_results(parts, SERIES).withColumn("analysis_mode", F.lit("full")))
    merged = store_ops.merge_results(read_table(spark, source_dir, "analysis_results"), fresh, store_ops.run_time())
    snapshots.write_snapshot(merged, output_dir(spark, "dashboard_analysis", source_dir, out_dir))
    return trend_overlay_layers(kernel.annotate_parts(parts, SERIES, sharp_min_points=3))
