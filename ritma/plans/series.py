"""Series jobs: positions, steps, flags and per-series summaries of every upload.

A series is one measure of one upload (``dataset_id, column_name``) over its
dated lines in ``(ts, line_no)`` order.  The jobs share the kernel in
``ritma.operators.kernel``; each returns one row per series row or per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ritma.functions.parsing import round_half_up
from ritma.operators import kernel
from ritma.operators.positions import exact_median, sequence_parts
from ritma.plans.common import (
    FULL,
    SERIES,
    SERIES_MODE,
    from_parts,
    load_series_modes_parts,
    load_series_parts,
)
from ritma.plans.sql_fragments import (
    MODES_CTE,
    SERIES_CTE,
    STATS_CTE_TEMPLATE,
    STEPS_CTE,
    anomaly_sql,
    trend_sql,
)
from ritma.session import freeze
from ritma.sources.sales import distinct_lines
from ritma.sources.tables import read_table

# Approximate-median accuracy: rank error at most n / 10000.
APPROX_MEDIAN_ACCURACY = 10_000

_STATS = STATS_CTE_TEMPLATE.format(keys="dataset_id, column_name")
_KERNEL_CTE = f"{SERIES_CTE}, {STEPS_CTE}, {_STATS}"



# --- per-row jobs -------------------------------------------------------------


def row_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position of every series row in both analysis modes (working-day rows renumbered)."""
    seq = sequence_parts(load_series_modes_parts(spark, source_dir), SERIES_MODE, ["ts", "line_no"])
    return seq.select("dataset_id", "column_name", "analysis_mode", "line_no", "pos")


ROW_POSITION_SQL = f"""WITH {MODES_CTE}
SELECT dataset_id, column_name, analysis_mode, line_no,
  row_number() OVER (PARTITION BY dataset_id, column_name, analysis_mode ORDER BY ts, line_no) - 1
    AS pos
FROM modes"""


def _annotated(spark, source_dir, **kw) -> DataFrame:
    return kernel.annotate_parts(load_series_parts(spark, source_dir), SERIES, **kw)


def _steps(spark, source_dir, **kw) -> DataFrame:
    return kernel.steps_parts(load_series_parts(spark, source_dir), SERIES, **kw)


def first_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each series row's change from the previous row (null on the first)."""
    rows = _steps(spark, source_dir)
    return rows.select("dataset_id", "column_name", "line_no", "pos", "diff")


FIRST_DIFFERENCE_SQL = f"""WITH {SERIES_CTE}, {STEPS_CTE}
SELECT dataset_id, column_name, line_no, pos, diff FROM steps"""


def pct_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each series row's percent change from the previous row (null on a zero base)."""
    rows = _steps(spark, source_dir)
    return rows.select("dataset_id", "column_name", "line_no", "pos", "pct_change")


PCT_CHANGE_SQL = f"""WITH {SERIES_CTE}, {STEPS_CTE}
SELECT dataset_id, column_name, line_no, pos,
  CASE WHEN prev = 0 THEN NULL ELSE diff / prev * 100 END AS pct_change FROM steps"""


def anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags series rows whose jump is larger than 1.5 standard deviations of all jumps."""
    rows = _annotated(spark, source_dir)
    return rows.select("dataset_id", "column_name", "line_no", "pos", "is_anomaly")


ANOMALY_FLAGS_SQL = f"""WITH {_KERNEL_CTE}
SELECT dataset_id, column_name, line_no, pos, {anomaly_sql()} AS is_anomaly
FROM steps JOIN stats USING (dataset_id, column_name)"""


def sharp_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags sharp rises and falls; with two rows every nonzero step is sharp."""
    rows = _annotated(spark, source_dir)
    return rows.select("dataset_id", "column_name", "line_no", "pos", "sharp_up", "sharp_down")


SHARP_MOVES_SQL = f"""WITH {_KERNEL_CTE}
SELECT dataset_id, column_name, line_no, pos,
  coalesce(diff > CASE WHEN n >= 3 THEN 1.5 * sd ELSE 0 END, false) AS sharp_up,
  coalesce(diff < -CASE WHEN n >= 3 THEN 1.5 * sd ELSE 0 END, false) AS sharp_down
FROM steps JOIN stats USING (dataset_id, column_name)"""


def trend_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fitted straight line's value at each series row's position."""
    rows = _annotated(spark, source_dir)
    return rows.select("dataset_id", "column_name", "line_no", "pos", "trend_value")


TREND_LINE_SQL = f"""WITH {_KERNEL_CTE}
SELECT dataset_id, column_name, line_no, pos, slope * pos + intercept AS trend_value
FROM steps JOIN stats USING (dataset_id, column_name)"""


def change_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every nonzero step with its start and end line and timestamp, as increase or decrease."""
    rows = _steps(spark, source_dir, carry=["line_no", "ts"])
    return rows.where(F.col("diff") != 0).select(
        "dataset_id",
        "column_name",
        F.col("line_no").alias("to_line_no"),
        F.col("ts").alias("to_ts"),
        F.col("prev_line_no").alias("from_line_no"),
        F.col("prev_ts").alias("from_ts"),
        "diff",
        F.when(F.col("diff") > 0, "increase").otherwise("decrease").alias("direction"),
    )


CHANGE_RANGES_SQL = f"""WITH {SERIES_CTE},
st AS (
  SELECT *, lag(line_no) OVER w AS from_line_no, lag(ts) OVER w AS from_ts,
         value - lag(value) OVER w AS diff
  FROM series WINDOW w AS (PARTITION BY dataset_id, column_name ORDER BY ts, line_no)
)
SELECT dataset_id, column_name, line_no AS to_line_no, ts AS to_ts, from_line_no, from_ts, diff,
  CASE WHEN diff > 0 THEN 'increase' ELSE 'decrease' END AS direction
FROM st WHERE diff <> 0"""


def trend_overlay_layers(annotated: DataFrame) -> DataFrame:
    """Chart layers of annotated series rows: ``layer, line_no, ts, value`` per series.

    Every row gives a 'data' point; series with two rows or more also give the
    'trend' line and their 'anomaly', 'sharp_up' and 'sharp_down' points.
    """
    two = F.col("n") >= 2
    layers = [
        ("data", "value", F.lit(True)),
        ("trend", "trend_value", two),
        ("anomaly", "value", two & F.col("is_anomaly")),
        ("sharp_up", "value", two & F.col("sharp_up")),
        ("sharp_down", "value", two & F.col("sharp_down")),
    ]
    # Unlike a filtered array of layers, stacked rows are made by compiled code.
    cells = [x for name, value, keep in layers for x in (F.lit(name), F.col(value), keep)]
    points = annotated.select(
        "dataset_id", "column_name", "line_no", "ts", F.stack(F.lit(len(layers)), *cells).alias("layer", "value", "keep")
    )
    return points.where("keep").select("dataset_id", "column_name", "layer", "line_no", "ts", "value")


def trend_overlay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart layers as rows: data, trend line, anomalies, sharp rises and falls.

    Series with fewer than two rows give the data layer only; sharp moves need
    three rows.
    """
    return trend_overlay_layers(_annotated(spark, source_dir, sharp_min_points=3))


TREND_OVERLAY_SQL = f"""WITH {_KERNEL_CTE},
flagged AS (
  SELECT s.*, t.n, slope * pos + intercept AS trend_value, {anomaly_sql()} AS is_anomaly,
    coalesce(n >= 3 AND diff > 1.5 * sd, false) AS up, coalesce(n >= 3 AND diff < -1.5 * sd, false) AS down
  FROM steps s JOIN stats t USING (dataset_id, column_name)
)
SELECT dataset_id, column_name, 'data' AS layer, line_no, ts, value FROM flagged
UNION ALL SELECT dataset_id, column_name, 'trend', line_no, ts, trend_value FROM flagged WHERE n >= 2
UNION ALL SELECT dataset_id, column_name, 'anomaly', line_no, ts, value FROM flagged WHERE n >= 2 AND is_anomaly
UNION ALL SELECT dataset_id, column_name, 'sharp_up', line_no, ts, value FROM flagged WHERE n >= 2 AND up
UNION ALL SELECT dataset_id, column_name, 'sharp_down', line_no, ts, value FROM flagged WHERE n >= 2 AND down"""


# --- per-series jobs ------------------------------------------------------------


def _summary(spark, source_dir, **kw) -> DataFrame:
    return kernel.summarize_parts(load_series_parts(spark, source_dir), SERIES, **kw)


def summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, exact median, population std, min, max and count of every series.

    Plain partial aggregates.  Series of uploads below the size limit use
    Spark's exact ``median``; for larger ones only the values around the
    median are sorted, so no task ever buffers a whole large series.
    """
    parts = load_series_parts(spark, source_dir)

    def basic(df, median=None):
        aggs = [
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.count(F.lit(1)).alias("count"),
        ]
        if median is None:
            aggs.insert(1, F.median("value").alias("median"))
        out = df.groupBy(*SERIES).agg(*aggs)
        if median is not None:
            out = out.join(median, SERIES)
        return out.select(*SERIES, "mean", "median", "std", "min", "max", "count")

    out = basic(parts.small)
    if parts.large is not None:
        large = freeze(parts.large.select(*SERIES, "value"))
        out = out.unionByName(basic(large, exact_median(large, SERIES, "value")))
    return out


SUMMARY_STATS_SQL = f"""WITH {SERIES_CTE}
SELECT dataset_id, column_name, avg(value) AS mean, median(value) AS median,
  stddev_pop(value) AS std, min(value) AS min, max(value) AS max, count(*) AS count
FROM series GROUP BY dataset_id, column_name"""


def approx_summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, min, max and an approximate median of every series.

    The median comes from a bounded-memory quantile sketch (rank error at most
    ``n / 10000``), so it needs no sort and no per-series buffer: suited to very
    long series.
    """
    aggs = [
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", 0.5, APPROX_MEDIAN_ACCURACY).alias("approx_median"),
    ]
    return from_parts(load_series_parts(spark, source_dir), lambda rows: rows.groupBy(*SERIES).agg(*aggs))


def linear_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares slope and intercept of every series over row position."""
    rows = _steps(spark, source_dir)
    stats = kernel.group_stats(rows, SERIES)
    return stats.select(*SERIES, "slope", "intercept")


LINEAR_FIT_SQL = f"""WITH {_KERNEL_CTE}
SELECT dataset_id, column_name, slope, intercept FROM stats"""


def trend_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """``|slope| / std`` of every series (0 when std is 0)."""
    rows = _steps(spark, source_dir)
    return kernel.group_stats(rows, SERIES).select(*SERIES, "strength")


TREND_STRENGTH_SQL = f"""WITH {_KERNEL_CTE}
SELECT dataset_id, column_name, CASE WHEN std = 0 THEN 0.0 ELSE abs(slope) / std END AS strength
FROM stats"""


def classify_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trend label of every series."""
    rows = _steps(spark, source_dir)
    return kernel.group_stats(rows, SERIES).select(*SERIES, "trend")


CLASSIFY_TREND_SQL = f"""WITH {_KERNEL_CTE}
SELECT dataset_id, column_name, {trend_sql()} AS trend FROM stats"""


def change_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum and count of the rises and of the falls of every series."""
    rows = _steps(spark, source_dir)
    return kernel.group_stats(rows, SERIES).select(
        *SERIES, "total_increase", "increase_count", "total_decrease", "decrease_count"
    )


CHANGE_TOTALS_SQL = f"""WITH {SERIES_CTE}, {STEPS_CTE}
SELECT dataset_id, column_name,
  coalesce(sum(diff) FILTER (WHERE diff > 0), 0.0) AS total_increase,
  count(*) FILTER (WHERE diff > 0) AS increase_count,
  coalesce(sum(diff) FILTER (WHERE diff < 0), 0.0) AS total_decrease,
  count(*) FILTER (WHERE diff < 0) AS decrease_count
FROM steps GROUP BY dataset_id, column_name"""


def pct_change_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, largest and smallest percent step of every series (0 when none)."""
    rows = _steps(spark, source_dir)
    return kernel.group_stats(rows, SERIES).select(
        *SERIES, "avg_pct_change", "max_pct_change", "min_pct_change"
    )


PCT_CHANGE_STATS_SQL = f"""WITH {SERIES_CTE}, {STEPS_CTE},
p AS (SELECT *, CASE WHEN prev = 0 THEN NULL ELSE diff / prev * 100 END AS pct FROM steps)
SELECT dataset_id, column_name, coalesce(avg(pct), 0.0) AS avg_pct_change,
  coalesce(max(pct), 0.0) AS max_pct_change, coalesce(min(pct), 0.0) AS min_pct_change
FROM p GROUP BY dataset_id, column_name"""


def anomaly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of jump anomalies of every series and their positions in ascending order."""
    s = _summary(spark, source_dir, with_positions=True)
    return s.select(*SERIES, "anomaly_count", "anomaly_positions")


ANOMALY_SUMMARY_SQL = f"""WITH {_KERNEL_CTE},
f AS (SELECT dataset_id, column_name, pos, {anomaly_sql()} AS a
      FROM steps JOIN stats USING (dataset_id, column_name))
SELECT dataset_id, column_name, count(*) FILTER (WHERE a) AS anomaly_count,
  coalesce(list_sort(list(pos) FILTER (WHERE a)), []) AS anomaly_positions
FROM f GROUP BY dataset_id, column_name"""


# --- series reports -----------------------------------------------------------------


def series_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-mode summary of every upload and measure: statistics, anomalies, trend, rises, falls."""
    s = _summary(spark, source_dir, with_median=True)
    return s.select(
        *SERIES,
        F.lit(FULL).alias("analysis_mode"),
        "mean", "median", "std", "min", "max",
        F.col("n").alias("count"),
        "anomaly_count", "trend", "total_increase", "total_decrease",
    )


SERIES_ANALYSIS_SQL = f"""WITH {_KERNEL_CTE},
f AS (SELECT dataset_id, column_name, {anomaly_sql()} AS a
      FROM steps JOIN stats USING (dataset_id, column_name)),
a AS (SELECT dataset_id, column_name, count(*) FILTER (WHERE a) AS anomaly_count FROM f
      GROUP BY dataset_id, column_name),
m AS (SELECT dataset_id, column_name, median(value) AS median,
        coalesce(sum(diff) FILTER (WHERE diff > 0), 0.0) AS total_increase,
        coalesce(sum(diff) FILTER (WHERE diff < 0), 0.0) AS total_decrease
      FROM steps GROUP BY dataset_id, column_name)
SELECT dataset_id, column_name, 'full' AS analysis_mode, mean, median, std, min, max, n AS count,
  anomaly_count, {trend_sql()} AS trend, total_increase, total_decrease
FROM stats JOIN a USING (dataset_id, column_name) JOIN m USING (dataset_id, column_name)"""


def dual_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary of every upload and measure over all days and over working days only."""
    s = kernel.summarize_parts(load_series_modes_parts(spark, source_dir), SERIES_MODE, with_median=True)
    return s.select(
        *SERIES_MODE, "mean", "median", "std", "min", "max",
        F.col("n").alias("count"), "anomaly_count", "trend",
    )


DUAL_ANALYSIS_SQL = f"""WITH {MODES_CTE},
steps AS (
  SELECT *, row_number() OVER w - 1 AS pos, value - lag(value) OVER w AS diff
  FROM modes WINDOW w AS (PARTITION BY dataset_id, column_name, analysis_mode ORDER BY ts, line_no)
),
{STATS_CTE_TEMPLATE.format(keys="dataset_id, column_name, analysis_mode")},
f AS (SELECT dataset_id, column_name, analysis_mode, {anomaly_sql()} AS a
      FROM steps JOIN stats USING (dataset_id, column_name, analysis_mode)),
a AS (SELECT dataset_id, column_name, analysis_mode, count(*) FILTER (WHERE a) AS anomaly_count
      FROM f GROUP BY ALL),
m AS (SELECT dataset_id, column_name, analysis_mode, median(value) AS median FROM modes GROUP BY ALL)
SELECT dataset_id, column_name, analysis_mode, mean, median, std, min, max, n AS count,
  anomaly_count, {trend_sql()} AS trend
FROM stats JOIN a USING (dataset_id, column_name, analysis_mode)
  JOIN m USING (dataset_id, column_name, analysis_mode)"""


def series_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard statistics per upload, measure and mode.

    Mean, median and std rounded to 2 places, count, trend, trend strength (3
    places), step totals and counts, percent-step mean, max and min (zero bases
    skipped), anomaly count and positions.  ``completeness_pct`` is the share
    of the series' valid rows that the mode analyses (1 place); ``lines`` and
    ``dropped_rows`` count the upload's distinct lines and those without a valid
    date or value.
    """
    parts = load_series_modes_parts(spark, source_dir)
    s = kernel.summarize_parts(parts, SERIES_MODE, with_median=True, with_positions=True)
    # Full mode analyses every valid row.
    valid = F.max(F.when(F.col("analysis_mode") == FULL, F.col("n"))).over(Window.partitionBy(*SERIES))
    lines = (
        distinct_lines(read_table(spark, source_dir, "sales_rows").select("dataset_id", "line_no"))
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    out = s.withColumn("valid_rows", valid).join(lines, "dataset_id")
    return out.select(
        *SERIES_MODE,
        round_half_up(F.col("mean"), 2).alias("mean"),
        round_half_up(F.col("median"), 2).alias("median"),
        round_half_up(F.col("std"), 2).alias("std"),
        F.col("n").alias("count"),
        "trend",
        round_half_up(F.col("strength"), 3).alias("trend_strength"),
        "anomaly_count",
        F.col("anomaly_positions").alias("anomaly_indexes"),
        "total_increase", "total_decrease", "increase_count", "decrease_count",
        "avg_pct_change",
        F.col("max_pct_change").alias("max_pct"),
        F.col("min_pct_change").alias("min_pct"),
        round_half_up(F.col("n") * 100.0 / F.col("valid_rows"), 1).alias("completeness_pct"),
        "lines",
        (F.col("lines") - F.col("valid_rows")).alias("dropped_rows"),
    )
