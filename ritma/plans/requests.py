"""Reports on request: one upload and measure each, with its own mode and anomaly threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ritma.operators import kernel
from ritma.operators.positions import sequence_parts
from ritma.plans.common import FULL, SERIES, SERIES_MODE, TASK_LINES, WORKING_DAY, split_series, with_modes
from ritma.session import broadcast_if_small, freeze
from ritma.sources.sales import LINE_KEY, MEASURES, distinct_lines, series_rows, typed_lines
from ritma.sources.tables import read_table
from ritma.sources.workbooks import workbook_rows


def requested_series(spark: SparkSession, source_dir: str, wanted: DataFrame) -> DataFrame:
    """Series rows of the ``dataset_id, column_name`` in ``wanted`` only, of CSV files and workbooks alike."""
    measures = [F.max(F.col("column_name") == m).alias(f"asked_{m}") for m in MEASURES]
    uploads = broadcast_if_small(wanted.groupBy("dataset_id").agg(*measures))

    def asked(table: str) -> DataFrame:
        return read_table(spark, source_dir, table).join(uploads, "dataset_id", "left_semi")

    def with_asked_measures(rows: DataFrame) -> DataFrame:
        """Rows of the wanted uploads; measures that are not wanted are null, and so cost little to move."""
        values = {m: F.when(F.col(f"asked_{m}"), F.col(m)) for m in MEASURES}
        return rows.join(uploads, "dataset_id").withColumns(values).select(*rows.columns)

    raw = read_table(spark, source_dir, "sales_rows")
    typed = typed_lines(with_asked_measures(raw)).select("dataset_id", "line_no", "ts", *MEASURES)
    # Tasks are bounded by lines, as few bytes may hold many of them.
    tasks = asked("sales_rows").count() // TASK_LINES + 1
    # Lines of an upload that lie together are compressed better, here and in later shuffles.
    lines = series_rows(distinct_lines(typed, (tasks, *LINE_KEY)).sortWithinPartitions(*LINE_KEY))
    books = with_asked_measures(workbook_rows(asked("workbook_cells"), asked("datasets")))
    books = series_rows(books.withColumn("line_no", F.col("row_idx").cast("long")))
    return lines.unionByName(books)


def count_larger_steps(parts, limits: DataFrame) -> DataFrame:
    """``anomaly_count`` of each ``limits`` row (series, ``threshold``, ``limit``): its series' steps above ``limit``.

    Limits are put among the steps by size, and the steps before each are
    counted.  So a series is read once, however many limits it has.  Steps that
    are above none of its limits are left out before any are moved.
    """
    size = F.abs("diff")
    least = limits.groupBy(*SERIES_MODE).agg(F.min("limit").alias("least"))
    steps = kernel.steps_parts(parts, SERIES_MODE).join(broadcast_if_small(least), SERIES_MODE)
    steps = steps.where(size > F.col("least")).select(
        *SERIES_MODE, size.alias("size"), F.lit(1).alias("step"), F.lit(None).cast("double").alias("threshold"),
        F.col("line_no").alias("tie"),
    )
    asked = limits.select(*SERIES_MODE, F.col("limit").alias("size"), F.lit(0).alias("step"), "threshold", F.lit(0).alias("tie"))
    # Limits come before steps of the same size, which are not above them.
    order = [F.desc("size"), "step", "threshold", "tie"]
    rows = split_series(freeze(steps.union(asked)))
    ranked = sequence_parts(rows, SERIES_MODE, order, running=["step"], size_col=None)
    return ranked.where("step = 0").select(*SERIES_MODE, "threshold", F.col("run_step").alias("anomaly_count"))


def requested_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every report request; equal requests are worked out once."""
    mode = F.when(F.col("working_only"), WORKING_DAY).otherwise(FULL)
    known = read_table(spark, source_dir, "datasets").select("dataset_id", F.lit(True).alias("known")).distinct()
    requests = (
        read_table(spark, source_dir, "report_requests")
        .withColumn("analysis_mode", mode)
        .withColumn("threshold", F.coalesce("threshold", F.lit(kernel.ANOMALY_THRESHOLD)))
        .join(known, "dataset_id", "left")
        .withColumn("valid", F.coalesce(F.col("known") & F.col("column_name").isin(*MEASURES), F.lit(False)))
    )
    wanted = requests.where("valid").select(*SERIES_MODE, "threshold").distinct()
    series = requested_series(spark, source_dir, wanted.select(*SERIES).distinct())
    modes = with_modes(series, read_table(spark, source_dir, "holiday_calendar"))
    asked = broadcast_if_small(wanted.select(*SERIES_MODE).distinct())
    parts = split_series(freeze(modes.join(asked, SERIES_MODE, "left_semi")))
    stats = freeze(kernel.summarize_parts(parts, SERIES_MODE, with_median=True).drop("anomaly_count"))
    # Short and even series have no anomalies.
    limits = wanted.join(stats.where("n >= 3 and step_sd <> 0"), SERIES_MODE).withColumn(
        "limit", F.col("threshold") * F.col("step_sd")
    )
    anomalies = count_larger_steps(parts, limits)
    status = (
        F.when(F.col("known").isNull(), "not_found")
        .when(~F.col("valid"), "missing_column")
        .when(F.col("n").isNull(), "no_data")
        .otherwise("ok")
    )
    return (
        requests.join(stats, SERIES_MODE, "left")
        .join(anomalies, [*SERIES_MODE, "threshold"], "left")
        .select(
            "request_id", status.alias("status"), "analysis_mode", "mean", "median", "std", "min", "max",
            F.col("n").alias("count"), F.when(F.col("n").isNotNull(), F.coalesce("anomaly_count", F.lit(0))).alias("anomaly_count"),
            "trend", "total_increase", "total_decrease", "avg_pct_change",
        )
    )
