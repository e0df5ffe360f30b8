"""Charts of long series: a bounded number of stretches that keep every extreme and every jump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ritma.operators import kernel
from ritma.plans.common import SERIES, load_series_parts
from ritma.plans.sql_fragments import SERIES_CTE, STATS_CTE_TEMPLATE, STEPS_CTE, anomaly_sql

# Stretches of a series at most.
STRETCHES = 500


def stretches(points: DataFrame, keys: list[str], most: int = STRETCHES) -> DataFrame:
    """Annotated points (see ``kernel.annotate``) reduced to at most ``most`` rows per series.

    Stretches hold equally many points.  Each keeps its first, last, lowest and
    highest value, its number of anomalies and the largest jump among them.
    A series of at most ``most`` points keeps every point.
    """
    stretch = F.floor(F.lit(most) * F.col("pos") / F.col("n")).cast("int")
    jump = F.when(F.col("is_anomaly"), F.struct(F.abs("diff"), -F.col("pos"), "diff"))
    return points.groupBy(*keys, stretch.alias("stretch")).agg(
        F.min_by("ts", "pos").alias("start_ts"),
        F.max_by("ts", "pos").alias("end_ts"),
        F.min_by("value", "pos").alias("first_value"),
        F.max_by("value", "pos").alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.count("*").alias("point_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        F.max(jump)["diff"].alias("largest_jump"),
    )


def long_series_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data of bounded size for the series of every upload and measure."""
    parts = load_series_parts(spark, source_dir)
    return kernel.annotate_parts(parts, SERIES, then=lambda points: stretches(points, SERIES))


LONG_SERIES_CHART_SQL = f"""WITH {SERIES_CTE},
{STEPS_CTE},
{STATS_CTE_TEMPLATE.format(keys="dataset_id, column_name")},
f AS (SELECT *, {anomaly_sql()} AS a, CAST(floor({STRETCHES} * pos / n) AS INTEGER) AS stretch
      FROM steps JOIN stats USING (dataset_id, column_name))
SELECT dataset_id, column_name, stretch, arg_min(ts, pos) AS start_ts, arg_max(ts, pos) AS end_ts,
  arg_min(value, pos) AS first_value, arg_max(value, pos) AS last_value, min(value) AS min_value,
  max(value) AS max_value, avg(value) AS mean_value, count(*) AS point_count, count(*) FILTER (WHERE a) AS anomaly_count,
  first(diff ORDER BY abs(diff) DESC, pos) FILTER (WHERE a) AS largest_jump
FROM f GROUP BY dataset_id, column_name, stretch"""
