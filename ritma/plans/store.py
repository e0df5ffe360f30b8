"""Jobs on the stored-results table: upsert, resumable refresh, purge, orphans, staleness."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ritma.operators import kernel
from ritma.plans.common import (
    FULL,
    SERIES,
    SERIES_MODE,
    load_series_parts,
    mode_parts,
    series_parts,
    split_series,
)
from ritma.plans.sql_fragments import SERIES_CTE, STATS_CTE_TEMPLATE, STEPS_CTE, trend_sql
from ritma.session import freeze, work_path
from ritma.sources import results as store_ops
from ritma.sources import snapshots
from ritma.sources.tables import read_table

# Number of dataset ranges a refresh works through, one finished range at a time.
REFRESH_BATCHES = 4


def output_dir(spark: SparkSession, job: str, source_dir: str, out_dir: str | None) -> str:
    """``out_dir`` if given, else a stable folder for this job and source under the checkpoint root."""
    if out_dir:
        return out_dir
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, job, tag)


def series_results(series, keys: list[str]) -> DataFrame:
    """Stored-result metrics of every non-empty series: count, mean, median, std,
    min, max, anomaly count and trend.

    ``series`` is a frame of series rows, or a split of them by upload size.
    """
    parts = split_series(series) if isinstance(series, DataFrame) else series
    s = kernel.summarize_parts(parts, keys, with_median=True)
    return s.select(
        *keys, "mean", "median", "std", "min", "max", F.col("n").alias("count"), "anomaly_count", "trend"
    )


def results_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge fresh full-mode summaries of every series into the stored results, as a new snapshot."""
    # The merge reads the summaries several times.
    fresh = freeze(series_results(load_series_parts(spark, source_dir), SERIES).withColumn("analysis_mode", F.lit(FULL)))
    merged = store_ops.merge_results(
        read_table(spark, source_dir, "analysis_results"), fresh, store_ops.run_time()
    )
    path = snapshots.write_snapshot(merged, output_dir(spark, "results_upsert", source_dir, out_dir))
    return spark.read.parquet(path).select(*store_ops.STORE_COLUMNS)


def _batch_cuts(datasets: DataFrame, batches: int) -> list[int]:
    """Values of dataset_id that split the registry into about equal parts."""
    probs = [i / batches for i in range(1, batches)]
    return sorted({int(c) for c in datasets.approxQuantile("dataset_id", probs, 0.001)}) if probs else []


def _in_batch(lo, hi):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("dataset_id") >= lo)
    if hi is not None:
        cond = cond & (F.col("dataset_id") < hi)
    return cond


def refresh_results(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    *,
    batches: int = REFRESH_BATCHES,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Recompute both modes of every registered upload's series and merge them into the store.

    Work proceeds in dataset ranges; each finished range is written under
    ``work_dir`` and skipped when the job runs again, so a stopped run resumes
    where it left off.  The run time stored in new rows is fixed by the first
    attempt, and so are the ranges: uploads registered since then fall into one
    of them.  A resumed run ends with the same store as an uninterrupted one.
    ``stop_after`` ends the run after that many ranges (returns None).
    """
    datasets = read_table(spark, source_dir, "datasets")
    started_dir = f"{work_dir}/run_started"
    started = snapshots.latest_snapshot(spark, started_dir)
    if started is None:
        cuts = _batch_cuts(datasets.select("dataset_id"), batches)
        stamp = spark.createDataFrame([(store_ops.run_time(), cuts)], "created_at string, cuts array<long>")
        started = snapshots.write_snapshot(stamp, started_dir)
    created_at, cuts = spark.read.parquet(started).first()
    bounds = list(zip([None, *cuts], [*cuts, None], strict=True))

    done = 0
    for i, (lo, hi) in enumerate(bounds):
        batch_dir = f"{work_dir}/batch={i:04d}"
        if snapshots.latest_snapshot(spark, batch_dir):
            continue
        if stop_after is not None and done >= stop_after:
            return None
        raw = read_table(spark, source_dir, "sales_rows").where(_in_batch(lo, hi))
        raw = raw.join(datasets.select("dataset_id").where(_in_batch(lo, hi)), "dataset_id", "left_semi")
        parts = mode_parts(series_parts(raw), read_table(spark, source_dir, "holiday_calendar"))
        snapshots.write_snapshot(series_results(parts, SERIES_MODE), batch_dir)
        done += 1

    parts = [snapshots.latest_snapshot(spark, f"{work_dir}/batch={i:04d}") for i in range(len(bounds))]
    fresh = spark.read.parquet(*parts)
    merged = store_ops.merge_results(read_table(spark, source_dir, "analysis_results"), fresh, created_at)
    path = snapshots.write_snapshot(merged, f"{work_dir}/store")
    return spark.read.parquet(path).select(*store_ops.STORE_COLUMNS)


def results_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute stored results of every series in both modes and merge them, resumably."""
    work_dir = output_dir(spark, "results_refresh", source_dir, out_dir)
    # A run keeps its folder until its store is written, so that the next call resumes it.
    runs = f"{work_dir}/runs"
    done = len(snapshots.finished_snapshots(spark, runs))
    store = refresh_results(spark, source_dir, f"{work_dir}/run={done:06d}")
    snapshots.write_snapshot(spark.range(1), runs)
    return store


def results_purge(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove every stored result of datasets whose deletion was requested (new snapshot)."""
    purged = store_ops.purge_results(
        read_table(spark, source_dir, "analysis_results"), read_table(spark, source_dir, "purge_requests")
    )
    path = snapshots.write_snapshot(purged, output_dir(spark, "results_purge", source_dir, out_dir))
    return spark.read.parquet(path).select(*store_ops.STORE_COLUMNS)


RESULTS_PURGE_SQL = """SELECT * FROM analysis_results
WHERE dataset_id IS NULL OR dataset_id NOT IN (SELECT dataset_id FROM purge_requests)"""


def orphan_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored results whose dataset no longer exists in the registry."""
    return store_ops.orphan_results(
        read_table(spark, source_dir, "analysis_results"), read_table(spark, source_dir, "datasets")
    )


ORPHAN_RESULTS_SQL = """SELECT * FROM analysis_results
WHERE dataset_id IS NULL OR dataset_id NOT IN (SELECT dataset_id FROM datasets)"""


def stale_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored full-mode results whose row count or trend no longer matches the data."""
    rows = kernel.steps_parts(load_series_parts(spark, source_dir), SERIES)
    current = kernel.group_stats(rows, SERIES).select(*SERIES, "n", "trend")
    return store_ops.stale_results(read_table(spark, source_dir, "analysis_results"), current)


STALE_RESULTS_SQL = f"""WITH {SERIES_CTE}, {STEPS_CTE}, {STATS_CTE_TEMPLATE.format(keys="dataset_id, column_name")},
cur AS (SELECT dataset_id, column_name, n, {trend_sql()} AS trend FROM stats)
SELECT r.result_id, r.dataset_id, r.column_name, r.count AS stored_count,
  CAST(coalesce(c.n, 0) AS BIGINT) AS current_count, r.trend AS stored_trend, c.trend AS current_trend,
  (CAST(r.count AS BIGINT) IS DISTINCT FROM coalesce(c.n, 0)) OR (r.trend IS DISTINCT FROM c.trend)
    OR c.trend IS NULL AS is_stale
FROM analysis_results r LEFT JOIN cur c ON r.dataset_id = c.dataset_id AND r.column_name = c.column_name
WHERE r.analysis_mode = 'full'"""
