"""The stored-results table: merging fresh summaries, purging and checking it.

The store holds one row per earlier analysis, keyed by ``(dataset_id,
column_name, analysis_mode)``; a key may occur more than once.  Every change
is written as a new snapshot (see ``ritma.sources.snapshots``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ritma.operators.positions import sequence_rows

RESULT_KEY = ["dataset_id", "column_name", "analysis_mode"]
METRICS = ["mean", "median", "std", "min", "max", "count", "anomaly_count", "trend"]
STORE_COLUMNS = [
    "result_id", "dataset_id", "column_name", "analysis_mode", "context", "mean", "median", "std",
    "min", "max", "iqr", "count", "anomaly_count", "trend", "created_at",
]


def run_time() -> str:
    """Current UTC wall-clock time, as stored in ``created_at``."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def conform(results: DataFrame) -> DataFrame:
    """New results with the store's key and metric types."""
    return results.select(
        F.col("dataset_id").cast("bigint"),
        F.col("column_name").cast("string"),
        F.col("analysis_mode").cast("string"),
        *[F.col(c).cast("double") for c in ("mean", "median", "std", "min", "max")],
        F.col("count").cast("int"),
        F.col("anomaly_count").cast("int"),
        F.col("trend").cast("string"),
    )


def merge_results(store: DataFrame, new: DataFrame, created_at: str) -> DataFrame:
    """The whole store after merging ``new`` (one row per key) into it.

    A stored key with a new result: its row with the smallest ``result_id``
    takes the new metrics and keeps ``result_id``, ``context``, ``iqr`` and
    ``created_at``; other rows of that key stay.  A new key adds one row with
    null ``context`` and ``iqr``, the next unused ``result_id`` (in key order)
    and ``created_at``.  Every other stored row is unchanged.
    """
    new = conform(new)
    store = store.select(*STORE_COLUMNS)
    first_rows = store.where(F.col("dataset_id").isNotNull()).groupBy(*RESULT_KEY).agg(
        F.min("result_id").alias("result_id")
    )
    targets = first_rows.join(new, RESULT_KEY).select("result_id", *METRICS)
    kept = store.select("result_id", "context", "iqr", "created_at", *RESULT_KEY)
    updated = kept.join(targets, "result_id").select(*STORE_COLUMNS)
    untouched = store.join(targets.select("result_id"), "result_id", "left_anti")

    fresh = new.join(first_rows.select(*RESULT_KEY), RESULT_KEY, "left_anti")
    top = store.agg(F.max("result_id")).first()[0] or 0
    numbered = sequence_rows(fresh, [], RESULT_KEY, pos_col="_pos", size_col=None)
    inserted = numbered.select(
        (F.lit(top + 1) + F.col("_pos")).cast("bigint").alias("result_id"),
        *RESULT_KEY,
        F.lit(None).cast("string").alias("context"),
        F.lit(None).cast("double").alias("iqr"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
        *METRICS,
    ).select(*STORE_COLUMNS)
    return untouched.unionByName(updated).unionByName(inserted)


def purge_results(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored rows of datasets whose deletion was not requested (null ids stay)."""
    return store.join(requests.select("dataset_id").distinct(), "dataset_id", "left_anti").select(
        *STORE_COLUMNS
    )


def orphan_results(store: DataFrame, datasets: DataFrame) -> DataFrame:
    """Stored rows whose dataset is null or missing from the registry."""
    return store.join(datasets.select("dataset_id"), "dataset_id", "left_anti").select(*STORE_COLUMNS)


def stale_results(store: DataFrame, current: DataFrame) -> DataFrame:
    """Stored full-mode rows beside the current count and trend of their series.

    ``current`` has one row per series: ``dataset_id, column_name, n, trend``.
    A row is stale when the counts differ or the trends differ (a missing
    current trend differs from any stored one).
    """
    full = store.where(F.col("analysis_mode") == "full")
    current = current.select("dataset_id", "column_name", "n", F.col("trend").alias("_current_trend"))
    joined = full.join(current, ["dataset_id", "column_name"], "left")
    current_count = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "result_id",
        "dataset_id",
        "column_name",
        F.col("count").alias("stored_count"),
        current_count.alias("current_count"),
        F.col("trend").alias("stored_trend"),
        F.col("_current_trend").alias("current_trend"),
        (
            ~F.col("count").cast("bigint").eqNullSafe(current_count)
            | ~F.col("trend").eqNullSafe(F.col("_current_trend"))
            | F.col("_current_trend").isNull()
        ).alias("is_stale"),
    )
