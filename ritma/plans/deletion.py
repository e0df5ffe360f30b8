"""Deletion of uploads on request: who may delete what, and the tables without the deleted uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ritma.plans.store import output_dir
from ritma.sources import snapshots
from ritma.sources.tables import read_table

# Tables that hold rows of an upload, and the report's column for each.
HOLDING = {"sales_rows": "removed_lines", "workbook_cells": "removed_cells", "analysis_results": "removed_results"}


def decide_requests(requests: DataFrame, datasets: DataFrame, accounts: DataFrame) -> DataFrame:
    """``request_id, dataset_id, status`` of every request, in the order in which they were made.

    Owners and administrators may delete an upload (``deleted``), others may not
    (``forbidden``).  An upload that is unknown or already deleted is ``not_found``.
    """
    known = datasets.select("dataset_id", F.lit(True).alias("_known")).distinct()
    owners = datasets.select("dataset_id", F.col("owner_id").alias("requested_by"), F.lit(True).alias("_owner"))
    admins = accounts.where("role = 'admin'").select(F.col("owner_id").alias("requested_by"), F.lit(True).alias("_admin"))
    asked = (
        requests.join(known, "dataset_id", "left")
        .join(owners.distinct(), ["dataset_id", "requested_by"], "left")
        .join(admins.distinct(), "requested_by", "left")
        .withColumn("_allowed", F.expr("_known is not null and coalesce(_owner, _admin, false)").cast("int"))
    )
    earlier = Window.partitionBy("dataset_id").orderBy("requested_at", "request_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    deleted_before = F.coalesce(F.max("_allowed").over(earlier), F.lit(0)) == 1
    status = (
        F.when(F.col("_known").isNull() | F.col("_before"), "not_found")
        .when(F.col("_allowed") == 1, "deleted")
        .otherwise("forbidden")
    )
    return asked.withColumn("_before", deleted_before).select("request_id", "dataset_id", status.alias("status"))


def upload_deletion(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carry out all deletion requests and report on each.

    The tables without the deleted uploads are new snapshots below ``out_dir``;
    the given ones stay as they are, so a run after a stop starts over safely.
    The report is written last.
    """
    out = output_dir(spark, "upload_deletion", source_dir, out_dir)
    datasets = read_table(spark, source_dir, "datasets")
    decided = decide_requests(
        read_table(spark, source_dir, "purge_requests"), datasets, read_table(spark, source_dir, "accounts")
    )
    report = spark.read.parquet(snapshots.write_snapshot(decided, f"{out}/decisions"))
    deleted = report.where("status = 'deleted'").select("dataset_id")
    snapshots.write_snapshot(datasets.join(deleted, "dataset_id", "left_anti"), f"{out}/datasets")
    for table, column in HOLDING.items():
        rows = read_table(spark, source_dir, table)
        kept = rows.join(deleted, "dataset_id", "left_anti").select(rows.columns)
        snapshots.write_snapshot(kept, f"{out}/{table}")
        removed = rows.join(deleted, "dataset_id", "left_semi").groupBy("dataset_id").agg(F.count("*").alias("_n"))
        count = F.when(F.col("status") == "deleted", F.col("_n"))
        report = report.join(removed, "dataset_id", "left").withColumn(column, F.coalesce(count, F.lit(0))).drop("_n")
    report = report.select("request_id", "dataset_id", "status", *HOLDING.values())
    return spark.read.parquet(snapshots.write_snapshot(report, f"{out}/report"))


UPLOAD_DELETION_SQL = """WITH a AS (
  SELECT request_id, r.dataset_id, requested_at,
    r.dataset_id IN (SELECT dataset_id FROM datasets) AS known,
    EXISTS (SELECT 1 FROM datasets d WHERE d.dataset_id = r.dataset_id AND d.owner_id = r.requested_by)
      OR EXISTS (SELECT 1 FROM accounts c WHERE c.owner_id = r.requested_by AND c.role = 'admin') AS allowed
  FROM purge_requests r
),
s AS (
  SELECT request_id, dataset_id, CASE
      WHEN NOT coalesce(known, false) OR coalesce(bool_or(allowed) OVER (PARTITION BY dataset_id
        ORDER BY requested_at NULLS FIRST, request_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) THEN 'not_found'
      WHEN allowed THEN 'deleted' ELSE 'forbidden' END AS status
  FROM a
)
SELECT request_id, dataset_id, status,
  CASE WHEN status = 'deleted' THEN (SELECT count(*) FROM sales_rows t WHERE t.dataset_id = s.dataset_id)
    ELSE 0 END AS removed_lines,
  CASE WHEN status = 'deleted' THEN (SELECT count(*) FROM workbook_cells t WHERE t.dataset_id = s.dataset_id)
    ELSE 0 END AS removed_cells,
  CASE WHEN status = 'deleted' THEN (SELECT count(*) FROM analysis_results t WHERE t.dataset_id = s.dataset_id)
    ELSE 0 END AS removed_results
FROM s"""
