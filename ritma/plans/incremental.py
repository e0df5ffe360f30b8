"""Incremental monthly totals: merge newly arrived lines into a stored monthly table.

A batch is the set of lines that arrived on one calendar day of
``ingested_at``; the first one may hold all earlier days.  Each merge commits one snapshot holding the
whole monthly table (``dataset_id, column_name, year, month, total,
row_count``; small, one row per series and month) and a ledger part listing
only the lines this batch counted, sorted by ``dataset_id``.  The ledger
is the union of the committed parts, so no merge rewrites history.  A line
already in the ledger is never counted again, so a copy in a later batch
counts once and rerunning a batch leaves the table unchanged; a late line
simply adds to its own month.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ritma.operators import periods
from ritma.plans.common import SERIES, series_from_lines
from ritma.plans.sql_fragments import SERIES_CTE
from ritma.session import freeze, work_path
from ritma.sources import snapshots
from ritma.sources.sales import lines_of_uploads
from ritma.sources.tables import read_table

MONTH_KEY = [*SERIES, "year", "month"]


def _snapshots_root(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/snapshots"


def _ledger_root(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/ledger"


def _latest(spark: SparkSession, table_dir: str) -> str | None:
    """Newest snapshot whose ``commit`` part finished (it is written last)."""
    committed = _committed(spark, table_dir)
    return committed[-1] if committed else None


def _snapshot_dirs(spark: SparkSession, table_dir: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory())


def _has(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _committed(spark: SparkSession, table_dir: str) -> list[str]:
    root = _snapshots_root(table_dir)
    return [p for p in _snapshot_dirs(spark, root) if _has(spark, f"{p}/commit/_SUCCESS")]


def read_ledger(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """``dataset_id, line_no`` of every line counted by a committed merge.

    The ledger is one table partitioned by ``batch`` (the snapshot that
    counted the lines); parts of merges that never committed are pruned away
    by their ``batch`` value.
    """
    names = [p.rstrip("/").rsplit("/", 1)[-1] for p in _committed(spark, table_dir)]
    if not names:
        return None
    ledger = spark.read.parquet(_ledger_root(table_dir))
    return ledger.where(F.col("batch").cast("string").isin(names)).select("dataset_id", "line_no")


def merge_arrivals(spark: SparkSession, raw_batch: DataFrame, table_dir: str) -> str:
    """Merge one batch of raw lines into the monthly table at ``table_dir``.

    Returns the path of the new committed snapshot.
    """
    latest = _latest(spark, table_dir)
    new_lines = raw_batch.dropDuplicates(["dataset_id", "line_no"])
    ledger = read_ledger(spark, table_dir)
    if ledger is not None:
        new_lines = new_lines.join(lines_of_uploads(ledger, raw_batch), ["dataset_id", "line_no"], "left_anti")
    new_lines = freeze(new_lines)
    added = periods.monthly_totals(series_from_lines(new_lines), SERIES).select(
        *SERIES, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "total", "row_count",
    )
    if latest is not None:
        current = spark.read.parquet(f"{latest}/monthly")
        merged = current.unionByName(added).groupBy(*MONTH_KEY).agg(
            F.sum("total").alias("total"), F.sum("row_count").alias("row_count")
        )
    else:
        merged = added
    name = snapshots.new_snapshot_name()
    path = f"{_snapshots_root(table_dir)}/{name}"
    merged.write.mode("errorifexists").parquet(f"{path}/monthly")
    counted = new_lines.select("dataset_id", "line_no").sortWithinPartitions("dataset_id")
    counted.write.mode("errorifexists").parquet(f"{_ledger_root(table_dir)}/batch={name}")
    spark.range(1).write.mode("errorifexists").parquet(f"{path}/commit")
    return path


def read_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    """The monthly table of the newest committed snapshot."""
    latest = _latest(spark, table_dir)
    if latest is None:
        raise FileNotFoundError(f"no committed snapshot under {table_dir}")
    return spark.read.parquet(f"{latest}/monthly")


def incremental_monthly_totals(
    spark: SparkSession, source_dir: str, table_dir: str | None = None, days: int = 3
) -> DataFrame:
    """Build the monthly table as a running job does: the history once, then day by day.

    Lines that arrived before the last ``days`` calendar days of ``ingested_at``
    (or at an unknown time) are merged as the first load, each later day as a
    batch of its own.  The last day is merged twice, which changes nothing.
    """
    if table_dir is None:
        tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        table_dir = work_path(spark, "incremental_monthly_totals", tag, snapshots.new_snapshot_name())
    raw = read_table(spark, source_dir, "sales_rows")
    last = raw.agg(F.max(F.to_date("ingested_at"))).first()[0] or dt.date.today()
    daily = [last - dt.timedelta(days=k) for k in reversed(range(days))]

    def midnight(day: dt.date):
        return F.lit(f"{day} 00:00:00").cast("timestamp_ntz")

    arrived = F.col("ingested_at")
    merge_arrivals(spark, raw.where(arrived.isNull() | (arrived < midnight(last - dt.timedelta(days=days - 1)))), table_dir)
    for day in [*daily, last]:
        batch = raw.where((arrived >= midnight(day)) & (arrived < midnight(day + dt.timedelta(days=1))))
        merge_arrivals(spark, batch, table_dir)
    return read_monthly(spark, table_dir).select(*MONTH_KEY, "total", "row_count")


INCREMENTAL_MONTHLY_TOTALS_SQL = f"""WITH {SERIES_CTE}
SELECT dataset_id, column_name, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  sum(value) AS total, count(*) AS row_count
FROM series GROUP BY ALL"""
