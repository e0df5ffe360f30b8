"""Tables kept as a folder of immutable snapshots.

Every write lands in a new sub-folder named by time and run id; Spark marks a
finished write with ``_SUCCESS``.  Readers take the newest finished snapshot,
so a job stopped half-way leaves the table as it was, and running it again
produces the same table.  Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_snapshot_name() -> str:
    """A sortable, unique snapshot folder name."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def finished_snapshots(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of the finished snapshots of a table, oldest first."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        path = status.getPath()
        if status.isDirectory() and fs.exists(path.suffix("/_SUCCESS")):
            done.append(path.toString())
    return sorted(done)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders in ``path``, in order of their names."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory())


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest finished snapshot, or None."""
    snaps = finished_snapshots(spark, table_dir)
    return snaps[-1] if snaps else None


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``table_dir``; returns its path."""
    path = f"{table_dir.rstrip('/')}/{new_snapshot_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path

