"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table (rows) that may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    Jobs that cut lineage or write intermediate tables need it, because on a
    cluster only a shared folder survives the loss of an executor; a cluster
    session without it is an error.  A local-mode session without it gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session has one filesystem, so a fresh local folder is shared.
        configured = tempfile.mkdtemp(prefix="ritma-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for tables a job writes."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "ritma", *parts])


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and row ids as
    earlier ones (ids from ``spark_partition_id`` or
    ``monotonically_increasing_id``), and so that a lost executor does not
    force a recomputation from the raw files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to hold at most ``limit`` rows.

    Larger tables are returned unchanged and joined by shuffle.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
