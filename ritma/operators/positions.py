"""Exact row positions inside groups, without sending a group to one task.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` moves every
row of a key into a single task.  One upload may hold a large share of all
lines, so this module numbers rows in three steps instead:

1. Range-partition all rows by ``(keys..., order...)`` and sort each slice.
   Spark samples the full sort key, so even one huge group is cut into many
   slices of similar size.  Each row gets its slice id (``_chunk``) and an id
   that grows along the slice (``_rid``).  The result is checkpointed, which
   freezes those ids and cuts the lineage.
2. Aggregate one row per ``(keys, _chunk)``: its row count, first id, last
   values and partial sums.  This table has at most ``groups + slices`` rows;
   a window over it yields each slice's offset inside its group.
3. Join the slice table back on ``(keys, _chunk)`` (balanced, since no slice is
   larger than a range partition) and finish each row with windows inside its
   slice only.

Group-level values computed later (slopes, deviations) are attached through the
same slice table (:func:`attach_group_values`), so no join is keyed by a hot
group alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ritma.session import broadcast_if_small, freeze

CHUNK = "_chunk"
ROW_ID = "_rid"
# A median is sought between values whose ranks are off by at most a group's size divided by this.
MEDIAN_ACCURACY = 10_000


def _slices(spark, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


class Sequenced(NamedTuple):
    """Output of :func:`sequence_with_slices`."""

    rows: DataFrame
    """The input rows with positions and the requested previous values and sums."""
    slices: DataFrame
    """One row per slice of a group: ``keys, _chunk``."""
    frozen: DataFrame
    """The checkpointed, range-partitioned input (original columns plus slice ids)."""


def sequence_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], **kw) -> DataFrame:
    """Number the rows of every group (see :func:`sequence_with_slices`)."""
    return sequence_with_slices(df, keys, order, **kw).rows


def sequence_with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    carry: Sequence[str] = (),
    running: Sequence[str] = (),
    pos_col: str = "pos",
    size_col: str | None = "group_size",
    partitions: int | None = None,
) -> Sequenced:
    """Number the rows of every group of ``keys`` in ``order``.

    ``order`` must be a total order inside a group (end it with a unique
    column) so that positions are reproducible.

    Adds:

    - ``pos_col``: 0-based position in the group, gap-free;
    - ``prev_<c>`` for every column ``c`` in ``carry``: its value on the
      previous row of the group (null on the first row);
    - ``run_<c>`` for every column in ``running``: the sum of ``c`` over the
      group's rows up to and including this one;
    - ``size_col``: the number of rows of the group (when not None);
    - ``_chunk``: the slice holding the row, for :func:`attach_group_values`.

    Also returns the small slice table (``keys, _chunk``, one row per slice of
    a group), which :func:`attach_group_values` uses to spread group values,
    and the checkpointed input, which later steps can read instead of
    recomputing the input.
    """
    keys = list(keys)
    order = list(order)
    spark = df.sparkSession
    sort_cols = [*keys, *order]
    ranged = (
        df.repartitionByRange(_slices(spark, partitions), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(CHUNK, F.spark_partition_id())
        .withColumn(ROW_ID, F.monotonically_increasing_id())
    )
    ranged = freeze(ranged)

    aggs = [F.count(F.lit(1)).alias("_n"), F.min(ROW_ID).alias("_first")]
    aggs += [F.max_by(c, ROW_ID).alias(f"_last_{c}") for c in carry]
    aggs += [F.sum(c).alias(f"_sum_{c}") for c in running]
    chunks = ranged.groupBy(*keys, CHUNK).agg(*aggs)

    w = Window.partitionBy(*keys).orderBy(CHUNK)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = [
        *[F.col(k) for k in keys],
        F.col(CHUNK),
        F.col("_first"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    ]
    if size_col:
        cols.append(F.sum("_n").over(Window.partitionBy(*keys)).alias(size_col))
    cols += [F.lag(f"_last_{c}").over(w).alias(f"_carry_{c}") for c in carry]
    cols += [F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_base_{c}") for c in running]
    chunk_table = chunks.select(*cols)

    rows = ranged.join(chunk_table, [*keys, CHUNK])
    inner = Window.partitionBy(*keys, CHUNK).orderBy(ROW_ID)
    new_cols = {pos_col: F.col("_offset") + F.col(ROW_ID) - F.col("_first")}
    for c in carry:
        new_cols[f"prev_{c}"] = F.when(
            F.col(ROW_ID) == F.col("_first"), F.col(f"_carry_{c}")
        ).otherwise(F.lag(c).over(inner))
    for c in running:
        new_cols[f"run_{c}"] = F.col(f"_base_{c}") + F.sum(c).over(
            inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    rows = rows.withColumns(new_cols)
    drop = ["_first", "_offset", ROW_ID]
    drop += [f"_carry_{c}" for c in carry] + [f"_base_{c}" for c in running]
    return Sequenced(rows.drop(*drop), chunks.select(*keys, CHUNK), ranged)


def sequence_bounded(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    carry: Sequence[str] = (),
    running: Sequence[str] = (),
    pos_col: str = "pos",
    size_col: str | None = "group_size",
) -> DataFrame:
    """:func:`sequence_rows` with plain windows, for groups known to be small.

    Use it only where a bound on group size is proven (see
    ``ritma.plans.common.split_by_upload``): every group goes to one task.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    cols = {pos_col: F.row_number().over(w) - 1}
    if size_col:
        cols[size_col] = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    for c in carry:
        cols[f"prev_{c}"] = F.lag(c).over(w)
    for c in running:
        cols[f"run_{c}"] = F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns(cols)


def attach_group_values(
    sequenced: DataFrame, group_values: DataFrame, keys: Sequence[str], slices: DataFrame
) -> DataFrame:
    """Join one-row-per-group values onto sequenced rows, balanced by slice.

    ``group_values`` is first spread over the group's slices (a join of two
    small tables) and then joined on ``(keys, _chunk)``, so a group with many
    rows is matched in many tasks rather than one.
    """
    keys = list(keys)
    spread = slices.join(group_values, keys)
    return sequenced.join(spread, [*keys, CHUNK])


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle ones.

    Nulls do not count.  A quantile sketch gives two values close to both sides
    of the median.  They cut a group into ranges, and the counts of those tell
    which range holds a middle row.  Only its rows are moved and sorted: a share
    of about ``6 / MEDIAN_ACCURACY`` of the group, or none where all its values
    are equal.  ``df`` is read three times.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).alias("_v")).where("_v is not null")
    near = [0.5 - 2 / MEDIAN_ACCURACY, 0.5 + 2 / MEDIAN_ACCURACY]
    cuts = rows.groupBy(*keys).agg(F.percentile_approx("_v", near, MEDIAN_ACCURACY).alias("_cuts"))
    v, low, high = F.col("_v"), F.col("_cuts")[0], F.col("_cuts")[1]
    part = F.when(v < low, 0).when(v == low, 1).when(v < high, 2).when(v == high, 3).otherwise(4)
    placed = rows.join(broadcast_if_small(cuts), keys).select(*keys, "_v", part.alias("_part"))

    counts = placed.groupBy(*keys, "_part").agg(
        F.count("*").alias("_n"), F.min("_v").alias("_least"), F.max("_v").alias("_most")
    )
    group = Window.partitionBy(*keys)  # five rows at most
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumns(
        {"_before": F.coalesce(F.sum("_n").over(before), F.lit(0)), "_size": F.sum("_n").over(group)}
    )
    middle = F.array(F.floor((F.col("_size") - 1) / 2), F.floor(F.col("_size") / 2))
    end = F.col("_before") + F.col("_n")
    holds = F.exists(middle, lambda rank: (rank >= F.col("_before")) & (rank < end))
    counts = freeze(counts.withColumn("_middle", middle).where(holds))

    equal = F.col("_least") == F.col("_most")
    sought = counts.where(~equal).select(*keys, "_part", "_before", "_middle")
    rank = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy("_v")) - 1 + F.col("_before")
    found = placed.join(broadcast_if_small(sought), [*keys, "_part"]).withColumn("_rank", rank)
    found = found.where(F.array_contains("_middle", F.col("_rank"))).select(*keys, "_v")
    found = found.unionByName(counts.where(equal).select(*keys, F.col("_least").alias("_v")))
    return found.groupBy(*keys).agg(F.avg("_v").alias("median"))


def sequence_parts(parts, keys: Sequence[str], order: Sequence[str | Column], **kw) -> DataFrame:
    """:func:`sequence_rows` over a split of rows (``small``, ``large``): groups known to be
    small get plain windows, the others the balanced sequencer."""
    small, large = (None, parts) if isinstance(parts, DataFrame) else (parts.small, parts.large)
    out = None
    if small is not None:
        out = sequence_bounded(small, keys, order, **kw)
    if large is not None:
        big = sequence_rows(large, keys, order, **kw).drop(CHUNK)
        out = big if out is None else out.unionByName(big.select(*out.columns))
    return out
