"""The series kernel: steps, fitted line, jump anomalies, sharp moves, trend label.

For one series ``y[0..n-1]`` in time order (after all filters):

- step ``d[i] = y[i] - y[i-1]`` for ``i >= 1``; ``sd`` is the population
  standard deviation of the steps;
- anomaly: ``n >= 3``, ``sd != 0`` and ``|d[i]| > threshold * sd`` (row 0 never);
- sharp moves: ``t = factor * sd``; a rise is ``d > t``, a fall ``d < -t``
  (row 0 never; none at all in series shorter than ``min_points``);
- fitted line: least squares of value on position ``0..n-1``; one point gives
  slope 0 and intercept = the value;
- trend label from ``s = |slope| / std(y)``: ``Sideways`` when ``n < 3``,
  ``std == 0`` or ``mean == 0``; ``Naik``/``Turun`` when ``s >= 0.002``;
  ``Mendatar (Naik)``/``Mendatar (Turun)`` when ``s >= 0.0008``; else ``Mendatar``.

A series is a group of ``keys``; the x-axis is the row position, not elapsed
time.  All per-row work runs inside balanced slices (see ``positions``), and
all per-series numbers are ordinary partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ritma.operators.positions import Sequenced, attach_group_values, exact_median, sequence_with_slices

# Trend labels, stored verbatim in the results table.
LABEL_UP = "Naik"
LABEL_DOWN = "Turun"
LABEL_WEAK_UP = "Mendatar (Naik)"
LABEL_WEAK_DOWN = "Mendatar (Turun)"
LABEL_FLAT = "Mendatar"
LABEL_SIDEWAYS = "Sideways"
TREND_LABELS = (LABEL_UP, LABEL_DOWN, LABEL_WEAK_UP, LABEL_WEAK_DOWN, LABEL_FLAT, LABEL_SIDEWAYS)

# Strength thresholds of the trend label and the default jump threshold.
STRONG_TREND = 0.002
WEAK_TREND = 0.0008
ANOMALY_THRESHOLD = 1.5
SHARP_FACTOR = 1.5
# Steps between filled days count as equal within this share of the largest value.
FILL_NOISE = 1e-9

DEFAULT_ORDER = ("ts", "line_no")


def trend_strength(slope: Column, std: Column) -> Column:
    """``|slope| / std``, or 0 when ``std`` is 0."""
    return F.coalesce(F.try_divide(F.abs(slope), std), F.lit(0.0))


def trend_label(
    n: Column,
    mean: Column,
    std: Column,
    slope: Column,
    strong: float = STRONG_TREND,
    weak: float = WEAK_TREND,
) -> Column:
    """One of the six trend labels for a series with these aggregates."""
    s = trend_strength(slope, std)
    up = slope > 0
    return (
        F.when((n < 3) | (std == 0) | (mean == 0), F.lit(LABEL_SIDEWAYS))
        .when(s >= strong, F.when(up, F.lit(LABEL_UP)).otherwise(F.lit(LABEL_DOWN)))
        .when(s >= weak, F.when(up, F.lit(LABEL_WEAK_UP)).otherwise(F.lit(LABEL_WEAK_DOWN)))
        .otherwise(F.lit(LABEL_FLAT))
    )


def pct_step(diff: Column, prev: Column) -> Column:
    """``100 * diff / prev``; null when ``prev`` is 0 or missing."""
    return F.try_divide(diff, prev) * F.lit(100.0)


def steps(
    series: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = DEFAULT_ORDER,
    carry: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Series rows with ``pos``, ``prev_value``, ``diff``, ``pct_change`` and ``group_size``
    (see :func:`steps_with_slices`)."""
    return steps_with_slices(series, keys, order, carry, running).rows


def steps_with_slices(
    series: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = DEFAULT_ORDER,
    carry: Sequence[str] = (),
    running: Sequence[str] = (),
) -> Sequenced:
    """Series rows with ``pos``, ``prev_value``, ``diff``, ``pct_change`` and ``group_size``.

    Columns named in ``carry`` also get their previous-row value as
    ``prev_<c>``, and columns in ``running`` their running sum as ``run_<c>``.
    """
    extra = [c for c in carry if c != "value"]
    seq = sequence_with_slices(series, keys, order, carry=["value", *extra], running=running)
    diff = F.col("value") - F.col("prev_value")
    rows = seq.rows.withColumns({"diff": diff, "pct_change": pct_step(diff, F.col("prev_value"))})
    return seq._replace(rows=rows)


def step_aggregates(keys: Sequence[str]) -> list[Column]:
    """Per-series aggregates over step rows (see :func:`steps`)."""
    d = F.col("diff")
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.first("value").alias("_any_value"),
        F.stddev_pop(d).alias("step_sd"),
        F.regr_slope("value", "pos").alias("_slope"),
        F.regr_intercept("value", "pos").alias("_intercept"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0.0)).alias("total_increase"),
        F.count_if(d > 0).alias("increase_count"),
        F.coalesce(F.sum(F.when(d < 0, d)), F.lit(0.0)).alias("total_decrease"),
        F.count_if(d < 0).alias("decrease_count"),
        F.coalesce(F.avg("pct_change"), F.lit(0.0)).alias("avg_pct_change"),
        F.coalesce(F.max("pct_change"), F.lit(0.0)).alias("max_pct_change"),
        F.coalesce(F.min("pct_change"), F.lit(0.0)).alias("min_pct_change"),
    ]


def finish_group_stats(agg: DataFrame) -> DataFrame:
    """Slope, intercept, strength and label from :func:`step_aggregates`."""
    slope = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("_slope"))
    intercept = F.when(F.col("n") == 1, F.col("_any_value")).otherwise(F.col("_intercept"))
    out = agg.withColumns({"slope": slope, "intercept": intercept})
    out = out.withColumns(
        {
            "strength": trend_strength(F.col("slope"), F.col("std")),
            "trend": trend_label(F.col("n"), F.col("mean"), F.col("std"), F.col("slope")),
        }
    )
    return out.drop("_slope", "_intercept", "_any_value")


def group_stats(step_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series: count, mean, std, min, max, slope, trend, step totals."""
    return finish_group_stats(step_rows.groupBy(*keys).agg(*step_aggregates(keys)))


def jump_anomaly(threshold: float = ANOMALY_THRESHOLD) -> Column:
    """Whether a row's ``diff`` is unusually large, given ``n`` and ``step_sd`` of its series."""
    d, sd = F.col("diff"), F.col("step_sd")
    return F.coalesce((F.col("n") >= 3) & (sd != 0) & (F.abs(d) > F.lit(threshold) * sd), F.lit(False))


def filled_day_anomaly(threshold: float = ANOMALY_THRESHOLD) -> Column:
    """As :func:`jump_anomaly`, for days filled along straight lines.

    Their steps are equal but for rounding, which must not make anomalies.
    """
    d, sd = F.col("diff"), F.col("step_sd")
    noise = F.greatest(F.abs("min"), F.abs("max")) * FILL_NOISE
    return F.coalesce((F.col("n") >= 3) & (sd > noise) & (F.abs(d) - threshold * sd > noise), F.lit(False))


def flag_columns(
    threshold: float = ANOMALY_THRESHOLD,
    sharp_factor: float = SHARP_FACTOR,
    sharp_min_points: int = 2,
) -> dict[str, Column]:
    """Row flags and fitted value, given ``n``, ``step_sd``, ``slope`` and ``intercept``.

    Sharp moves compare each step with ``sharp_factor * step_sd``; series with
    fewer than ``sharp_min_points`` rows have none.  With two rows the
    deviation of the single step is 0, so any nonzero step is sharp unless
    ``sharp_min_points`` is 3 (as the chart overlay uses).
    """
    d, sd, n = F.col("diff"), F.col("step_sd"), F.col("n")
    t = F.lit(sharp_factor) * F.coalesce(sd, F.lit(0.0))
    enough = n >= sharp_min_points
    return {
        "trend_value": F.col("slope") * F.col("pos") + F.col("intercept"),
        "is_anomaly": jump_anomaly(threshold),
        "sharp_up": F.coalesce(enough & (d > t), F.lit(False)),
        "sharp_down": F.coalesce(enough & (d < -t), F.lit(False)),
    }


def annotate_with_stats(
    series: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str] = DEFAULT_ORDER,
    threshold: float = ANOMALY_THRESHOLD,
    sharp_factor: float = SHARP_FACTOR,
    sharp_min_points: int = 2,
    carry: Sequence[str] = (),
    running: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """:func:`annotate`, also returning the one-row-per-series statistics table and
    the checkpointed input rows (for further passes that should not recompute it)."""
    keys = list(keys)
    seq = steps_with_slices(series, keys, order, carry, running)
    stats = group_stats(seq.rows, keys)
    joined = attach_group_values(seq.rows, stats, keys, seq.slices)
    flagged = joined.withColumns(flag_columns(threshold, sharp_factor, sharp_min_points))
    return flagged, stats, seq.frozen


def annotate(
    series: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str] = DEFAULT_ORDER,
    threshold: float = ANOMALY_THRESHOLD,
    sharp_factor: float = SHARP_FACTOR,
    sharp_min_points: int = 2,
    carry: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Every series row with position, step, percent step, fitted value and flags.

    Adds ``pos, prev_value, diff, pct_change, group_size, trend_value,
    is_anomaly, sharp_up, sharp_down`` and the series aggregates of
    :func:`group_stats` (``n, mean, std, min, max, step_sd, slope, intercept,
    strength, trend`` ...).
    """
    return annotate_with_stats(
        series, keys, order=order, threshold=threshold, sharp_factor=sharp_factor,
        sharp_min_points=sharp_min_points, carry=carry, running=running,
    )[0]


def summarize(
    series: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str] = DEFAULT_ORDER,
    threshold: float = ANOMALY_THRESHOLD,
    with_median: bool = False,
    with_positions: bool = False,
) -> DataFrame:
    """One row per non-empty series: the aggregates of :func:`group_stats` plus
    ``anomaly_count`` (and ``anomaly_positions``, ``median`` on request).

    Row flags are reduced to counts per series (partial aggregation) and joined
    to the small per-series statistics table.
    """
    keys = list(keys)
    rows, stats, frozen = annotate_with_stats(series, keys, order=order, threshold=threshold)
    aggs = [F.count_if("is_anomaly").alias("anomaly_count")]
    if with_positions:
        aggs.append(
            F.array_sort(F.collect_list(F.when(F.col("is_anomaly"), F.col("pos")))).alias(
                "anomaly_positions"
            )
        )
    out = rows.groupBy(*keys).agg(*aggs).join(stats, keys)
    if with_median:
        out = out.join(exact_median(frozen, keys, "value"), keys)
    return out


def annotate_bounded(
    points: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    threshold: float = ANOMALY_THRESHOLD,
    sharp_factor: float = SHARP_FACTOR,
    sharp_min_points: int = 2,
    carry: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """:func:`annotate` for groups whose size is bounded.

    Monthly sums (at most 12 points per year), daily totals (at most 366 per
    year) and series of uploads below the size limit cannot grow with the
    data, so plain windows over ``keys`` are safe here and need a single
    shuffle.  Adds the same columns as :func:`annotate` (without ``_chunk``).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    g = Window.partitionBy(*keys)
    extra = [c for c in carry if c != "value"]
    cols = {"pos": F.row_number().over(w) - 1, "prev_value": F.lag("value").over(w)}
    cols.update({f"prev_{c}": F.lag(c).over(w) for c in extra})
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols.update({f"run_{c}": F.sum(c).over(upto) for c in running})
    out = points.withColumns(cols)
    diff = F.col("value") - F.col("prev_value")
    out = out.withColumns({"diff": diff, "pct_change": pct_step(diff, F.col("prev_value"))})
    d = F.col("diff")
    group_cols = {
        "n": F.count(F.lit(1)).over(g),
        "mean": F.avg("value").over(g),
        "std": F.stddev_pop("value").over(g),
        "min": F.min("value").over(g),
        "max": F.max("value").over(g),
        "_any_value": F.first("value").over(g),
        "step_sd": F.stddev_pop(d).over(g),
        "_slope": F.regr_slope("value", "pos").over(g),
        "_intercept": F.regr_intercept("value", "pos").over(g),
        "total_increase": F.coalesce(F.sum(F.when(d > 0, d)).over(g), F.lit(0.0)),
        "increase_count": F.count_if(d > 0).over(g),
        "total_decrease": F.coalesce(F.sum(F.when(d < 0, d)).over(g), F.lit(0.0)),
        "decrease_count": F.count_if(d < 0).over(g),
        "avg_pct_change": F.coalesce(F.avg("pct_change").over(g), F.lit(0.0)),
        "max_pct_change": F.coalesce(F.max("pct_change").over(g), F.lit(0.0)),
        "min_pct_change": F.coalesce(F.min("pct_change").over(g), F.lit(0.0)),
    }
    out = finish_group_stats(out.withColumns(group_cols))
    out = out.withColumn("group_size", F.col("n"))
    return out.withColumns(flag_columns(threshold, sharp_factor, sharp_min_points))


def summarize_bounded(
    series: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str] = DEFAULT_ORDER,
    threshold: float = ANOMALY_THRESHOLD,
    with_median: bool = False,
    with_positions: bool = False,
) -> DataFrame:
    """:func:`summarize` for groups whose size is bounded (plain windows and Spark's
    exact ``median``, whose buffer is then bounded too)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    rows = series.withColumns({"pos": F.row_number().over(w) - 1, "prev_value": F.lag("value").over(w)})
    diff = F.col("value") - F.col("prev_value")
    rows = rows.withColumns({"diff": diff, "pct_change": pct_step(diff, F.col("prev_value"))})
    # Only what decides a jump is needed on the rows; all else is aggregated, on the same partitioning.
    g = Window.partitionBy(*keys)
    rows = rows.withColumns({"n": F.count(F.lit(1)).over(g), "step_sd": F.stddev_pop("diff").over(g)})
    rows = rows.withColumn("is_anomaly", jump_anomaly(threshold))
    aggs = [*step_aggregates(keys), F.count_if("is_anomaly").alias("anomaly_count")]
    if with_positions:
        aggs.append(
            F.array_sort(F.collect_list(F.when(F.col("is_anomaly"), F.col("pos")))).alias(
                "anomaly_positions"
            )
        )
    if with_median:
        aggs.append(F.median("value").alias("median"))
    return finish_group_stats(rows.groupBy(*keys).agg(*aggs))


def _parts(parts):
    """``(small, large)`` from a split, or all rows as large when given a DataFrame."""
    if isinstance(parts, DataFrame):
        return None, parts
    return parts.small, parts.large


def annotate_parts(
    parts,
    keys: Sequence[str],
    *,
    order: Sequence[str] = DEFAULT_ORDER,
    then: Callable[[DataFrame], DataFrame] = lambda points: points,
    **kw,
) -> DataFrame:
    """:func:`annotate` over a split of rows: bounded groups with plain windows,
    the rest with the balanced sequencer; one frame with the same columns.

    ``then`` is done to each part before they are put together, while the rows of
    a bounded group still share a task.
    """
    small, large = _parts(parts)
    out = None
    if small is not None:
        out = then(annotate_bounded(small, keys, order, **kw))
    if large is not None:
        big = then(annotate(large, keys, order=order, **kw).drop("_chunk"))
        out = big if out is None else out.unionByName(big)
    return out


def summarize_parts(parts, keys: Sequence[str], **kw) -> DataFrame:
    """:func:`summarize` over a split of rows (see :func:`annotate_parts`)."""
    small, large = _parts(parts)
    out = None
    if small is not None:
        out = summarize_bounded(small, keys, **kw)
    if large is not None:
        big = summarize(large, keys, **kw)
        out = big if out is None else out.unionByName(big.select(*out.columns))
    return out


def steps_parts(parts, keys: Sequence[str], *, order: Sequence[str] = DEFAULT_ORDER, carry=()) -> DataFrame:
    """:func:`steps` over a split of rows."""
    small, large = _parts(parts)
    out = None
    if small is not None:
        w = Window.partitionBy(*keys).orderBy(*order)
        extra = [c for c in carry if c != "value"]
        cols = {"pos": F.row_number().over(w) - 1, "prev_value": F.lag("value").over(w),
                "group_size": F.count(F.lit(1)).over(Window.partitionBy(*keys))}
        cols.update({f"prev_{c}": F.lag(c).over(w) for c in extra})
        diff = F.col("value") - F.col("prev_value")
        out = small.withColumns(cols).withColumns(
            {"diff": diff, "pct_change": pct_step(diff, F.col("prev_value"))}
        )
    if large is not None:
        big = steps(large, keys, order, carry).drop("_chunk")
        out = big if out is None else out.unionByName(big.select(*out.columns))
    return out
