"""The series kernel on small hand-built series, including degenerate ones."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ritma.operators import kernel, periods, positions

EDGE = {
    "single": [5],
    "pair": [10, 20],
    "constant": [10, 10, 10],
    "ramp": [10, 20, 30, 40],
    "noisy_ramp": [10, 20, 31, 41],
    "zero_mean": [-1, 0, 1],
    "spike": [10, 10, 10, 50, 10, 10, 10],
    "zero_base": [10, 0, 5],
    "weak_up": [0, 1000, 1],
    "weak_down": [1, 1000, 0],
}
# label, anomaly positions, sharp-up positions, sharp-down positions
EXPECTED = {
    "single": ("Sideways", [], [], []),
    "pair": ("Sideways", [], [1], []),
    "constant": ("Sideways", [], [], []),
    "ramp": ("Naik", [], [1, 2, 3], []),
    "noisy_ramp": ("Naik", [1, 2, 3], [1, 2, 3], []),
    "zero_mean": ("Sideways", [], [1, 2], []),
    "spike": ("Mendatar", [3, 4], [3], [4]),
    "zero_base": ("Turun", [], [], []),
    "weak_up": ("Mendatar (Naik)", [], [], []),
    "weak_down": ("Mendatar (Turun)", [], [], []),
}
DAY0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def edge_series(spark):
    rows = [
        (name, DAY0 + dt.timedelta(days=i), i, float(v))
        for name, values in EDGE.items()
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "series string, ts timestamp_ntz, line_no long, value double")


def _flags(annotated, name, column):
    return sorted(r["pos"] for r in annotated.where((F.col("series") == name) & F.col(column)).collect())


def test_edge_series_labels_and_flags(edge_series):
    annotated = kernel.annotate(edge_series, ["series"]).cache()
    labels = {r["series"]: r["trend"] for r in annotated.select("series", "trend").distinct().collect()}
    for name, (label, anomalies, ups, downs) in EXPECTED.items():
        assert labels[name] == label, name
        assert _flags(annotated, name, "is_anomaly") == anomalies, name
        assert _flags(annotated, name, "sharp_up") == ups, name
        assert _flags(annotated, name, "sharp_down") == downs, name


def test_single_point_fit_and_zero_base_steps(edge_series):
    a = kernel.annotate(edge_series, ["series"])
    single = a.where("series = 'single'").first()
    assert single["slope"] == 0.0 and single["intercept"] == 5.0 and single["trend_value"] == 5.0
    zb = [r["pct_change"] for r in a.where("series = 'zero_base'").orderBy("pos").collect()]
    assert zb == [None, -100.0, None]


def test_trend_overlay_suppresses_two_point_sharp_moves(edge_series):
    a = kernel.annotate(edge_series, ["series"], sharp_min_points=3)
    assert _flags(a, "pair", "sharp_up") == []


def test_summary_counts_positions_and_median(edge_series):
    s = {r["series"]: r for r in kernel.summarize(
        edge_series, ["series"], with_median=True, with_positions=True).collect()}
    assert s["spike"]["anomaly_positions"] == [3, 4] and s["spike"]["anomaly_count"] == 2
    assert s["ramp"]["anomaly_positions"] == []
    assert s["spike"]["median"] == 10.0 and s["pair"]["median"] == 15.0
    assert s["ramp"]["total_increase"] == 30.0 and s["ramp"]["increase_count"] == 3
    assert s["zero_base"]["total_decrease"] == -10.0 and s["zero_base"]["decrease_count"] == 1
    assert s["constant"]["avg_pct_change"] == 0.0


def test_bounded_kernel_matches_sliced_kernel(edge_series):
    cols = ["series", "pos", "diff", "trend_value", "is_anomaly", "sharp_up", "sharp_down", "trend"]
    a = kernel.annotate(edge_series, ["series"]).select(*cols)
    b = kernel.annotate_bounded(edge_series, ["series"], ["ts", "line_no"]).select(*cols)
    ra = sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in a.collect())
    rb = sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in b.collect())
    assert ra == rb


def test_gaps_and_repeats_change_grain(spark):
    # 10 and 30 on January 1, 50 on January 4.
    df = spark.createDataFrame(
        [("s", DAY0, 1, 10.0), ("s", DAY0, 2, 30.0), ("s", DAY0 + dt.timedelta(days=3), 3, 50.0)],
        "series string, ts timestamp_ntz, line_no long, value double",
    )
    grid = [r["value"] for r in periods.resample_mean(df, ["series"]).orderBy("date").collect()]
    assert grid == [20.0, None, None, 50.0]
    daily = periods.daily_means(df, ["series"]).select("series", "date", "value")
    filled = periods.interpolate_daily(daily, ["series"]).orderBy("date").collect()
    assert [r["value"] for r in filled] == [20.0, 30.0, 40.0, 50.0]
    assert [r["is_filled"] for r in filled] == [False, True, True, False]
    assert periods.monthly_totals(df, ["series"]).first()["total"] == 90.0
    m = periods.monthly_filled_totals(df, ["series"]).first()
    assert m["total"] == 140.0 and m["days_count"] == 4 and m["is_full"] is False


def test_positions_ignore_slicing_and_input_order(spark):
    rows = [(k % 3, (k * 7919) % 1000, float(k % 17)) for k in range(3000)]
    df = spark.createDataFrame(rows, "g long, t long, value double")
    one = positions.sequence_rows(df, ["g"], ["t", "value"], carry=["value"], partitions=1)
    many = positions.sequence_rows(df.repartition(13), ["g"], ["t", "value"], carry=["value"], partitions=29)
    cols = ["g", "t", "value", "pos", "prev_value", "group_size"]
    assert one.select(*cols).exceptAll(many.select(*cols)).count() == 0
    # Brute force: positions are the ranks of (t, value) inside each group.
    expect = {}
    for g in range(3):
        ordered = sorted((t, v) for gg, t, v in rows if gg == g)
        for i, tv in enumerate(ordered):
            expect.setdefault((g, tv), []).append(i)
    got = {}
    for r in many.collect():
        got.setdefault((r["g"], (r["t"], r["value"])), []).append(r["pos"])
    assert {k: sorted(v) for k, v in got.items()} == expect


def test_running_sums_and_previous_values_cross_slices(spark):
    df = spark.range(0, 5000).select(F.lit(1).alias("g"), F.col("id").alias("t"), (F.col("id") % 2).alias("w"))
    out = positions.sequence_rows(df, ["g"], ["t"], carry=["t"], running=["w"], partitions=17)
    bad = out.where((F.col("pos") != F.col("t")) | (F.col("run_w") != F.floor((F.col("t") + 1) / 2))
                    | (F.coalesce(F.col("prev_t"), F.lit(-1)) != F.col("t") - 1))
    assert bad.count() == 0


def test_exact_median_even_odd_and_repeats(spark):
    rows = [("a", i, float(v)) for i, v in enumerate([5, 1, 3])] + \
           [("b", i, float(v)) for i, v in enumerate([4, 1, 3, 2])] + \
           [("c", i, 7.0) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, i long, value double")
    med = {r["k"]: r["median"] for r in positions.exact_median(df, ["k"], "value").collect()}
    assert med == {"a": 3.0, "b": 2.5, "c": 7.0}


def test_exact_median_of_long_groups(spark):
    rng = np.random.default_rng(5)
    groups = {
        "even": rng.normal(size=30_000),
        "odd": rng.lognormal(sigma=9, size=20_001),
        "few values": rng.integers(0, 3, 20_000).astype(float),
        "two halves": np.repeat([1.0, 4.0], 8_000),  # the middle lies between them
        "mostly equal": np.append(np.full(15_000, 2.0), rng.normal(2, 1, 15_001)),
    }
    df = spark.createDataFrame(
        pd.DataFrame({"k": np.repeat(list(groups), list(map(len, groups.values()))), "value": np.concatenate(list(groups.values()))})
    )
    df = df.repartition(8).unionByName(spark.createDataFrame([("even", None), ("none", None)], df.schema))
    found = {r["k"]: r["median"] for r in positions.exact_median(df, ["k"], "value").collect()}
    assert found == {k: float(np.median(v)) for k, v in groups.items()}
