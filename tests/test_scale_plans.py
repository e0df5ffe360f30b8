"""Physical-plan guarantees that matter on large data."""

import re

import pytest

from ritma.operators import kernel
from ritma.plans import common, ingest, series
from ritma.plans.common import SERIES, load_series
from ritma.sources.tables import read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _window_operators(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]


def test_large_upload_windows_never_span_a_whole_series(spark, sf_small):
    rows = kernel.annotate(load_series(spark, sf_small), SERIES)
    windows = _window_operators(_plan(rows))
    assert windows
    for line in windows:
        # Windows over raw rows are cut by slice as well as by series; the
        # others run over the small per-slice table (counts, last values).
        assert "_chunk" in line or re.search(r"\b_(n|last_\w+|sum_\w+)#", line), line


def test_copies_collapse_before_the_first_shuffle(spark, sf_small):
    plan = _plan(series.summary_stats(spark, sf_small))
    assert "partial_first" in plan


def test_ingestion_dedups_before_range_partitioning(spark, sf_small):
    plan = _plan(ingest.distinct_typed_lines(read_table(spark, sf_small, "sales_rows")))
    range_at = plan.index("rangepartitioning")
    assert plan.find("partial_first", range_at) > range_at  # partial dedup sits below the range exchange


def test_small_uploads_use_one_window_shuffle(spark, sf_small, monkeypatch):
    monkeypatch.setattr(common, "WINDOW_GROUP_LIMIT", 10**9)
    plan = _plan(series.anomaly_flags(spark, sf_small))
    assert "checkpoint" not in plan.lower() and "_chunk" not in plan


@pytest.mark.parametrize("limit,large", [(10, []), (2, [1])])
def test_uploads_are_sized_in_one_pass(spark, monkeypatch, limit, large):
    monkeypatch.setattr(common, "WINDOW_GROUP_LIMIT", limit)
    monkeypatch.setattr(common, "TASK_LINES", 2)
    read = spark.sparkContext.accumulator(0)

    def line(upload):
        read.add(1)
        return (upload,)

    lines = spark.createDataFrame(spark.sparkContext.parallelize([1, 1, 1, 2, None], 2).map(line), "dataset_id long")
    parts, by = common.deal_by_upload(lines)
    assert read.value == 5 and by == (3, "dataset_id")
    assert (parts.large is None) == (not large)
    if large:
        assert {r[0] for r in parts.large.collect()} == {1} and {r[0] for r in parts.small.collect()} == {2, None}


def test_no_lines_are_dealt_to_one_task(spark):
    parts, by = common.deal_by_upload(spark.createDataFrame([], "dataset_id long"))
    assert parts.large is None and by == (1, "dataset_id")


def test_chart_layers_are_made_by_compiled_code(spark, sf_small):
    assert "lambda" not in _plan(series.trend_overlay(spark, sf_small))
