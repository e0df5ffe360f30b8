"""Properties of the jobs on the stored test tables and of the plans Spark builds."""

from pyspark.sql import functions as F

from ritma.operators import kernel, periods
from ritma.plans import lines, series, store
from ritma.plans.common import SERIES, load_series
from ritma.sources.tables import read_table


def test_keyed_run_equals_separate_runs(spark, sf_small):
    s = load_series(spark, sf_small)
    both = kernel.summarize(s, SERIES).select(*SERIES, "n", "trend", "anomaly_count", "slope")
    one_id = s.select("dataset_id").first()[0]
    alone = kernel.summarize(s.where(F.col("dataset_id") == one_id), SERIES).select(
        *SERIES, "n", "trend", "anomaly_count", "slope")
    joined = both.join(alone.withColumnsRenamed({"n": "n2", "trend": "t2", "anomaly_count": "a2", "slope": "s2"}), SERIES)
    assert joined.count() == alone.count() > 0
    assert joined.where("n != n2 OR trend != t2 OR anomaly_count != a2 OR abs(slope - s2) > 1e-9").count() == 0


def test_step_totals_sum_to_last_minus_first(spark, sf_small):
    s = load_series(spark, sf_small)
    rows = kernel.steps(s, SERIES)
    ends = rows.groupBy(*SERIES).agg(
        F.max_by("value", "pos").alias("last"), F.min_by("value", "pos").alias("first"))
    totals = series.change_totals(spark, sf_small).join(ends, SERIES)
    bad = totals.where(F.abs(F.col("total_increase") + F.col("total_decrease") - (F.col("last") - F.col("first")))
                       > 1e-6 * (F.abs(F.col("last")) + F.abs(F.col("first")) + 1))
    assert bad.count() == 0


def test_fill_keeps_observed_daily_means(spark, sf_small):
    s = load_series(spark, sf_small)
    daily = periods.daily_means(s, SERIES)
    filled = periods.interpolate_daily(daily.select(*SERIES, "date", "value"), SERIES)
    observed = filled.where(~F.col("is_filled")).join(daily.withColumnRenamed("value", "v"), [*SERIES, "date"])
    assert observed.count() == daily.count()
    assert observed.where(F.abs(F.col("value") - F.col("v")) > 1e-9).count() == 0


def test_calendar_enrich_keeps_every_dated_line(spark, sf_small):
    enriched = lines.calendar_enrich(spark, sf_small)
    dated = lines.weekend_flag(spark, sf_small)
    assert enriched.count() == dated.count()
    assert enriched.select("dataset_id", "line_no").distinct().count() == dated.count()


def test_upsert_twice_is_stable(spark, sf_small, tmp_path):
    first = store.results_upsert(spark, sf_small, out_dir=str(tmp_path / "a"))
    cols = [c for c in first.columns if c not in ("result_id", "created_at")]
    again = store.results_upsert(spark, sf_small, out_dir=str(tmp_path / "b"))
    assert first.select(*cols).exceptAll(again.select(*cols)).count() == 0


def test_approx_median_rank_within_bound(spark, sf_small):
    s = load_series(spark, sf_small)
    approx = series.approx_summary_stats(spark, sf_small).select(*SERIES, "count", "approx_median")
    ranked = s.join(approx, SERIES).groupBy(*SERIES, "count", "approx_median").agg(
        F.count_if(F.col("value") < F.col("approx_median")).alias("below"),
        F.count_if(F.col("value") <= F.col("approx_median")).alias("upto"),
    )
    middle = F.ceil(F.col("count") / 2)
    slack = F.greatest(F.lit(1), F.col("count") * 0.01)
    # Some copy of the median value has a rank within the slack of the middle rank.
    ok = (F.col("below") + 1 <= middle + slack) & (F.col("upto") >= middle - slack)
    assert ranked.where(~ok).count() == 0


def test_purge_keeps_rows_without_requests(spark, sf_small, tmp_path):
    out = store.results_purge(spark, sf_small, out_dir=str(tmp_path / "p"))
    requested = read_table(spark, sf_small, "purge_requests").select("dataset_id")
    assert out.join(requested, "dataset_id").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_broadcast_calendars(spark, sf_small):
    plan = _plan(lines.calendar_enrich(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for df in (series.series_analysis(spark, sf_small), lines.calendar_enrich(spark, sf_small)):
        p = _plan(df)
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(lines.weekend_flag(spark, sf_small))
    assert "ReadSchema: struct<dataset_id:bigint,line_no:bigint,tanggal:string>" in plan


def test_arrival_window_reaches_the_scan(spark, sf_small):
    raw = read_table(spark, sf_small, "sales_rows").where(
        F.col("ingested_at") >= F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThanOrEqual(ingested_at" in _plan(raw)
