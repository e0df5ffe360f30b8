"""Stored-results jobs: expected-result SQL where the output is fixed, merge rules otherwise."""

import pytest
from pyspark.sql import functions as F

from ritma.plans import deletion, series, store
from ritma.sources import results as store_ops
from ritma.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = [
    (store.results_purge, store.RESULTS_PURGE_SQL),
    (store.orphan_results, store.ORPHAN_RESULTS_SQL),
    (store.stale_results, store.STALE_RESULTS_SQL),
    (deletion.upload_deletion, deletion.UPLOAD_DELETION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


def test_merge_rules_on_a_small_store(spark):
    columns = "result_id long, dataset_id long, column_name string, analysis_mode string, context string, " \
              "mean double, median double, std double, min double, max double, iqr double, count int, " \
              "anomaly_count int, trend string, created_at timestamp_ntz"
    import datetime as dt
    t0 = dt.datetime(2020, 1, 1)
    stored = spark.createDataFrame([
        (1, 10, "qty", "full", "c", 1.0, 1.0, 0.0, 1.0, 1.0, None, 3, 0, "Naik", t0),   # updated
        (2, 10, "qty", "full", None, 9.0, 9.0, 0.0, 9.0, 9.0, None, 9, 9, "Turun", t0),  # same key, stays
        (3, 11, "qty", "full", None, 5.0, 5.0, 0.0, 5.0, 5.0, None, 5, 0, "Sideways", t0),  # untouched
        (4, None, None, "full", None, None, None, None, None, None, None, None, None, None, t0),
    ], columns)
    new = spark.createDataFrame([
        (10, "qty", "full", 2.0, 2.0, 1.0, 1.0, 3.0, 4, 1, "Turun"),
        (12, "total", "full", 7.0, 7.0, 0.0, 7.0, 7.0, 1, 0, "Sideways"),  # inserted
    ], "dataset_id long, column_name string, analysis_mode string, mean double, median double, std double, "
       "min double, max double, count long, anomaly_count long, trend string")
    merged = {r["result_id"]: r for r in store_ops.merge_results(stored, new, "2026-01-01 00:00:00").collect()}
    assert sorted(merged) == [1, 2, 3, 4, 5]
    assert merged[1]["mean"] == 2.0 and merged[1]["context"] == "c" and merged[1]["created_at"] == t0
    assert merged[1]["trend"] == "Turun" and merged[1]["count"] == 4
    assert merged[2]["mean"] == 9.0 and merged[3]["mean"] == 5.0 and merged[4]["dataset_id"] is None
    assert merged[5]["dataset_id"] == 12 and merged[5]["context"] is None
    assert merged[5]["created_at"] == dt.datetime(2026, 1, 1)


def test_upsert_updates_every_series(spark, sf_small, tmp_path):
    out = store.results_upsert(spark, sf_small, out_dir=str(tmp_path / "store"))
    fresh = series.series_analysis(spark, sf_small)
    stored = read_table(spark, sf_small, "analysis_results")
    assert out.count() == stored.count() + fresh.join(
        stored.where("analysis_mode = 'full'"), ["dataset_id", "column_name"], "left_anti").count()
    got = out.join(fresh.select("dataset_id", "column_name", F.col("count").alias("n")),
                   ["dataset_id", "column_name"]).where("analysis_mode = 'full'")
    first = got.groupBy("dataset_id", "column_name").agg(F.min("result_id").alias("result_id"))
    checked = got.join(first, ["dataset_id", "column_name", "result_id"])
    assert checked.where(F.col("count") != F.col("n")).count() == 0


def test_refresh_resumes_to_the_same_store(spark, sf_small, tmp_path):
    work = str(tmp_path / "refresh")
    assert store.refresh_results(spark, sf_small, work, stop_after=2) is None
    resumed = store.refresh_results(spark, sf_small, work)
    straight = store.refresh_results(spark, sf_small, str(tmp_path / "straight"))
    # Double aggregates merge partial results in shuffle-fetch order, so they
    # agree to rounding; every other column must be identical.
    doubles = ["mean", "median", "std", "min", "max", "iqr"]
    exact = [c for c in store_ops.STORE_COLUMNS if c not in doubles + ["created_at"]]
    assert resumed.count() == straight.count()
    assert resumed.select(*exact).exceptAll(straight.select(*exact)).count() == 0
    pairs = resumed.alias("a").join(straight.alias("b"), "result_id")
    off = [~F.expr(f"a.{c} <=> b.{c} OR abs(a.{c} - b.{c}) <= 1e-9 * abs(b.{c})") for c in doubles]
    assert pairs.where(off[0] | off[1] | off[2] | off[3] | off[4] | off[5]).count() == 0
    modes = {r[0] for r in resumed.select("analysis_mode").distinct().collect()}
    assert {"full", "working_day"} <= modes


def test_requests_take_effect_in_order(spark):
    # Made-up requests: a stranger, the owner, an administrator too late, and an unknown upload.
    requests = spark.createDataFrame(
        [(1, 10, 7, "2024-01-01"), (2, 10, 5, "2024-01-02"), (3, 10, 9, "2024-01-03"), (4, 99, 9, "2024-01-01"),
         (5, 11, None, "2024-01-01"), (6, 11, 9, "2024-01-01")],
        "request_id long, dataset_id long, requested_by long, requested_at string",
    )
    datasets = spark.createDataFrame([(10, 5), (11, 5)], "dataset_id long, owner_id long")
    accounts = spark.createDataFrame([(5, "user"), (7, "user"), (9, "admin")], "owner_id long, role string")
    decided = {r.request_id: r.status for r in deletion.decide_requests(requests, datasets, accounts).collect()}
    assert decided == {1: "forbidden", 2: "deleted", 3: "not_found", 4: "not_found", 5: "forbidden", 6: "deleted"}
