"""Streams over sales lines: late and repeated lines, many files, and restarts after a stop."""

import pytest
from pyspark.sql import functions as F

from ritma.operators import periods
from ritma.plans import incremental
from ritma.plans.common import SERIES, series_from_lines
from ritma.plans.store import series_results
from ritma.sources.sales import distinct_lines, typed_lines
from ritma.sources.tables import read_table
from ritma.streaming import lines as streams
from ritma.streaming import queries


@pytest.fixture(scope="module")
def landing(spark, sf_small, tmp_path_factory):
    """The lines of some uploads in four files, the newest arrivals first, one of them twice."""
    path = str(tmp_path_factory.mktemp("landing") / "lines")
    raw = read_table(spark, sf_small, "sales_rows").where("dataset_id <= 3")
    years = sorted({r[0] for r in raw.selectExpr("year(ingested_at)").distinct().collect()}, reverse=True)
    groups = [years[i::3] for i in range(3)]
    for group in [*groups, groups[0]]:
        raw.where(f"year(ingested_at) in ({','.join(map(str, group))})").coalesce(1).write.mode("append").parquet(path)
    return path


def test_late_lines_change_the_alerts(spark, sf_small, landing, tmp_path):
    calendar = [read_table(spark, sf_small, t) for t in ("holiday_calendar", "ramadan_periods")]
    found = []
    for files in (1, None):  # several batches, then all files at once
        out = str(tmp_path / f"files-{files}")
        streams.run_jump_alerts(streams.read_line_stream(spark, landing, files), out, f"{out}-checkpoint")
        alerts = streams.read_jump_alerts(spark, out, *calendar)
        found.append(_rows(alerts.withColumns({c: F.round(c, 4) for c in ("total", "change")})))
    assert found[0] == found[1] and found[0]


def _rows(df):
    return sorted(map(repr, df.collect()))


def _rounded(df):
    return _rows(df.selectExpr("dataset_id", "column_name", "date", "round(total, 4) total", "row_count"))


def test_lines_in_many_files_are_kept_once(spark, landing, tmp_path):
    lines = streams.read_line_stream(spark, landing, max_files_per_trigger=1)
    streams.run_clean_ingest(lines, str(tmp_path / "clean"), str(tmp_path / "c1"))
    streams.run_daily_totals(lines, str(tmp_path / "days"), str(tmp_path / "c2"))
    raw = spark.read.parquet(landing)
    expected = typed_lines(distinct_lines(raw)).where("ts is not null").select(*streams.CLEAN_COLUMNS)
    assert _rows(streams.read_clean(spark, str(tmp_path / "clean"))) == _rows(expected)
    totals = periods.daily_totals(series_from_lines(raw), SERIES)
    assert _rounded(streams.read_daily_totals(spark, str(tmp_path / "days"))) == _rounded(totals)


@pytest.mark.parametrize("writes", [1, 2, 3, 5])
def test_refresh_resumes_wherever_it_stopped(spark, sf_small, landing, tmp_path, monkeypatch, writes):
    store = read_table(spark, sf_small, "analysis_results")

    def run():
        lines = streams.read_line_stream(spark, landing, max_files_per_trigger=2)
        streams.run_results_refresh(
            lines, str(tmp_path / "work"), str(tmp_path / "c"), store, lambda s: series_results(s, SERIES)
        )

    real, left = streams.write_batch, [writes]

    def stops(*args):
        path = real(*args)
        left[0] -= 1
        if not left[0]:
            raise RuntimeError("stopped for the test")
        return path

    monkeypatch.setattr(streams, "write_batch", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    monkeypatch.setattr(streams, "write_batch", real)
    run()
    columns = [*SERIES, "count", "round(mean, 6) mean", "anomaly_count", "trend"]
    expected = series_results(series_from_lines(spark.read.parquet(landing)), SERIES).selectExpr(*columns)
    assert _rows(streams.read_current_summaries(spark, str(tmp_path / "work")).selectExpr(*columns)) == _rows(expected)
    stored = streams.read_store(spark, str(tmp_path / "work")).where("analysis_mode = 'full'")
    assert _rows(stored.join(expected.select(*SERIES), SERIES, "left_semi").selectExpr(*columns)) == _rows(expected)


def test_old_batches_are_merged(spark, landing, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "FOLD", 3)
    raw = spark.read.parquet(landing)
    root, most = str(tmp_path / "totals"), 0
    days = periods.daily_totals(series_from_lines(raw), SERIES).where("column_name = 'qty'").coalesce(1).cache()
    for batch_id in range(30):
        some = days.where(f"day(date) = {batch_id + 1}")
        streams.fold(spark, root, batch_id, lambda paths: streams._summed(spark, paths))
        streams.write_batch(some, root, batch_id)
        most = max(most, len(streams.batches(spark, root, batch_id + 1)))
    # 27 batches are one part; at most two parts of each level follow, and one set still to merge.
    assert most <= 9
    expected = days.where("day(date) <= 30")
    assert _rounded(streams.read_daily_totals(spark, str(tmp_path))) == _rounded(expected)


def test_streams_of_many_batches(spark, landing, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "FOLD", 2)
    test_lines_in_many_files_are_kept_once(spark, landing, tmp_path)
    assert streams._finished(spark, f"{tmp_path}/clean/1/0000000000")


@pytest.fixture(scope="module")
def many_uploads(spark, sf_small, tmp_path_factory):
    """A line made up for each of 300 uploads."""
    path = str(tmp_path_factory.mktemp("uploads") / "sales_rows.parquet")
    line = read_table(spark, sf_small, "sales_rows").drop("dataset_id", "tanggal").limit(1)
    uploads = spark.range(300).selectExpr("id dataset_id", "'2024-05-06' tanggal")
    uploads.crossJoin(line).write.parquet(path)
    return path


STORE = (
    "result_id long, dataset_id long, column_name string, analysis_mode string, context string, mean double, "
    "median double, std double, min double, max double, iqr double, count int, anomaly_count int, trend string, "
    "created_at timestamp_ntz"
)


def test_monthly_merges_write_no_file_per_upload(spark, many_uploads, tmp_path):
    lines = spark.read.parquet(many_uploads)
    for batch in (lines.where("dataset_id < 200"), lines):  # the second one repeats the first
        incremental.merge_arrivals(spark, batch, str(tmp_path))
    assert len(list(tmp_path.rglob("*.parquet"))) < 100
    assert incremental.read_ledger(spark, str(tmp_path)).count() == 300


@pytest.fixture
def written(monkeypatch):
    """The plans of the tables that a stream writes, by folder."""
    plans, real = {}, streams.write_batch

    def noted(df, root, *args):
        plans[root.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return real(df, root, *args)

    monkeypatch.setattr(streams, "write_batch", noted)
    return plans


# Streams that keep only what series are made of.
SERIES_STREAMS = ["daily_totals", "jump_alerts", "results_refresh", "report_refresh"]
