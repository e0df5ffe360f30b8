"""The balanced path for large uploads gives the same answers as the window path.

With the size limit at 0 every upload counts as large, so every series goes
through the range-partitioned sequencer; the results must still match the
expected-result SQL.
"""

import pytest

from ritma.plans import common, lines, periods, series, store
from tests.compare import assert_same_rows

CASES = [
    (series.row_position, series.ROW_POSITION_SQL),
    (series.change_ranges, series.CHANGE_RANGES_SQL),
    (series.trend_overlay, series.TREND_OVERLAY_SQL),
    (series.summary_stats, series.SUMMARY_STATS_SQL),
    (series.anomaly_summary, series.ANOMALY_SUMMARY_SQL),
    (series.series_analysis, series.SERIES_ANALYSIS_SQL),
    (series.dual_analysis, series.DUAL_ANALYSIS_SQL),
    (series.linear_fit, series.LINEAR_FIT_SQL),
    (periods.monthly_series, periods.MONTHLY_SERIES_SQL),
    (lines.prepare_series, lines.PREPARE_SERIES_SQL),
    (lines.working_index, lines.WORKING_INDEX_SQL),
    (store.stale_results, store.STALE_RESULTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_large_upload_path_matches_expected_sql(spark, sf_small, job, sql, monkeypatch):
    monkeypatch.setattr(common, "WINDOW_GROUP_LIMIT", 0)
    assert_same_rows(job(spark, sf_small), sql, sf_small)


def test_mixed_split_matches_expected_sql(spark, sf_small, monkeypatch):
    # A limit between upload sizes sends some uploads each way.
    monkeypatch.setattr(common, "WINDOW_GROUP_LIMIT", 300)
    assert_same_rows(series.series_analysis(spark, sf_small), series.SERIES_ANALYSIS_SQL, sf_small)
    assert_same_rows(series.row_position(spark, sf_small), series.ROW_POSITION_SQL, sf_small)


def test_working_index_agrees_across_paths(spark, sf_small, monkeypatch):
    cols = ["dataset_id", "column_name", "line_no", "pos", "working_index", "is_working_day"]
    small = periods.monthly_series(spark, sf_small, working_only=True).select(*cols)
    monkeypatch.setattr(common, "WINDOW_GROUP_LIMIT", 0)
    large = periods.monthly_series(spark, sf_small, working_only=True).select(*cols)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
