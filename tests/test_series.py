"""Series jobs against their expected-result SQL on the stored test tables."""

import pytest

from ritma.plans import series
from tests.compare import assert_same_rows

CASES = [
    (series.row_position, series.ROW_POSITION_SQL),
    (series.first_difference, series.FIRST_DIFFERENCE_SQL),
    (series.pct_change, series.PCT_CHANGE_SQL),
    (series.anomaly_flags, series.ANOMALY_FLAGS_SQL),
    (series.sharp_moves, series.SHARP_MOVES_SQL),
    (series.trend_line, series.TREND_LINE_SQL),
    (series.change_ranges, series.CHANGE_RANGES_SQL),
    (series.trend_overlay, series.TREND_OVERLAY_SQL),
    (series.summary_stats, series.SUMMARY_STATS_SQL),
    (series.linear_fit, series.LINEAR_FIT_SQL),
    (series.trend_strength, series.TREND_STRENGTH_SQL),
    (series.classify_trend, series.CLASSIFY_TREND_SQL),
    (series.change_totals, series.CHANGE_TOTALS_SQL),
    (series.pct_change_stats, series.PCT_CHANGE_STATS_SQL),
    (series.anomaly_summary, series.ANOMALY_SUMMARY_SQL),
    (series.series_analysis, series.SERIES_ANALYSIS_SQL),
    (series.dual_analysis, series.DUAL_ANALYSIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)
