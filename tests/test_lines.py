"""Line-level jobs against their expected-result SQL on the stored test tables."""

import pytest

from ritma.plans import lines
from tests.compare import assert_same_rows

CASES = [
    (lines.coerce_timestamp, lines.COERCE_TIMESTAMP_SQL),
    (lines.coerce_numeric, lines.COERCE_NUMERIC_SQL),
    (lines.drop_invalid, lines.DROP_INVALID_SQL),
    (lines.prepare_series, lines.PREPARE_SERIES_SQL),
    (lines.late_arrivals, lines.LATE_ARRIVALS_SQL),
    (lines.filter_year, lines.FILTER_YEAR_SQL),
    (lines.filter_month, lines.FILTER_MONTH_SQL),
    (lines.filter_working_days, lines.FILTER_WORKING_DAYS_SQL),
    (lines.holiday_flags, lines.HOLIDAY_FLAGS_SQL),
    (lines.ramadan_flag, lines.RAMADAN_FLAG_SQL),
    (lines.date_parts, lines.DATE_PARTS_SQL),
    (lines.date_labels, lines.DATE_LABELS_SQL),
    (lines.weekend_flag, lines.WEEKEND_FLAG_SQL),
    (lines.calendar_enrich, lines.CALENDAR_ENRICH_SQL),
    (lines.calendar_overlay, lines.CALENDAR_OVERLAY_SQL),
    (lines.working_index, lines.WORKING_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)
