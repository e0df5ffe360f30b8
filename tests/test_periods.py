"""Period jobs against their expected-result SQL on the stored test tables."""

import pytest

from ritma.plans import periods
from tests.compare import assert_same_rows

CASES = [
    (periods.monthly_totals, periods.MONTHLY_TOTALS_SQL),
    (periods.resample_mean, periods.RESAMPLE_MEAN_SQL),
    (periods.interpolate_daily, periods.INTERPOLATE_DAILY_SQL),
    (periods.period_coverage, periods.PERIOD_COVERAGE_SQL),
    (periods.monthly_filled_totals, periods.MONTHLY_FILLED_TOTALS_SQL),
    (periods.completeness, periods.COMPLETENESS_SQL),
    (periods.year_over_year, periods.YEAR_OVER_YEAR_SQL),
    (periods.month_over_month, periods.MONTH_OVER_MONTH_SQL),
    (periods.yearly_series, periods.YEARLY_SERIES_SQL),
    (periods.yearly_summary, periods.YEARLY_SUMMARY_SQL),
    (periods.monthly_series, periods.MONTHLY_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


def test_reports_without_fixed_output_run(spark, sf_small):
    for job in (periods.yearly_filled_series, periods.monthly_summary):
        df = job(spark, sf_small)
        assert df.count() > 0


def test_monthly_series_working_day_options(spark, sf_small):
    from pyspark.sql import functions as F

    indexed = periods.monthly_series(spark, sf_small, working_only=True)
    full = periods.monthly_series(spark, sf_small)
    assert indexed.count() == full.count()
    # The index counts working-day rows up to each row inside its series-month.
    first = indexed.where("pos = 0")
    assert first.where("working_index != CAST(is_working_day AS BIGINT)").count() == 0
    hidden = periods.monthly_series(spark, sf_small, working_only=True, hide_non_working=True)
    assert hidden.where(~F.col("is_working_day")).count() == 0
    assert hidden.count() == indexed.where("is_working_day").count()
    last = hidden.groupBy("dataset_id", "column_name", "year", "month").agg(
        F.max("pos").alias("p"), F.max("working_index").alias("w"))
    assert last.where("w != p + 1").count() == 0
