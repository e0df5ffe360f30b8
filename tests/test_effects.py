"""Business analyses against their expected-result SQL on the stored test tables."""

import pytest

from ritma.plans import effects
from tests.compare import assert_same_rows

CASES = [
    (effects.yearly_daily_trend, effects.YEARLY_DAILY_TREND_SQL),
    (effects.category_daily_trend, effects.CATEGORY_DAILY_TREND_SQL),
    (effects.product_monthly_yoy, effects.PRODUCT_MONTHLY_YOY_SQL),
    (effects.ramadan_uplift, effects.RAMADAN_UPLIFT_SQL),
    (effects.holiday_effect, effects.HOLIDAY_EFFECT_SQL),
    (effects.weekend_vs_weekday, effects.WEEKEND_VS_WEEKDAY_SQL),
    (effects.weekday_profile, effects.WEEKDAY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)
