import pytest

from roomheat.plans import hourly_reports as J
from tests.oracle import assert_matches

CASES = [
    ("hourly_category_stats", False),
    ("category_day_summary", True),
    ("category_daily_trend", True),
    ("category_heat_by_day", False),
    ("weekly_category_report", False),
    ("share_of_day_heat", False),
    ("rank_hour_categories", True),
    ("slice_hourly", False),
    ("filter_busy_hours", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
def test_matches_sql(spark, sf01, name, ordered):
    df = getattr(J, name)(spark, sf01)
    assert_matches(df, sf01, getattr(J, name.upper() + "_SQL"), ordered)
