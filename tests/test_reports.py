import pytest

from jobtally.plans import reports as P
from tests.oracle import assert_same

REPORTS = ["daily_job_funnel", "publisher_daily_performance", "campaign_daily_spend",
           "company_daily_performance", "conversion_rate_by_publisher", "top_jobs_daily",
           "hour_of_day_profile", "funnel_daily_totals", "campaign_cumulative_spend",
           "job_clicks_moving_avg", "arrival_lag_stats", "late_rows_by_hour", "job_first_last_activity",
           "zero_bid_click_share", "dimension_mismatch_events", "job_traffic_share",
           "jobs_without_events", "group_daily_funnel", "publisher_funnel_rollup",
           "company_weekly_spend_share"]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_expected_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(P, name)(spark, data_dir)
    assert_same(df, data_dir, getattr(P, name.upper() + "_SQL"))
