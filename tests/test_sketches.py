import bisect

import pytest

from jobtally.operators.sketches import approx_top_publishers
from jobtally.plans import sketches as P
from tests.oracle import duck, rows_of


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_jobs_within_bounds(spark, data_dir):
    got = {(r[0], r[1]): r[2] for r in rows_of(P.approx_distinct_jobs_per_publisher(spark, data_dir))}
    _, exact = duck(data_dir, P.EXACT_DISTINCT_JOBS_PER_PUBLISHER_SQL)
    assert len(got) == len(exact)
    for pub, day, n in exact:
        est = got[(pub, day.isoformat())]
        if n <= 20:
            assert est == n
        assert abs(est - n) <= 0.05 * n


def test_lag_quantiles_within_rank_error(spark, data_dir):
    got = {r[0]: r[1:] for r in rows_of(P.approx_lag_quantiles(spark, data_dir))}
    _, lags = duck(data_dir, P.EXACT_LAGS_SQL)
    by_day = {}
    for day, lag in lags:
        by_day.setdefault(day.isoformat(), []).append(lag)
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.9, 0.99), got[day]):
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            assert lo < hi, "estimate is not one of the day's lags"
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_publishers_report_heavy_hitters_only(spark, data_dir):
    got = dict(rows_of(P.approx_top_publishers(spark, data_dir)))
    _, exact = duck(data_dir, P.EXACT_PUBLISHER_CLICKS_SQL)
    for pub, clicks, total in exact:
        share = clicks / total
        if share > 0.02:
            assert pub in got
        if share < 0.015:
            assert pub not in got
        if pub in got:
            assert abs(got[pub] - clicks) <= 0.005 * total


def test_every_publisher_above_a_small_share_is_reported(spark):
    clicks = spark.range(3000).selectExpr("id % 300 AS publisher_id", "'click' AS custom_track")
    assert approx_top_publishers(clicks, report_share=0.003).count() == 300


def test_distinct_events_within_two_percent(spark, data_dir):
    got = {r[0]: r[1:] for r in rows_of(P.approx_distinct_events_daily(spark, data_dir))}
    _, exact = duck(data_dir, P.EXACT_DISTINCT_EVENTS_DAILY_SQL)
    assert len(got) == len(exact)
    for day, rows, events in exact:
        g_rows, g_est = got[day.isoformat()]
        assert g_rows == rows
        assert abs(g_est - events) <= 0.02 * events
