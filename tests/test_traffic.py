import datetime as dt

import pytest

from jobtally.functions.events import loadable
from jobtally.operators import traffic as T
from jobtally.plans import traffic as P
from tests.oracle import assert_same
from tests.test_load_safety import uuid_at

TYPES = {"click_bursts": ["bigint", "bigint", "timestamp_ntz", "timestamp_ntz", "bigint", "bigint"],
         "publisher_outages": ["bigint", "timestamp_ntz", "double"],
         "job_cohort_performance": ["date"] + 6 * ["bigint"]}
LOG_SCHEMA = "create_time string, ts string, custom_track string, bid long, job_id long, publisher_id long"


@pytest.mark.parametrize("name", TYPES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_expected_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    found = getattr(P, name)(spark, data_dir)
    assert [kind for _, kind in found.dtypes] == TYPES[name]
    assert_same(found, data_dir, getattr(P, name.upper() + "_SQL"))


def events(spark, rows):
    """Made-up log rows from ``time, type, bid, job, publisher[, copy of event]``."""
    made = [(uuid_at(r[0], r[5] if len(r) > 5 else k + 100), r[0], *r[1:5]) for k, r in enumerate(rows)]
    return loadable(spark.createDataFrame(made, LOG_SCHEMA))


def test_bursts_cross_midnight_and_count_copies_once(spark):
    rows = [("2026-05-04 23:58:00", "click", 1, 1, 1), ("2026-05-05 00:03:00", "click", None, 1, 1, 7),
            ("2026-05-05 00:03:00", "click", 2, 1, 1, 7), ("2026-05-05 00:08:01", "click", 5, 1, 1),
            ("2026-05-05 00:04:00", "click", 5, 1, 2), ("2026-05-05 00:04:00", "click", 5, 1, None)]
    assert [tuple(r) for r in T.click_bursts(events(spark, rows)).collect()] == [
        (1, 1, dt.datetime(2026, 5, 4, 23, 58), dt.datetime(2026, 5, 5, 0, 3), 2, 3)]


def test_outage_needs_seven_days_before_and_a_running_log(spark):
    days = [(f"2026-05-{d:02} 10:30:00", "click", 1, 1, p) for d in range(1, 8) for p in (1, 2)]
    rows = days + [("2026-05-01 10:31:00", "view", 1, 1, 1), ("2026-05-01 10:32:00", "qualified", 1, 1, 1)]
    assert T.publisher_outages(events(spark, rows)).count() == 0  # nobody sent anything on the eighth day
    rows.append(("2026-05-08 10:00:00", "click", 1, 1, None))
    found = {tuple(r) for r in T.publisher_outages(events(spark, rows)).collect()}
    assert found == {(1, dt.datetime(2026, 5, 8, 10), 8 / 7), (2, dt.datetime(2026, 5, 8, 10), 1.0)}


def test_cohort_ages_round_down(spark):
    jobs = spark.sql("SELECT 1L AS job_id, TIMESTAMP '2026-05-08 10:00:00' AS created_at UNION ALL "
                     "SELECT 2L, TIMESTAMP '2026-05-31 23:00:00' UNION ALL SELECT 3L, NULL")
    rows = [("2026-05-08 09:59:59", "click", None, 1, 1), ("2026-05-08 10:00:00", "qualified", 4, 1, 1),
            ("2026-05-15 10:00:00", "click", 3, 1, 1), ("2026-05-15 10:00:00", "click", 3, 3, 1)]
    may = dt.date(2026, 5, 1)
    assert {tuple(r) for r in T.job_cohort_performance(events(spark, rows), jobs).collect()} == {
        (may, -1, 2, 1, 1, 0, 0), (may, 0, 2, 1, 0, 1, 0), (may, 1, 2, 1, 1, 0, 3)}
