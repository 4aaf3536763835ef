import pytest

from jobtally.operators import quality as Q
from jobtally.plans import quality as P
from jobtally.sources.tables import read_log
from tests.oracle import assert_same

CHECKS = ["invalid_events_quarantine", "duplicate_events", "tracking_dedup", "hourly_facts_dedup",
          "unknown_job_events", "unknown_publisher_events", "event_type_anomalies"]


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quality_matches_expected_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, data_dir), data_dir, getattr(P, name.upper() + "_SQL"))


def first_combined_after_a_shuffle(df):
    """Whether the innermost aggregation reads a shuffle rather than a whole split of the log."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_repeated_events_are_counted_in_portions(spark, small_dir):
    assert first_combined_after_a_shuffle(Q.duplicate_events(read_log(spark, small_dir, P.BOTH)))


def test_facts_without_repeats_keep_events_in_portions(spark, small_dir):
    assert first_combined_after_a_shuffle(P.hourly_facts_dedup(spark, small_dir))


def test_events_are_kept_once_in_portions(spark, small_dir):
    assert first_combined_after_a_shuffle(P.tracking_dedup(spark, small_dir))
