import pytest

from jobtally.plans import streams as P
from tests.oracle import assert_same

STREAMS = ["hourly_facts_stream", "stream_publisher_hourly_clicks", "stream_campaign_sliding_spend",
           "stream_dedup_tracking", "stream_quarantine_invalid", "stream_late_event_alerts"]


@pytest.mark.parametrize("name", STREAMS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_sink_matches_expected_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, data_dir), data_dir, getattr(P, name.upper() + "_SQL"))


def test_facts_stream_over_a_log_folder(spark, small_dir, tmp_path):
    from jobtally.plans.facts import hourly_facts_sql
    from jobtally.sources.tables import read_jobs, read_log
    from jobtally.streaming.common import deliver_and_run
    from jobtally.streaming.facts_stream import read_streamed_facts, start_hourly_facts_stream
    root = str(tmp_path)
    deliveries = [read_log(spark, small_dir, (t,)) for t in ("tracking", "tracking_next")]
    deliver_and_run(spark, deliveries, f"{root}/log",
                    lambda: start_hourly_facts_stream(spark, f"{root}/log", lambda: read_jobs(spark, small_dir),
                                                      f"{root}/facts", f"{root}/ck"))
    assert_same(read_streamed_facts(spark, f"{root}/facts"), small_dir,
                hourly_facts_sql(("tracking", "tracking_next")))


def test_repeated_batch_of_late_alerts_changes_nothing(spark, small_dir, tmp_path):
    from jobtally.sources.tables import read_log
    from jobtally.streaming.late_alerts import read_alerts, record_batch
    first, second = (read_log(spark, small_dir, (t,)) for t in ("tracking", "tracking_next"))
    record_batch(first, 0, str(tmp_path))
    record_batch(first, 0, str(tmp_path))
    record_batch(second.limit(0), 1, str(tmp_path))
    found = sorted(tuple(r) for r in read_alerts(spark, str(tmp_path)).collect())
    assert found[0][1] > 0 and [r[2] for r in found] == [0, 0] and found[1] == (1, 0, 0)


def test_clicks_of_touched_days_are_found_without_a_shuffle(spark, small_dir):
    from jobtally.functions.events import loadable
    from jobtally.sources.tables import read_log
    from jobtally.streaming.budgets import DAY, clicks_of
    clicks = loadable(read_log(spark, small_dir))
    touched = clicks.where("event_date = DATE '2026-05-20'").select(*DAY).distinct()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the sizes were unknown
    try:
        plan = clicks_of(clicks, touched, touched.count())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
