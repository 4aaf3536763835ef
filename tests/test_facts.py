import pytest

from jobtally.plans.facts import HOURLY_FACTS_BATCH_SQL, hourly_facts_batch
from jobtally.schemas import FACT_COLUMNS
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_hourly_facts_batch_matches_expected_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(hourly_facts_batch(spark, data_dir), data_dir, HOURLY_FACTS_BATCH_SQL, FACT_COLUMNS)


def test_batch_reports_rows_left_out(spark, odd_dir):
    import json
    import os

    from jobtally.functions.timeuuid import is_timeuuid
    df = hourly_facts_batch(spark, odd_dir)
    folder = df.inputFiles()[0].split("/dates=")[0].removeprefix("file:")
    with open(os.path.join(folder, "_load_report.json")) as f:
        report = json.load(f)
    log_df = spark.read.parquet(f"{odd_dir}/tracking.parquet")
    candidates = log_df.where("ts IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')")
    assert report["candidate_rows"] == candidates.count()
    assert report["invalid_uuid_rows"] == candidates.where(~is_timeuuid("create_time")).count() > 0


def test_hot_job_aggregates_like_brute_force(spark):
    """A made-up log where one job holds a third of all rows, checked against plain Python."""
    import collections
    import datetime as dt
    import random

    from jobtally.functions.timeuuid import GREGORIAN_OFFSET_SECONDS
    from jobtally.plans.facts import hourly_facts
    from jobtally.schemas import TRACKING_SCHEMA

    rng = random.Random(5)
    start = dt.datetime(2026, 5, 4)
    rows = []
    for n in range(30_000):
        when = start + dt.timedelta(seconds=rng.randrange(3 * 86400))
        ticks = (int((when - dt.datetime(1970, 1, 1)).total_seconds()) + GREGORIAN_OFFSET_SECONDS) * 10_000_000
        uuid_text = "%08x-%04x-%04x-9000-%012x" % (ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF,
                                                   ((ticks >> 48) & 0x0FFF) | 0x1000, n)
        job = 7 if n % 3 == 0 else rng.choice([1, 2, 3, None])
        kind = rng.choice(["click", "click", "click", "conversion", "qualified", "unqualified", "view"])
        bid = rng.choice([0, 1, None])
        rows.append((uuid_text, when.strftime("%Y-%m-%d %H:%M:%S"), kind, bid, job, rng.choice([1, 2]), None, 5))
    jobs = spark.createDataFrame([(7, 70, 1, 1), (1, 10, 1, 1)], "job_id bigint, company_id bigint, campaign_id bigint, group_id bigint")
    got = {tuple(r[:7]): tuple(r[7:13]) for r in hourly_facts(spark.createDataFrame(rows, TRACKING_SCHEMA), jobs).collect()}

    acc = collections.defaultdict(lambda: collections.Counter())
    for uuid_text, ts, kind, bid, job, pub, group, campaign in rows:
        if kind == "view":
            continue
        when = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        key = (job or 0, when.date(), when.hour, pub, {7: 70, 1: 10}.get(job or 0), campaign, group or 0)
        acc[key][kind] += 1
        if kind == "click":
            acc[key]["spend"] += bid or 0
    want = {}
    for key, c in acc.items():
        clicks = c["click"] or None
        spend = c["spend"] if clicks else None
        want[key] = (c["unqualified"] or None, c["qualified"] or None, c["conversion"] or None, clicks,
                     spend / clicks if clicks else None, spend)
    assert got == want


def test_flagship_plan_shape(spark, small_dir):
    """One hash shuffle, a broadcast join, no Python operator, and filters pushed to the scan."""
    from jobtally.plans.facts import hourly_facts_frame
    plan = hourly_facts_frame(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Python" not in plan
    assert "PushedFilters: [IsNotNull(create_time), IsNotNull(ts), In(custom_track" in plan
