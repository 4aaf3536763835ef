import pytest
from pyspark.sql import functions as F

from jobtally.functions.events import loadable
from jobtally.operators.funnel import funnel_hourly
from jobtally.plans import changes
from jobtally.schemas import GRAIN
from jobtally.sources.tables import read_log
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("make, sql", [(changes.fact_change_feed, changes.FACT_CHANGE_FEED_SQL),
                                       (changes.log_warehouse_reconciliation, changes.LOG_WAREHOUSE_RECONCILIATION_SQL),
                                       ])
def test_job_matches_expected_sql(spark, request, which, make, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(make(spark, data_dir), data_dir, sql)


def test_feed_applied_to_old_facts_gives_new_ones(spark, odd_dir):
    feed = changes.fact_change_feed(spark, odd_dir).where("change = 'update' OR old_clicks IS NULL")
    old = funnel_hourly(loadable(read_log(spark, odd_dir)))
    new = funnel_hourly(loadable(read_log(spark, odd_dir, ("tracking", "tracking_next"))))
    names = list(changes.FEED_MEASURES.values())
    applied = old.join(feed, GRAIN, "left_anti").select(*GRAIN, *names).unionByName(
        feed.select(*GRAIN, *[F.col(f"new_{k}").alias(c) for k, c in changes.FEED_MEASURES.items()]))
    want = new.select(*GRAIN, *names)
    assert applied.exceptAll(want).count() == 0 and want.exceptAll(applied).count() == 0
