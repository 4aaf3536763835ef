"""What a new delivery changes in the fact table, and whether loads booked every event once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtally.functions.events import COUNTED_TYPES, click_bid, loadable, loadable_cte
from jobtally.functions.timeuuid import is_timeuuid, timeuuid_time_sql, timeuuid_to_timestamp
from jobtally.operators.enrich import attach_company
from jobtally.operators.funnel import funnel_hourly
from jobtally.plans.facts import read_facts
from jobtally.plans.incremental import BOTH, load_append
from jobtally.schemas import GRAIN
from jobtally.session import prepare, run_dir
from jobtally.sources.tables import read_jobs, read_log

# Measures of the change feed and the fact table's names for them.
FEED_MEASURES = {"clicks": "clicks", "conversions": "conversion", "qualified": "qualified_application",
                 "unqualified": "disqualified_application", "spend": "spend_hour"}


def fact_changes(facts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Facts that newly arrived events add or change, with their measures before and after.

    ``facts`` has one row per key; ``arrivals`` are loadable events not yet in it. Only the arrivals
    are aggregated, and each fact before the change meets their sums by its key.
    """
    added = funnel_hourly(arrivals, with_last_updated=True).select(
        *GRAIN, F.col("last_updated_time").alias("changed_at"),
        *[F.col(c).alias(f"_{name}") for name, c in FEED_MEASURES.items()])
    before = facts.select(*GRAIN, F.lit(True).alias("_known"),
                          *[F.col(c).alias(f"old_{name}") for name, c in FEED_MEASURES.items()])

    def after(name: str):
        old, new = F.col(f"old_{name}"), F.col(f"_{name}")
        return F.coalesce(old + new, old, new).alias(f"new_{name}")

    return added.join(before, GRAIN, "left").select(
        *GRAIN, F.when(F.col("_known"), "update").otherwise("insert").alias("change"), "changed_at",
        *[f"old_{name}" for name in FEED_MEASURES], *[after(name) for name in FEED_MEASURES])


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of the fact table of the first delivery when the second one arrives."""
    prepare(spark)
    first, second = (loadable(read_log(spark, data_dir, (name,))) for name in BOTH)
    feed = attach_company(fact_changes(funnel_hourly(first), second), read_jobs(spark, data_dir))
    return feed.select(*GRAIN, "company_id", "change", "changed_at",
                       *[f"{when}_{name}" for when in ("old", "new") for name in FEED_MEASURES])


def reconcile(log_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Events and click spend per event hour in the log and in the fact table, also where they agree.

    An event without a stored time is in the log, though no load can book it.
    """
    hour = ["dates", "hours"]
    events = (log_df.where(F.col("custom_track").isin(list(COUNTED_TYPES))).where(is_timeuuid("create_time"))
                    .withColumn("_time", timeuuid_to_timestamp("create_time", prevalidated=True)))
    stored = (events.groupBy(F.to_date("_time").alias("dates"), F.hour("_time").alias("hours"))
                    .agg(F.count(F.lit(1)).alias("log_events"), F.sum(click_bid()).alias("log_spend")))
    counts = [F.coalesce(F.col(c), F.lit(0)) for name, c in FEED_MEASURES.items() if name != "spend"]
    booked = facts.groupBy(*hour).agg(F.sum(sum(counts[1:], counts[0])).alias("warehouse_events"),
                                      F.sum("spend_hour").alias("warehouse_spend"))
    measures = ["log_events", "warehouse_events", "log_spend", "warehouse_spend"]
    return stored.join(booked, hour, "full").select(*hour, *measures).fillna(0, measures)


def log_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both deliveries with the fact table that one poll after each of them fills."""
    prepare(spark)
    table = run_dir(spark, "facts_polled")
    no_jobs = spark.createDataFrame([], "job_id bigint, company_id bigint")  # companies don't matter here
    for deliveries in (BOTH[:1], BOTH):
        load_append(spark, read_log(spark, data_dir, deliveries), no_jobs, table)
    return reconcile(read_log(spark, data_dir, BOTH), read_facts(spark, table, with_last_updated=True))


# Expected results as SQL (DuckDB) over views named after the tables.


def _measures(prefix: str, only: str) -> str:
    counts = ", ".join(f"nullif(count(*) FILTER (WHERE {only} AND custom_track = '{kind}'), 0) AS {prefix}_{name}"
                       for name, kind in (("clicks", "click"), ("conversions", "conversion"),
                                          ("qualified", "qualified"), ("unqualified", "unqualified")))
    return (f"{counts}, CAST(sum(coalesce(bid, 0)) FILTER (WHERE {only} AND custom_track = 'click') AS BIGINT) "
            f"AS {prefix}_spend")


FACT_CHANGE_FEED_SQL = f"""
WITH marked AS (SELECT *, false AS arrived FROM tracking UNION ALL SELECT *, true FROM tracking_next),
{loadable_cte(("marked",))},
keyed AS (SELECT *, coalesce(job_id, 0) AS job, coalesce(publisher_id, 0) AS publisher,
                 coalesce(campaign_id, 0) AS campaign, coalesce(group_id, 0) AS grp FROM loadable)
SELECT job AS job_id, event_date AS dates, CAST(hour(event_time) AS INTEGER) AS hours, publisher AS publisher_id,
       campaign AS campaign_id, grp AS group_id,
       (SELECT company_id FROM job j WHERE j.id = job) AS company_id,
       CASE WHEN bool_and(arrived) THEN 'insert' ELSE 'update' END AS change,
       max(strptime(ts, '%Y-%m-%d %H:%M:%S')) FILTER (WHERE arrived) AS changed_at,
       {_measures("old", "NOT arrived")}, {_measures("new", "true")}
FROM keyed GROUP BY 1, 2, 3, 4, 5, 6 HAVING bool_or(arrived)"""

LOG_WAREHOUSE_RECONCILIATION_SQL = f"""
WITH countable AS (
  SELECT *, {timeuuid_time_sql()} AS t, CASE WHEN custom_track = 'click' THEN coalesce(bid, 0) ELSE 0 END AS spend
  FROM (SELECT *, 1 AS delivery FROM tracking UNION ALL SELECT *, 2 FROM tracking_next)
  WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')),
booked AS (SELECT *, CASE WHEN ts IS NULL THEN 0 ELSE
    CAST(delivery = 1 AND ts >= '1998-01-01 23:59:59' AS INTEGER) +
    CAST(ts >= (SELECT max(ts) FROM countable WHERE delivery = 1 AND t IS NOT NULL) AS INTEGER) END AS times
  FROM countable WHERE t IS NOT NULL)
SELECT CAST(t AS DATE) AS dates, CAST(hour(t) AS INTEGER) AS hours, count(*) AS log_events,
       CAST(sum(times) AS BIGINT) AS warehouse_events, CAST(sum(spend) AS BIGINT) AS log_spend,
       CAST(sum(times * spend) AS BIGINT) AS warehouse_spend
FROM booked GROUP BY 1, 2"""
