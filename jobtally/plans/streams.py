"""Streaming jobs run over the two stored deliveries.

Each job lands the first delivery in a fresh log folder, runs the stream
until it has caught up and stops it; then lands the second delivery and
restarts the stream from its checkpoint. The result is the sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtally.functions.events import loadable_cte
from jobtally.functions.timeuuid import TIMEUUID_TEXT
from jobtally.plans.facts import hourly_facts_sql
from jobtally.plans.quality import INVALID_EVENTS_QUARANTINE_SQL
from jobtally.schemas import TRACKING_COLUMNS
from jobtally.session import prepare, run_dir
from jobtally.sources.tables import read_jobs, read_log
from jobtally.streaming.budgets import pause_table, start_budget_pauses
from jobtally.streaming.common import deliver_and_run
from jobtally.streaming.dedup_stream import DEDUP_COLUMNS, start_dedup_stream
from jobtally.streaming.facts_stream import read_streamed_facts, start_hourly_facts_stream
from jobtally.streaming.late_alerts import read_alerts, start_late_alerts
from jobtally.streaming.quarantine_stream import start_quarantine_stream
from jobtally.streaming.windows import start_windowed_clicks, window_sums

DELIVERIES = ("tracking", "tracking_next")


def _deliveries(spark: SparkSession, data_dir: str):
    return [read_log(spark, data_dir, (t,)) for t in DELIVERIES]


def hourly_facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    root = run_dir(spark, "facts_stream")
    deliver_and_run(spark, _deliveries(spark, data_dir), f"{root}/log",
                    lambda: start_hourly_facts_stream(spark, f"{root}/log", lambda: read_jobs(spark, data_dir),
                                                      f"{root}/facts", f"{root}/checkpoint"))
    return read_streamed_facts(spark, f"{root}/facts")


def stream_publisher_hourly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    root = run_dir(spark, "publisher_clicks_stream")
    deliver_and_run(spark, _deliveries(spark, data_dir), f"{root}/log",
                    lambda: start_windowed_clicks(spark, f"{root}/log", f"{root}/out", f"{root}/checkpoint",
                                                  "publisher_id", "1 hour"))
    return window_sums(spark, f"{root}/out", "publisher_id").read()


def stream_campaign_sliding_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    root = run_dir(spark, "campaign_sliding_stream")
    deliver_and_run(spark, _deliveries(spark, data_dir), f"{root}/log",
                    lambda: start_windowed_clicks(spark, f"{root}/log", f"{root}/out", f"{root}/checkpoint",
                                                  "campaign_id", "1 hour", "15 minutes"))
    return window_sums(spark, f"{root}/out", "campaign_id").read()


def stream_dedup_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    root = run_dir(spark, "dedup_stream")
    deliver_and_run(spark, _deliveries(spark, data_dir), f"{root}/log",
                    lambda: start_dedup_stream(spark, f"{root}/log", f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").select(*DEDUP_COLUMNS)


def stream_quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    root = run_dir(spark, "quarantine_stream")
    deliver_and_run(spark, _deliveries(spark, data_dir), f"{root}/log",
                    lambda: start_quarantine_stream(spark, f"{root}/log", f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").select(*TRACKING_COLUMNS, "reason")


def stream_late_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch, its events and those whose hour an earlier micro-batch had published."""
    prepare(spark)
    root = run_dir(spark, "late_alerts_stream")
    deliver_and_run(spark, _deliveries(spark, data_dir), f"{root}/log",
                    lambda: start_late_alerts(spark, f"{root}/log", f"{root}/out", f"{root}/checkpoint"))
    return read_alerts(spark, f"{root}/out")


def stream_budget_pauses(spark: SparkSession, data_dir: str, budget: int = 10) -> DataFrame:
    """Campaigns and days whose budget is used up, since when, and what clicks cost after that."""
    prepare(spark)
    root = run_dir(spark, "budget_stream")
    deliver_and_run(spark, _deliveries(spark, data_dir), f"{root}/log",
                    lambda: start_budget_pauses(spark, f"{root}/log", f"{root}/out", f"{root}/checkpoint", budget))
    return pause_table(spark, f"{root}/out").read()


# Expected results as SQL (DuckDB) for the streams' final sinks.
_L = f"WITH {loadable_cte(DELIVERIES)}"
_COLS = ", ".join(TRACKING_COLUMNS)

HOURLY_FACTS_STREAM_SQL = hourly_facts_sql(DELIVERIES)

STREAM_PUBLISHER_HOURLY_CLICKS_SQL = f"""{_L}
SELECT coalesce(publisher_id, 0) AS publisher_id, date_trunc('hour', event_time) AS window_start,
       count(*) AS clicks, CAST(sum(coalesce(bid, 0)) AS BIGINT) AS spend
FROM loadable WHERE custom_track = 'click' GROUP BY 1, 2"""

STREAM_CAMPAIGN_SLIDING_SPEND_SQL = f"""{_L},
quarters AS (SELECT coalesce(campaign_id, 0) AS campaign_id, coalesce(bid, 0) AS bid,
                    time_bucket(INTERVAL 15 MINUTE, event_time) AS q FROM loadable WHERE custom_track = 'click')
SELECT campaign_id, q - k * INTERVAL 15 MINUTE AS window_start, count(*) AS clicks,
       CAST(sum(bid) AS BIGINT) AS spend
FROM quarters, (SELECT unnest([0, 1, 2, 3]) AS k) GROUP BY 1, 2"""

STREAM_DEDUP_TRACKING_SQL = f"""
SELECT lower(create_time) AS event_id, {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(create_time)
    ORDER BY delivery, ts ASC NULLS LAST, custom_track ASC NULLS FIRST, bid ASC NULLS FIRST,
             job_id ASC NULLS FIRST, publisher_id ASC NULLS FIRST, group_id ASC NULLS FIRST,
             campaign_id ASC NULLS FIRST, create_time) AS rn
  FROM (SELECT *, 0 AS delivery FROM tracking UNION ALL SELECT *, 1 AS delivery FROM tracking_next)
  WHERE regexp_full_match(create_time, '{TIMEUUID_TEXT}')) WHERE rn = 1"""

STREAM_QUARANTINE_INVALID_SQL = (INVALID_EVENTS_QUARANTINE_SQL
                                 .replace("FROM tracking)", "FROM (SELECT * FROM tracking UNION ALL "
                                                            "SELECT * FROM tracking_next))"))

STREAM_LATE_EVENT_ALERTS_SQL = f"""
WITH marked AS (SELECT *, 0 AS batch FROM tracking UNION ALL SELECT *, 1 FROM tracking_next),
{loadable_cte(("marked",))},
hourly AS (SELECT batch, date_trunc('hour', event_time) AS h, count(*) AS n FROM loadable GROUP BY 1, 2)
SELECT CAST(b.batch AS BIGINT) AS batch, CAST(coalesce(sum(n), 0) AS BIGINT) AS events,
       CAST(coalesce(sum(n) FILTER (WHERE b.batch = 1 AND h IN (SELECT h FROM hourly WHERE batch = 0)), 0) AS BIGINT)
         AS late_events
FROM (VALUES (0), (1)) b(batch) LEFT JOIN hourly USING (batch) GROUP BY 1"""

STREAM_BUDGET_PAUSES_SQL = f"""{_L},
clicks AS (SELECT campaign_id, event_date, event_time, min(CAST(ts AS TIMESTAMP)) AS stored, max(coalesce(bid, 0)) AS bid
           FROM loadable WHERE custom_track = 'click' AND campaign_id IS NOT NULL GROUP BY 1, 2, 3, lower(create_time)),
spent AS (SELECT *, sum(bid) OVER (PARTITION BY campaign_id, event_date ORDER BY stored) AS so_far FROM clicks),
paused AS (SELECT campaign_id, event_date, min(stored) AS paused_at FROM spent WHERE so_far >= 10 GROUP BY 1, 2)
SELECT campaign_id, event_date, paused_at, CAST(sum(bid) AS BIGINT) AS spend,
       CAST(coalesce(sum(bid) FILTER (WHERE event_time > paused_at), 0) AS BIGINT) AS overspend
FROM clicks JOIN paused USING (campaign_id, event_date) GROUP BY 1, 2, 3"""
