"""Report jobs over both log deliveries (and the dimensions where needed).

Each job reads the tables from a data folder, keeps the loadable rows (stored
time present, counted type, valid version-1 UUID) and runs one report from
:mod:`jobtally.operators.reports`. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables; tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtally.functions.events import loadable, loadable_cte
from jobtally.operators import reports as R
from jobtally.session import prepare
from jobtally.sources.tables import read_jobs, read_log

BOTH = ("tracking", "tracking_next")


def loadable_rows(spark: SparkSession, data_dir: str, tables=BOTH) -> DataFrame:
    """Loadable rows of the given deliveries, with event_time and event_date."""
    prepare(spark)
    return loadable(read_log(spark, data_dir, tables))


def daily_job_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_job_funnel(loadable_rows(spark, data_dir))


def publisher_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.publisher_daily_performance(loadable_rows(spark, data_dir))


def campaign_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.campaign_daily_spend(loadable_rows(spark, data_dir))


def company_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.company_daily_performance(loadable_rows(spark, data_dir), read_jobs(spark, data_dir))


def conversion_rate_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.conversion_rate_by_publisher(loadable_rows(spark, data_dir))


def top_jobs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_jobs_daily(loadable_rows(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hour_of_day_profile(loadable_rows(spark, data_dir))


def funnel_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.funnel_daily_totals(loadable_rows(spark, data_dir))


def campaign_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.campaign_cumulative_spend(loadable_rows(spark, data_dir))


def job_clicks_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.job_clicks_moving_avg(loadable_rows(spark, data_dir))


def arrival_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.arrival_lag_stats(loadable_rows(spark, data_dir))


def late_rows_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_rows_by_hour(loadable_rows(spark, data_dir))


def job_first_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.job_first_last_activity(loadable_rows(spark, data_dir))


def zero_bid_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zero_bid_click_share(loadable_rows(spark, data_dir))


def dimension_mismatch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dimension_mismatch_events(loadable_rows(spark, data_dir), read_jobs(spark, data_dir))


def job_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.job_traffic_share(loadable_rows(spark, data_dir))


def jobs_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.jobs_without_events(loadable_rows(spark, data_dir), read_jobs(spark, data_dir, with_extra=True))


def group_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.group_daily_funnel(loadable_rows(spark, data_dir))


def publisher_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.publisher_funnel_rollup(loadable_rows(spark, data_dir))


def company_weekly_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.company_weekly_spend_share(loadable_rows(spark, data_dir), read_jobs(spark, data_dir))


# Expected results as SQL (DuckDB) for each report, over views named after the tables.
_L = f"WITH {loadable_cte(BOTH)}"
_COUNTS = ("count(*) FILTER (WHERE custom_track = 'click') AS clicks, "
           "count(*) FILTER (WHERE custom_track = 'conversion') AS conversions, "
           "count(*) FILTER (WHERE custom_track = 'qualified') AS qualified, "
           "count(*) FILTER (WHERE custom_track = 'unqualified') AS unqualified")
_SPEND = "CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT)"
_LAG = "CAST(date_diff('second', event_time, strptime(ts, '%Y-%m-%d %H:%M:%S')) AS BIGINT)"

DAILY_JOB_FUNNEL_SQL = f"""{_L}
SELECT coalesce(job_id, 0) AS job_id, event_date, {_COUNTS}, {_SPEND} AS spend,
       count(*) FILTER (WHERE custom_track = 'conversion')
         / nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS conversion_rate
FROM loadable GROUP BY 1, 2"""

PUBLISHER_DAILY_PERFORMANCE_SQL = f"""{_L}
SELECT coalesce(publisher_id, 0) AS publisher_id, event_date,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks, {_SPEND} AS spend,
       count(*) FILTER (WHERE custom_track IN ('qualified', 'unqualified')) AS applications,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(DISTINCT coalesce(job_id, 0)) AS distinct_jobs
FROM loadable GROUP BY 1, 2"""

CAMPAIGN_DAILY_SPEND_SQL = f"""{_L}
SELECT coalesce(campaign_id, 0) AS campaign_id, event_date, count(*) AS clicks,
       CAST(sum(coalesce(bid, 0)) AS BIGINT) AS spend, sum(coalesce(bid, 0)) / count(*) AS avg_bid
FROM loadable WHERE custom_track = 'click' GROUP BY 1, 2"""

COMPANY_DAILY_PERFORMANCE_SQL = f"""{_L}
SELECT j.company_id, event_date, {_COUNTS}, {_SPEND} AS spend, count(DISTINCT l.job_id) AS active_jobs
FROM loadable l LEFT JOIN job j ON j.id = l.job_id GROUP BY 1, 2"""

CONVERSION_RATE_BY_PUBLISHER_SQL = f"""{_L}
SELECT coalesce(publisher_id, 0) AS publisher_id,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'conversion')
         / nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS conversion_rate,
       count(*) FILTER (WHERE custom_track = 'qualified')
         / nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS qualified_rate
FROM loadable GROUP BY 1"""

TOP_JOBS_DAILY_SQL = f"""{_L},
per_job AS (SELECT event_date, coalesce(job_id, 0) AS job_id, count(*) AS clicks
            FROM loadable WHERE custom_track = 'click' GROUP BY 1, 2),
ranked AS (SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date
                  ORDER BY clicks DESC, job_id) AS INTEGER) AS rank, job_id, clicks FROM per_job)
SELECT * FROM ranked WHERE rank <= 10"""

HOUR_OF_DAY_PROFILE_SQL = f"""{_L},
per_hour AS (SELECT CAST(hour(event_time) AS INTEGER) AS hours, custom_track, count(*) AS events
             FROM loadable GROUP BY 1, 2)
SELECT hours, custom_track, events, events / sum(events) OVER (PARTITION BY custom_track) AS share
FROM per_hour"""

FUNNEL_DAILY_TOTALS_SQL = f"""{_L}
SELECT event_date, {_COUNTS}, {_SPEND} AS spend, count(*) AS events FROM loadable GROUP BY 1"""

CAMPAIGN_CUMULATIVE_SPEND_SQL = f"""{_L},
daily AS (SELECT coalesce(campaign_id, 0) AS campaign_id, event_date,
                 CAST(sum(coalesce(bid, 0)) AS BIGINT) AS daily_spend
          FROM loadable WHERE custom_track = 'click' GROUP BY 1, 2)
SELECT campaign_id, event_date, daily_spend,
       CAST(sum(daily_spend) OVER (PARTITION BY campaign_id ORDER BY event_date) AS BIGINT) AS cumulative_spend
FROM daily"""

JOB_CLICKS_MOVING_AVG_SQL = f"""{_L},
hourly AS (SELECT coalesce(job_id, 0) AS job_id, date_trunc('hour', event_time) AS hour_start, count(*) AS clicks
           FROM loadable WHERE custom_track = 'click' GROUP BY 1, 2)
SELECT h.job_id, h.hour_start, h.clicks,
       (SELECT sum(p.clicks) FROM hourly p WHERE p.job_id = h.job_id
          AND p.hour_start > h.hour_start - INTERVAL 24 HOUR AND p.hour_start <= h.hour_start) / 24.0 AS avg_24h
FROM hourly h"""

ARRIVAL_LAG_STATS_SQL = f"""{_L},
lagged AS (SELECT event_date, {_LAG} AS lag_seconds FROM loadable)
SELECT event_date, count(*) AS events, avg(lag_seconds) AS avg_lag_seconds, max(lag_seconds) AS max_lag_seconds,
       count(*) FILTER (WHERE lag_seconds > 60) AS late_events,
       count(*) FILTER (WHERE lag_seconds < 0) AS early_events
FROM lagged GROUP BY 1"""

LATE_ROWS_BY_HOUR_SQL = f"""{_L},
marked AS (SELECT date_trunc('hour', event_time) AS hour_start,
                  strptime(ts, '%Y-%m-%d %H:%M:%S') AS stored_at FROM loadable)
SELECT hour_start, count(*) AS late_events, max(stored_at) AS last_arrival
FROM marked WHERE stored_at >= hour_start + INTERVAL 2 HOUR GROUP BY 1"""

JOB_FIRST_LAST_ACTIVITY_SQL = f"""{_L}
SELECT coalesce(job_id, 0) AS job_id, min(event_time) AS first_event, max(event_time) AS last_event,
       count(*) AS events, count(DISTINCT event_date) AS active_days
FROM loadable GROUP BY 1"""

ZERO_BID_CLICK_SHARE_SQL = f"""{_L}
SELECT coalesce(publisher_id, 0) AS publisher_id, count(*) AS clicks,
       count(*) FILTER (WHERE coalesce(bid, 0) = 0) AS free_clicks,
       count(*) FILTER (WHERE coalesce(bid, 0) = 0) / count(*) AS free_share
FROM loadable WHERE custom_track = 'click' GROUP BY 1"""

DIMENSION_MISMATCH_EVENTS_SQL = f"""{_L}
SELECT l.job_id, count(*) AS events,
       count(*) FILTER (WHERE l.campaign_id IS DISTINCT FROM j.campaign_id) AS campaign_mismatch,
       count(*) FILTER (WHERE l.group_id IS DISTINCT FROM j.group_id) AS group_mismatch
FROM loadable l JOIN job j ON j.id = l.job_id GROUP BY 1"""

JOB_TRAFFIC_SHARE_SQL = f"""{_L},
per_job AS (SELECT coalesce(job_id, 0) AS job_id, count(*) AS events FROM loadable GROUP BY 1),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY events DESC, job_id) AS INTEGER) AS rank, job_id, events,
                  events / sum(events) OVER () AS share FROM per_job)
SELECT * FROM ranked WHERE rank <= 20"""

JOBS_WITHOUT_EVENTS_SQL = f"""{_L}
SELECT id AS job_id, company_id, created_at FROM job
WHERE id NOT IN (SELECT job_id FROM loadable WHERE job_id IS NOT NULL)"""

GROUP_DAILY_FUNNEL_SQL = f"""{_L}
SELECT coalesce(group_id, 0) AS group_id, event_date, {_COUNTS}, {_SPEND} AS spend FROM loadable GROUP BY 1, 2"""

PUBLISHER_FUNNEL_ROLLUP_SQL = f"""{_L}
SELECT CASE grouping(publisher_id, event_date) WHEN 0 THEN 'day' WHEN 1 THEN 'publisher' ELSE 'all' END AS level,
       publisher_id, event_date, {_COUNTS}, {_SPEND} AS spend
FROM (SELECT coalesce(publisher_id, 0) AS publisher_id, event_date, custom_track, bid FROM loadable)
GROUP BY ROLLUP (publisher_id, event_date)"""

COMPANY_WEEKLY_SPEND_SHARE_SQL = f"""{_L},
weekly AS (SELECT j.company_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
                  CAST(sum(coalesce(bid, 0)) AS BIGINT) AS spend
           FROM loadable l LEFT JOIN job j ON j.id = l.job_id
           WHERE custom_track = 'click' GROUP BY 1, 2),
shaped AS (SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY week_start), 0) AS share,
                  lag(spend) OVER (PARTITION BY company_id ORDER BY week_start) AS prev,
                  lag(week_start) OVER (PARTITION BY company_id ORDER BY week_start) AS prev_week
           FROM weekly)
SELECT company_id, week_start, spend, share,
       CASE WHEN prev_week = week_start - INTERVAL 7 DAY THEN spend - prev END AS change
FROM shaped"""
