"""Estimate jobs over both deliveries: distinct counts, lag quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtally.functions.events import loadable_cte
from jobtally.operators import sketches as S
from jobtally.plans.reports import loadable_rows


def approx_distinct_jobs_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_distinct_jobs_per_publisher(loadable_rows(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_lag_quantiles(loadable_rows(spark, data_dir))


def approx_top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_top_publishers(loadable_rows(spark, data_dir))


def approx_distinct_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_distinct_events_daily(loadable_rows(spark, data_dir))


# Exact answers (DuckDB) that the estimates are checked against.
_L = f"WITH {loadable_cte()}"
EXACT_DISTINCT_JOBS_PER_PUBLISHER_SQL = f"""{_L}
SELECT coalesce(publisher_id, 0) AS publisher_id, event_date, count(DISTINCT coalesce(job_id, 0)) AS jobs
FROM loadable GROUP BY 1, 2"""
EXACT_LAGS_SQL = f"""{_L}
SELECT event_date, CAST(date_diff('second', event_time, strptime(ts, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS lag
FROM loadable"""
EXACT_PUBLISHER_CLICKS_SQL = f"""{_L}
SELECT coalesce(publisher_id, 0) AS publisher_id, count(*) AS clicks,
       sum(count(*)) OVER () AS total FROM loadable WHERE custom_track = 'click' GROUP BY 1"""
EXACT_DISTINCT_EVENTS_DAILY_SQL = f"""{_L}
SELECT event_date, count(*) AS loadable_rows, count(DISTINCT lower(create_time)) AS events
FROM loadable GROUP BY 1"""
