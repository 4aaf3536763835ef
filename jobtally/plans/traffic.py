"""Jobs over both log deliveries that look for traffic patterns (:mod:`jobtally.operators.traffic`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtally.functions.events import loadable_cte
from jobtally.operators import traffic as T
from jobtally.plans.reports import loadable_rows
from jobtally.sources.tables import read_jobs


def click_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Quick successions of clicks on one job from one publisher, to review before publishers are paid."""
    return T.click_bursts(loadable_rows(spark, data_dir), gap_seconds)


def publisher_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a publisher that normally sends traffic sent none."""
    return T.publisher_outages(loadable_rows(spark, data_dir))


def job_cohort_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How traffic and applications fade as job adverts age, per month of posting."""
    return T.job_cohort_performance(loadable_rows(spark, data_dir), read_jobs(spark, data_dir, with_extra=True))


# Expected results as SQL (DuckDB) over views named after the tables.
_L = f"WITH {loadable_cte()}"

CLICK_BURSTS_SQL = f"""{_L},
clicks AS (SELECT job_id, publisher_id, event_time AS t, max(coalesce(bid, 0)) AS bid FROM loadable
           WHERE custom_track = 'click' AND job_id IS NOT NULL AND publisher_id IS NOT NULL
           GROUP BY job_id, publisher_id, event_time, lower(create_time)),
marked AS (SELECT *, CASE WHEN t <= lag(t) OVER w + INTERVAL 300 SECOND THEN 0 ELSE 1 END AS begins
           FROM clicks WINDOW w AS (PARTITION BY job_id, publisher_id ORDER BY t)),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY job_id, publisher_id ORDER BY t) AS run FROM marked)
SELECT job_id, publisher_id, min(t) AS first_click, max(t) AS last_click, count(*) AS clicks,
       CAST(sum(bid) AS BIGINT) AS spend
FROM runs GROUP BY job_id, publisher_id, run HAVING count(*) > 1"""

PUBLISHER_OUTAGES_SQL = f"""{_L},
hourly AS (SELECT publisher_id, date_trunc('hour', event_time) AS h, count(*) AS n FROM loadable GROUP BY 1, 2)
SELECT p.publisher_id, l.h AS hour_start, sum(p.n) / 7.0 AS expected_events
FROM (SELECT DISTINCT h FROM hourly) l
JOIN hourly p ON p.h IN (l.h - INTERVAL 1 DAY, l.h - INTERVAL 2 DAY, l.h - INTERVAL 3 DAY, l.h - INTERVAL 4 DAY,
                         l.h - INTERVAL 5 DAY, l.h - INTERVAL 6 DAY, l.h - INTERVAL 7 DAY)
WHERE p.publisher_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hourly o WHERE o.publisher_id = p.publisher_id AND o.h = l.h)
GROUP BY 1, 2 HAVING count(*) = 7"""

JOB_COHORT_PERFORMANCE_SQL = f"""{_L},
posted AS (SELECT id, created_at AT TIME ZONE 'UTC' AS posted,
                  CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month
           FROM job WHERE created_at IS NOT NULL)
SELECT cohort_month, CAST(floor((epoch_us(event_time) - epoch_us(posted)) / 604800000000.0) AS BIGINT) AS age_weeks,
       (SELECT count(*) FROM posted q WHERE q.cohort_month = p.cohort_month) AS cohort_jobs,
       count(DISTINCT id) AS active_jobs, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track IN ('qualified', 'unqualified')) AS applications,
       CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT) AS spend
FROM loadable l JOIN posted p ON p.id = coalesce(l.job_id, 0) GROUP BY 1, 2"""
