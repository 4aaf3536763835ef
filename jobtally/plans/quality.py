"""Quality jobs: rejected rows, repeated deliveries, unknown keys and stray event types."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from jobtally.functions.events import COUNTED_TYPES, loadable, loadable_cte
from jobtally.functions.timeuuid import TIMEUUID_TEXT
from jobtally.operators import quality as Q
from jobtally.plans.facts import hourly_facts, hourly_facts_sql
from jobtally.schemas import TRACKING_COLUMNS
from jobtally.session import prepare, run_dir
from jobtally.sources.tables import read_jobs, read_log, read_publishers

log = logging.getLogger(__name__)

BOTH = ("tracking", "tracking_next")


def invalid_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the first delivery that cannot be loaded, written to a quarantine table."""
    prepare(spark)
    rejects = Q.load_rejects(read_log(spark, data_dir))
    out = run_dir(spark, "quarantine")
    rejects.write.mode("overwrite").partitionBy("reason").parquet(out)
    return spark.read.schema(rejects.schema).parquet(out).select(*TRACKING_COLUMNS, "reason")


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return Q.duplicate_events(read_log(spark, data_dir, BOTH))


def tracking_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return Q.dedup_events(read_log(spark, data_dir, BOTH)).select(*TRACKING_COLUMNS)


def hourly_facts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table once every event is kept only once across both deliveries."""
    prepare(spark)
    kept = Q.dedup_events(read_log(spark, data_dir, BOTH)).select(*TRACKING_COLUMNS)
    return hourly_facts(kept, read_jobs(spark, data_dir))


def unknown_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return Q.unknown_job_events(loadable(read_log(spark, data_dir)), read_jobs(spark, data_dir))


def unknown_publisher_events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return Q.unknown_publisher_events(loadable(read_log(spark, data_dir)), read_publishers(spark, data_dir))


def event_type_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return Q.event_type_anomalies(read_log(spark, data_dir))


# Expected results as SQL (DuckDB).
_VALID = f"regexp_full_match(create_time, '{TIMEUUID_TEXT}')"
_TYPES = ", ".join(f"'{t}'" for t in COUNTED_TYPES)
_COLS = ", ".join(TRACKING_COLUMNS)
_ALL = "(SELECT * FROM tracking UNION ALL SELECT * FROM tracking_next)"

INVALID_EVENTS_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT {_COLS}, CASE WHEN NOT coalesce({_VALID}, false) THEN 'invalid_uuid'
  WHEN ts IS NULL THEN 'missing_ts'
  WHEN custom_track IS NULL OR custom_track NOT IN ({_TYPES}) THEN 'unknown_type' END AS reason
  FROM tracking) WHERE reason IS NOT NULL"""

DUPLICATE_EVENTS_SQL = f"""
WITH rows AS (SELECT lower(create_time) AS event_id, {_COLS}, count(*) AS n FROM {_ALL} GROUP BY ALL)
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, count(DISTINCT ts) AS distinct_ts,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_copies
FROM rows GROUP BY 1 HAVING sum(n) >= 2"""

TRACKING_DEDUP_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(create_time)
    ORDER BY ts ASC NULLS LAST, custom_track ASC NULLS FIRST, bid ASC NULLS FIRST, job_id ASC NULLS FIRST,
             publisher_id ASC NULLS FIRST, group_id ASC NULLS FIRST, campaign_id ASC NULLS FIRST,
             create_time) AS rn
  FROM {_ALL} WHERE {_VALID}) WHERE rn = 1"""

HOURLY_FACTS_DEDUP_SQL = (f"WITH tracking_kept AS ({TRACKING_DEDUP_SQL}), "
                          + hourly_facts_sql(("tracking_kept",)).strip()[len("WITH "):])

UNKNOWN_JOB_EVENTS_SQL = f"""WITH {loadable_cte(("tracking",))}
SELECT job_id, count(*) AS events, min(event_time) AS first_event, max(event_time) AS last_event
FROM loadable WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job) GROUP BY 1"""

UNKNOWN_PUBLISHER_EVENTS_SQL = f"""WITH {loadable_cte(("tracking",))}
SELECT publisher_id, count(*) AS events FROM loadable
WHERE publisher_id IS NOT NULL AND publisher_id NOT IN (SELECT id FROM master_publisher) GROUP BY 1"""

EVENT_TYPE_ANOMALIES_SQL = f"""
SELECT custom_track, count(*) AS events,
       lower(regexp_replace(custom_track, '^\\s+|\\s+$', '', 'g')) AS normalized,
       coalesce(lower(regexp_replace(custom_track, '^\\s+|\\s+$', '', 'g')) IN ({_TYPES}), false) AS would_match
FROM tracking WHERE custom_track IS NULL OR custom_track NOT IN ({_TYPES}) GROUP BY 1"""
