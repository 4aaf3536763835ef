"""The hourly fact table in batch.

Plan: one Parquet scan of the log with the cheap filters pushed to the
reader (``ts IS NOT NULL``, ``custom_track IN (...)``), the UUID time
decoded as a native expression, one hash aggregation at the fact grain,
and a join with (job_id, company_id), by broadcast if that is small. That is one shuffle
and no Python operator.
"""

from __future__ import annotations

import json
import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobtally.functions.events import COUNTED_TYPES, loadable_cte
from jobtally.functions.timeuuid import is_timeuuid, timeuuid_to_timestamp
from jobtally.operators.enrich import attach_company
from jobtally.operators.funnel import funnel_hourly
from jobtally.schemas import FACT_COLUMNS, FACT_SCHEMA, LOADED_FACT_COLUMNS, LOADED_FACT_SCHEMA
from jobtally.session import path_exists, prepare, run_dir, write_small_file
from jobtally.sources.buckets import store_by_job
from jobtally.sources.tables import read_jobs, read_log

log = logging.getLogger(__name__)


def hourly_facts_sql(tables=("tracking",), with_last_updated: bool = False) -> str:
    """Expected results as SQL (DuckDB) for the fact table over the given log views."""
    extra = ", CAST(max_ts AS TIMESTAMP) AS last_updated_time" if with_last_updated else ""
    return f"""
WITH {loadable_cte(tables)},
keyed AS (
  SELECT coalesce(job_id, 0) AS job_id, event_date AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
         coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
         coalesce(group_id, 0) AS group_id, custom_track, bid, ts
  FROM loadable),
agg AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         nullif(count(*) FILTER (WHERE custom_track = 'unqualified'), 0) AS disqualified_application,
         nullif(count(*) FILTER (WHERE custom_track = 'qualified'), 0) AS qualified_application,
         nullif(count(*) FILTER (WHERE custom_track = 'conversion'), 0) AS conversion,
         nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS clicks,
         CAST(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click') AS BIGINT) AS spend_hour,
         max(try_strptime(ts, '%Y-%m-%d %H:%M:%S')) AS max_ts
  FROM keyed GROUP BY ALL)
SELECT a.job_id, dates, hours, publisher_id, j.company_id, a.campaign_id, a.group_id,
       disqualified_application, qualified_application, conversion, clicks,
       CAST(spend_hour AS DOUBLE) / clicks AS bid_set, spend_hour, 'Cassandra' AS sources{extra}
FROM agg a LEFT JOIN job j ON j.id = a.job_id
"""


# Expected results as SQL for the batch fact table over the first delivery.
HOURLY_FACTS_BATCH_SQL = hourly_facts_sql(("tracking",))

# Lineage label written on every fact row: the store the events came from.
SOURCE_LABEL = "Cassandra"


def candidate_rows(log_df: DataFrame) -> DataFrame:
    """Rows the load considers: stored time present and a counted event type."""
    return (log_df.where(F.col("ts").isNotNull())
                  .where(F.col("custom_track").isin(list(COUNTED_TYPES))))


def decode_and_screen(candidates: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Decode event times and drop rows whose create_time is not a version-1 UUID.

    With an ``observation``, the number of dropped rows is reported as the
    metric ``invalid_uuid_rows`` while the same scan runs, with no second pass.
    """
    flagged = candidates.withColumn("_valid", is_timeuuid("create_time"))
    if observation is not None:
        flagged = flagged.observe(
            observation, F.count(F.when(~F.col("_valid"), F.lit(1))).alias("invalid_uuid_rows"),
            F.count(F.lit(1)).alias("candidate_rows"))
    return (flagged.where(F.col("_valid")).drop("_valid")
                   .withColumn("event_time", timeuuid_to_timestamp("create_time", prevalidated=True)))


def hourly_facts(log_df: DataFrame, jobs: DataFrame, source_label: str = SOURCE_LABEL,
                 with_last_updated: bool = False, observation: Observation | None = None,
                 only_hours: DataFrame | None = None) -> DataFrame:
    """The fact table from a log and the job dimension, in published column order.

    ``only_hours`` (columns dates, hours; small) keeps just the events of
    those event hours, before anything is shuffled.
    """
    events = decode_and_screen(candidate_rows(log_df), observation)
    if only_hours is not None:
        events = (events.withColumn("_d", F.to_date("event_time")).withColumn("_h", F.hour("event_time"))
                        .join(only_hours.select(F.col("dates").alias("_d"), F.col("hours").alias("_h")),
                              ["_d", "_h"], "left_semi")
                        .drop("_d", "_h"))
    measures = funnel_hourly(events, with_last_updated=with_last_updated)
    enriched = attach_company(measures, jobs).withColumn("sources", F.lit(source_label))
    cols = LOADED_FACT_COLUMNS if with_last_updated else FACT_COLUMNS
    return enriched.select(*cols)


def write_facts(facts: DataFrame, path: str, partition_by=("dates",), mode: str = "overwrite") -> None:
    """Write a fact table as Parquet partitioned by event date (and hour when asked).

    The rebalance hint lets the adaptive executor merge small and split large
    output partitions, so each date gets a few well-sized files.
    """
    (facts.hint("rebalance", *partition_by)
          .write.mode(mode).partitionBy(*partition_by).parquet(path))


def read_facts(spark: SparkSession, path: str, with_last_updated: bool = False) -> DataFrame:
    """A stored fact table in published column order, partition columns typed.

    A table that no load has written yet is empty.
    """
    schema = LOADED_FACT_SCHEMA if with_last_updated else FACT_SCHEMA
    cols = LOADED_FACT_COLUMNS if with_last_updated else FACT_COLUMNS
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*cols)
    return spark.read.schema(schema).parquet(path).select(*cols)


def hourly_facts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the whole log into the hourly fact table, stored partitioned by date.

    Rows with a counted type and a stored time but an invalid create_time are
    left out and counted in the same scan; the count is logged and written
    beside the table as ``_load_report.json``.
    """
    prepare(spark)
    observation = Observation("invalid_create_time")
    facts = hourly_facts(read_log(spark, data_dir), read_jobs(spark, data_dir), observation=observation)
    out = run_dir(spark, "hourly_facts")
    write_facts(facts, out)
    try:
        metrics = observation.get
    except Py4JJavaError:  # Spark has no metrics where no row came by
        metrics = {"invalid_uuid_rows": 0, "candidate_rows": 0}
    report = {"invalid_uuid_rows": metrics.get("invalid_uuid_rows"),
              "candidate_rows": metrics.get("candidate_rows")}
    write_small_file(spark, f"{out}/_load_report.json", json.dumps(report) + "\n")
    log.warning("hourly facts: %s of %s candidate rows left out for an invalid create_time",
                report["invalid_uuid_rows"], report["candidate_rows"])
    return read_facts(spark, out)


def refreshed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact history with each job's present company, for when jobs have changed hands.

    Facts and jobs lie in buckets by job, so the history is neither counted again nor shuffled.
    """
    prepare(spark)
    folder = run_dir(spark, "facts_by_job")
    name, jobs = folder.rsplit("-", 1)[1], read_jobs(spark, data_dir)
    facts = store_by_job(hourly_facts(read_log(spark, data_dir), jobs).drop("company_id"), f"facts_{name}", f"{folder}/facts")
    return attach_company(facts, store_by_job(jobs, f"jobs_{name}", f"{folder}/jobs")).select(*FACT_COLUMNS)


REFRESHED_COMPANIES_SQL = HOURLY_FACTS_BATCH_SQL


def hourly_facts_frame(spark: SparkSession, data_dir: str,
                       tables=("tracking",)) -> DataFrame:
    """The fact table over the given log deliveries, as a lazy DataFrame (nothing written)."""
    prepare(spark)
    return hourly_facts(read_log(spark, data_dir, tables), read_jobs(spark, data_dir))
