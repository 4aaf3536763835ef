"""Jobs that follow each delivery of the log: invoices to companies, and archiving old days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtally.functions.events import loadable_cte
from jobtally.functions.timeuuid import timeuuid_time_sql, timeuuid_to_timestamp
from jobtally.operators.billing import bill, invoices
from jobtally.plans.streams import DELIVERIES
from jobtally.session import prepare, run_dir
from jobtally.sources.archive import archive_old_days, archived_rows, live_rows
from jobtally.sources.tables import deliver, read_jobs, read_log


def company_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices after each of the two deliveries: every click once, late ones as adjustments."""
    prepare(spark)
    folder = run_dir(spark, "invoices")
    for run, table in enumerate(DELIVERIES, 1):
        bill(read_log(spark, data_dir, (table,)), read_jobs(spark, data_dir), folder, run)
    return invoices(spark, folder)


def tracking_archive(spark: SparkSession, data_dir: str, keep_days: int = 7) -> DataFrame:
    """Rows per event date in the archive and in the live log, after archiving each delivery and once more."""
    prepare(spark)
    folder = run_dir(spark, "archive")
    log, archive = f"{folder}/log", f"{folder}/archive"
    for number, table in enumerate(DELIVERIES, 1):
        deliver(read_log(spark, data_dir, (table,)), log, str(number))
        archive_old_days(spark, log, archive, keep_days)
    archive_old_days(spark, log, archive, keep_days)
    live = live_rows(spark, log, archive).select(F.to_date(timeuuid_to_timestamp("create_time")).alias("event_date"), F.lit(False).alias("old"))
    rows = live.unionByName(archived_rows(spark, archive).select("event_date", F.lit(True).alias("old")))
    return rows.groupBy("event_date").agg(F.count_if("old").alias("archived_rows"), F.count_if(~F.col("old")).alias("live_rows"))


# Expected results as SQL (DuckDB).
COMPANY_INVOICES_SQL = f"""
WITH marked AS (SELECT *, 1 AS run FROM tracking UNION ALL SELECT *, 2 FROM tracking_next),
{loadable_cte(("marked",))},
clicks AS (SELECT * FROM loadable WHERE custom_track = 'click' QUALIFY row_number() OVER (PARTITION BY lower(create_time)
             ORDER BY run, ts, job_id NULLS FIRST, campaign_id NULLS FIRST, bid NULLS FIRST) = 1)
SELECT run, company_id, coalesce(c.campaign_id, 0) AS campaign_id, event_date,
       run = 2 AND event_date <= (SELECT CAST(max(ts) AS TIMESTAMP)::DATE FROM tracking) AS adjustment,
       count(*) AS clicks, CAST(sum(coalesce(bid, 0)) AS BIGINT) AS amount
FROM clicks c JOIN job ON job.id = c.job_id WHERE company_id IS NOT NULL GROUP BY ALL"""

TRACKING_ARCHIVE_SQL = f"""
WITH both_logs AS (SELECT * FROM tracking UNION ALL SELECT * FROM tracking_next),
kept AS (SELECT CAST({timeuuid_time_sql()} AS DATE) AS event_date,
                ts IS NULL OR CAST(ts[:10] AS DATE) > (SELECT max(CAST(ts[:10] AS DATE)) FROM both_logs) - 7 AS live FROM both_logs)
SELECT event_date, count(*) FILTER (WHERE NOT live) AS archived_rows, count(*) FILTER (WHERE live) AS live_rows
FROM kept GROUP BY 1"""
