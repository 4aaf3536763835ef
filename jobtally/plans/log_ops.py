"""Jobs that read, select, fill, decode and enrich log rows without aggregating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtally.functions import events as E
from jobtally.functions.timeuuid import (TIMEUUID_TEXT, is_timeuuid, ticks_to_timeuuid,
                                         timestamp_to_ticks, timeuuid_time_sql, timeuuid_to_timestamp)
from jobtally.operators.enrich import attach_company
from jobtally.schemas import TRACKING_COLUMNS
from jobtally.session import prepare
from jobtally.sources.tables import read_jobs, read_log, read_publishers

BOTH = ("tracking", "tracking_next")

# Default watermark for selecting recent rows: noon of the log's last full day.
DEFAULT_SINCE = "2026-05-27 12:00:00"


def tracking_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with its eight declared columns, exactly as stored."""
    return read_log(spark, data_dir)


def job_dimension_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job dimension's id (as job_id), company, group and campaign."""
    return read_jobs(spark, data_dir)


def distinct_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher id once."""
    return read_publishers(spark, data_dir).select(F.col("id").alias("publisher_id")).distinct()


def events_since(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Rows of both deliveries stored at or after ``since`` (text comparison, inclusive).

    The comparison is on the raw text column, so Parquet can skip row groups
    by their min/max statistics.
    """
    return read_log(spark, data_dir, BOTH).where(F.col("ts") >= F.lit(since))


def events_by_type(spark: SparkSession, data_dir: str, types=(E.CLICK,)) -> DataFrame:
    """Rows whose type equals one of ``types`` exactly."""
    return read_log(spark, data_dir).where(F.col("custom_track").isin(list(types)))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown ids as 0 and a click's missing bid as 0."""
    return E.fill_defaults(read_log(spark, data_dir)).select(*TRACKING_COLUMNS)


def timeuuid_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's UUID event time (NULL when create_time is not a version-1 UUID)."""
    prepare(spark)
    return read_log(spark, data_dir).select(
        "create_time", "ts", timeuuid_to_timestamp("create_time").alias("event_time"))


def encode_event_times(df: DataFrame) -> DataFrame:
    """Add ``new_uuid``: a fresh version-1 UUID carrying ``event_time``.

    The clock-sequence and node fields hold a row id unique across the job
    (partition index and row number), so equal times still get distinct
    UUIDs, with no shuffle.
    """
    uid = F.monotonically_increasing_id()
    return (df.withColumn("_uid", uid)
              .withColumn("new_uuid", ticks_to_timeuuid(timestamp_to_ticks("event_time"),
                                                        F.shiftright(F.col("_uid"), 48), F.col("_uid")))
              .drop("_uid"))


def timeuuid_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows' event times re-encoded as new version-1 UUIDs."""
    prepare(spark)
    valid = (read_log(spark, data_dir).where(is_timeuuid("create_time"))
             .select("create_time",
                     timeuuid_to_timestamp("create_time", prevalidated=True).alias("event_time")))
    return encode_event_times(valid)


def company_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its job's company; the event's campaign and group are kept."""
    return attach_company(read_log(spark, data_dir), read_jobs(spark, data_dir)).select(
        *TRACKING_COLUMNS, "company_id")


def hour_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, hour and whole-second text of each valid row's UUID event time."""
    prepare(spark)
    valid = (read_log(spark, data_dir).where(is_timeuuid("create_time"))
             .withColumn("event_time", timeuuid_to_timestamp("create_time", prevalidated=True)))
    return valid.select("create_time", F.to_date("event_time").alias("dates"),
                        F.hour("event_time").alias("hours"),
                        F.date_format("event_time", E.TS_FORMAT).alias("event_text"))


# Expected results as SQL (DuckDB).
_COLS = ", ".join(TRACKING_COLUMNS)
_VALID = f"regexp_full_match(create_time, '{TIMEUUID_TEXT}')"

TRACKING_SCAN_SQL = f"SELECT {_COLS} FROM tracking"
JOB_DIMENSION_READ_SQL = "SELECT id AS job_id, company_id, group_id, campaign_id FROM job"
DISTINCT_PUBLISHERS_SQL = "SELECT DISTINCT id AS publisher_id FROM master_publisher"
EVENTS_SINCE_SQL = (f"SELECT {_COLS} FROM (SELECT * FROM tracking UNION ALL SELECT * FROM tracking_next) "
                    f"WHERE ts >= '{DEFAULT_SINCE}'")
EVENTS_BY_TYPE_SQL = f"SELECT {_COLS} FROM tracking WHERE custom_track IN ('click')"
FILL_DEFAULTS_SQL = """
SELECT create_time, ts, custom_track,
       CASE WHEN custom_track = 'click' AND bid IS NULL THEN 0 ELSE bid END AS bid,
       coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id,
       coalesce(group_id, 0) AS group_id, coalesce(campaign_id, 0) AS campaign_id
FROM tracking"""
TIMEUUID_DECODE_SQL = f"SELECT create_time, ts, {timeuuid_time_sql()} AS event_time FROM tracking"
COMPANY_ENRICH_SQL = f"SELECT t.{_COLS.replace(', ', ', t.')}, j.company_id FROM tracking t LEFT JOIN job j ON j.id = t.job_id"
HOUR_BUCKETS_SQL = f"""
SELECT create_time, CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
       strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_text
FROM (SELECT create_time, {timeuuid_time_sql()} AS event_time FROM tracking WHERE {_VALID})"""
