"""Landing the raw log as a typed, validated event table plus a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtally.functions.events import stored_at
from jobtally.functions.timeuuid import timeuuid_to_timestamp
from jobtally.operators.quality import ingest_reason
from jobtally.schemas import TRACKING_COLUMNS
from jobtally.session import prepare, run_dir
from jobtally.sources.tables import read_log

VALIDATED_COLUMNS = TRACKING_COLUMNS + ["event_time", "event_date", "stored_at"]


def validate(log_df: DataFrame) -> DataFrame:
    """Rows with ``reason`` (NULL when accepted) and the decoded and parsed times."""
    return (log_df.withColumn("reason", ingest_reason())
                  .withColumn("event_time", timeuuid_to_timestamp("create_time"))
                  .withColumn("event_date", F.to_date("event_time"))
                  .withColumn("stored_at", stored_at("ts")))


def land(log_df: DataFrame, accepted_path: str, quarantine_path: str, mode: str = "append") -> None:
    """Write accepted rows partitioned by event date and rejected rows with their reason."""
    checked = validate(log_df)
    (checked.where(F.col("reason").isNull()).select(*VALIDATED_COLUMNS)
            .hint("rebalance", "event_date")
            .write.mode(mode).partitionBy("event_date").parquet(accepted_path))
    (checked.where(F.col("reason").isNotNull()).select(*TRACKING_COLUMNS, "reason")
            .write.mode(mode).parquet(quarantine_path))


def tracking_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first delivery; return the accepted event table."""
    prepare(spark)
    out = run_dir(spark, "ingest")
    log_df = read_log(spark, data_dir)
    land(log_df, f"{out}/events", f"{out}/quarantine")
    return spark.read.schema(validate(log_df).schema).parquet(f"{out}/events").select(*VALIDATED_COLUMNS)


TRACKING_INGEST_VALIDATED_SQL = """
SELECT create_time, ts, custom_track, bid, job_id, publisher_id, group_id, campaign_id, event_time,
       CAST(event_time AS DATE) AS event_date, stored_at FROM (
  SELECT create_time, ts, custom_track, bid, job_id, publisher_id, group_id, campaign_id,
    CASE WHEN regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}')
      THEN make_timestamp((((('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4)
           || substr(create_time, 1, 8))::BIGINT) // 10000000) - 12219292800) * 1000000) END AS event_time,
    try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS stored_at
  FROM tracking)
WHERE event_time IS NOT NULL AND (ts IS NULL OR stored_at IS NOT NULL)"""
