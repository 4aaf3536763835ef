"""Counting events that arrive after their hour has been published.

Each micro-batch stores its event hours, so the published hours outlive a restart, and a
repeated micro-batch compares with the ones before it and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtally.functions.events import loadable
from jobtally.sources.sums import MERGE_EVERY, SumTable
from jobtally.streaming.common import log_stream, start_batches


def published_hours(spark: SparkSession, table: str) -> SumTable:
    """Events per event hour seen so far."""
    return SumTable(spark, f"{table}/hours", "hour_start timestamp_ntz, events bigint",
                    lambda rows: rows.groupBy("hour_start").agg(F.sum("events").alias("events")))


def record_batch(batch: DataFrame, batch_id: int, table: str, merge_every: int = MERGE_EVERY) -> None:
    """Store the event hours of a micro-batch, then one row with its number of events and late events."""
    hours = published_hours(batch.sparkSession, table)
    hours.merge_older(batch_id, merge_every)
    hours.add(loadable(batch).groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("events")), batch_id)
    earlier = hours.read(before=batch_id).select("hour_start", F.lit(True).alias("late"))
    (hours.rows().where(F.col("batch") == batch_id).join(earlier, "hour_start", "left")
          .agg(F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
               F.coalesce(F.sum(F.when(F.col("late"), F.col("events"))), F.lit(0)).alias("late_events"))
          .write.mode("overwrite").parquet(f"{table}/alerts/batch={batch_id}"))


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.schema("events bigint, late_events bigint, batch bigint").parquet(f"{table}/alerts")
                 .select("batch", "events", "late_events"))


def start_late_alerts(spark: SparkSession, source: str, table: str, checkpoint: str,
                      available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    return start_batches(log_stream(spark, source), lambda batch, batch_id: record_batch(batch, batch_id, table),
                         checkpoint, available_now, interval)
