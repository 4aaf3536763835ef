"""Passing each event of the live log on once, however far apart its copies arrive.

No streaming state is kept. Each micro-batch keeps one copy per event (the
earliest stored), then drops events the output table already holds. Copies
of an event share its UUID and therefore its event date, so only the output
partitions of the batch's event dates are read for that check. The output is
appended; a retried batch finds its own rows already there and appends
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtally.functions.timeuuid import timeuuid_to_timestamp
from jobtally.operators.quality import dedup_events
from jobtally.schemas import TRACKING_COLUMNS
from jobtally.streaming.common import log_stream, table_exists

DEDUP_COLUMNS = ["event_id"] + TRACKING_COLUMNS


def append_new_events(batch: DataFrame, table: str) -> None:
    spark = batch.sparkSession
    kept = (dedup_events(batch)
            .withColumn("event_date", F.to_date(timeuuid_to_timestamp("create_time", prevalidated=True))))
    kept = kept.persist()
    try:
        dates = [r[0] for r in kept.select("event_date").distinct().collect()]
        new = kept
        if dates and table_exists(spark, table):
            seen = (spark.read.parquet(table).where(F.col("event_date").isin(dates)).select("event_id"))
            new = kept.join(seen, "event_id", "left_anti")
        new.select(*DEDUP_COLUMNS, "event_date").write.mode("append").partitionBy("event_date").parquet(table)
    finally:
        kept.unpersist()


def start_dedup_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    writer = (log_stream(spark, source).writeStream
              .foreachBatch(lambda batch, _id: append_new_events(batch, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
