"""Setting aside unloadable rows of the live log as they arrive.

A stateless filter into Spark's file sink: the sink's own commit log and the
query checkpoint make every row land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobtally.operators.quality import load_rejects
from jobtally.streaming.common import log_stream


def start_quarantine_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                            available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    writer = (load_rejects(log_stream(spark, source)).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint).option("path", table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
