"""Clicks and spend in event-time windows, from a stream.

Windows are on event time (the UUID time). Each micro-batch writes the sums of its own clicks per key and
window, and readers add them up (see :mod:`jobtally.sources.sums`). So no window has to stay in
memory to wait for late clicks, and none of these is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtally.functions.events import CLICK, click_bid, loadable
from jobtally.sources.sums import MERGE_EVERY, SumTable
from jobtally.streaming.common import log_stream, start_batches


def windowed_clicks(log_df: DataFrame, key: str, length: str, slide: str | None = None) -> DataFrame:
    """Clicks and spend per key (NULL as 0) and event-time window, tumbling or sliding with ``slide``."""
    window = F.window("event_time", length, slide) if slide else F.window("event_time", length)
    clicks = loadable(log_df).where(F.col("custom_track") == CLICK).fillna(0, key)
    return (clicks.groupBy(key, window.alias("w")).agg(F.count(F.lit(1)).alias("clicks"), F.sum(click_bid()).alias("spend"))
            .select(key, F.col("w.start").alias("window_start"), "clicks", "spend"))


def window_sums(spark: SparkSession, table: str, key: str) -> SumTable:
    """The stored windows; ``read`` gives one row per key and window with a click."""
    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key, "window_start").agg(F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"))

    return SumTable(spark, table, f"{key} bigint, window_start timestamp_ntz, clicks bigint, spend bigint", add_up)


def start_windowed_clicks(spark: SparkSession, source: str, table: str, checkpoint: str, key: str,
                          length: str, slide: str | None = None, available_now: bool = True,
                          interval: str = "30 seconds", merge_every: int = MERGE_EVERY) -> StreamingQuery:
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        sums = window_sums(batch.sparkSession, table, key)
        sums.merge_older(batch_id, merge_every)
        sums.add(windowed_clicks(batch, key, length, slide), batch_id)

    return start_batches(log_stream(spark, source), add_batch, checkpoint, available_now, interval)
