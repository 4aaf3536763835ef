"""Campaigns that have used up their budget of a day, told from the live log.

Each micro-batch adds its clicks to a table of clicks, then works out anew the campaigns and days that it
touched. Both tables survive a restart, and a repeated micro-batch replaces itself
(see :mod:`jobtally.sources.sums`), so the outcome doesn't depend on how the log was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtally.functions.events import CLICK, click_bid, loadable, stored_at
from jobtally.sources.sums import MERGE_EVERY, SumTable
from jobtally.streaming.common import log_stream, start_batches

DAY = ["campaign_id", "event_date"]
SENT_DAYS = 1_000_000  # up to so many campaigns' days are sent to every task that looks for their clicks


def _clicks(rows: DataFrame) -> DataFrame:
    """Copies of a click as one: stored when the first was, at the greatest bid."""
    return rows.groupBy(*DAY, "event_id", "event_time").agg(F.min("stored").alias("stored"), F.max("bid").alias("bid"))


def _newest(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("paused_at", "spend", "overspend"), "batch").alias("newest")
    return rows.groupBy(*DAY).agg(newest).select(*DAY, "newest.*")


def click_table(spark: SparkSession, table: str) -> SumTable:
    return SumTable(spark, f"{table}/clicks", "campaign_id bigint, event_date date, event_id string, event_time timestamp_ntz, "
                                              "stored timestamp_ntz, bid bigint", _clicks)


def pause_table(spark: SparkSession, table: str) -> SumTable:
    """One row per campaign and day with a used-up budget: when to pause, and what was spent in all and too late."""
    return SumTable(spark, f"{table}/pauses", "campaign_id bigint, event_date date, paused_at timestamp_ntz, spend bigint, "
                                              "overspend bigint", _newest)


def budget_pauses(clicks: DataFrame, budget: int) -> DataFrame:
    """Days whose clicks cost ``budget`` or more, and the second by which the stored ones did.

    Clicks are added up per second first, so a busy campaign's day is a bounded number of rows.
    """
    day = Window.partitionBy(*DAY)
    seconds = clicks.groupBy(*DAY, "stored", "event_time").agg(F.sum("bid").alias("bid"))
    spent = seconds.withColumn("spent", F.sum("bid").over(day.orderBy("stored")))  # takes in the whole second
    reached = spent.withColumn("paused_at", F.min(F.when(F.col("spent") >= budget, F.col("stored"))).over(day))
    too_late = F.when(F.col("event_time") > F.col("paused_at"), F.col("bid")).otherwise(0)
    return (reached.groupBy(*DAY, "paused_at").agg(F.sum("bid").alias("spend"), F.sum(too_late).alias("overspend"))
                   .where(F.col("spend") >= budget))


def clicks_of(stored: DataFrame, touched: DataFrame, days: int) -> DataFrame:
    """The stored clicks of the touched campaigns and days, of which there are ``days``.

    Unless these are very many they are broadcast. Clicks dealt out by campaign and day for a join would
    stay so for every later step, and one task would hold a busy campaign's clicks in each of them.
    """
    return stored.join(F.broadcast(touched) if days <= SENT_DAYS else touched, DAY, "left_semi")


def add_batch(batch: DataFrame, batch_id: int, table: str, budget: int, merge_every: int = MERGE_EVERY) -> None:
    spark = batch.sparkSession
    clicks, pauses = click_table(spark, table), pause_table(spark, table)
    clicks.merge_older(batch_id, merge_every)
    pauses.merge_older(batch_id, merge_every)
    rows = (loadable(batch).where((F.col("custom_track") == CLICK) & F.col("campaign_id").isNotNull())
            .select(*DAY, F.lower("create_time").alias("event_id"), "event_time", stored_at("ts").alias("stored"), click_bid().alias("bid")))
    clicks.add(_clicks(rows), batch_id)
    stored = clicks.rows()
    touched = stored.where(F.col("batch") == batch_id).select(*DAY).distinct()
    since, days = touched.agg(F.min("event_date"), F.count(F.lit(1))).first()
    pauses.add(budget_pauses(_clicks(clicks_of(stored.where(F.col("event_date") >= F.lit(since)), touched, days)), budget), batch_id)


def start_budget_pauses(spark: SparkSession, source: str, table: str, checkpoint: str, budget: int = 10,
                        available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    """Start (or resume) the stream that reports campaigns to pause; ``budget`` is per campaign and day."""
    return start_batches(log_stream(spark, source), lambda batch, batch_id: add_batch(batch, batch_id, table, budget),
                         checkpoint, available_now, interval)
