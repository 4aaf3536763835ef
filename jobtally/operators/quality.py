"""Data-quality checks on the log: rejects, repeats, unknown keys and stray event types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.functions.events import COUNTED_TYPES, is_counted, stored_at
from jobtally.functions.timeuuid import is_timeuuid
from jobtally.schemas import TRACKING_COLUMNS

# Reasons a row cannot be loaded, in the order they are checked.
INVALID_UUID = "invalid_uuid"
MISSING_TS = "missing_ts"
UNKNOWN_TYPE = "unknown_type"
INVALID_TS = "invalid_ts"


def load_reject_reason():
    """First failed load check of a row, or NULL when the row loads."""
    valid = F.coalesce(is_timeuuid("create_time"), F.lit(False))
    return (F.when(~valid, F.lit(INVALID_UUID))
             .when(F.col("ts").isNull(), F.lit(MISSING_TS))
             .when(~is_counted("custom_track"), F.lit(UNKNOWN_TYPE)))


def load_rejects(log_df: DataFrame) -> DataFrame:
    """Every row the fact load cannot use, with the first reason it fails."""
    return (log_df.withColumn("reason", load_reject_reason())
                  .where(F.col("reason").isNotNull())
                  .select(*TRACKING_COLUMNS, "reason"))


def ingest_reason():
    """Why a row is refused on landing: a bad UUID, or stored time text that is not a real time."""
    valid = F.coalesce(is_timeuuid("create_time"), F.lit(False))
    bad_ts = F.col("ts").isNotNull() & stored_at("ts").isNull()
    return F.when(~valid, F.lit(INVALID_UUID)).when(bad_ts, F.lit(INVALID_TS))


def event_id():
    """Identity of an event across deliveries: its UUID text in lower case."""
    return F.lower(F.col("create_time"))


def in_portions(log_df: DataFrame) -> DataFrame:
    """The same rows, dealt out so that copies of an event from one file split stay together.

    Nearly every event occurs once, so combining a large split before the shuffle would hold all of
    it in memory. The portions are as small as the shuffle's partitions. A single event redelivered
    millions of times is still combined first, in one portion for each split that holds it.
    """
    return log_df.withColumn("_split", F.spark_partition_id()).repartition("create_time", "_split").drop("_split")


def duplicate_events(log_df: DataFrame) -> DataFrame:
    """Events held by two or more rows, with how their copies differ.

    Two aggregations, each combining before its shuffle: first per distinct row
    (collapsing exact copies within a portion), then per event. A single event
    redelivered a million times therefore never lands in one task as a
    million rows.
    """
    per_row = (in_portions(log_df).withColumn("event_id", event_id())
                     .groupBy("event_id", *TRACKING_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    per_event = per_row.groupBy("event_id").agg(
        F.sum("n").alias("copies"), F.countDistinct("ts").alias("distinct_ts"),
        F.count(F.lit(1)).alias("distinct_rows"))
    return (per_event.where(F.col("copies") >= 2)
                     .select("event_id", "copies", "distinct_ts",
                             (F.col("copies") - F.col("distinct_rows")).alias("exact_copies")))


def dedup_events(log_df: DataFrame) -> DataFrame:
    """One row per valid event: its earliest stored copy.

    The kept copy has the smallest ``ts`` (NULL last), then the smallest
    (custom_track, bid, job_id, publisher_id, group_id, campaign_id) with NULL
    first. ``min`` of a struct is a partial aggregate, so hot events are
    reduced in portions first.
    """
    valid = in_portions(log_df.where(is_timeuuid("create_time")))
    order = F.struct(F.col("ts").isNull().alias("_ts_missing"), "ts", "custom_track", "bid", "job_id",
                     "publisher_id", "group_id", "campaign_id", "create_time")
    kept = valid.groupBy(event_id().alias("event_id")).agg(F.min(order).alias("_kept"))
    return kept.select("event_id", *[F.col(f"_kept.{c}").alias(c) for c in TRACKING_COLUMNS])


def unknown_job_events(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job id missing from the dimension: events and their first and last times."""
    per_job = (rows.where(F.col("job_id").isNotNull()).groupBy("job_id")
                   .agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event"),
                        F.max("event_time").alias("last_event")))
    return per_job.join(jobs.select("job_id"), "job_id", "left_anti")


def unknown_publisher_events(rows: DataFrame, publishers: DataFrame) -> DataFrame:
    """Per publisher id missing from the dimension (repeated ids there count once): events."""
    per_pub = (rows.where(F.col("publisher_id").isNotNull()).groupBy("publisher_id")
                   .agg(F.count(F.lit(1)).alias("events")))
    known = publishers.select(F.col("id").alias("publisher_id")).distinct()
    return per_pub.join(known, "publisher_id", "left_anti")


# White space at either end of a stored type (spaces, tabs, line breaks).
_EDGE_SPACE = r"^\s+|\s+$"


def event_type_anomalies(log_df: DataFrame) -> DataFrame:
    """Type values the load ignores, and whether a trimmed lower-case form would count."""
    ignored = log_df.where(~is_counted("custom_track"))
    per_value = ignored.groupBy("custom_track").agg(F.count(F.lit(1)).alias("events"))
    normalized = F.lower(F.regexp_replace(F.col("custom_track"), _EDGE_SPACE, ""))
    return (per_value.withColumn("normalized", normalized)
                     .withColumn("would_match", F.coalesce(F.col("normalized").isin(list(COUNTED_TYPES)),
                                                           F.lit(False))))
