"""Hourly funnel aggregates at the fact grain.

The grain is (job_id, dates, hours, publisher_id, campaign_id, group_id),
with dates and hours taken from the UUID event time. One hash aggregation
computes all six measures; partial aggregation before the shuffle collapses
hot keys (a job with a third of all traffic still sends one partial row per
key per map task).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.functions.events import (CLICK, CONVERSION, COUNTED_TYPES, QUALIFIED, UNQUALIFIED,
                                       click_bid, count_type, fill_ids, stored_at)
from jobtally.schemas import GRAIN


def keyed(df: DataFrame) -> DataFrame:
    """Add dates and hours from ``event_time`` and read NULL ids as 0."""
    return fill_ids(df.withColumn("dates", F.to_date("event_time"))
                      .withColumn("hours", F.hour("event_time")))


def _nonzero(c):
    return F.nullif(c, F.lit(0).cast("bigint"))


def funnel_hourly(events: DataFrame, with_last_updated: bool = False) -> DataFrame:
    """All six measures per grain key in one aggregation.

    ``events`` are loadable rows with ``event_time``. A measure whose type has
    no rows under a key is NULL, never 0. ``spend_hour`` sums click bids with
    NULL read as 0, and ``bid_set`` = spend_hour / clicks. With
    ``with_last_updated`` the newest stored time of the key's rows is added
    as ``last_updated_time``.
    """
    counted = keyed(events.where(F.col("custom_track").isin(list(COUNTED_TYPES))))
    aggs = [
        _nonzero(count_type(UNQUALIFIED)).alias("disqualified_application"),
        _nonzero(count_type(QUALIFIED)).alias("qualified_application"),
        _nonzero(count_type(CONVERSION)).alias("conversion"),
        _nonzero(count_type(CLICK)).alias("clicks"),
        F.sum(click_bid()).alias("spend_hour"),
    ]
    if with_last_updated:
        aggs.append(F.max(stored_at("ts")).alias("last_updated_time"))
    out = (counted.groupBy(*GRAIN).agg(*aggs)
                  .withColumn("bid_set", F.col("spend_hour") / F.col("clicks")))
    cols = GRAIN + ["disqualified_application", "qualified_application", "conversion",
                    "clicks", "bid_set", "spend_hour"]
    if with_last_updated:
        cols.append("last_updated_time")
    return out.select(*cols)


def clicks_hourly(events: DataFrame) -> DataFrame:
    """Click count, mean bid (NULL bid as 0) and spend per grain key."""
    clicks = keyed(events.where(F.col("custom_track") == CLICK))
    return (clicks.groupBy(*GRAIN)
                  .agg(F.count(F.lit(1)).alias("clicks"), F.sum(click_bid()).alias("spend_hour"))
                  .select(*GRAIN, (F.col("spend_hour") / F.col("clicks")).alias("bid_set"),
                          "clicks", "spend_hour"))


def type_hourly(events: DataFrame, kind: str, name: str) -> DataFrame:
    """Row count of one event type per grain key; keys without such rows are absent."""
    rows = keyed(events.where(F.col("custom_track") == kind))
    return rows.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias(name))


def conversions_hourly(events: DataFrame) -> DataFrame:
    return type_hourly(events, CONVERSION, "conversions")


def qualified_hourly(events: DataFrame) -> DataFrame:
    return type_hourly(events, QUALIFIED, "qualified")


def unqualified_hourly(events: DataFrame) -> DataFrame:
    return type_hourly(events, UNQUALIFIED, "unqualified")


def funnel_merge(clicks: DataFrame, conversions: DataFrame, qualified: DataFrame,
                 unqualified: DataFrame) -> DataFrame:
    """Merge four per-type aggregates with full outer joins on the grain.

    Kept for callers that already hold the per-type aggregates; building them
    from one log is cheaper with :func:`funnel_hourly`, which needs one
    shuffle instead of four aggregations and three joins.
    """
    parts = [clicks,
             conversions.withColumnRenamed("conversions", "conversion"),
             qualified.withColumnRenamed("qualified", "qualified_application"),
             unqualified.withColumnRenamed("unqualified", "disqualified_application")]
    merged = reduce(lambda a, b: a.join(b, GRAIN, "full"), parts)
    return merged.select(*GRAIN, "disqualified_application", "qualified_application", "conversion",
                         "clicks", "bid_set", "spend_hour")


def compact_facts(facts: DataFrame) -> DataFrame:
    """Collapse partial rows of one key (as appends leave them) into one row.

    Counts and spend add up (a sum over only NULLs stays NULL); the mean bid is
    recomputed from the sums, never averaged.
    """
    from jobtally.schemas import LOADED_FACT_COLUMNS
    measures = ["disqualified_application", "qualified_application", "conversion", "clicks",
                "spend_hour"]
    out = facts.groupBy(*GRAIN).agg(
        *[F.sum(m).alias(m) for m in measures],
        F.max("company_id").alias("company_id"),
        F.max("sources").alias("sources"),
        F.max("last_updated_time").alias("last_updated_time"))
    out = out.withColumn("bid_set", F.col("spend_hour") / F.col("clicks"))
    return out.select(*LOADED_FACT_COLUMNS)
