"""Daily and whole-period reports over loadable log rows.

Every report aggregates first (partial aggregation on the map side absorbs
hot jobs and publishers) and only then joins, ranks or windows, so joins and
windows see one row per reported key rather than one per event. Inputs are
loadable rows with ``event_time`` and ``event_date`` (see
:func:`jobtally.functions.events.loadable`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtally.functions.events import (CLICK, CONVERSION, QUALIFIED, UNQUALIFIED, click_bid,
                                       count_type, lag_seconds, stored_at)


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def _filled(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def _spend():
    return F.coalesce(F.sum(click_bid()), F.lit(0).cast("bigint"))


def _funnel_counts():
    return [count_type(CLICK).alias("clicks"), count_type(CONVERSION).alias("conversions"),
            count_type(QUALIFIED).alias("qualified"), count_type(UNQUALIFIED).alias("unqualified")]


def daily_job_funnel(rows: DataFrame) -> DataFrame:
    """Per job and event date: the four counts, click spend and conversions per click."""
    out = (rows.select(_filled("job_id"), "event_date", "custom_track", "bid")
               .groupBy("job_id", "event_date")
               .agg(*_funnel_counts(), _spend().alias("spend")))
    return out.withColumn("conversion_rate", F.col("conversions") / F.nullif(F.col("clicks"), F.lit(0)))


def publisher_daily_performance(rows: DataFrame) -> DataFrame:
    """Per publisher and event date: clicks, spend, applications, conversions and job reach."""
    return (rows.select(_filled("publisher_id"), _filled("job_id"), "event_date", "custom_track", "bid")
                .groupBy("publisher_id", "event_date")
                .agg(count_type(CLICK).alias("clicks"), _spend().alias("spend"),
                     (count_type(QUALIFIED) + count_type(UNQUALIFIED)).alias("applications"),
                     count_type(CONVERSION).alias("conversions"),
                     F.countDistinct("job_id").alias("distinct_jobs")))


def campaign_daily_spend(rows: DataFrame) -> DataFrame:
    """Per campaign (as booked on the event) and date: clicks, spend and mean bid."""
    clicks = rows.where(F.col("custom_track") == CLICK)
    return (clicks.select(_filled("campaign_id"), "event_date", "custom_track", "bid")
                  .groupBy("campaign_id", "event_date")
                  .agg(F.count(F.lit(1)).alias("clicks"), _spend().alias("spend"))
                  .withColumn("avg_bid", F.col("spend") / F.col("clicks")))


def company_daily_performance(rows: DataFrame, jobs: DataFrame, lookup=None) -> DataFrame:
    """Per company and date, reached through each event's job.

    Events are first reduced to one row per (job, date), so the join with the
    job dimension handles job-days, not events. Events whose job is NULL,
    unknown or without a company form one NULL-company group per date.
    """
    per_job = (rows.groupBy("job_id", "event_date")
                   .agg(*_funnel_counts(), F.sum(click_bid()).alias("spend")))
    companies = jobs.select("job_id", "company_id")
    joined = per_job.join(companies, "job_id", "left")
    return (joined.groupBy("company_id", "event_date")
                  .agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
                       F.sum("qualified").alias("qualified"), F.sum("unqualified").alias("unqualified"),
                       F.coalesce(F.sum("spend"), F.lit(0).cast("bigint")).alias("spend"),
                       F.count("job_id").alias("active_jobs")))


def conversion_rate_by_publisher(rows: DataFrame) -> DataFrame:
    """Whole-period conversions and qualifications per click, per publisher."""
    out = (rows.select(_filled("publisher_id"), "custom_track")
               .groupBy("publisher_id")
               .agg(count_type(CLICK).alias("clicks"), count_type(CONVERSION).alias("conversions"),
                    count_type(QUALIFIED).alias("qualified")))
    per_click = F.nullif(F.col("clicks"), F.lit(0))
    return (out.withColumn("conversion_rate", F.col("conversions") / per_click)
               .withColumn("qualified_rate", F.col("qualified") / per_click))


def top_jobs_daily(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked jobs of each day (ties by smaller job id).

    The rank filter is planned as a per-partition group limit before the
    shuffle, so each map task sends at most ``k`` rows per day.
    """
    per_job = (rows.where(F.col("custom_track") == CLICK)
                   .select(_filled("job_id"), "event_date")
                   .groupBy("event_date", "job_id").agg(F.count(F.lit(1)).alias("clicks")))
    w = Window.partitionBy("event_date").orderBy(F.col("clicks").desc(), F.col("job_id").asc())
    return (per_job.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                   .select("event_date", "rank", "job_id", "clicks"))


def hour_of_day_profile(rows: DataFrame) -> DataFrame:
    """How each event type spreads over the 24 UTC hours of the day.

    The share's denominator is a window over at most 24 rows per type.
    """
    per_hour = (rows.select(F.hour("event_time").alias("hours"), "custom_track")
                    .groupBy("hours", "custom_track").agg(F.count(F.lit(1)).alias("events")))
    total = F.sum("events").over(Window.partitionBy("custom_track"))
    return per_hour.withColumn("share", F.col("events") / total)


def funnel_daily_totals(rows: DataFrame) -> DataFrame:
    """Platform-wide daily totals of the funnel and spend."""
    return (rows.groupBy("event_date")
                .agg(*_funnel_counts(), _spend().alias("spend"), F.count(F.lit(1)).alias("events")))


def campaign_cumulative_spend(rows: DataFrame) -> DataFrame:
    """Daily spend per campaign and its running total over the campaign's dates."""
    daily = (rows.where(F.col("custom_track") == CLICK)
                 .select(_filled("campaign_id"), "event_date", "custom_track", "bid")
                 .groupBy("campaign_id", "event_date").agg(_spend().alias("daily_spend")))
    w = (Window.partitionBy("campaign_id").orderBy("event_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_spend", F.sum("daily_spend").over(w))


def job_clicks_moving_avg(rows: DataFrame, hours: int = 24) -> DataFrame:
    """Hourly clicks per job and the trailing ``hours``-hour mean (missing hours count 0).

    The window is a range over the hour's epoch seconds, so hours without
    clicks need no placeholder rows.
    """
    hourly = (rows.where(F.col("custom_track") == CLICK)
                  .select(_filled("job_id"), F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour_start"))
                  .groupBy("job_id", "hour_start").agg(F.count(F.lit(1)).alias("clicks")))
    epoch = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("hour_start"))
    w = Window.partitionBy("job_id").orderBy("_epoch").rangeBetween(-(hours - 1) * 3600, 0)
    return (hourly.withColumn("_epoch", epoch)
                  .withColumn("avg_24h", F.sum("clicks").over(w) / F.lit(float(hours)))
                  .select("job_id", "hour_start", "clicks", "avg_24h"))


def arrival_lag_stats(rows: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per event date: how long events take to reach the log."""
    lagged = rows.withColumn("lag_seconds", lag_seconds())
    return (lagged.groupBy("event_date")
                  .agg(F.count(F.lit(1)).alias("events"), F.avg("lag_seconds").alias("avg_lag_seconds"),
                       F.max("lag_seconds").alias("max_lag_seconds"),
                       F.count(F.when(F.col("lag_seconds") > late_after_seconds, 1)).alias("late_events"),
                       F.count(F.when(F.col("lag_seconds") < 0, 1)).alias("early_events")))


def late_rows_by_hour(rows: DataFrame, closes_after_hours: int = 2) -> DataFrame:
    """Event hours that received rows ``closes_after_hours`` or more after they began."""
    marked = (rows.withColumn("hour_start", F.date_trunc("hour", "event_time").cast("timestamp_ntz"))
                  .withColumn("stored_at", stored_at("ts")))
    late = marked.where(F.col("stored_at") >=
                        F.timestamp_add("HOUR", F.lit(closes_after_hours), F.col("hour_start")))
    return (late.groupBy("hour_start")
                .agg(F.count(F.lit(1)).alias("late_events"), F.max("stored_at").alias("last_arrival")))


def job_first_last_activity(rows: DataFrame) -> DataFrame:
    """First and last event, volume and active days of every job in the log."""
    return (rows.select(_filled("job_id"), "event_time", "event_date")
                .groupBy("job_id")
                .agg(F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
                     F.count(F.lit(1)).alias("events"), F.countDistinct("event_date").alias("active_days")))


def zero_bid_click_share(rows: DataFrame) -> DataFrame:
    """Share of each publisher's clicks with a bid of 0 or none."""
    return (rows.where(F.col("custom_track") == CLICK)
                .select(_filled("publisher_id"), "bid")
                .groupBy("publisher_id")
                .agg(F.count(F.lit(1)).alias("clicks"),
                     F.count(F.when(F.coalesce(F.col("bid"), F.lit(0)) == 0, 1)).alias("free_clicks"))
                .withColumn("free_share", F.col("free_clicks") / F.col("clicks")))


def dimension_mismatch_events(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per known job: events booked to another campaign or group than the job's own.

    Events are reduced to one row per (job, campaign, group) before the join.
    NULL against a value differs; NULL against NULL does not.
    """
    combos = (rows.groupBy("job_id", "campaign_id", "group_id").agg(F.count(F.lit(1)).alias("n")))
    dims = jobs.select("job_id", F.col("campaign_id").alias("job_campaign_id"), F.col("group_id").alias("job_group_id"))
    joined = combos.join(dims, "job_id", "inner")
    return (joined.groupBy("job_id")
                  .agg(F.sum("n").alias("events"),
                       F.coalesce(F.sum(F.when(~F.col("campaign_id").eqNullSafe(F.col("job_campaign_id")),
                                               F.col("n"))), F.lit(0).cast("bigint")).alias("campaign_mismatch"),
                       F.coalesce(F.sum(F.when(~F.col("group_id").eqNullSafe(F.col("job_group_id")),
                                               F.col("n"))), F.lit(0).cast("bigint")).alias("group_mismatch")))


def job_traffic_share(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest jobs and their share of all loadable rows.

    One aggregation yields both the per-job counts and the grand total
    (grouping sets); the top ``k`` are taken per partition before they meet,
    and the total reaches them through a window over just ``k + 1`` rows.
    """
    counted = (rows.select(_filled("job_id"))
                   .groupBy("job_id").agg(F.count(F.lit(1)).alias("events")))
    total = counted.agg(F.sum("events").alias("events")).select(
        F.lit(None).cast("bigint").alias("job_id"), "events", F.lit(True).alias("_total"))
    top = (counted.orderBy(F.col("events").desc(), F.col("job_id").asc()).limit(k)
                  .select("job_id", "events", F.lit(False).alias("_total")))
    both = top.unionByName(total)
    grand = F.max(F.when(F.col("_total"), F.col("events"))).over(Window.partitionBy(F.lit(1)))
    ranked = F.row_number().over(Window.partitionBy("_total").orderBy(F.col("events").desc(),
                                                                      F.col("job_id").asc()))
    return (both.withColumn("_grand", grand).withColumn("rank", ranked)
                .where(~F.col("_total"))
                .select("rank", "job_id", "events", (F.col("events") / F.col("_grand")).alias("share")))


def jobs_without_events(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job adverts whose id matches no loadable row's job."""
    seen = rows.where(F.col("job_id").isNotNull()).select("job_id").distinct()
    return (jobs.join(seen, "job_id", "left_anti")
                .select("job_id", "company_id", "created_at"))


def group_daily_funnel(rows: DataFrame) -> DataFrame:
    """Daily funnel per job group as booked on the events."""
    return (rows.select(_filled("group_id"), "event_date", "custom_track", "bid")
                .groupBy("group_id", "event_date")
                .agg(*_funnel_counts(), _spend().alias("spend")))


def publisher_funnel_rollup(rows: DataFrame) -> DataFrame:
    """Funnel per publisher and day, with per-publisher subtotals and a grand total.

    One ``ROLLUP`` aggregation (partial on the map side) yields all three
    levels; ``level`` says which a row is ('day', 'publisher' or 'all'). NULL
    publisher ids read as 0, so a NULL key only ever marks a subtotal.
    """
    out = (rows.select(_filled("publisher_id"), "event_date", "custom_track", "bid")
               .rollup("publisher_id", "event_date")
               .agg(*_funnel_counts(), _spend().alias("spend"),
                    F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("day")).when(F.col("_g") == 1, F.lit("publisher"))
              .otherwise(F.lit("all")))
    return out.select(level.alias("level"), "publisher_id", "event_date", "clicks", "conversions",
                      "qualified", "unqualified", "spend")


def company_weekly_spend_share(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Weekly click spend per company, its share of the platform's week and the change on last week.

    Weeks start on Monday. Spend is first summed per (job, week), so the
    company join sees job-weeks; weekly platform totals are one row per week,
    broadcast back; the previous week comes from a window per company over its
    weeks. Events without a known job or company form the NULL company.
    """
    clicks = rows.where(F.col("custom_track") == CLICK)
    per_job = (clicks.withColumn("week_start", F.to_date(F.date_trunc("week", "event_date")))
                     .groupBy("job_id", "week_start").agg(F.sum(click_bid()).alias("spend")))
    companies = jobs.select("job_id", "company_id")
    weekly = (per_job.join(companies, "job_id", "left")
                     .groupBy("company_id", "week_start").agg(F.sum("spend").alias("spend")))
    totals = weekly.groupBy("week_start").agg(F.sum("spend").alias("_total"))
    prev = F.lag("spend").over(Window.partitionBy("company_id").orderBy("week_start"))
    prev_week = F.lag("week_start").over(Window.partitionBy("company_id").orderBy("week_start"))
    return (weekly.join(F.broadcast(totals), "week_start")
                  .withColumn("share", F.col("spend") / F.nullif(F.col("_total"), F.lit(0)))
                  .withColumn("_prev", prev).withColumn("_prev_week", prev_week)
                  .withColumn("change", F.when(F.col("_prev_week") == F.date_sub("week_start", 7),
                                               F.col("spend") - F.col("_prev")))
                  .select("company_id", "week_start", "spend", "share", "change"))
