"""Reports on traffic patterns: bursts of clicks, silent publishers and ageing job adverts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtally.functions.events import CLICK, QUALIFIED, UNQUALIFIED, click_bid, count_type, fill_ids

WEEK_MICROSECONDS = 7 * 24 * 3600 * 1_000_000


def _merge_runs(runs: DataFrame, within: list[str], gap_seconds: int) -> DataFrame:
    """Join runs of clicks that begin at most ``gap_seconds`` after the one before them ended."""
    in_order = Window.partitionBy(*within).orderBy("first_click")
    pause = F.timestamp_diff("SECOND", F.lag("last_click").over(in_order), F.col("first_click"))
    numbered = (runs.withColumn("_begins", F.when(pause <= gap_seconds, 0).otherwise(1))
                    .withColumn("_run", F.sum("_begins").over(in_order)))
    return (numbered.groupBy(*within, "_run")
                    .agg(F.min("first_click").alias("first_click"), F.max("last_click").alias("last_click"),
                         F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend")).drop("_run"))


def click_bursts(rows: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Runs of two or more clicks on one job from one publisher, each soon after the one before.

    Copies of a click count once, with their greatest bid; clicks without a job or publisher are left
    out. Runs are first found within each day, then joined across days, so a pair that holds much of
    the traffic is sorted in many tasks and only its few runs meet in one.
    """
    pair = ["job_id", "publisher_id"]
    clicks = (rows.where(F.col("custom_track") == CLICK).dropna(subset=pair)
                  .groupBy(*pair, "event_time", F.lower("create_time").alias("event_id"))
                  .agg(F.max(click_bid()).alias("bid")))
    seconds = (clicks.groupBy(*pair, F.to_date("event_time").alias("_day"), F.col("event_time").alias("first_click"))
                     .agg(F.count(F.lit(1)).alias("clicks"), F.sum("bid").alias("spend"))
                     .withColumn("last_click", F.col("first_click")))
    runs = _merge_runs(_merge_runs(seconds, [*pair, "_day"], gap_seconds), pair, gap_seconds)
    return runs.where(F.col("clicks") > 1).select(*pair, "first_click", "last_click", "clicks", "spend")


def publisher_outages(rows: DataFrame, days: int = 7) -> DataFrame:
    """Hours without any event of a publisher that had some in that hour on each of the ``days`` before.

    An hour in which the whole log stands still is not reported. The hourly counts are the only thing
    shuffled: each is dealt to its own hour and to the same hour of the following days.
    """
    hourly = (rows.groupBy("publisher_id", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("_hour"))
                  .agg(F.count(F.lit(1)).alias("_events")))
    dealt = hourly.withColumn("_later", F.explode(F.sequence(F.lit(0), F.lit(days))))
    seen = (dealt.groupBy("publisher_id", F.timestamp_add("DAY", F.col("_later"), F.col("_hour")).alias("hour_start"))
                 .agg(F.count_if(F.col("_later") == 0).alias("_now"), F.count_if(F.col("_later") > 0).alias("_before"),
                      (F.sum(F.when(F.col("_later") > 0, F.col("_events"))) / F.lit(days)).alias("expected_events")))
    log_runs = F.max("_now").over(Window.partitionBy("hour_start")) > 0
    return (seen.withColumn("_log_runs", log_runs)
                .where(F.col("_log_runs") & (F.col("_now") == 0) & (F.col("_before") == days) & F.col("publisher_id").isNotNull())
                .select("publisher_id", "hour_start", "expected_events"))


def _posted(created_at: Column) -> Column:
    return created_at.cast("timestamp_ntz")


def job_cohort_performance(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Traffic, applications and spend per month of posting and age of the advert in whole weeks.

    ``jobs`` has ``job_id`` and ``created_at``. Events before the posting have a negative age.
    """
    posted = (jobs.where(F.col("created_at").isNotNull())
                  .select("job_id", _posted(F.col("created_at")).alias("_posted"))
                  .withColumn("cohort_month", F.trunc(F.to_date("_posted"), "month")))
    sizes = posted.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_jobs"))
    age = F.timestamp_diff("MICROSECOND", F.col("_posted"), F.col("event_time"))
    weeks = F.call_function("div", age - F.pmod(age, F.lit(WEEK_MICROSECONDS)), F.lit(WEEK_MICROSECONDS))
    per_job = (fill_ids(rows, ["job_id"]).join(posted, "job_id")
               .groupBy("cohort_month", weeks.alias("age_weeks"), "job_id")
               .agg(count_type(CLICK).alias("clicks"),
                    (count_type(QUALIFIED) + count_type(UNQUALIFIED)).alias("applications"),
                    F.coalesce(F.sum(click_bid()), F.lit(0)).alias("spend")))
    cohorts = per_job.groupBy("cohort_month", "age_weeks").agg(
        F.count(F.lit(1)).alias("active_jobs"),
        *[F.sum(c).alias(c) for c in ("clicks", "applications", "spend")])
    return cohorts.join(sizes, "cohort_month").select(
        "cohort_month", "age_weeks", "cohort_jobs", "active_jobs", "clicks", "applications", "spend")
