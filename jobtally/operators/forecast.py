"""Next-day hourly click forecasts per job, for budget pacing.

For forecast day F and each job with clicks in the ``days`` days before F:

* ``hour_ewma``: exponentially weighted mean of the job's clicks in the same
  hour on each earlier day (yesterday weighs 1, the day before ``decay``,
  then ``decay``^2, ...); a day without clicks counts as 0;
* ``profile``: the job's weighted mean daily clicks spread over the hours by
  the platform-wide hour-of-day shape of the same days;
* the forecast blends the two, trusting the job's own hours more the more
  clicks it has: weight n / (n + ``prior_clicks``).

Everything is aggregation on (job, day, hour) keys: the hour shape is 24
rows, and the 24-hour grid per job is generated per job, never across jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_DAYS = 7
DEFAULT_DECAY = 0.7
DEFAULT_PRIOR_CLICKS = 50.0


def hourly_job_clicks(facts: DataFrame) -> DataFrame:
    """Clicks per (job_id, dates, hours) from fact rows (other grain columns summed out)."""
    return (facts.where(F.col("clicks").isNotNull())
                 .groupBy("job_id", "dates", "hours").agg(F.sum("clicks").alias("clicks")))


def forecast_day(history: DataFrame, day: dt.date, days: int = DEFAULT_DAYS, decay: float = DEFAULT_DECAY,
                 prior_clicks: float = DEFAULT_PRIOR_CLICKS) -> DataFrame:
    """Forecast clicks for each hour of ``day`` from (job_id, dates, hours, clicks) history."""
    norm = sum(decay ** k for k in range(days))
    back = F.datediff(F.lit(day), F.col("dates"))
    window = history.where((back >= 1) & (back <= days)).withColumn(
        "_w", F.pow(F.lit(decay), back - 1) / F.lit(norm))
    per_hour = window.groupBy("job_id", "hours").agg(F.sum(F.col("_w") * F.col("clicks")).alias("hour_ewma"))
    per_job = window.groupBy("job_id").agg(F.sum(F.col("_w") * F.col("clicks")).alias("daily_level"),
                                           F.sum("clicks").alias("window_clicks"),
                                           F.countDistinct("dates").alias("history_days"))
    shape = (window.groupBy("hours").agg(F.sum(F.col("_w") * F.col("clicks")).alias("_h"))
                   .withColumn("hour_share", F.col("_h") / F.sum("_h").over(_whole())))
    grid = per_job.withColumn("hours", F.explode(F.sequence(F.lit(0), F.lit(23))))
    trust = F.col("window_clicks") / (F.col("window_clicks") + F.lit(prior_clicks))
    own = F.coalesce(F.col("hour_ewma"), F.lit(0.0))
    profile = F.col("daily_level") * F.coalesce(F.col("hour_share"), F.lit(0.0))
    return (grid.join(per_hour, ["job_id", "hours"], "left")
                .join(F.broadcast(shape.select("hours", "hour_share")), "hours", "left")
                .select("job_id", F.lit(day).alias("forecast_date"), F.col("hours").cast("int").alias("hours"),
                        (trust * own + (F.lit(1.0) - trust) * profile).alias("forecast_clicks"),
                        "history_days", "window_clicks"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0))
