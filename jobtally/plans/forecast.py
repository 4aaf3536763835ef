"""Forecast of tomorrow's hourly clicks per job from the hourly fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtally.operators.forecast import forecast_day, hourly_job_clicks
from jobtally.plans.facts import hourly_facts_frame
from jobtally.session import prepare


def hourly_clicks_forecast(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Forecast each hour of ``day`` (default: the day after the last event date) per job.

    The history is the fact table over both deliveries, reduced to clicks per
    job and hour; it is checkpointed once because the forecast reads it for
    the job level, the hour shape and the per-hour means.
    """
    prepare(spark)
    history = hourly_job_clicks(hourly_facts_frame(spark, data_dir, ("tracking", "tracking_next")))
    history = history.checkpoint(eager=True)
    if day is None:
        last = history.agg(F.max("dates").alias("d")).first()["d"]
        day = (last or dt.date.today()) + dt.timedelta(days=1)
    return forecast_day(history, day)
