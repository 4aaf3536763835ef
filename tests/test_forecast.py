"""Held-out check: forecasting a known day must beat naive forecasts of it."""

import datetime as dt

from pyspark.sql import functions as F

from jobtally.operators.forecast import forecast_day, hourly_job_clicks
from jobtally.plans.facts import hourly_facts_frame
from jobtally.plans.forecast import hourly_clicks_forecast


def _squared_error(pred, actual, value):
    """Hourly squared error: the loss a mean forecast minimises."""
    joined = pred.join(actual, ["job_id", "hours"], "full").fillna(0.0, subset=[value, "clicks"])
    return joined.agg(F.sum(F.pow(F.col(value) - F.col("clicks"), 2))).first()[0]


def _daily_total_error(pred, actual, value):
    """Absolute error of each job's whole-day total, the figure budget pacing spends against."""
    p = pred.groupBy("job_id").agg(F.sum(value).alias("p"))
    a = actual.groupBy("job_id").agg(F.sum("clicks").alias("a"))
    joined = p.join(a, "job_id", "full").fillna(0.0, subset=["p", "a"])
    return joined.agg(F.sum(F.abs(F.col("p") - F.col("a")))).first()[0]


def test_forecast_beats_naive_on_held_out_day(spark, data_root):
    history = hourly_job_clicks(hourly_facts_frame(spark, f"{data_root}/sf0.01", ("tracking", "tracking_next")))
    history = history.checkpoint(eager=True)
    held_out = dt.date(2026, 5, 26)
    past = history.where(F.col("dates") < F.lit(held_out))
    actual = (history.where(F.col("dates") == F.lit(held_out)).select("job_id", "hours", F.col("clicks").cast("double")))
    jobs = past.where(F.col("dates") >= F.lit(held_out - dt.timedelta(days=7))).select("job_id").distinct()
    actual = actual.join(jobs, "job_id", "left_semi")
    pred = forecast_day(past, held_out).select("job_id", "hours", "forecast_clicks")
    yesterday = (past.where(F.col("dates") == F.lit(held_out - dt.timedelta(days=1)))
                     .select("job_id", "hours", F.col("clicks").cast("double").alias("forecast_clicks")))
    zero = pred.select("job_id", "hours", F.lit(0.0).alias("forecast_clicks"))
    yesterday = yesterday.join(jobs, "job_id", "left_semi")
    for error in (_squared_error, _daily_total_error):
        err = error(pred, actual, "forecast_clicks")
        assert err < error(yesterday, actual, "forecast_clicks")
        assert err < error(zero, actual, "forecast_clicks")


def test_forecast_shape(spark, small_dir):
    df = hourly_clicks_forecast(spark, small_dir)
    rows = df.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"), F.min("forecast_clicks").alias("lo")).collect()
    assert rows and all(r["n"] == 24 and r["lo"] >= 0 for r in rows)
    assert df.select("forecast_date").distinct().count() == 1
