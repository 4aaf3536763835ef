"""Billing companies for clicks, one run per delivery of the log.

A billing folder holds, per run, the clicks that it counted (``clicks``), its invoices (``invoices``) and
the clicks that no company can be billed for (``unbilled``). A run is finished once its closing record
stands; called again, it changes nothing, and an unfinished one replaces what it left behind.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtally.functions.events import CLICK, loadable, stored_at
from jobtally.operators.enrich import attach_company
from jobtally.session import path_exists, read_small_file, write_small_file

INVOICE_SCHEMA = ("company_id bigint, campaign_id bigint, event_date date, adjustment boolean, clicks bigint, "
                  "amount bigint, run int")
CLICK_SCHEMA = "event_id string, event_date date, job_id bigint, campaign_id bigint, bid bigint, company_id bigint, run int"


def delivered_clicks(log_df: DataFrame) -> DataFrame:
    """Each click of a delivery once: of its copies, the one stored first."""
    first = F.min(F.struct("ts", "job_id", "campaign_id", "bid"))  # null counts as smallest
    return (loadable(log_df).where(F.col("custom_track") == CLICK)
            .groupBy(F.lower("create_time").alias("event_id"), "event_date").agg(first.alias("click"))
            .select("event_id", "event_date", "click.job_id", F.coalesce("click.campaign_id", F.lit(0)).alias("campaign_id"),
                    F.coalesce("click.bid", F.lit(0)).alias("bid")))


def _closing(folder: str, run: int) -> str:
    return f"{folder}/closed/{run}.json"


def bill(delivery: DataFrame, jobs: DataFrame, folder: str, run: int) -> None:
    """Bill the clicks of one delivery that no earlier run has counted. Runs are numbered from 1, without gaps.

    Clicks of days that were over when an earlier run took place are billed as adjustments. A click counts
    as seen even if its company was unknown, so that it isn't billed by surprise later.
    """
    spark = delivery.sparkSession
    if path_exists(spark, _closing(folder, run)):
        return
    clicks, closed = delivered_clicks(delivery), None
    if run > 1:
        closed = json.loads(read_small_file(spark, _closing(folder, run - 1)))["newest_day"]
        earlier = [f"{folder}/clicks/run={number}" for number in range(1, run)]
        seen = spark.read.schema(CLICK_SCHEMA).parquet(*earlier).select("event_id", "event_date")
        # Copies share their event's time, so days before the delivery's first hold none.
        since = clicks.agg(F.min("event_date")).first()[0]
        clicks = clicks.join(seen.where(F.col("event_date") >= F.lit(since)), ["event_id", "event_date"], "left_anti")
    attach_company(clicks, jobs).write.mode("overwrite").parquet(f"{folder}/clicks/run={run}")

    counted = spark.read.schema(CLICK_SCHEMA).parquet(f"{folder}/clicks/run={run}").drop("run")
    late = F.coalesce(F.col("event_date") <= F.lit(closed).cast("date"), F.lit(False))
    (counted.where(F.col("company_id").isNotNull()).groupBy("company_id", "campaign_id", "event_date")
            .agg(F.count(F.lit(1)).alias("clicks"), F.sum("bid").alias("amount")).withColumn("adjustment", late)
            .write.mode("overwrite").parquet(f"{folder}/invoices/run={run}"))
    counted.where(F.col("company_id").isNull()).write.mode("overwrite").parquet(f"{folder}/unbilled/run={run}")
    newest = delivery.agg(F.max(stored_at("ts")).cast("date").cast("string")).first()[0]
    days = [day for day in (closed, newest) if day]
    write_small_file(spark, _closing(folder, run), json.dumps({"newest_day": max(days, default=None)}), replace=True)


def _finished(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    run, paths = 1, []
    while path_exists(spark, _closing(folder, run)):
        paths.append(f"{folder}/{table}/run={run}")
        run += 1
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{folder}/{table}").parquet(*paths)


def invoices(spark: SparkSession, folder: str) -> DataFrame:
    """The invoices of all finished runs."""
    return _finished(spark, folder, "invoices", INVOICE_SCHEMA).select(
        "run", "company_id", "campaign_id", "event_date", "adjustment", "clicks", "amount")


def unbilled_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks whose job is unknown or has no company, for someone to look into."""
    return _finished(spark, folder, "unbilled", CLICK_SCHEMA)
