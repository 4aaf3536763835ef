"""One-pass, bounded-memory estimates built on Spark's sketch aggregates.

Every sketch here is a mergeable partial aggregate: each task keeps a sketch
of fixed size per group, and only sketches cross the shuffle, so memory does
not grow with the number of rows in a group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.functions.events import CLICK, lag_seconds

# HLL sketch size (log2 of buckets). 2^14 buckets give about 0.8% relative
# standard error; small sets are held exactly (list and set modes).
DISTINCT_LG_K = 14
# 2^16 buckets: about 0.4% relative standard error, for tighter estimates.
PRECISE_LG_K = 16
# Rank accuracy of the quantile summary: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _filled(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def approx_distinct_jobs_per_publisher(rows: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct jobs per publisher and day (NULL ids as 0)."""
    return (rows.select(_filled("publisher_id"), _filled("job_id"), "event_date")
                .groupBy("publisher_id", "event_date")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("job_id", lg_k)).alias("est_jobs")))


def approx_lag_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of arrival lag per day."""
    q = F.percentile_approx(lag_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("event_date").agg(q.alias("_q"))
                .select("event_date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                        F.col("_q")[2].alias("p99")))


def approx_top_publishers(rows: DataFrame, report_share: float = 0.0175,
                          tracked: int = 10_000) -> DataFrame:
    """Publishers whose estimated share of all clicks is at least ``report_share``.

    A frequent-items sketch tracking ``tracked`` items estimates each count
    within about 3.5 / tracked of all clicks, so with the defaults every
    publisher above 2% is reported and none below 1.5%. For a small share more
    items are tracked, so that the error stays within half of it; then at most
    2 / report_share publishers can qualify, and none of them is cut off.
    """
    tracked, k = max(tracked, math.ceil(7 / report_share)), math.ceil(2 / report_share)
    clicks = rows.where(F.col("custom_track") == CLICK).select(_filled("publisher_id"))
    summary = clicks.agg(F.expr(f"approx_top_k(publisher_id, {k}, {tracked})").alias("_top"),
                         F.count(F.lit(1)).alias("_total"))
    items = summary.select(F.explode("_top").alias("_item"), "_total")
    return (items.select(F.col("_item.item").cast("bigint").alias("publisher_id"),
                         F.col("_item.count").cast("bigint").alias("est_clicks"), "_total")
                 .where(F.col("est_clicks") >= F.col("_total") * F.lit(report_share))
                 .select("publisher_id", "est_clicks"))


def approx_distinct_events_daily(rows: DataFrame, lg_k: int = PRECISE_LG_K) -> DataFrame:
    """Per day: exact loadable rows and estimated distinct events (lower-cased UUIDs)."""
    return (rows.groupBy("event_date")
                .agg(F.count(F.lit(1)).alias("loadable_rows"),
                     F.hll_sketch_estimate(F.hll_sketch_agg(F.lower("create_time"), lg_k)).alias("est_events")))
