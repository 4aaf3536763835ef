"""Joining the job dimension onto events and facts.

Spark broadcasts the dimension if its size in bytes allows, also when that shows only at run
time; a larger one goes through a shuffle join, where the adaptive executor splits a
partition that a hot job makes too large. On request, the hot jobs are split off first and joined
against a broadcast of just their rows (:func:`skew_split_left_join`). Facts and jobs stored in
buckets by job need no shuffle at all (:mod:`jobtally.sources.buckets`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def company_lookup(jobs: DataFrame) -> DataFrame:
    """(job_id, company_id) from a job dimension already read with ``job_id``."""
    return jobs.select("job_id", "company_id")


def attach_company(df: DataFrame, jobs: DataFrame, key: str = "job_id", split_hot_keys: int = 0) -> DataFrame:
    """Left-join ``company_id`` onto ``df`` by job id.

    Only the company column is taken from the dimension, so the event's own
    campaign and group always win. A row without a matching job keeps a NULL
    company. ``df`` must not already hold ``company_id``. With ``split_hot_keys`` > 0 the
    hot jobs are joined by broadcast and all others by shuffle (see :func:`skew_split_left_join`).
    """
    lookup = company_lookup(jobs).withColumnRenamed("job_id", key)
    if split_hot_keys:
        return skew_split_left_join(df, lookup, key, split_hot_keys)
    return df.join(lookup, key, "left")


def hot_keys(df: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Keys holding more than 1/``max_keys`` of ``df``'s rows: at most ``max_keys`` of them.

    One aggregation with map-side combining counts the keys; the grand total
    comes from the per-key counts, not from a second pass over ``df``.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        keys = counts.where(F.col("_n") * F.lit(max_keys) > F.lit(total)).select(key).collect()
    finally:
        counts.unpersist()
    return df.sparkSession.createDataFrame(keys, df.select(key).schema)


def skew_split_left_join(df: DataFrame, dim: DataFrame, key: str, max_hot_keys: int = 1000) -> DataFrame:
    """Left join of a large ``df`` with a large dimension whose key is unique, safe for hot keys.

    Rows of hot keys (see :func:`hot_keys`) join a broadcast of just their
    dimension rows, at most ``max_hot_keys`` of them; all other rows take a
    shuffle join, where no key is large. A key holding a third of all rows
    therefore never lands in one join task.
    """
    hot = F.broadcast(hot_keys(df, key, max_hot_keys))
    hot_dim = F.broadcast(dim.join(hot, key, "left_semi"))
    hot_rows = df.join(hot, key, "left_semi").join(hot_dim, key, "left")
    cold_rows = df.join(hot, key, "left_anti").join(dim, key, "left")
    return hot_rows.unionByName(cold_rows)
