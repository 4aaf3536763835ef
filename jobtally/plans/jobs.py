"""Jobs about the adverts themselves: similar titles, and what brings applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtally.operators.drivers import application_drivers as drivers
from jobtally.operators.related import related_jobs as related
from jobtally.plans.streams import DELIVERIES
from jobtally.session import prepare
from jobtally.sources.tables import read_jobs, read_log


def related_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five adverts with the most similar titles, to show beside each advert."""
    prepare(spark)
    return related(read_jobs(spark, data_dir, with_extra=True))


def application_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each publisher, hour and title word raises applications per click, the others held equal."""
    prepare(spark)
    return drivers(read_log(spark, data_dir, DELIVERIES), read_jobs(spark, data_dir, with_extra=True))


# Expected result as SQL (DuckDB): every pair of titles is compared.
RELATED_JOBS_SQL = r"""
WITH words AS (SELECT id, created_at, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS w FROM job),
pairs AS (SELECT a.id AS job_id, b.id AS related_job_id, b.created_at, len(list_intersect(a.w, b.w)) AS shared,
                 len(a.w) + len(b.w) AS both_sizes FROM words a JOIN words b ON a.id <> b.id),
ranked AS (SELECT *, shared / (both_sizes - shared) AS similarity, row_number() OVER (PARTITION BY job_id
             ORDER BY shared / (both_sizes - shared) DESC, created_at DESC NULLS LAST, related_job_id) AS rank
           FROM pairs WHERE shared > 0)
SELECT job_id, rank, related_job_id, similarity FROM ranked WHERE rank <= 5"""
