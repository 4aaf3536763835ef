"""Tables stored in buckets by job, which join with each other without a shuffle.

For dimensions too large to broadcast that are joined again and again: each table is dealt by job id
once, when it is written. Both tables need the same number of buckets. Facts are already added up
per key, so that a busy job's bucket stays moderate; raw events are better joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BUCKETS = 64


def store_by_job(df: DataFrame, name: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``df`` to ``path`` in buckets by ``job_id``, name the table in the session's catalog, and return it."""
    (df.hint("rebalance", "job_id").write.bucketBy(buckets, "job_id").sortBy("job_id")
       .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)
