"""The hourly fact table kept current by a stream.

Each micro-batch adds up its own loadable rows per key, joins the company as it is at that moment, and
writes these sums as files of their own; the table is their total (see :mod:`jobtally.sources.sums`).
So a micro-batch writes only the keys it changes, a repeated one changes nothing, no
state grows with the stream, and no event is dropped for lateness, however old.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtally.functions.events import loadable
from jobtally.operators.enrich import attach_company
from jobtally.operators.funnel import funnel_hourly
from jobtally.plans.facts import SOURCE_LABEL
from jobtally.schemas import FACT_COLUMNS, FACT_SCHEMA, GRAIN, MEASURES
from jobtally.sources.sums import MERGE_EVERY, SumTable
from jobtally.streaming.common import log_stream, start_batches

STORED = [*GRAIN, *MEASURES, "company_id"]
STORED_SCHEMA = ", ".join(f"{c} {FACT_SCHEMA[c].dataType.simpleString()}" for c in STORED)


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GRAIN).agg(*[F.sum(m).alias(m) for m in MEASURES], F.max_by("company_id", "batch").alias("company_id"))


def streamed_sums(spark: SparkSession, table: str) -> SumTable:
    return SumTable(spark, table, STORED_SCHEMA, _add_up)


def add_batch(batch: DataFrame, batch_id: int, jobs: DataFrame, table: str, merge_every: int = MERGE_EVERY) -> None:
    """Book one micro-batch of the log; booking it again replaces it."""
    sums = streamed_sums(batch.sparkSession, table)
    sums.merge_older(batch_id, merge_every)
    sums.add(attach_company(funnel_hourly(loadable(batch)), jobs).select(*STORED), batch_id)


def read_streamed_facts(spark: SparkSession, table: str, source_label: str = SOURCE_LABEL) -> DataFrame:
    """The fact table that the stream has written so far, one row per key; empty before its first batch."""
    facts = streamed_sums(spark, table).read().withColumn("bid_set", F.col("spend_hour") / F.col("clicks"))
    return facts.withColumn("sources", F.lit(source_label)).select(*FACT_COLUMNS)


def start_hourly_facts_stream(spark: SparkSession, source: str, jobs: Callable[[], DataFrame], table: str,
                              checkpoint: str, available_now: bool = True,
                              interval: str = "30 seconds") -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the stream that keeps ``table`` current.

    ``jobs`` is called for every micro-batch, so dimension changes are seen.
    """
    return start_batches(log_stream(spark, source), lambda batch, batch_id: add_batch(batch, batch_id, jobs(), table),
                         checkpoint, available_now, interval)
