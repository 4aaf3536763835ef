"""Stream sources, micro-batches and scheduled catch-up runs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobtally.schemas import TRACKING_SCHEMA
from jobtally.session import path_exists


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of the log folder as a stream, read with the declared schema."""
    reader = spark.readStream.schema(TRACKING_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to process everything it found, then raise its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    """Hand each micro-batch and its number to ``write``; after a failure, the last one comes again."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def deliver_and_run(spark: SparkSession, deliveries: Iterable[DataFrame], landing: str,
                    start: Callable[[], StreamingQuery]) -> None:
    """Land each delivery in the log folder, then run the stream until it has caught up, and stop.

    Each run starts from the query's checkpoint, as a scheduled ``availableNow``
    run would after a restart.
    """
    from jobtally.sources.tables import append_to_log
    for delivery in deliveries:
        append_to_log(delivery, landing)
        run_available(start())
