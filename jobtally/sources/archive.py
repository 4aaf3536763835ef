"""A live log that stays small: days past their time are moved to an archive kept by event date.

The log is stored by arrival day and numbered delivery (:func:`jobtally.sources.tables.deliver`). A run
copies the days that are over into the archive, then records up to which day and delivery the archive
holds everything. Only that record takes the rows out of the live log, so no row is ever in both or
in neither, wherever a run stops. Live days are never rewritten. Folders that the archive has taken over are no
longer listed by readers; a retention job may remove ``arrival_day=D/delivery=N`` below the recorded pair.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtally.functions.timeuuid import timeuuid_to_timestamp
from jobtally.schemas import TRACKING_COLUMNS, TRACKING_SCHEMA
from jobtally.session import list_names, path_exists
from jobtally.sources.records import read_record, write_record
from jobtally.sources.tables import ARRIVAL_DAY, NO_DAY

ROW = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRACKING_SCHEMA.fields)


def _stored(spark: SparkSession, log_path: str) -> DataFrame:
    schema = f"{ROW}, {ARRIVAL_DAY} string, delivery int"
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log_path)


def _moved(record: dict) -> Column:
    """Rows that the archive holds; those without a stored time stay in the live log."""
    if not record:
        return F.lit(False)
    return F.coalesce((F.col(ARRIVAL_DAY) < record["first_day"]) & (F.col("delivery") <= record["delivery"]), F.lit(False))


def archive_old_days(spark: SparkSession, log_path: str, archive_path: str, keep_days: int = 7) -> None:
    """Move rows stored before the log's last ``keep_days`` days to the archive.

    Deliveries have rising numbers; one that a run has seen must not be stored again. Rows of an old day that
    arrive later are moved by the next run.
    """
    record = read_record(spark, f"{archive_path}/record")
    days = [unquote(name.partition("=")[2]) for name in list_names(spark, log_path) if name.startswith(f"{ARRIVAL_DAY}=")]
    numbers = [int(name.partition("=")[2]) for day in list_names(spark, log_path) if day.startswith(f"{ARRIVAL_DAY}=")
               for name in list_names(spark, f"{log_path}/{day}") if name.startswith("delivery=")]
    days = [day for day in days if day != NO_DAY]
    if not days:
        return
    first = str(dt.date.fromisoformat(max(days)) - dt.timedelta(days=keep_days - 1))
    goal = {"first_day": max(first, record.get("first_day", "")), "delivery": max(numbers), "run": record.get("run", 0) + 1}
    if all(goal[part] == record.get(part) for part in ("first_day", "delivery")):
        return
    old = _stored(spark, log_path).where(_moved(goal) & ~_moved(record))
    (old.select(*TRACKING_COLUMNS, F.to_date(timeuuid_to_timestamp("create_time")).alias("event_date"), F.lit(goal["run"]).alias("run"))
        .hint("rebalance", "event_date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "run")
        .parquet(f"{archive_path}/rows"))
    write_record(spark, f"{archive_path}/record", goal)


def live_rows(spark: SparkSession, log_path: str, archive_path: str) -> DataFrame:
    """The log without what the archive holds."""
    return _stored(spark, log_path).where(~_moved(read_record(spark, f"{archive_path}/record"))).select(*TRACKING_COLUMNS)


def archived_rows(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive, with ``event_date`` (NULL without a valid event time); unfinished runs are left out."""
    schema = f"{ROW}, event_date date, run int"
    finished = read_record(spark, f"{archive_path}/record").get("run", 0)
    if not path_exists(spark, f"{archive_path}/rows"):
        return spark.createDataFrame([], schema).drop("run")
    return spark.read.schema(schema).parquet(f"{archive_path}/rows").where(F.col("run") <= finished).drop("run")


def whole_log(spark: SparkSession, log_path: str, archive_path: str) -> DataFrame:
    """Live log and archive together, each stored row once."""
    return live_rows(spark, log_path, archive_path).unionByName(archived_rows(spark, archive_path).select(*TRACKING_COLUMNS))
