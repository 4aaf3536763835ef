"""Rules that decide which log rows count and how their keys are read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtally.functions.timeuuid import is_timeuuid, timeuuid_to_timestamp

# Event types the funnel counts, matched exactly (case and white space count).
CLICK = "click"
CONVERSION = "conversion"
QUALIFIED = "qualified"
UNQUALIFIED = "unqualified"
COUNTED_TYPES = (CLICK, CONVERSION, QUALIFIED, UNQUALIFIED)

# Stored time text format, whole seconds.
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Watermark of an empty fact table.
EMPTY_WATERMARK = "1998-01-01 23:59:59"

ID_COLUMNS = ("job_id", "publisher_id", "campaign_id", "group_id")


def is_counted(track: Column | str = "custom_track", types=COUNTED_TYPES) -> Column:
    """Exact match against the counted types; NULL never matches."""
    c = F.col(track) if isinstance(track, str) else track
    return F.coalesce(c.isin(list(types)), F.lit(False))


def stored_at(ts: Column | str = "ts") -> Column:
    """The stored-time text as TIMESTAMP_NTZ; NULL when absent or not a real time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c.rlike(TS_PATTERN), F.try_to_timestamp(c, F.lit(TS_FORMAT)).cast("timestamp_ntz"))


def with_event_time(df: DataFrame, source: str = "create_time", name: str = "event_time") -> DataFrame:
    """Add the UUID event time (NULL for an invalid UUID)."""
    return df.withColumn(name, timeuuid_to_timestamp(source))


def loadable_condition() -> Column:
    """A row the fact load uses: stored time present, counted type, valid UUID.

    The cheap, pushable tests come first so that Parquet row groups can be
    skipped before any UUID is parsed.
    """
    return (F.col("ts").isNotNull() & F.col("custom_track").isin(list(COUNTED_TYPES))
            & is_timeuuid("create_time"))


def loadable(df: DataFrame) -> DataFrame:
    """Rows the fact load uses, with ``event_time`` and ``event_date`` added."""
    return (df.where(F.col("ts").isNotNull())
              .where(F.col("custom_track").isin(list(COUNTED_TYPES)))
              .where(is_timeuuid("create_time"))
              .withColumn("event_time", timeuuid_to_timestamp("create_time", prevalidated=True))
              .withColumn("event_date", F.to_date("event_time")))


def fill_ids(df: DataFrame, columns=ID_COLUMNS) -> DataFrame:
    """Unknown ids read as 0, so a NULL id merges with a real 0."""
    return df.fillna(0, subset=list(columns))


def fill_defaults(df: DataFrame) -> DataFrame:
    """NULL ids become 0, and a click's NULL bid becomes 0; other bids stay as they are."""
    filled = fill_ids(df)
    return filled.withColumn(
        "bid", F.when((F.col("custom_track") == CLICK) & F.col("bid").isNull(), F.lit(0).cast("bigint"))
                .otherwise(F.col("bid")))


def click_bid() -> Column:
    """A click's bid with NULL read as 0; NULL for every other type."""
    return F.when(F.col("custom_track") == CLICK, F.coalesce(F.col("bid"), F.lit(0).cast("bigint")))


def count_type(kind: str) -> Column:
    """Number of rows of one type in a group."""
    return F.count(F.when(F.col("custom_track") == kind, F.lit(1)))


def lag_seconds() -> Column:
    """Seconds from the event (UUID time) to its storage (ts), possibly negative."""
    return F.timestamp_diff("SECOND", F.col("event_time"), stored_at("ts"))


# Loadable rows in portable SQL (DuckDB dialect): a CTE named ``loadable`` over
# the views it names, with event_time and event_date added. Expected-result queries
# build on it.
def loadable_cte(tables=("tracking", "tracking_next")) -> str:
    from jobtally.functions.timeuuid import timeuuid_time_sql
    union = " UNION ALL ".join(f"SELECT * FROM {t}" for t in tables)
    types = ", ".join(f"'{t}'" for t in COUNTED_TYPES)
    return (f"loadable AS (SELECT *, CAST(event_time AS DATE) AS event_date FROM ("
            f"SELECT *, {timeuuid_time_sql()} AS event_time FROM ({union}) u "
            f"WHERE ts IS NOT NULL AND custom_track IN ({types})) d WHERE event_time IS NOT NULL)")
