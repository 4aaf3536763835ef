"""Per-type hourly aggregates at the fact grain, in DataFrame and SQL form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtally.functions.events import CONVERSION, QUALIFIED, UNQUALIFIED, loadable_cte
from jobtally.functions.timeuuid import TIMEUUID_PATTERN, is_timeuuid, timeuuid_to_timestamp
from jobtally.operators import funnel as FN
from jobtally.session import prepare
from jobtally.sources.tables import read_log


def timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-delivery rows with a stored time and a valid UUID, with ``event_time``."""
    prepare(spark)
    log_df = read_log(spark, data_dir)
    return (log_df.where(F.col("ts").isNotNull()).where(is_timeuuid("create_time"))
                  .withColumn("event_time", timeuuid_to_timestamp("create_time", prevalidated=True)))


def clicks_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.clicks_hourly(timed_rows(spark, data_dir))


def conversions_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.conversions_hourly(timed_rows(spark, data_dir))


def qualified_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.qualified_hourly(timed_rows(spark, data_dir))


def unqualified_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.unqualified_hourly(timed_rows(spark, data_dir))


def funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six measures per grain key in one aggregation, before company enrichment."""
    return FN.funnel_hourly(timed_rows(spark, data_dir))


def funnel_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same six measures built as four aggregates merged by full outer joins."""
    rows = timed_rows(spark, data_dir)
    return FN.funnel_merge(FN.clicks_hourly(rows), FN.conversions_hourly(rows),
                           FN.qualified_hourly(rows), FN.unqualified_hourly(rows))


_PATTERN_IN_TEMPLATE = TIMEUUID_PATTERN.replace("\\", "\\\\").replace("{", "{{").replace("}", "}}")

# The click aggregate as Spark SQL text over a view of the log passed as
# ``{events}``; the event time is decoded in SQL from the UUID fields.
CLICKS_HOURLY_SPARK_SQL = f"""
WITH timed AS (
  SELECT *, timestampadd(SECOND,
           (CAST(conv(concat(substr(create_time, 16, 3), substr(create_time, 10, 4),
                             substr(create_time, 1, 8)), 16, 10) AS BIGINT) div 10000000) - 12219292800,
           TIMESTAMP_NTZ '1970-01-01 00:00:00') AS event_time
  FROM {{events}}
  WHERE ts IS NOT NULL AND custom_track = 'click' AND create_time RLIKE '{_PATTERN_IN_TEMPLATE}'
)
SELECT coalesce(job_id, 0) AS job_id, to_date(event_time) AS dates, hour(event_time) AS hours,
       coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id, avg(coalesce(bid, 0)) AS bid_set, count(*) AS clicks,
       sum(coalesce(bid, 0)) AS spend_hour
FROM timed
GROUP BY 1, 2, 3, 4, 5, 6
"""


def clicks_hourly_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click aggregate run as SQL text over a named view of the log."""
    prepare(spark)
    return spark.sql(CLICKS_HOURLY_SPARK_SQL, events=read_log(spark, data_dir))


# Expected results as SQL (DuckDB). The aggregates consider rows with a stored time and
# a valid UUID of any type, then keep their own type.
def _timed(types) -> str:
    return loadable_cte(("tracking",)).replace(
        "custom_track IN ('click', 'conversion', 'qualified', 'unqualified')",
        "custom_track IN (" + ", ".join(f"'{t}'" for t in types) + ")")


_KEYS = ("coalesce(job_id, 0) AS job_id, event_date AS dates, CAST(hour(event_time) AS INTEGER) AS hours, "
         "coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id, "
         "coalesce(group_id, 0) AS group_id")

CLICKS_HOURLY_SQL = f"""WITH {_timed(('click',))}
SELECT {_KEYS}, avg(coalesce(bid, 0)) AS bid_set, count(*) AS clicks,
       CAST(sum(coalesce(bid, 0)) AS BIGINT) AS spend_hour
FROM loadable GROUP BY 1, 2, 3, 4, 5, 6"""
CLICKS_HOURLY_SQL_SQL = CLICKS_HOURLY_SQL


def _type_sql(kind: str, name: str) -> str:
    return f"""WITH {_timed((kind,))}
SELECT {_KEYS}, count(*) AS {name} FROM loadable GROUP BY 1, 2, 3, 4, 5, 6"""


CONVERSIONS_HOURLY_SQL = _type_sql(CONVERSION, "conversions")
QUALIFIED_HOURLY_SQL = _type_sql(QUALIFIED, "qualified")
UNQUALIFIED_HOURLY_SQL = _type_sql(UNQUALIFIED, "unqualified")

FUNNEL_HOURLY_SQL = f"""WITH {loadable_cte(("tracking",))}
SELECT {_KEYS},
       nullif(count(*) FILTER (WHERE custom_track = 'unqualified'), 0) AS disqualified_application,
       nullif(count(*) FILTER (WHERE custom_track = 'qualified'), 0) AS qualified_application,
       nullif(count(*) FILTER (WHERE custom_track = 'conversion'), 0) AS conversion,
       nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS clicks,
       sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click')
         / nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS bid_set,
       CAST(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click') AS BIGINT) AS spend_hour
FROM loadable GROUP BY 1, 2, 3, 4, 5, 6"""
FUNNEL_MERGE_SQL = FUNNEL_HOURLY_SQL

