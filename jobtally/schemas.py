"""Declared schemas and column lists of the log, the dimensions and the fact table."""

from __future__ import annotations

from pyspark.sql import types as T

# The interaction log as the web tier writes it.
TRACKING_SCHEMA = T.StructType([
    T.StructField("create_time", T.StringType(), True),
    T.StructField("ts", T.StringType(), True),
    T.StructField("custom_track", T.StringType(), True),
    T.StructField("bid", T.LongType(), True),
    T.StructField("job_id", T.LongType(), True),
    T.StructField("publisher_id", T.LongType(), True),
    T.StructField("group_id", T.LongType(), True),
    T.StructField("campaign_id", T.LongType(), True),
])
TRACKING_COLUMNS = [f.name for f in TRACKING_SCHEMA.fields]

# Grain of the hourly fact table.
GRAIN = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id"]

# Fact table columns in published order.
FACT_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType(), True),
    T.StructField("dates", T.DateType(), True),
    T.StructField("hours", T.IntegerType(), True),
    T.StructField("publisher_id", T.LongType(), True),
    T.StructField("company_id", T.LongType(), True),
    T.StructField("campaign_id", T.LongType(), True),
    T.StructField("group_id", T.LongType(), True),
    T.StructField("disqualified_application", T.LongType(), True),
    T.StructField("qualified_application", T.LongType(), True),
    T.StructField("conversion", T.LongType(), True),
    T.StructField("clicks", T.LongType(), True),
    T.StructField("bid_set", T.DoubleType(), True),
    T.StructField("spend_hour", T.LongType(), True),
    T.StructField("sources", T.StringType(), True),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Incremental tables also carry the newest stored time of each key's rows.
LOADED_FACT_SCHEMA = T.StructType(
    FACT_SCHEMA.fields + [T.StructField("last_updated_time", T.TimestampNTZType(), True)])
LOADED_FACT_COLUMNS = [f.name for f in LOADED_FACT_SCHEMA.fields]

MEASURES = ["disqualified_application", "qualified_application", "conversion", "clicks",
            "spend_hour"]

# Job dimension columns the facts need, with the job's id renamed.
JOB_COLUMNS = ["job_id", "company_id", "group_id", "campaign_id"]
