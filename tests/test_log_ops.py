import pytest

from jobtally.plans import aggregates as A
from jobtally.plans import log_ops as P
from tests.oracle import assert_same

OPS = ["tracking_scan", "job_dimension_read", "distinct_publishers", "events_since", "events_by_type",
       "fill_defaults", "timeuuid_decode", "company_enrich", "hour_buckets"]
AGGS = ["clicks_hourly", "clicks_hourly_sql", "conversions_hourly", "qualified_hourly",
        "unqualified_hourly", "funnel_hourly", "funnel_merge"]


@pytest.mark.parametrize("name", OPS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_log_op_matches_expected_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, data_dir), data_dir, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", AGGS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_aggregate_matches_expected_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(A, name)(spark, data_dir), data_dir, getattr(A, name.upper() + "_SQL"))


def test_encoded_uuids_decode_to_the_same_time_and_are_distinct(spark, odd_dir):
    from pyspark.sql import functions as F

    from jobtally.functions.timeuuid import is_timeuuid, timeuuid_to_timestamp
    df = P.timeuuid_encode(spark, odd_dir)
    checked = df.select(
        F.count(F.lit(1)).alias("n"), F.countDistinct("new_uuid").alias("distinct"),
        F.count(F.when(timeuuid_to_timestamp("new_uuid") != F.col("event_time"), 1)).alias("bad_time"),
        F.count(F.when(~is_timeuuid("new_uuid") | (F.lower("new_uuid") != F.col("new_uuid")), 1)).alias("bad_text"),
    ).first()
    valid = spark.read.parquet(f"{odd_dir}/tracking.parquet").where(is_timeuuid("create_time")).count()
    assert checked["n"] == valid == checked["distinct"]
    assert checked["bad_time"] == 0 and checked["bad_text"] == 0
