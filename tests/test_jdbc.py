"""JDBC readers, the warehouse watermark and loads into an embedded Derby database (no server)."""

import pytest
from pyspark.sql import functions as F
from jobtally.plans.facts import HOURLY_FACTS_BATCH_SQL
from jobtally.sources.tables import (jdbc_options, read_jobs, read_jobs_jdbc, read_publishers,
                                     read_publishers_jdbc)


@pytest.fixture
def derby(tmp_path):
    return jdbc_options(f"jdbc:derby:{tmp_path}/db;create=true", driver="org.apache.derby.iapi.jdbc.AutoloadedDriver")


def test_dimension_readers_over_jdbc(spark, odd_dir, derby):
    # Upper-case names, as unquoted DDL would store them, so plain SQL can name them in any case.
    spark.read.parquet(f"{odd_dir}/job.parquet").selectExpr("id AS ID", "company_id AS COMPANY_ID",
                                                            "campaign_id AS CAMPAIGN_ID", "group_id AS GROUP_ID") \
        .write.format("jdbc").options(**derby).option("dbtable", "job").save()
    spark.read.parquet(f"{odd_dir}/master_publisher.parquet").selectExpr("id AS ID") \
        .write.format("jdbc").options(**derby).option("dbtable", "master_publisher").save()
    got = read_jobs_jdbc(spark, derby)
    assert got.columns == ["job_id", "company_id", "group_id", "campaign_id"]
    assert got.exceptAll(read_jobs(spark, odd_dir)).count() == 0 and got.count() == 400
    ranged = read_jobs_jdbc(spark, derby, partitions=4, id_bounds=(0, 1000))
    assert ranged.rdd.getNumPartitions() == 4 and ranged.exceptAll(got).count() == 0
    pubs = read_publishers_jdbc(spark, derby)
    want = read_publishers(spark, odd_dir).select(F.col("id").alias("publisher_id")).distinct()
    assert pubs.exceptAll(want).count() == 0 and want.exceptAll(pubs).count() == 0
