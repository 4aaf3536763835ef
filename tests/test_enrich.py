from pyspark.sql import functions as F

from jobtally.operators.enrich import attach_company, hot_keys, skew_split_left_join
from jobtally.plans.facts import HOURLY_FACTS_BATCH_SQL, REFRESHED_COMPANIES_SQL, hourly_facts, refreshed_companies
from jobtally.schemas import FACT_COLUMNS
from jobtally.sources.buckets import store_by_job
from jobtally.sources.tables import read_jobs, read_log
from tests.oracle import assert_same


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v or 0) for v in r))


def test_skew_split_join_equals_plain_join(spark):
    # Made-up events: job 7 holds half of all rows, job 8 has no dimension row, one job id is NULL.
    events = spark.range(0, 4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).when(F.col("id") == 3, F.lit(None))
         .when(F.col("id") % 5 == 1, F.lit(8)).otherwise(F.col("id") % 50).cast("bigint").alias("job_id"),
        F.col("id").alias("n"))
    jobs = spark.range(0, 50).where(F.col("id") != 8).select(
        F.col("id").alias("job_id"), (F.col("id") * 10).alias("company_id"))
    assert {r[0] for r in hot_keys(events, "job_id", 10).collect()} == {7}
    split = skew_split_left_join(events, jobs, "job_id", 10)
    plain = events.join(jobs, "job_id", "left")
    assert _sorted(split.select("job_id", "n", "company_id")) == _sorted(plain.select("job_id", "n", "company_id"))
    forced = attach_company(events, jobs, split_hot_keys=10)
    assert _sorted(forced.select("job_id", "n", "company_id")) == _sorted(plain.select("job_id", "n", "company_id"))
    assert _sorted(attach_company(events, jobs).select("job_id", "n", "company_id")) == _sorted(plain.select("job_id", "n", "company_id"))


def test_facts_and_jobs_in_buckets_join_without_a_shuffle(spark, small_dir, tmp_path):
    assert_same(refreshed_companies(spark, small_dir), small_dir, REFRESHED_COMPANIES_SQL)
    jobs = read_jobs(spark, small_dir)
    facts = hourly_facts(read_log(spark, small_dir), jobs)
    stored = store_by_job(facts.drop("company_id"), "facts_in_buckets", str(tmp_path / "facts"), 8)
    dimension = store_by_job(jobs, "jobs_in_buckets", str(tmp_path / "jobs"), 8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = attach_company(stored, dimension).select(*FACT_COLUMNS)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert_same(joined, small_dir, HOURLY_FACTS_BATCH_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
