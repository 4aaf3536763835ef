"""The fact-table rules on small hand-built logs (all rows here are made up for the tests)."""

import datetime as dt

import pytest

from jobtally.functions.timeuuid import timeuuid_to_timestamp
from jobtally.plans.facts import hourly_facts, read_facts
from jobtally.schemas import TRACKING_SCHEMA

# Made-up log: rows 1-3 and 5 are clicks of job 1 (one with a NULL bid) around an hour
# boundary, 4 a conversion carrying a bid, 6-7 a NULL and a real 0 group, 8 all keys unknown,
# 9-11 ignored types, 12 a UUID time in another hour than its ts, 13 a NULL ts.
LOG = [
    ("86789000-a88c-11ee-8000-000000000001", "2024-01-01 10:00:00", "click", 2, 1, 1, 100, 10),
    ("b75ac400-a890-11ee-8000-000000000002", "2024-01-01 10:30:00", "click", None, 1, 1, 100, 10),
    ("e7a46180-a894-11ee-8000-000000000003", "2024-01-01 10:59:59", "click", 1, 1, 1, 100, 10),
    ("9ee9aa00-a88e-11ee-8000-000000000004", "2024-01-01 10:15:00", "conversion", 5, 1, 1, 100, 10),
    ("e83cf800-a894-11ee-8000-000000000005", "2024-01-01 11:00:00", "click", 4, 1, 1, 100, 10),
    ("51ba0800-a88f-11ee-8000-000000000006", "2024-01-01 10:20:00", "qualified", 1, 2, 1, None, 20),
    ("048a6600-a890-11ee-8000-000000000007", "2024-01-01 10:25:00", "unqualified", 1, 2, 1, 0, 20),
    ("1cfb8000-a892-11ee-8000-000000000008", "2024-01-01 10:40:00", "click", None, None, None, None, None),
    ("cfcbde00-a892-11ee-8000-000000000009", "2024-01-01 10:45:00", "view", 1, 3, 1, 300, 30),
    ("f38f2400-a892-11ee-8000-000000000010", "2024-01-01 10:46:00", None, 1, 3, 1, 300, 30),
    ("17526a00-a893-11ee-8000-000000000011", "2024-01-01 10:47:00", "Click", 1, 3, 1, 300, 30),
    ("de9da980-a901-11ee-8000-000000000012", "2024-01-02 00:00:00", "conversion", 0, 9, 2, 900, 90),
    ("829c3c00-a893-11ee-8000-000000000013", None, "click", 7, 1, 1, 100, 10),
]
JOBS = [(1, 501, 77, 777), (2, 502, 20, None), (3, 503, 30, 300)]

# (job, date, hour, publisher, company, campaign, group, disq, qual, conv, clicks, bid_set, spend, sources)
EXPECTED = {
    (0, dt.date(2024, 1, 1), 10, 0, None, 0, 0, None, None, None, 1, 0.0, 0, "Cassandra"),
    (1, dt.date(2024, 1, 1), 10, 1, 501, 10, 100, None, None, 1, 3, 1.0, 3, "Cassandra"),
    (1, dt.date(2024, 1, 1), 11, 1, 501, 10, 100, None, None, None, 1, 4.0, 4, "Cassandra"),
    (2, dt.date(2024, 1, 1), 10, 1, 502, 20, 0, 1, 1, None, None, None, None, "Cassandra"),
    (9, dt.date(2024, 1, 1), 23, 2, None, 90, 900, None, None, 1, None, None, None, "Cassandra"),
}


@pytest.fixture
def log_df(spark):
    return spark.createDataFrame(LOG, TRACKING_SCHEMA)


@pytest.fixture
def jobs(spark):
    return spark.createDataFrame(JOBS, "job_id bigint, company_id bigint, campaign_id bigint, group_id bigint")


def test_hand_worked_case(log_df, jobs):
    assert {tuple(r) for r in hourly_facts(log_df, jobs).collect()} == EXPECTED


def test_uuid_vectors(spark):
    vectors = [("C232AB00-9414-11EC-B3C8-9F6BDECED846", dt.datetime(2022, 2, 22, 19, 22, 22)),
               ("13814000-1dd2-11b2-8000-000000000000", dt.datetime(1970, 1, 1)),
               ("13813fff-1dd2-11b2-8000-000000000000", dt.datetime(1969, 12, 31, 23, 59, 59)),
               ("ffffffff-ffff-1fff-8000-000000000000", dt.datetime(5236, 3, 31, 21, 21, 0)),
               ("9f1c2d3e-4a5b-4c6d-8e7f-001122334455", None),
               ("{86789000-a88c-11ee-8000-000000000001}", None),
               ("86789000-a88c-11ee-8000-00000000000", None),
               ("86789000-a88c-11ee-c000-000000000001", None),
               ("not-a-uuid", None), ("", None), (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in vectors], "u string")
    got = [r[0] for r in df.select(timeuuid_to_timestamp("u")).collect()]
    assert got == [t for _, t in vectors]


def _rows(spark, table):
    return sorted((tuple(r) for r in read_facts(spark, table, with_last_updated=True).collect()), key=str)
