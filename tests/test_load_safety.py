"""Loads of hand-made logs: rows stored far from their event, repeated loads, and logs with nothing to load."""

import datetime as dt
import time

import pytest

from jobtally.functions.timeuuid import timeuuid_to_timestamp
from jobtally.plans import facts, reports
from jobtally.schemas import TRACKING_COLUMNS

START = dt.datetime(1582, 10, 15)


def uuid_at(when: str, last: int = 1) -> str:
    """A made-up version-1 UUID of an event time."""
    ticks = int((dt.datetime.fromisoformat(when) - START).total_seconds()) * 10 ** 7
    text = f"{ticks:015x}"
    return f"{text[7:]}-{text[3:7]}-1{text[:3]}-8000-{last:012x}"


def log_of(spark, rows):
    made = [(uuid_at(when, k), stored, kind, 1, 7, 1, 1, 1) for k, (when, stored, kind) in enumerate(rows)]
    return spark.createDataFrame(made, "create_time string, ts string, custom_track string, bid long, job_id long, "
                                       "publisher_id long, group_id long, campaign_id long").select(*TRACKING_COLUMNS)


FIRST = [("2026-05-04 12:10:00", "2026-05-04 09:00:00", "click"), ("2026-05-04 12:20:00", "2026-05-04 12:20:01", "click")]
NEXT = [("2026-05-04 12:30:00", "2026-05-05 01:00:00", "click")]


@pytest.fixture
def far_time_zone(monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Ho_Chi_Minh")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def clicks(spark, table):
    return sorted((str(r.dates), r.hours, r.clicks) for r in facts.read_facts(spark, table, with_last_updated=True).collect())


def test_a_line_break_after_a_uuid_makes_it_invalid(spark):
    rows = spark.createDataFrame([(uuid_at("2026-05-04 12:00:00"),), (uuid_at("2026-05-04 12:00:00") + "\n",)], "u string")
    assert [r[0] for r in rows.select(timeuuid_to_timestamp("u")).collect()] == [dt.datetime(2026, 5, 4, 12), None]


def test_hours_of_reports_have_no_time_zone(spark, small_dir):
    for job in (reports.job_clicks_moving_avg, reports.late_rows_by_hour):
        assert dict(job(spark, small_dir).dtypes)["hour_start"] == "timestamp_ntz"
