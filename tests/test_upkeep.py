import datetime as dt

import pytest

from jobtally.operators.billing import bill, invoices, unbilled_clicks
from jobtally.plans import streams, upkeep
from jobtally.schemas import TRACKING_SCHEMA
from jobtally.sources import archive
from jobtally.sources.tables import deliver
from jobtally.streaming.budgets import add_batch, pause_table
from tests.oracle import assert_same
from tests.test_load_safety import uuid_at


@pytest.mark.parametrize("module, name", [(upkeep, "company_invoices"), (upkeep, "tracking_archive"), (streams, "stream_budget_pauses")])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_expected_sql(spark, request, which, module, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(module, name)(spark, data_dir), data_dir, getattr(module, name.upper() + "_SQL"))


def clicks(spark, *rows):
    """Made-up clicks from ``event time, number of the event, stored time, bid, job, campaign``."""
    return spark.createDataFrame([(uuid_at(time, event), stored, "click", bid, job, 1, None, campaign)
                                  for time, event, stored, bid, job, campaign in rows], TRACKING_SCHEMA)


def test_clicks_are_billed_once_and_runs_stay_as_they_are(spark, tmp_path):
    folder = f"{tmp_path}/bills"
    jobs = spark.createDataFrame([(1, 10), (2, None)], "job_id long, company_id long")
    first = clicks(spark, ("2026-05-04 10:00:00", 1, "2026-05-04 10:00:00", 3, 1, 7), ("2026-05-04 10:00:00", 1, "2026-05-04 10:00:09", 9, 1, 7),
                   ("2026-05-04 11:00:00", 2, "2026-05-04 11:00:00", 3, 2, 7), ("2026-05-04 12:00:00", 3, "2026-05-04 12:00:00", 3, None, 7))
    bill(first, jobs, folder, 1)
    billed = [(1, 10, 7, dt.date(2026, 5, 4), False, 1, 3)]
    assert [tuple(r) for r in invoices(spark, folder).collect()] == billed
    # The job's company has become known; what was counted before is still not billed.
    known = spark.createDataFrame([(1, 10), (2, 20)], "job_id long, company_id long")
    second = first.union(clicks(spark, ("2026-05-04 13:00:00", 4, "2026-05-05 10:00:00", None, 2, None),
                                ("2026-05-05 13:00:00", 5, "2026-05-05 13:00:00", 2, 2, None)))
    for run, delivery in ((2, second), (1, second), (2, first)):
        bill(delivery, known, folder, run)
    assert sorted(map(tuple, invoices(spark, folder).collect())) == billed + [
        (2, 20, 0, dt.date(2026, 5, 4), True, 1, 0), (2, 20, 0, dt.date(2026, 5, 5), False, 1, 2)]
    assert unbilled_clicks(spark, folder).count() == 2
    bill(first.limit(0), known, folder, 3)
    assert invoices(spark, folder).count() == 3


def test_archiving_loses_and_doubles_no_row(spark, tmp_path, monkeypatch):
    log, old = f"{tmp_path}/log", f"{tmp_path}/archive"

    def counts():
        return archive.live_rows(spark, log, old).count(), archive.archived_rows(spark, old).count()

    archive.archive_old_days(spark, log, old)
    assert counts() == (0, 0)
    rows = [(f"2026-05-{day:02} 10:00:00", day, f"2026-05-{day:02} 10:00:00", 1, 1, 1) for day in range(1, 10)]
    first = clicks(spark, *rows, rows[0], ("2026-05-01 10:00:00", 99, None, 1, 1, 1))
    deliver(first, log, "1")
    with monkeypatch.context() as broken:  # the run stops after it has written the archive
        broken.setattr(archive, "write_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.archive_old_days(spark, log, old)
    assert counts() == (11, 0)
    for _ in range(2):
        archive.archive_old_days(spark, log, old)
        assert counts() == (8, 3)
    late = clicks(spark, ("2026-05-01 11:00:00", 50, "2026-05-01 11:00:00", 1, 1, 1), ("2026-05-10 11:00:00", 51, "2026-05-10 11:00:00", 1, 1, 1))
    deliver(late, log, "2")
    assert counts() == (10, 3)
    archive.archive_old_days(spark, log, old)
    assert counts() == (8, 5)
    assert sorted(map(str, archive.whole_log(spark, log, old).collect())) == sorted(map(str, first.union(late).collect()))


def test_budgets_do_not_depend_on_batches(spark, tmp_path):
    rows = [(f"2026-05-04 10:00:{k:02}", k, f"2026-05-04 10:00:{k + k % 3:02}", 1, 1, 1 + k % 2) for k in range(20)]
    rows += [("2026-05-04 10:00:01", 1, "2026-05-04 10:00:00", 3, 1, 2), ("2026-05-04 10:00:05", 77, "2026-05-04 10:00:05", 50, 1, None)]
    whole, parts = f"{tmp_path}/whole", f"{tmp_path}/parts"
    add_batch(clicks(spark, *rows), 0, whole, 5)
    for batch, k in ((0, 0), (1, 6), (1, 6), (2, 12), (3, 18)):
        add_batch(clicks(spark, *rows[k:k + 6]), batch, parts, 5, merge_every=2)
    found = sorted(map(tuple, pause_table(spark, parts).read().collect()))
    assert found == sorted(map(tuple, pause_table(spark, whole).read().collect()))
    day = dt.date(2026, 5, 4)
    # Campaign 2 has event 1 for 3 from second 0, event 3 from second 3 and event 5 from second 7.
    assert found[1] == (2, day, dt.datetime(2026, 5, 4, 10, 0, 7), 12, 6)
