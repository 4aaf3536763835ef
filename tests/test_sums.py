"""Sums kept in small files, the load record, and the loads and streams built on them."""

import pytest

from jobtally.plans import streams
from jobtally.plans.facts import read_facts
from jobtally.sources import records
from jobtally.sources.sums import SumTable
from jobtally.sources.tables import  read_log
from jobtally.streaming import late_alerts
from tests.test_load_safety import log_of

BOTH = ("tracking", "tracking_next")


def names(folder):
    return sorted(str(p.relative_to(folder)) for p in folder.rglob("*.parquet"))


def test_record_survives_a_damaged_slot_and_stays_small(spark, tmp_path):
    folder = str(tmp_path / "record")
    assert records.read_record(spark, folder) == {}
    for k in range(5):
        records.write_record(spark, folder, {"load": k})
    assert records.read_record(spark, folder)["load"] == 4
    slots = sorted(p for p in (tmp_path / "record").iterdir() if p.suffix == ".json")
    assert len(slots) == 2
    newest = max(slots, key=lambda p: '"turn": 5' in p.read_text())
    newest.write_text('{"load": 9')  # cut off while it was written
    (newest.parent / f".{newest.name}.crc").write_bytes(b"")
    assert records.read_record(spark, folder)["load"] == 3


def test_repeated_and_merged_batches_keep_the_sums(spark, tmp_path):
    sums = SumTable(spark, str(tmp_path), "k bigint, n bigint", lambda rows: rows.groupBy("k").agg({"n": "sum"}).toDF("k", "n"))
    assert sums.read().count() == 0
    want = {}
    for batch in range(7):
        sums.merge_older(batch, every=3)
        rows = [(batch % 3, batch + 1), (9, 1)]
        for _ in range(1 + batch % 2):  # every other batch is repeated
            sums.add(spark.createDataFrame(rows, "k bigint, n bigint"), batch)
        for k, n in rows:
            want[k] = want.get(k, 0) + n
        assert dict(map(tuple, sums.read().collect())) == want
    assert sums.rows().where("batch > 5").count() == 2 and sums.rows().where("batch = 5").count() == 4
    assert dict(map(tuple, sums.read(before=6).collect())) == want | {0: want[0] - 7, 9: 6}


def test_late_alerts_after_merging(spark, small_dir, tmp_path):
    first, second = (read_log(spark, small_dir, (name,)) for name in BOTH)
    for batch_id, rows in enumerate((first, second, first, first)):
        late_alerts.record_batch(rows, batch_id, str(tmp_path), merge_every=2)
    found = {r.batch: (r.events, r.late_events) for r in late_alerts.read_alerts(spark, str(tmp_path)).collect()}
    assert found[0][1] == 0 < found[1][1] < found[1][0] and found[2] == found[3] == (found[0][0], found[0][0])


def test_streams_over_a_log_with_nothing_loadable(spark, small_dir, tmp_path):
    for name in ("job", "master_publisher"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in BOTH:
        log_of(spark, [("2026-05-04 12:10:00", "2026-05-04 12:10:00", "view")]).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = {job.__name__: job(spark, str(tmp_path)).count() for job in (
        streams.hourly_facts_stream, streams.stream_publisher_hourly_clicks, streams.stream_campaign_sliding_spend,
        streams.stream_dedup_tracking, streams.stream_quarantine_invalid, streams.stream_late_event_alerts)}
    assert rows == {"hourly_facts_stream": 0, "stream_publisher_hourly_clicks": 0, "stream_campaign_sliding_spend": 0,
                    "stream_dedup_tracking": 1, "stream_quarantine_invalid": 2, "stream_late_event_alerts": 2}
