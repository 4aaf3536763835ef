import datetime as dt

import pytest
from jobtally.plans import ingest
from tests.oracle import assert_same


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ingest_accepts_matches_expected_sql(spark, data_dir):
    assert_same(ingest.tracking_ingest_validated(spark, data_dir), data_dir, ingest.TRACKING_INGEST_VALIDATED_SQL)


def test_ingest_splits_every_row_once(spark, data_dir, tmp_path):
    from jobtally.sources.tables import read_log
    log_df = read_log(spark, data_dir)
    ingest.land(log_df, str(tmp_path / "ok"), str(tmp_path / "bad"))
    ok = spark.read.parquet(str(tmp_path / "ok")).count()
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert ok + bad.count() == log_df.count()
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {"invalid_uuid", "invalid_ts"}
