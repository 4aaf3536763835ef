import datetime as dt
import re

import numpy as np
import pytest

from jobtally.functions.events import loadable
from jobtally.operators.drivers import application_drivers
from jobtally.operators.related import related_jobs
from jobtally.plans import jobs as P
from jobtally.sources.tables import read_jobs, read_log
from tests.oracle import assert_same

JOB_SCHEMA = "job_id long, title string, created_at timestamp"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_related_jobs_match_comparing_all_pairs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(P.related_jobs(spark, data_dir), data_dir, P.RELATED_JOBS_SQL)


def test_copies_of_a_title_rank_by_date_then_id(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(k, "Cook  cook!", day if k == 9 else None) for k in range(1, 10)] + [
        (20, "COOK helper", day), (21, None, day), (22, "?", day), (23, "driver", day)]
    found = related_jobs(spark.createDataFrame(rows, JOB_SCHEMA), 2)
    near = {}
    for job, rank, other, similarity in sorted(map(tuple, found.collect())):
        near.setdefault(job, []).append((rank, other, similarity))
    assert near == {1: [(1, 9, 1.0), (2, 2, 1.0)], 9: [(1, 1, 1.0), (2, 2, 1.0)], 20: [(1, 9, 0.5), (2, 1, 0.5)],
                    **{k: [(1, 9, 1.0), (2, 1, 1.0)] for k in range(2, 9)}}
    assert related_jobs(spark.createDataFrame([], JOB_SCHEMA)).count() == 0


def newton(rows, titles):
    """The same regression with a dense matrix over single rows."""
    factors = []
    for row in rows:
        words = set(re.findall(r"[^\W_]+", (titles.get(row.job_id) or "").lower()))
        factors.append([("publisher", str(row.publisher_id or 0)), ("hour", str(row.event_time.hour)), *(("word", w) for w in words)])
    names = sorted({name for found in factors for name in found})
    place = {name: k + 1 for k, name in enumerate(names)}
    x = np.zeros((len(rows), len(names) + 1))
    x[:, 0] = 1
    for k, found in enumerate(factors):
        x[k, [place[name] for name in found]] = 1
    y = np.array([row.custom_track != "click" for row in rows], float)
    prior = np.r_[0, np.ones(len(names))]
    weights = np.zeros(len(prior))
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (chance * (1 - chance))) @ x + np.diag(prior)
        weights += np.linalg.solve(hessian, x.T @ (y - chance) - prior * weights)
    return dict(zip([("base", ""), *names], np.exp(weights)))


def test_effects_are_those_of_the_dense_regression(spark, small_dir):
    log_df = read_log(spark, small_dir)
    jobs = read_jobs(spark, small_dir, with_extra=True).where("title IS NULL OR title NOT RLIKE '\\\\p{M}'")
    found = {(r.kind, r.value): r for r in application_drivers(log_df, jobs).collect()}
    rows = loadable(log_df).where("custom_track <> 'conversion'").collect()
    wanted = newton(rows, {r.job_id: r.title for r in jobs.collect()})
    assert found.keys() == wanted.keys()
    worst = max(abs(found[k].effect / wanted[k] - 1) for k in wanted)
    assert worst < 1e-6, worst
    assert found["base", ""].clicks == sum(r.custom_track == "click" for r in rows)
    assert application_drivers(log_df.limit(0), jobs).count() == 0
