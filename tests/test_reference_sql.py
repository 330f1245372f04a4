"""Every job with reference SQL returns the same multiset of rows as the SQL,
on the regular tables and on the small table copy with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from wirescreen.plans import analytics_jobs, history_jobs, payment_jobs, reference_sql, reports, topic_jobs

JOBS = {}
for module in (payment_jobs, reports, topic_jobs, analytics_jobs, history_jobs):
    for name in reference_sql.names():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = JOBS[name](spark, data_dir)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_sql(duck(data_dir), reference_sql.text(name), cols)
    assert len(got) == len(want), (len(got), len(want), diff(got, want))
    assert got == want, diff(got, want)


def test_every_reference_has_a_job():
    assert set(reference_sql.names()) <= set(JOBS)


def test_structuring_matches_reference_sql_where_bursts_exist(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    df = JOBS["structuring_detection"](spark, data_dir)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_sql(duck(data_dir), reference_sql.text("structuring_detection"), cols)
    assert got and got == want, diff(got, want)
