"""Analytics against brute-force versions computed in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wirescreen.operators import analytics as A
from wirescreen.plans import analytics_jobs, inputs, topic_jobs


@pytest.fixture(scope="module")
def pays_rows(spark, mid_dir):
    return inputs.payments(spark, mid_dir).collect()


def test_components_match_union_find(spark, mid_dir, pays_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pays_rows:
        for a in (r.from_account, r.to_account):
            if a is not None:
                parent.setdefault(a, a)
        if r.from_account is not None and r.to_account is not None:
            ra, rb = find(r.from_account), find(r.to_account)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    want = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r.account: (r.cluster, r.cluster_size) for r in analytics_jobs.account_link_components(spark, mid_dir).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # An invented chain of 40 accounts plus a separate pair.
    rows = [(f"a{i:03d}", f"a{i + 1:03d}") for i in range(40)] + [("z1", "z2"), ("z2", "z1")]
    df = spark.createDataFrame(rows, "from_account string, to_account string")
    got = {r.account: (r.cluster, r.cluster_size) for r in A.link_components(df).collect()}
    assert got["a040"] == ("a000", 41) and got["z2"] == ("z1", 2)


def test_components_on_chains_of_any_order(spark):
    # Invented chains of 1,000 accounts whose neighbours are far apart in name order.
    n = 1000
    for order in ([0, *range(n - 1, 0, -1)], [x for i in range(n // 2) for x in (i, n - 1 - i)]):
        rows = [(f"c{a:04d}", f"c{b:04d}") for a, b in zip(order, order[1:])] + [("solo", "solo"), ("half", None)]
        df = spark.createDataFrame(rows, "from_account string, to_account string")
        got = {(r.cluster, r.cluster_size) for r in A.link_components(df).collect()}
        assert got == {("c0000", n), ("solo", 1), ("half", 1)}


def test_structuring_matches_brute_force(spark):
    # Invented bursts: one account pays 6 small amounts within 50 minutes; a
    # boundary payment exactly 60 minutes later starts a new window.
    t0 = dt.datetime(2026, 3, 2, 9, 0)
    rows = [(f"p{i}", "acct-1", t0 + dt.timedelta(minutes=10 * i), Decimal("100.00")) for i in range(6)]
    rows += [("edge", "acct-1", t0 + dt.timedelta(minutes=110), Decimal("10.00"))]
    rows += [(f"q{i}", "acct-2", t0 + dt.timedelta(minutes=i), Decimal("999.99")) for i in range(4)]
    rows += [("big", "acct-2", t0, Decimal("1000.00")), ("nots", "acct-2", None, Decimal("1.00"))]
    df = spark.createDataFrame(rows, "transaction_id string, from_account string, ts timestamp_ntz, amount decimal(18,2)")
    small = [r for r in rows if r[2] is not None and r[3] < Decimal("1000.00")]
    want = {}
    for p in small:
        n = sum(1 for q in small if q[1] == p[1] and p[2] - dt.timedelta(minutes=60) < q[2] <= p[2])
        if n >= 5:
            want[p[0]] = n
    assert want
    for slots in (1, 2, 7):
        got = {r.transaction_id: r.burst for r in A.structuring_detection(df, slots_per_window=slots).collect()}
        assert got == want, slots


def test_structuring_splits_a_dense_account(spark):
    # Invented: one account pays every second for two hours.
    t0 = dt.datetime(2026, 3, 2, 9, 0)
    rows = [(f"s{i}", "busy", t0 + dt.timedelta(seconds=i), Decimal("1.00")) for i in range(7200)]
    df = spark.createDataFrame(rows, "transaction_id string, from_account string, ts timestamp_ntz, amount decimal(18,2)")
    got = {r.transaction_id: r.burst for r in A.structuring_detection(df).collect()}
    assert got == {f"s{i}": min(i + 1, 3600) for i in range(4, 7200)}
    changes = A._changes(df.withColumn("_t", A.epoch_micros(F.col("ts"))), 3_600_000_000, 60_000_000)
    most = changes.groupBy("from_account", "_slot").count().agg(F.max("count")).first()[0]
    assert most == 120  # payments of one minute, and those that leave the window in it


def test_structuring_slot_split_keeps_the_result(spark, data_root):
    from tests.compare import rows_of_spark
    from wirescreen.plans import inputs

    pays = inputs.payments(spark, f"{data_root}/sf0.1")
    one = A.structuring_detection(pays)
    cols = one.columns
    first = rows_of_spark(one, cols)
    assert first and rows_of_spark(A.structuring_detection(pays, slots_per_window=4), cols) == first


def test_quantiles_within_rank_tolerance(spark, mid_dir, pays_rows):
    groups = defaultdict(list)
    for r in pays_rows:
        if r.amount is not None:
            key = r.currency.strip().upper() if r.currency is not None else None
            groups[key].append(r.amount)
    got = {r.currency: r for r in analytics_jobs.approx_amount_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(groups)
    for cur, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        assert got[cur].payments == n
        for q, value in ((0.5, got[cur].p50), (0.99, got[cur].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0), (cur, q)


def test_counterparties_exact(spark, mid_dir, pays_rows):
    recv, count = defaultdict(set), defaultdict(int)
    for r in pays_rows:
        count[r.from_account] += 1
        if r.to_account is not None:
            recv[r.from_account].add(r.to_account)
    got = {r.from_account: (r.payments, r.receivers) for r in analytics_jobs.approx_counterparties(spark, mid_dir).collect()}
    assert got == {a: (count[a], len(recv[a])) for a in count}


def test_fraud_model_quality(spark, mid_dir):
    scores = analytics_jobs.fraud_label_model(spark, mid_dir)
    assert scores.count() == inputs.payments(spark, mid_dir).count()
    assert scores.where(F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert analytics_jobs.fraud_model_holdout_auc(spark, mid_dir) >= 0.85


def test_redelivery_and_late_arrivals(spark, mid_dir):
    raw = inputs.raw_events(spark, mid_dir, balanced=False).collect()
    first = {}
    for r in sorted(raw, key=lambda r: r.event_offset):
        first.setdefault((r.event_key, r.event_value), r.event_offset)
    want = {r.event_offset: first[(r.event_key, r.event_value)] for r in raw
            if first[(r.event_key, r.event_value)] != r.event_offset}
    got = {r.event_offset: r.first_offset for r in topic_jobs.redelivery_report(spark, mid_dir).collect()}
    assert got == want
    late = topic_jobs.late_arrivals(spark, mid_dir).collect()
    assert all(r.delay_seconds > 3600 or (r.received_at - r.ts) > dt.timedelta(hours=1) for r in late)
