"""Positions, unusual amounts, alert cases and the threshold curve against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wirescreen import schemas
from wirescreen.operators import history as H
from wirescreen.operators import screening as S
from wirescreen.operators.latest import CONFLICT, latest_payments
from wirescreen.plans import history_jobs
from wirescreen.sources import sinks

START = dt.datetime(2026, 3, 1)
BASE = dict(
    from_account="a", to_account="b", amount=Decimal("10.00"), currency="EUR", from_bic="AAAADEFF", to_bic="BBBBFRPP", ts=START,
    from_country="DE", to_country="FR", transaction_type="NORMAL", created_at=START,
)


def table(spark, rows):
    full = [{"transaction_id": f"t{i}", **BASE, **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.LEDGER_SCHEMA.fieldNames()) for r in full], schemas.LEDGER_SCHEMA)


def test_latest_payment_counts_once(spark):
    later = START + dt.timedelta(seconds=1)
    rows = [
        {"transaction_id": "resaved", "amount": Decimal(1)}, {"transaction_id": "resaved", "amount": Decimal(2), "created_at": later},
        {"transaction_id": "repeated"}, {"transaction_id": "repeated"},
        {"transaction_id": "tied"}, {"transaction_id": "tied", "currency": "USD"},
        {"transaction_id": "half", "amount": None}, {"transaction_id": "half"},
        {"transaction_id": "mended", "amount": None}, {"transaction_id": "mended", "created_at": later},
        {"transaction_id": "lost"}, {"transaction_id": "lost", "amount": None, "created_at": later},
        {"transaction_id": "blank", "currency": "  "}, {"transaction_id": None}, {"transaction_id": "unsaved", "created_at": None},
        {"transaction_id": "saved", "amount": Decimal(3), "created_at": None}, {"transaction_id": "saved"},
    ]
    got = {r.transaction_id: (r.amount, r.reason) for r in latest_payments(table(spark, rows), ("amount", "currency"), blank_is_missing=True).collect()}
    assert got == {
        "resaved": (Decimal("2.00"), None), "repeated": (Decimal("10.00"), None), "tied": (Decimal("10.00"), CONFLICT),
        "half": (Decimal("10.00"), CONFLICT), "mended": (Decimal("10.00"), None), "lost": (None, "missing_amount"),
        "blank": (Decimal("10.00"), "missing_currency"), None: (Decimal("10.00"), "missing_transaction_id"),
        "unsaved": (Decimal("10.00"), None), "saved": (Decimal("10.00"), None),
    }


def test_positions_match_settling_one_instant_after_another(spark):
    rng = random.Random(1)
    banks = ["AAAADEFF", "aaaadeffxxx ", "BBBBFRPP", "CCCCITRR"]
    rows = [
        {"from_bic": rng.choice(banks[:2] * 3 + banks), "to_bic": rng.choice(banks), "amount": Decimal(rng.randrange(1, 900)) / 4,
         "currency": rng.choice(["EUR", "eur", "USD"]), "ts": START + dt.timedelta(seconds=20 * rng.randrange(12_000))}
        for _ in range(800)
    ]
    rows += [{"ts": START, "amount": Decimal(5000)}, {"ts": START, "from_bic": "BBBBFRPP", "to_bic": "AAAADEFF", "amount": Decimal(5000)}]
    key = lambda b: (b.strip().upper() + "XXX")[:11]
    moves = defaultdict(lambda: defaultdict(Decimal))
    totals = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in ({**BASE, **x} for x in rows):
        for i, (bank, sign) in enumerate(((r["from_bic"], 1), (r["to_bic"], -1))):
            group = (r["ts"].date(), r["currency"].upper(), key(bank))
            moves[group][r["ts"]] += sign * r["amount"].quantize(Decimal("0.01"))
            totals[group][i] += r["amount"].quantize(Decimal("0.01"))
    want = set()
    for group, at in moves.items():
        debit = peak = Decimal(0)
        for t in sorted(at):
            debit += at[t]
            peak = max(peak, debit)
        sent, received = totals[group]
        want.add((*group, sent, received, received - sent, peak))
    got = H.settlement_positions(table(spark, rows))
    assert {tuple(r) for r in got.collect()} == want
    assert got.groupBy("day", "currency").agg(F.sum("net").alias("n")).where("n <> 0").isEmpty()


@pytest.mark.parametrize("slice_seconds", [1, 3600, 10**9])
def test_unusual_amounts_match_plain_history(spark, slice_seconds):
    rng = random.Random(2)
    rows = [
        {"from_account": rng.choice("aaaaab"), "amount": Decimal(rng.choice([1, 2, 3] * 12 + [90])), "currency": rng.choice(["EUR", "usd", "JPY"]),
         "ts": START + dt.timedelta(seconds=600 * rng.randrange(-200, 200))}
        for _ in range(600)
    ]
    rates = {"USD": Decimal("0.85")}
    paid = [(f"t{i}", r["from_account"], r["ts"], r["amount"] * rates.get(r["currency"].upper(), 1)) for i, r in enumerate(rows)]
    want = set()
    for name, account, ts, eur in paid:
        prior = [e for _, a, t, e in paid if a == account and t < ts]
        if len(prior) >= 5 and eur * len(prior) > 10 * sum(prior):
            want.add((name, account, ts, eur, len(prior), sum(prior)))
    got = H.unusual_amounts(table(spark, rows), slice_seconds=slice_seconds)
    assert {tuple(r) for r in got.collect()} == want and want


def test_cases_match_plain_sessions(spark):
    rng, gap = random.Random(3), 3600
    rows = [
        {"from_account": rng.choice("aab"), "amount": rng.choice([Decimal(999), Decimal(10), Decimal(2_000_000)]),
         "to_country": rng.choice(["FR", "FR", "IR"]), "ts": START + dt.timedelta(minutes=10 * rng.randrange(2_000)), "transaction_id": f"x{rng.randrange(200)}"}
        for _ in range(500)
    ]
    rows += [{"from_account": "long", "amount": Decimal(999), "ts": START + dt.timedelta(hours=i)} for i in range(300)]  # steps of exactly the gap
    rows += [{"from_account": "two", "amount": Decimal(999), "ts": START + dt.timedelta(seconds=i * 3601)} for i in range(2)]
    rows += [{"from_account": "none", "amount": None}]
    source = table(spark, rows)
    flagged = [r for r in S.with_alerts(S.screenable(source)).collect() if r.alerts]
    want = []
    for account in {r.from_account for r in flagged}:
        mine, case = sorted((r for r in flagged if r.from_account == account), key=lambda r: r.ts), []
        for r in mine + [None]:
            if case and (r is None or r.ts - case[-1].ts > dt.timedelta(seconds=gap)):
                fired = sorted({(a.rule_position, a.rule_name, a.severity) for x in case for a in x.alerts})
                highest = next(s for s in ("HIGH", "MEDIUM", "LOW") if s in {s for _, _, s in fired})
                want.append((account, case[0].ts, case[-1].ts, len({x.transaction_id for x in case}), [n for _, n, _ in fired], highest))
                case = []
            case.append(r)
    got = [tuple(r) for r in H.alert_cases(source, gap).collect()]
    assert sorted(got) == sorted(want)
    assert sum(c[0] == "long" for c in got) == 1 and sum(c[0] == "two" for c in got) == 2
    assert sorted(tuple(r) for r in H.alert_cases(source.unionByName(source), gap).collect()) == sorted(want)


def test_threshold_curve_is_ranged_and_counts_the_limit_itself(spark, small_dir):
    rows = [{"amount": Decimal(a), "transaction_type": t} for a, t in [(5, "FRAUD"), (5, "NORMAL"), (7, "FRAUD"), (2, "NORMAL"), (2, "NORMAL")]]
    got = sorted(tuple(r) for r in S.threshold_curve(table(spark, rows)).collect())
    assert got == [(2, 2, 3, 0.4, 1.0), (5, 2, 1, 2 / 3, 1.0), (7, 1, 0, 1.0, 0.5)]
    none = S.threshold_curve(table(spark, [{"amount": Decimal(1)}])).collect()
    assert [(r.precision, r.recall) for r in none] == [(0.0, None)]
    plan = history_jobs.threshold_curve(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Windows are either within a range of amounts or over one row per range.
    windows = [x for x in plan.splitlines() if "windowspecdefinition" in x]
    assert windows and all(x.count("windowspecdefinition(") == x.count("windowspecdefinition(_range") for x in windows)


def test_set_aside_payments_are_written(spark, data_root, tmp_path):
    path = str(tmp_path / "aside")
    history_jobs.settlement_positions(spark, f"{data_root}/odd", quarantine=path)
    aside = sinks.read_sink(spark, path, sinks.QUARANTINE_TABLE_SCHEMA)
    assert aside.count() and aside.where("reason IS NULL OR stage <> 'settlement'").isEmpty()
