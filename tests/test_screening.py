"""Fraud rules: boundaries of each rule, rule order, verdicts, alerts and user rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wirescreen.operators import screening as S

COLS = "transaction_id string, amount decimal(18,2), currency string, ts timestamp_ntz, from_country string, to_country string"
T10 = dt.datetime(2024, 1, 1, 10, 0)


def _row(i, amount="50000", currency="USD", ts=T10, fc="US", tc="GB"):
    return (f"t{i}", Decimal(amount) if amount is not None else None, currency, ts, fc, tc)


def _df(spark, rows):
    return spark.createDataFrame(rows, COLS)


def _fired(df):
    return {r.transaction_id: r.fired for r in df.collect()}


def test_high_risk_country(spark):
    rows = [_row(1, tc="AF"), _row(2, fc="IR", tc="US"), _row(3, fc="KP", tc="SY"), _row(4), _row(5, tc="af")]
    rows += [_row(10 + i, tc=c) for i, c in enumerate(["AF", "IR", "KP", "MM", "SY", "YE"])]
    out = {r.transaction_id: (r.fired, r.side) for r in S.flag_high_risk_country(_df(spark, rows)).collect()}
    assert out["t1"] == (True, "DESTINATION")
    assert out["t2"] == (True, "SOURCE")
    assert out["t3"] == (True, "SOURCE & DESTINATION")
    assert out["t4"] == (False, None) and out["t5"] == (False, None)
    assert all(out[f"t{10 + i}"][0] for i in range(6))


@pytest.mark.parametrize(
    "amount,currency,fires",
    [
        ("1500000", "EUR", True), ("1000000", "EUR", True), ("1200000", "USD", True), ("500000", "EUR", False),
        ("1176470.59", "USD", True), ("1176470.58", "USD", False),
        ("869565.22", "GBP", True), ("869565.21", "GBP", False),
        ("1086956.53", "CHF", True), ("1086956.52", "CHF", False),
        ("1000000", "JPY", True), ("999999.99", "JPY", False), ("1100000", "usd", False),
    ],
)
def test_high_amount(spark, amount, currency, fires):
    out = S.flag_high_amount(_df(spark, [_row(1, amount, currency)])).first()
    assert out.fired is fires


def test_convert_to_eur_is_exact(spark):
    out = S.convert_to_eur(_df(spark, [_row(1, "1176470.59", "usd"), _row(2, "10", "XYZ")])).collect()
    assert [r.amount_eur for r in out] == [Decimal("1000000.0015"), Decimal("10.0000")]


@pytest.mark.parametrize("amount,fires", [("999", True), ("9999", True), ("99999", True), ("999999", True),
                                          ("999.00", True), ("999.01", False), ("1500", False)])
def test_pattern_amount(spark, amount, fires):
    assert S.flag_pattern_amount(_df(spark, [_row(1, amount)])).first().fired is fires


@pytest.mark.parametrize(
    "ts,fires",
    [
        (dt.datetime(2024, 1, 1, 2, 30), True), (dt.datetime(2024, 1, 1, 5, 30), True), (T10, False),
        (dt.datetime(2024, 1, 1, 23, 0), True), (dt.datetime(2024, 1, 1, 5, 59, 59, 999999), True),
        (dt.datetime(2024, 1, 1, 22, 59, 59, 999999), False), (dt.datetime(2024, 1, 1, 6, 0), False),
    ],
)
def test_off_hours(spark, ts, fires):
    assert S.flag_off_hours(_df(spark, [_row(1, ts=ts)])).first().fired is fires


def test_all_rules_in_order(spark):
    df = _df(spark, [_row(1, "999999", "GBP", dt.datetime(2024, 1, 1, 23, 30), "US", "IR"), _row(2)])
    now = F.lit(dt.datetime(2024, 2, 1, 12, 0)).cast("timestamp_ntz")
    alerts = S.detect_alerts(df, now).orderBy("rule_position").collect()
    assert [(a.rule_position, a.rule_name, a.severity) for a in alerts] == [
        (1, "HIGH_RISK_COUNTRY_DETECTION", "HIGH"),
        (2, "HIGH_AMOUNT_DETECTION", "HIGH"),
        (3, "SUSPICIOUS_REMITTANCE_DETECTION", "MEDIUM"),
        (4, "OFF_HOURS_DETECTION", "LOW"),
    ]
    assert alerts[0].details == "Transaction t1 triggered fraud rule: HIGH_RISK_COUNTRY_DETECTION"
    verdicts = {r.transaction_id: r for r in S.screen_payments(df).collect()}
    assert verdicts["t1"].fraudulent and len(verdicts["t1"].fraud_reasons) == 4
    assert verdicts["t1"].fraud_reasons[0].startswith("HIGH_RISK_COUNTRY_DETECTION: Detects")
    assert verdicts["t2"].fraudulent is False and verdicts["t2"].fraud_reasons == []


def test_null_inputs_are_quarantined(spark):
    df = _df(spark, [_row(1, fc=None), _row(2, amount=None), _row(3)])
    assert [r.transaction_id for r in S.screen_payments(df).collect()] == ["t3"]
    assert sorted(r.transaction_id for r in S.quarantined_inputs(df).collect()) == ["t1", "t2"]


def test_user_rules_keep_unknown_outcomes(spark):
    rules_df = spark.createDataFrame(
        [("BIG", "big", " high ", "amount > 1000", 2), ("CUR", "cur", None, "currency = 'USD'", 1)],
        "rule_name string, description string, severity string, predicate string, rule_order int",
    )
    rules = S.rules_from_table(rules_df)
    assert [(r.name, r.severity) for r in rules] == [("CUR", "LOW"), ("BIG", "HIGH")]
    df = _df(spark, [_row(1, currency=None), _row(2, amount="5")])
    out = {(r.transaction_id, r.rule_name): r.fired for r in S.screen_custom_rules(df, rules).collect()}
    assert out == {("t1", "CUR"): None, ("t1", "BIG"): True, ("t2", "CUR"): True, ("t2", "BIG"): False}


def test_digest_body(spark):
    df = S.with_alerts(_df(spark, [_row(1, "999", ts=dt.datetime(2024, 1, 1, 1, 0))]))
    now = F.lit(dt.datetime(2024, 2, 1, 12, 0)).cast("timestamp_ntz")
    d = S.alert_digests(df, now).first()
    assert d.alert_count == 2 and d.generated == "2024-02-01 12:00:00"
    assert d.body.startswith("Alert #1 - MEDIUM Priority\nTransaction ID: t1\nFraud Rule: SUSPICIOUS_REMITTANCE")
    assert "Alert #2 - LOW Priority" in d.body


def test_flagged_report_with_written_scale_drops_only_scaled_pattern_hits(spark, mid_dir):
    from wirescreen.plans import topic_jobs

    cols = ["event_offset", "amount", "fraud_reasons"]
    numeric = {r.event_offset: r for r in topic_jobs.flagged_payments_report(spark, mid_dir).select(*cols).collect()}
    exact = {r.event_offset: r for r in topic_jobs.flagged_payments_report(spark, mid_dir, exact_scale=True).select(*cols).collect()}
    assert set(exact) <= set(numeric)
    changed = 0
    for off, r in numeric.items():
        kept = [x for x in r.fraud_reasons if not x.startswith("SUSPICIOUS_REMITTANCE_DETECTION")]
        if off in exact and list(exact[off].fraud_reasons) == list(r.fraud_reasons):
            continue
        changed += 1
        assert r.amount in {Decimal(a) for a in ("999", "9999", "99999", "999999")}
        assert (list(exact[off].fraud_reasons) if off in exact else []) == kept
    assert changed > 0


def test_thousands_of_user_rules(spark):
    table = spark.range(3_000).select(
        F.concat(F.lit("R"), "id").alias("rule_name"), F.lit("made up").alias("description"), F.lit(" high ").alias("severity"),
        F.concat(F.lit("amount > "), "id").alias("predicate"), (F.col("id") * 2).cast("int").alias("rule_order"),
    )
    rules = S.rules_from_table(table)
    assert len(rules) == 3_000 and rules[-1].order == 5_998 and rules[0].severity == "HIGH"
    pays = spark.createDataFrame([("a", 10), ("b", None)], "transaction_id string, amount int")
    assert [r.u for r in pays.select(S.any_unknown(rules).alias("u")).collect()] == [False, True]
    assert not pays.select(S.any_unknown([]).alias("u")).first().u
