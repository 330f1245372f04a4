"""Decoding topic records: typed fields, quarantine reasons and JSON round trips."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wirescreen.plans import inputs
from wirescreen.sources import events as EV
from wirescreen.sources.tables import read_raw_events


def _tx(**over):
    tx = {"transactionId": "t-1", "fromAccount": "000123", "toAccount": "0042", "amount": 12.5, "currency": "EUR",
          "timestamp": "2026-03-01T10:00:00.123456789"}
    tx.update(over)
    return tx


# Invented records, including deliberately broken ones.
RECORDS = [
    (1, json.dumps({"transaction": _tx(), "mt103Content": "x", "producerVersion": 3})),
    (2, json.dumps({"transaction": _tx(extra={"nested": [1, 2]}, toBankName="Café Bank")})),
    (3, json.dumps({"transaction": _tx(amount=1.005, timestamp="2026-03-01T10:00")})),
    (4, json.dumps({"transaction": _tx(amount=None, timestamp=None)})),
    (5, None),
    (6, ""),
    (7, '{"transaction": {"transactionId": "t"'),
    (8, "not json at all"),
    (9, "[1, 2]"),
    (10, json.dumps({"mt103Content": "x"})),
    (11, json.dumps({"transaction": None})),
    (12, json.dumps({"transaction": 5})),
    (13, json.dumps({"transaction": _tx(amount="12.5O")})),
    (14, json.dumps({"transaction": _tx(amount="12.5")})),
    (15, json.dumps({"transaction": _tx(timestamp="2026-03-01 10:00:00")})),
    (16, json.dumps({"transaction": _tx(timestamp="2026-02-30T10:00:00")})),
    (17, json.dumps({"transaction": _tx(amount=True)})),
    (18, "   "),
]
WANT_REASON = {5: "empty", 6: "empty", 7: "malformed", 8: "malformed", 9: "malformed", 10: "missing_transaction",
               11: "missing_transaction", 12: "missing_transaction", 13: "bad_field", 14: "bad_field",
               15: "bad_field", 16: "bad_field", 17: "bad_field", 18: "malformed"}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(
        [(o, "payments.raw", 0, f"k{o}", v, dt.datetime(2026, 3, 1)) for o, v in RECORDS],
        "event_offset long, topic string, topic_partition int, event_key string, event_value string, received_at timestamp_ntz",
    )


def test_decoded_fields(raw):
    rows = {r.event_offset: r for r in EV.decode_events(raw).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1].amount == Decimal("12.50") and rows[1].from_account == "000123"
    assert rows[1].ts == dt.datetime(2026, 3, 1, 10, 0, 0, 123456)
    assert rows[2].to_bank_name == "Café Bank"
    assert rows[3].amount == Decimal("1.01") and rows[3].ts == dt.datetime(2026, 3, 1, 10, 0)
    assert rows[4].amount is None and rows[4].ts is None and rows[4].mt103 is None


def test_quarantine_reasons_and_law(raw):
    q = {r.event_offset: r.reason for r in EV.quarantine_events(raw).collect()}
    assert q == WANT_REASON
    decoded = {r.event_offset for r in EV.decode_events(raw).select("event_offset").collect()}
    assert decoded.isdisjoint(q) and decoded | set(q) == {o for o, _ in RECORDS}


def test_encode_decode_round_trip(spark, small_dir):
    decoded = inputs.decoded_events(spark, small_dir)
    encoded = EV.encode_events(decoded).select(
        "event_offset", F.col("key").alias("event_key"), F.col("value").alias("event_value")
    )
    back = EV.decode_events(encoded)
    cols = decoded.columns
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == sorted(map(tuple, decoded.collect()), key=repr)


def test_every_record_is_decoded_or_quarantined(spark, mid_dir):
    raw = read_raw_events(spark, mid_dir)
    n_dec = EV.decode_events(raw).count()
    n_q = EV.quarantine_events(raw).count()
    assert n_dec + n_q == raw.count()


def _written(amount_text: str, before: str = "") -> str:
    # A made-up record whose amount is spelled exactly as given.
    return ('{%s"transaction": {"transactionId": "t", "amount": %s, "currency": "USD", '
            '"timestamp": "2026-03-02T12:00:00", "fromCountryCode": "DE", "toCountryCode": "FR"}, '
            '"mt103Content": "said \\"amount\\": 5"}') % (before, amount_text)


SCALE_RECORDS = [
    (1, _written("999"), 0),
    (2, _written("999.00"), 2),
    (3, _written("9.99e2"), 0),
    (4, _written("9990E-1"), 1),
    (5, _written("999.0"), 1),
    (6, _written("1000"), 0),
    (7, _written("999.00", before='"meta": {"amount": 7}, '), None),
    (8, _written("999", before='"meta": {"amount": 999.5}, '), None),
]


def test_written_amount_scale_and_exact_pattern_rule(spark):
    from wirescreen.operators import screening as S

    raw = spark.createDataFrame(
        [(o, "k", v) for o, v, _ in SCALE_RECORDS], "event_offset long, event_key string, event_value string"
    )
    decoded = EV.decode_events(raw, with_scale=True)
    got = {r.event_offset: r.amount_scale for r in decoded.collect()}
    assert got == {o: s for o, _, s in SCALE_RECORDS}
    numeric = {r.event_offset: r.fired for r in S.flag_pattern_amount(decoded).collect()}
    exact = {r.event_offset: r.fired for r in S.flag_pattern_amount(decoded, exact_scale=True).collect()}
    assert numeric == {1: True, 2: True, 3: True, 4: True, 5: True, 6: False, 7: True, 8: True}
    # Written scale 0 only; an unreadable scale keeps the numeric outcome.
    assert exact == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False, 7: True, 8: True}
    screened = S.screen_payments(decoded, S.default_rules(exact_scale=True))
    flagged = {r.event_offset for r in screened.where("fraudulent").collect()}
    assert flagged == {1, 3, 7, 8}


def test_only_whole_json_objects_decode(spark):
    # Values made up for the test.
    sound = '{"transaction":{"transactionId":"T1","amount":5.00},"x":1,"x":2}'
    junk = [f"{sound} junk", sound + '{"b":1}', sound + "}", f"{sound},1", f"{sound}]", f"[{sound}]"]
    raw = spark.createDataFrame(list(enumerate([sound, f" {sound}\n", *junk])), "event_offset long, event_value string")
    raw = raw.withColumn("event_key", F.lit("k"))
    assert sorted(r.event_offset for r in EV.decode_events(raw).collect()) == [0, 1]
    assert {r.reason for r in EV.quarantine_events(raw).collect()} == {"malformed"}
