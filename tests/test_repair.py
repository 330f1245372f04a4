"""Messages repaired from payments, and the properties of topic records; odd values are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from wirescreen import schemas
from wirescreen.operators import fields, repair, validation
from wirescreen.operators.enrich import corridor_columns
from wirescreen.plans import inputs, message_jobs, topic_jobs
from wirescreen.sources import sinks
from wirescreen.sources.properties import KNOWN, properties_of, property_profile

PAYMENT = dict(
    transaction_id="0a1b2c3d-4e5f-6789-abcd", from_account="0012", to_account="DE34", amount=Decimal("5.10"), currency="eur", from_bic=" aaaadeff",
    to_bic="BBBBFRPPXXX", from_bank_name=None, to_bank_name="B", ts=dt.datetime(2026, 3, 1, 23, 59), status=None, from_iban=None, to_iban="FR1",
    from_country=None, to_country="FR",
)


def payments(spark, rows):
    """``(changes, message)`` as decoded records."""
    full = [(i, *{**PAYMENT, **changes}.values(), text) for i, (changes, text) in enumerate(rows)]
    schema = ", ".join(["event_offset long", *(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PAYMENT_SCHEMA.fields), "mt103 string"])
    return spark.createDataFrame(full, schema)


def check_laws(repaired, source):
    """Every new message is valid and says what its payment says."""
    assert validation.validate_messages(repaired).where(~F.col("is_valid")).isEmpty()
    parsed = fields.parse_messages(repaired)
    needed = [c for c in fields.PARSED if c != "remittance"]
    assert parsed.select(needed).dropna().count() == parsed.count()
    assert parsed.where(F.col("reference") != F.substring("transaction_id", 1, 16)).isEmpty()
    again = source.drop("mt103").join(repaired.select("event_offset", "mt103"), "event_offset")
    assert fields.message_mismatches(again).isEmpty()
    charges = corridor_columns(source).select("event_offset", F.col("charges").alias("due"))
    assert parsed.join(charges, "event_offset").where("charges <> due").isEmpty()
    return {r.event_offset: r.remittance for r in parsed.collect()}


def test_repaired_messages_are_valid_and_keep_what_they_can(spark):
    said = [":70:two\nlines", ":70:Invoice 7", ":70:a :: b", ":70:x\n :32A; y", ":70:", "", None, ":70:{1:F01 :52A:TOOLONGBIC12345 :20:"]
    rows = [({}, text) for text in said]
    bad = [
        {"transaction_id": "a b"}, {"transaction_id": None}, {"amount": Decimal(-1)}, {"amount": None}, {"currency": "EU"}, {"ts": dt.datetime(1999, 12, 31)},
        {"ts": None}, {"from_bic": "AAAADEF1"}, {"to_bic": "AAAADEFFX"}, {"from_account": ""}, {"to_account": "12 3"}, {"to_account": "é"},
    ]
    source = payments(spark, rows + [(changes, "junk") for changes in bad])
    rejected = repair.rejected_payments(source).cache()
    aside = {r.event_offset: r.reason for r in rejected.where("reason IS NOT NULL").collect()}
    assert aside == {len(rows) + i: "unusable_" + next(iter(changes)) for i, changes in enumerate(bad)}
    kept = check_laws(repair.repair_messages(rejected.where("reason IS NULL")), source)
    assert kept == {0: "two\nlines", 1: "Invoice 7", 2: None, 3: None, 4: None, 5: None, 6: None, 7: said[7][4:]}


def test_every_rejected_message_is_repaired_or_set_aside(spark, data_root, tmp_path):
    for folder in ("sf0.001", "odd"):
        path = str(tmp_path / folder)
        source = inputs.decoded_events(spark, f"{data_root}/{folder}").cache()
        repaired = message_jobs.repair_messages(spark, f"{data_root}/{folder}", quarantine=path).cache()
        rejected = {r.event_offset: r.validation_reason for r in validation.validate_messages(source).where(~F.col("is_valid")).collect()}
        new = {r.event_offset: r.old_reason for r in repaired.collect()}
        aside = {r.event_offset for r in sinks.read_sink(spark, path, sinks.QUARANTINE_TABLE_SCHEMA).collect()}
        assert new and new == {k: v for k, v in rejected.items() if k not in aside} and aside <= set(rejected)
        check_laws(repaired, source)


def test_properties_of_odd_records():
    assert properties_of('{"a/b": {"~": [{"x": 1}], " ": null}, "n": -1e999, "n": "s", "\\u0061": true}') == {
        ("/a~1b", "object"), ("/a~1b/~0", "array"), ("/a~1b/ ", "null"), ("/n", "number"), ("/n", "string"), ("/a", "boolean"),
    }
    assert properties_of('{"": ' + "7" * 5_000 + "}") == {("/", "number")}
    for text in (None, "", "[]", "7", '{"a": NaN}', '{"a": 1} x', "{"):
        assert properties_of(text) == set()


def test_profile_matches_a_plain_count(spark, data_root):
    for folder in ("sf0.001", "odd"):
        want = {}
        for r in inputs.raw_events(spark, f"{data_root}/{folder}").collect():
            try:
                value = json.loads(r.event_value or "")
            except ValueError:
                continue
            todo = [("", value)] if isinstance(value, dict) else []
            while todo:
                above, inner = todo.pop()
                for name, v in inner.items():
                    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
                    want.setdefault((f"{above}/{name}", kind), []).append(r.event_offset)
                    todo += [(f"{above}/{name}", v)] if kind == "object" else []
        got = {(r.path, r.json_type): (r.records, r.first_offset, r.last_offset, r.known) for r in topic_jobs.event_schema_profile(spark, f"{data_root}/{folder}").collect()}
        assert got == {k: (len(v), min(v), max(v), k[0] in KNOWN) for k, v in want.items()} and got
    assert property_profile(inputs.raw_events(spark, f"{data_root}/odd").where("false")).isEmpty()
