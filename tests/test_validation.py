"""Validation verdicts: every check's exact reason and the order between checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wirescreen.operators import validation as V

# An invented, well-formed message in the shape the validator expects.
BASE = "\n".join(
    [
        "{1:F01ALFADEFFXXX0}{2:I103BRAVFRPPXXX0N}{3:{108:PAY0000000000001}}",
        "{4:",
        ":20:PAY0000000000001",
        ":23B:CRED",
        ":32A:240115EUR1500,75",
        ":33B:EUR1500,75",
        ":71A:SHA",
        ":50K:/000000000042",
        "Alfa Bank",
        "1 Example Road",
        "Frankfurt, Germany",
        ":52A:ALFADEFF",
        ":53B:/ALFADEFF",
        ":56A:BNPAFRPPXXX",
        ":57A:BRAVFRPP",
        ":59:/0000007919",
        "Bravo Bank",
        "2 Example Road",
        "Paris, France",
        ":70:Payment for services - TXN ID: PAY00000 - Cross-border transfer",
        ":72:/INS/ALFADEFF",
        "}",
        "{5:{MAC:0A1B2C3D}{CHK:0123456789AB}}",
    ]
)

EDITS = [
    ("{1:F01ALFADEFFXXX0}", "", "Missing required MT103 structure blocks"),
    ("F01ALFADEFF", "F01ALFADE33", "Invalid header block 1 format"),
    ("XXX0N}", "XXXN}", "Invalid header block 2 format"),
    (":20:PAY0000000000001", "", "Missing mandatory field: :20:"),
    (":23B:CRED", "", "Missing mandatory field: :23B:"),
    (":32A:", ":32A;", "Missing mandatory field: :32A:"),
    ("MAC:0A1B", "MAC:0G1H", "Invalid trailer block 5 format"),
    (":71A:", ":71A::", "Invalid field structure: double colons found"),
    (":71A:", ":71A;", "Invalid field structure: semicolon instead of colon"),
    (":52A:ALFADEFF", ":52A:ALFADEFFXXXX", "Invalid BIC in field :52A:: BIC length invalid: ALFADEFFXXXX"),
    (":57A:BRAVFRPP", ":57A:BRAVFRPPX", "Invalid BIC in field :57A:: BIC format invalid: BRAVFRPPX"),
    (":52A:ALFADEFF", ":52A:", "Invalid BIC in field :52A:: BIC length invalid: :53B:/ALFADEFF"),
    (":52A:ALFADEFF", ":52A:INVALID", "Valid"),
    (":32A:240115EUR1500,75", ":32A:2401", "Date field too short in :32A:"),
    (":32A:240115", ":32A:24011X", "Invalid date format in :32A:"),
    (":32A:240115", ":32A:241315", "Invalid date values in :32A:"),
    (":32A:240115", ":32A:240231", "Valid"),
    ("240115EUR1500,75", "240115EUR", "Amount field too short in :32A:"),
    ("240115EUR1500,75", "240115EUR ", "Empty amount in :32A:"),
    ("240115EUR1500,75", "240115EURABCD,19", "Invalid amount format: ABCD,19"),
    ("240115EUR1500,75", "240115EUR-1000,00", "Invalid amount format: -1000,00"),
    ("240115EUR1500,75", "240115EUR1500,", "Invalid amount format: 1500,"),
    ("240115EUR1500,75", "240115EURABC123", "Valid"),
]

CASES = [
    (None, "Content is null or blank"),
    ("", "Content is null or blank"),
    (" \t\n", "Content is null or blank"),
    ("invalid content", "Missing required MT103 structure blocks"),
    (BASE, "Valid"),
] + [(BASE.replace(old, new, 1), want) for old, new, want in EDITS]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(i, text) for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "event_offset long, mt103 string")
    out = V.validate_messages(df).select("event_offset", "validation_reason", "is_valid").collect()
    return {r.event_offset: (r.validation_reason, r.is_valid) for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_exact_reason(verdicts, i):
    want = CASES[i][1]
    assert verdicts[i] == (want, want == "Valid")


def test_single_checks_agree_with_verdict(spark):
    rows = [(i, text) for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "event_offset long, mt103 string")
    first = {}
    for check in (
        V.check_envelope, V.check_headers, V.check_mandatory_fields, V.check_trailer,
        V.check_field_structure, V.check_bics, V.check_value_date, V.check_amount,
    ):
        for r in check(df).collect():
            first.setdefault(r.event_offset, r.reason)
    for i, (_, want) in enumerate(CASES):
        assert first.get(i, "Valid") == want, i


def test_digit_bics_option(spark):
    text = BASE.replace("ALFADEFFXXX0", "ALFADE33XXX0", 1)
    df = spark.createDataFrame([(1, text)], "event_offset long, mt103 string")
    assert V.validate_messages(df).first().validation_reason == "Invalid header block 1 format"
    assert V.validate_messages(df, allow_digit_bics=True).first().validation_reason == "Valid"


def test_validation_has_no_shuffle_or_python(spark):
    df = spark.createDataFrame([(1, BASE)], "event_offset long, mt103 string")
    plan = V.validate_messages(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_route_valid_requires_id(spark):
    df = spark.createDataFrame(
        [(1, "a", BASE), (2, "  ", BASE), (3, None, BASE), (4, "b", "junk")],
        "event_offset long, transaction_id string, mt103 string",
    )
    got = V.route_valid(V.validate_messages(df)).select("event_offset").collect()
    assert [r.event_offset for r in got] == [1]
