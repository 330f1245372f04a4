"""Back-test generators: reproducible, labelled, and caught by the checks they target."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from wirescreen.operators import backtest as B
from wirescreen.operators import screening as S
from wirescreen.operators import validation as V
from wirescreen.operators.messages import render_columns
from wirescreen.plans import inputs


def test_fraud_patterns_reproducible_and_labelled(spark, mid_dir):
    pays = inputs.payments(spark, mid_dir)
    a = B.inject_fraud_patterns(pays, fraction=0.5, seed=7)
    b = B.inject_fraud_patterns(pays.repartition(5), fraction=0.5, seed=7)
    cols = a.columns
    assert rows_of_spark(a, cols) == rows_of_spark(b, cols)
    changed = a.where((F.col("transaction_type") == "FRAUD") & F.col("fraud_pattern").isin(
        "HIGH_AMOUNT", "OFF_HOURS", "PATTERN_AMOUNT", "HIGH_RISK_COUNTRY"))
    share = changed.count() / pays.count()
    assert 0.4 < share < 0.7
    off = a.where(F.col("fraud_pattern") == "OFF_HOURS").where(F.col("ts").isNotNull())
    hours = {r[0] for r in off.select(F.hour("ts")).distinct().collect()}
    assert hours <= {23, 0, 1, 2, 3, 4, 5}
    pattern = a.where(F.col("fraud_pattern") == "PATTERN_AMOUNT").select("amount").distinct().collect()
    assert {int(r.amount) for r in pattern} <= {999, 9999, 99999, 999999}
    screened = S.screen_payments(B.inject_fraud_patterns(pays, fraction=1.0, seed=7))
    flagged = screened.where(F.col("fraud_pattern").isin("OFF_HOURS", "PATTERN_AMOUNT", "HIGH_RISK_COUNTRY"))
    assert flagged.where(~F.col("fraudulent")).count() == 0


def test_message_faults_verdicts(spark, mid_dir):
    pays = inputs.payments(spark, mid_dir)
    damaged = B.inject_message_faults(pays, fraction=1.0, seed=3)
    again = B.inject_message_faults(pays.repartition(3), fraction=1.0, seed=3)
    assert rows_of_spark(damaged, ["transaction_id", "mt103"]) == rows_of_spark(again, ["transaction_id", "mt103"])
    v = V.validate_messages(damaged)
    sound = V.validate_messages(render_columns(pays)).where("is_valid").select("transaction_id").distinct()
    reached = v.join(sound, "transaction_id", "left_semi").groupBy("invalid_reason", "validation_reason").count().collect()
    targets = {
        "MISSING_MANDATORY_FIELDS": "Missing mandatory field",
        "INVALID_BIC_FORMAT": "Invalid BIC in field",
        "INVALID_DATE_FORMAT": "Invalid date",
        "INVALID_AMOUNT_FORMAT": "Invalid amount format",
        "MISSING_HEADER_BLOCKS": "Missing required MT103 structure blocks",
        "INVALID_FIELD_STRUCTURE": "Invalid field structure",
        "TRUNCATED_MESSAGES": "Missing required MT103 structure blocks",
        "INVALID_CHARACTERS": "Invalid header block",
    }
    assert {r.invalid_reason for r in reached} == set(targets)
    for r in reached:
        assert r.validation_reason.startswith(targets[r.invalid_reason]), r
    assert v.where(F.col("invalid_reason").isNull()).count() == 0
    untouched = B.inject_message_faults(pays, fraction=0.0, seed=3)
    assert untouched.where(F.col("transaction_type") != F.lit("INVALID")).count() == pays.where(
        F.col("transaction_type") != "INVALID").count()
