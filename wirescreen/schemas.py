"""Column names and Spark types of the payment data model."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(18, 2)
EUR_TYPE = T.DecimalType(22, 4)

# The fifteen payment columns with their event (camelCase) names, in wire order.
PAYMENT_FIELDS = (
    ("transaction_id", "transactionId", T.StringType()),
    ("from_account", "fromAccount", T.StringType()),
    ("to_account", "toAccount", T.StringType()),
    ("amount", "amount", AMOUNT_TYPE),
    ("currency", "currency", T.StringType()),
    ("from_bic", "fromBankSwift", T.StringType()),
    ("to_bic", "toBankSwift", T.StringType()),
    ("from_bank_name", "fromBankName", T.StringType()),
    ("to_bank_name", "toBankName", T.StringType()),
    ("ts", "timestamp", T.TimestampNTZType()),
    ("status", "status", T.StringType()),
    ("from_iban", "fromIBAN", T.StringType()),
    ("to_iban", "toIBAN", T.StringType()),
    ("from_country", "fromCountryCode", T.StringType()),
    ("to_country", "toCountryCode", T.StringType()),
)
PAYMENT_COLUMNS = tuple(name for name, _, _ in PAYMENT_FIELDS)

# Columns a default screening rule reads; a null in any of them cannot be screened.
RULE_INPUTS = ("from_country", "to_country", "amount", "currency", "ts")

PAYMENT_SCHEMA = T.StructType([T.StructField(n, t) for n, _, t in PAYMENT_FIELDS])

LEDGER_SCHEMA = T.StructType(
    PAYMENT_SCHEMA.fields
    + [
        T.StructField("transaction_type", T.StringType()),
        T.StructField("fraud_pattern", T.StringType()),
        T.StructField("invalid_reason", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("event_key", T.StringType()),
        T.StructField("event_value", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

BANK_DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in (
            "bic", "country", "country_name", "bank_name", "routing_number",
            "currency", "iban_prefix", "iban_length",
        )
    ]
)

SCREENING_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("predicate", T.StringType()),
        T.StructField("rule_order", T.IntegerType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("rule_position", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
