"""Jobs over the raw payment topic (``wire_events``): decoding, validation,
forwarding, delivery reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored
from wirescreen.operators import reports as R
from wirescreen.operators import screening as S
from wirescreen.operators import validation as V
from wirescreen.plans import inputs
from wirescreen.sources import banks as bank_source
from wirescreen.sources import events as EV
from wirescreen.sources import properties, sinks

MESSAGE_KEEP = ("event_offset", "transaction_id")


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record unchanged: offset, topic, partition, key, value, broker time."""
    return EV.read_events(spark, data_dir).select(
        "event_offset", "topic", "topic_partition", "event_key", "event_value", "received_at"
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flat payment rows and MT103 text of every decodable record."""
    return inputs.decoded_events(spark, data_dir)


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of records that cannot be decoded, with the reason, written and read back."""
    return stored(EV.quarantine_events(inputs.raw_events(spark, data_dir)), "undecodable")


def event_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON property that occurs in the topic, with its types and offsets, to notice
    producer changes that decoding would silently ignore."""
    return properties.property_profile(inputs.raw_events(spark, data_dir))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.decoded_events(spark, data_dir).select("event_offset", "transaction_id", "mt103")


def check_envelope(spark, data_dir):
    return V.check_envelope(_messages(spark, data_dir))


def check_headers(spark, data_dir, allow_digit_bics: bool = False):
    return V.check_headers(_messages(spark, data_dir), allow_digit_bics=allow_digit_bics)


def check_mandatory_fields(spark, data_dir):
    return V.check_mandatory_fields(_messages(spark, data_dir))


def check_trailer(spark, data_dir):
    return V.check_trailer(_messages(spark, data_dir))


def check_field_structure(spark, data_dir):
    return V.check_field_structure(_messages(spark, data_dir))


def check_bics(spark, data_dir):
    return V.check_bics(_messages(spark, data_dir))


def check_value_date(spark, data_dir):
    return V.check_value_date(_messages(spark, data_dir))


def check_amount(spark, data_dir):
    return V.check_amount(_messages(spark, data_dir))


def validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable record with its payment columns, message and verdict."""
    return V.validate_messages(inputs.decoded_events(spark, data_dir))


def validate_messages(spark: SparkSession, data_dir: str, allow_digit_bics: bool = False) -> DataFrame:
    """The verdict of every decodable record's message."""
    out = V.validate_messages(_messages(spark, data_dir), allow_digit_bics=allow_digit_bics)
    return out.select("event_offset", "transaction_id", "validation_reason", "is_valid")


def route_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with a non-blank id, forwarded unchanged to screening."""
    return V.route_valid(validated_events(spark, data_dir)).drop("validation_reason", "is_valid")


def forwarded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarded events encoded as keyed JSON (``event_offset, key, value``)."""
    return EV.encode_events(route_valid(spark, data_dir)).select("event_offset", "key", "value")


def validation_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct payments per exact validation reason."""
    v = validate_messages(spark, data_dir)
    return v.groupBy("validation_reason").agg(
        F.count("*").alias("messages"), F.count_distinct("transaction_id").alias("distinct_payments")
    )


def validation_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation verdicts per sending bank: messages and distinct payments per
    BIC match key and exact reason, and the reason's share of the bank's
    messages, to find banks whose messages are often malformed.

    Messages are validated and counted once, per bank and reason; a bank's total is
    the sum of its counts, one row per reason.
    """
    v = validated_events(spark, data_dir).select(
        bank_source.bic_key(F.col("from_bic")).alias("bic_key"), "transaction_id", "validation_reason"
    )
    counts = v.groupBy("bic_key", "validation_reason").agg(
        F.count("*").alias("messages"), F.count_distinct("transaction_id").alias("payments")
    )
    total = F.sum("messages").over(Window.partitionBy("bic_key"))
    return counts.select("bic_key", "validation_reason", "messages", "payments", (F.col("messages") / total).alias("share"))


def late_arrivals(spark: SparkSession, data_dir: str, lag: str = "1 hour") -> DataFrame:
    """Decodable records received more than ``lag`` after their payment time."""
    d = inputs.decoded_events(spark, data_dir, keep=("event_offset", "received_at"))
    late = d.where(F.col("ts").isNotNull() & (F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {lag}")))
    return late.select(
        "event_offset", "transaction_id", "ts", "received_at",
        F.expr("timestampdiff(SECOND, ts, received_at)").cast("long").alias("delay_seconds"),
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating an earlier record's key and value (null equal to null).

    Hashes of all records are counted first.  Only records whose hash occurs more
    than once are then compared in full, so the messages of all others stay where they
    were read, and two records with one hash by chance are still told apart.
    """
    raw = inputs.raw_events(spark, data_dir, balanced=False).select("event_offset", "event_key", "event_value")
    raw = raw.withColumn("_hash", F.xxhash64("event_key", "event_value"))
    repeated = raw.groupBy("_hash").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_hash")
    raw = raw.join(repeated, "_hash", "left_semi")
    groups = (
        raw.groupBy("_hash", "event_key", "event_value")
        .agg(F.min("event_offset").alias("first_offset"), F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col("_hash").alias("_h"), F.col("event_key").alias("_k"), F.col("event_value").alias("_v"), "first_offset")
    )
    cond = (F.col("_hash") == F.col("_h")) & F.col("event_key").eqNullSafe(F.col("_k")) & F.col("event_value").eqNullSafe(F.col("_v"))
    joined = raw.join(groups, cond, "inner")
    return joined.where(F.col("event_offset") > F.col("first_offset")).select("event_offset", "first_offset", "event_key")


def payments_by_validity(spark: SparkSession, data_dir: str, valid: bool = True, table: str | None = None) -> DataFrame:
    """Audited payments that passed (or failed) validation, with reasons: those of the audit stored at ``table``, or of
    the topic."""
    audit = R.scan_table(spark, table, sinks.VALIDATION_TABLE_SCHEMA) if table else validated_events(spark, data_dir)
    v = R.payments_by_validity(audit, valid)
    return v.select(
        "event_offset", "transaction_id", "amount", "ts", "is_valid", "validation_reason"
    )


def flagged_payments_report(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    exact_scale: bool = False,
) -> DataFrame:
    """Which valid payments from the topic were flagged in a period, and why.

    Topic records are decoded, validated, forwarded, screened with the default
    rules and filtered; the period (both ends inclusive) applies only when both
    bounds are given.  ``exact_scale`` screens patterned amounts by their
    written scale as well (999 fires, 999.00 does not).
    """
    decoded = inputs.decoded_events(spark, data_dir, with_scale=exact_scale)
    forwarded = V.route_valid(V.validate_messages(decoded))
    flagged = S.screen_payments(forwarded, S.default_rules(exact_scale=exact_scale)).where(F.col("fraudulent"))
    lo, hi = inputs.as_timestamp(start), inputs.as_timestamp(end)
    if lo is not None and hi is not None:
        flagged = flagged.where(F.col("ts").between(lo, hi))
    return flagged.select(
        "event_offset", "transaction_id", "ts", "amount", "currency", "from_country", "to_country", "fraud_reasons"
    )


def fault_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation verdicts per producer fault label, to check the validator.

    A transaction id's label is its ledger ``invalid_reason`` ('NONE' when null)
    if all its ledger rows agree; ids with conflicting rows are left out.
    """
    pays = inputs.payments(spark, data_dir)
    labels = (
        pays.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min(F.coalesce("invalid_reason", F.lit("NONE"))).alias("_lo"),
            F.max(F.coalesce("invalid_reason", F.lit("NONE"))).alias("_hi"),
        )
        .where(F.col("_lo") == F.col("_hi"))
        .select("transaction_id", F.col("_lo").alias("label"))
    )
    v = validate_messages(spark, data_dir)
    return v.join(labels, "transaction_id").groupBy("label", "validation_reason").agg(F.count("*").alias("messages"))
