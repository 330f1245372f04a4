"""Jobs over the fields of the topic's MT103 messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored
from wirescreen.operators import fields, repair
from wirescreen.operators import validation as V
from wirescreen.plans import inputs
from wirescreen.plans.topic_jobs import redelivery_report
from wirescreen.session import work_path
from wirescreen.sources import sinks


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed fields of every decodable record's message, valid or not."""
    messages = inputs.decoded_events(spark, data_dir).select("event_offset", "mt103")
    return fields.parse_messages(messages).select("event_offset", *fields.PARSED)


def message_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields in which a message differs from the payment it travels with: altered amounts, dates,
    banks or accounts."""
    return fields.message_mismatches(inputs.decoded_events(spark, data_dir))


def iso20022_export(spark: SparkSession, data_dir: str, quarantine: str | None = None, now=None) -> DataFrame:
    """Every valid message as an ISO 20022 pacs.008 document.

    A record that repeats an earlier one is skipped, so a replay never pays twice.  Valid messages that miss a field
    are written to ``quarantine`` (a new table in the work folder by default), with the reason.  Only
    parsed fields are stored and compared with the list of repeats, not the messages.
    """
    valid = V.validate_messages(inputs.decoded_events(spark, data_dir).select("event_offset", "transaction_id", "mt103")).where("is_valid")
    parsed = fields.parse_messages(valid).select("event_offset", "transaction_id", *fields.PARSED, fields.missing_field().alias("reason"))
    parsed = stored(parsed.join(redelivery_report(spark, data_dir).select("event_offset"), "event_offset", "left_anti"), "parsed-messages")
    path = quarantine if quarantine is not None else work_path(spark, "quarantine")
    sinks.write_quarantine(parsed.where(F.col("reason").isNotNull()), path, "export", inputs.now_column(now))
    return fields.credit_transfers(parsed.where(F.col("reason").isNull()))


def repair_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None, now=None) -> DataFrame:
    """Every rejected message written anew from the payment it travels with, so that sound payments can go on.

    Payments with a field that no valid message can hold are written to ``quarantine`` (a new table in the work folder by
    default), with the reason.
    """
    rejected = stored(repair.rejected_payments(inputs.decoded_events(spark, data_dir)), "rejected-payments")
    path = quarantine if quarantine is not None else work_path(spark, "quarantine")
    sinks.write_quarantine(rejected.where(F.col("reason").isNotNull()), path, "repair", inputs.now_column(now))
    return repair.repair_messages(rejected.where(F.col("reason").isNull()))
