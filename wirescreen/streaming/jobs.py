"""Structured Streaming jobs built from the batch transforms.

Each job is a ``foreachBatch`` sink: a micro-batch is persisted once, then split
into the tables it feeds.  Every table write is keyed by the micro-batch id
(dynamic partition overwrite), so a micro-batch replayed after a failure
replaces its own output instead of duplicating it; together with the
checkpoint, a stop and restart neither loses nor repeats rows.  Batches are named after the checkpoint's
run, so a stream started with a new checkpoint on the same tables adds to them and loses nothing.

Running aggregates (account velocity, alerts per bank) are kept as per-batch
partial aggregates in an append-only table and combined on read.  Late rows
simply add partials, no state store grows without bound, and the combined
result equals the batch aggregate over the same input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wirescreen.functions.text import jtrim
from wirescreen.operators import messages as M
from wirescreen.operators import screening as S
from wirescreen.operators import validation as V
from wirescreen.sources import events as EV
from wirescreen.sources import sinks


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, str | int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` handler with a checkpoint."""
    run = sinks.run_name(stream.sparkSession, checkpoint)
    writer = stream.writeStream.foreachBatch(lambda batch, number: handler(batch, f"{run}-{number}")).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _now(now: Column | None) -> Column:
    return F.localtimestamp() if now is None else now


# ------------------------------------------------------------ payment intake


def intake_handler(out: str, now: Column | None = None, sink: str | dict | None = None):
    """Render each new payment, append it to the ledger and publish it as an event."""
    ledger_path, events_path = f"{out}/ledger", sink if sink is not None else f"{out}/events"

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        rendered = M.render_columns(b)
        sinks.write_ledger(rendered, ledger_path, _now(now), batch_id)
        sinks.publish_events(EV.encode_events(rendered), events_path, batch_id, skip_blank_keys=False, once=True)
        b.unpersist()

    return handle


def payment_intake_stream(
    payments: DataFrame, out: str, checkpoint: str, now: Column | None = None, sink: str | dict | None = None, **trigger
) -> StreamingQuery:
    """Stream new payments into the ledger and the raw payment events, which go to ``sink`` (a folder or
    Kafka options) if given."""
    return start(payments, intake_handler(out, now, sink), checkpoint, **trigger)


# ----------------------------------------------------------------- validation


def validation_handler(out: str, now: Column | None = None, sink: str | dict | None = None):
    """Decode, quarantine, validate, audit and forward one micro-batch of records."""
    valid_sink = sink if sink is not None else f"{out}/valid_events"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamp = _now(now)
        judged = V.judged_records(batch).persist()
        validated, quarantined = V.by_decoding(judged)
        sinks.write_validations(validated, f"{out}/validations", stamp, batch_id)
        sinks.publish_events(EV.encode_events(validated.where(F.col("forwarded"))), valid_sink, batch_id, once=True)
        sinks.write_quarantine(quarantined, f"{out}/quarantine", "decode", stamp, batch_id)
        judged.unpersist()

    return handle


def validation_stream(
    raw: DataFrame, out: str, checkpoint: str, now: Column | None = None, sink: str | dict | None = None, **trigger
) -> StreamingQuery:
    """Stream raw topic records through decoding and validation; valid events go to ``sink`` (a folder or Kafka
    options) if given."""
    return start(raw, validation_handler(out, now, sink), checkpoint, **trigger)


# ------------------------------------------------------------------ screening


def screening_handler(out: str, now: Column | None = None, rules: list[S.Rule] | None = None):
    """Screen one micro-batch of forwarded events; store screenings, alerts,
    digests and quarantined rows.

    An event that another batch has had, by its record offset, is left out: the stage before may publish
    events again when it restarts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamp = _now(now)
        new = sinks.not_seen(batch, f"{out}/seen", batch_id)
        raw = new.select("event_offset", F.col("key").alias("event_key"), F.col("value").alias("event_value"))
        decoded = EV.decode_events(raw).persist()
        quarantined = S.quarantined_inputs(decoded)
        chosen = S.default_rules() if rules is None else rules
        screened = S.with_alerts(S.screenable(decoded), chosen).withColumn(
            "fraud_reasons", S.reasons_column(chosen)
        ).withColumn("fraudulent", F.size("fraud_reasons") > 0).persist()
        sinks.write_screenings(screened.drop("alerts"), f"{out}/screenings", stamp, batch_id)
        alerts = screened.select("event_offset", "transaction_id", "ts", F.explode("alerts").alias("_a")).select(
            "event_offset", "transaction_id", "ts", "_a.*"
        )
        alerts = alerts.withColumn(
            "details",
            F.concat(F.lit("Transaction "), F.col("transaction_id"), F.lit(" triggered fraud rule: "), F.col("rule_name")),
        ).withColumn("alert_time", stamp.cast("timestamp_ntz"))
        sinks.write_alerts(alerts, f"{out}/alerts", batch_id)
        digests = S.alert_digests(screened, stamp, keys=("event_offset", "transaction_id"))
        sinks.write_outbox(digests, f"{out}/outbox", batch_id)
        sinks.write_quarantine(quarantined.select("event_offset", "transaction_id", "reason"), f"{out}/quarantine",
                               "screen", stamp, batch_id)
        sinks.write_seen(decoded, f"{out}/seen", batch_id)
        screened.unpersist()
        decoded.unpersist()

    return handle


VALID_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField(sinks.BATCH, T.StringType()),
    ]
)


def read_valid_events(spark: SparkSession, path: str, streaming: bool = True) -> DataFrame:
    """The valid-payments events table (as written by the validation stream)."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(VALID_EVENT_SCHEMA).parquet(path)


def screening_stream(valid_events: DataFrame, out: str, checkpoint: str, now: Column | None = None,
                     rules: list[S.Rule] | None = None, **trigger) -> StreamingQuery:
    """Stream forwarded events through the fraud rules."""
    return start(valid_events, screening_handler(out, now, rules), checkpoint, **trigger)


def event_outcomes(spark: SparkSession, validated: str, screened: str) -> DataFrame:
    """The outcome of every topic record, from the folders that the validation and the screening stream write.

    Each record is in one of their tables, so no two of them are joined; should the validation have run twice over a
    record, it counts once.
    """
    none = F.lit(None).cast("array<string>")
    aside = lambda path: sinks.read_sink(spark, f"{path}/quarantine", sinks.QUARANTINE_TABLE_SCHEMA)
    row = lambda df, outcome, reasons=none, name=F.col("transaction_id"): df.select(
        "event_offset", name.alias("transaction_id"), outcome.alias("outcome"), reasons.alias("fraud_reasons")
    )
    audit = sinks.read_sink(spark, f"{validated}/validations", sinks.VALIDATION_TABLE_SCHEMA).where(~F.col("forwarded"))
    screenings = sinks.read_sink(spark, f"{screened}/screenings", sinks.SCREENING_TABLE_SCHEMA)
    return (
        row(aside(validated), F.lit("undecodable"), name=F.lit(None).cast("string"))
        .unionByName(row(audit, F.when(F.col("is_valid"), "blank_id").otherwise("invalid")))
        .unionByName(row(aside(screened), F.lit("unscreened")))
        .unionByName(row(screenings, F.when(F.col("fraudulent"), "flagged").otherwise("clean"), F.col("fraud_reasons")))
        .dropDuplicates(["event_offset"])
    )


# ----------------------------------------------------------- live aggregates

VELOCITY_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("from_account", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("payments", T.LongType()),
        T.StructField("amount_total", T.DecimalType(28, 2)),
        T.StructField(sinks.BATCH, T.StringType()),
    ]
)


def velocity_partials(batch: DataFrame) -> DataFrame:
    """Per-batch partial counts and sums per sending account and hour of ``ts``."""
    d = batch.where(F.col("ts").isNotNull())
    return d.groupBy("from_account", F.date_trunc("hour", "ts").alias("window_start")).agg(
        F.count("*").alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("amount_total")
    )


def velocity_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(velocity_partials(batch), f"{out}/partials", batch_id)

    return handle


def account_velocity_stream(payments: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Stream hourly payment counts and amounts per sending account."""
    return start(payments, velocity_handler(out), checkpoint, **trigger)


def account_velocity(spark: SparkSession, out: str) -> DataFrame:
    """The running result: partials combined per account and hour."""
    parts = sinks.read_sink(spark, f"{out}/partials", VELOCITY_PARTIAL_SCHEMA)
    return parts.groupBy("from_account", "window_start").agg(
        F.sum("payments").cast("long").alias("payments"), F.sum("amount_total").cast("decimal(28,2)").alias("amount_total")
    )


ALERT_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("from_bic", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("alerts", T.LongType()),
        T.StructField(sinks.BATCH, T.StringType()),
    ]
)


def alert_partials(batch: DataFrame) -> DataFrame:
    """Per-batch alert counts per day, sending bank, severity and payment id.

    Keeping the id level lets the combined result count distinct payments
    exactly across batches."""
    alerts = S.detect_alerts(batch, F.localtimestamp())
    return alerts.groupBy(
        F.to_date("ts").alias("day"), F.upper(jtrim(F.col("from_bic"))).alias("from_bic"), "severity", "transaction_id"
    ).agg(F.count("*").alias("alerts"))


def alert_bank_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(alert_partials(batch), f"{out}/partials", batch_id)

    return handle


def alert_stream_by_bank(payments: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Stream daily flagged-payment counts per sending bank and severity."""
    return start(payments, alert_bank_handler(out), checkpoint, **trigger)


def alerts_by_bank(spark: SparkSession, out: str) -> DataFrame:
    parts = sinks.read_sink(spark, f"{out}/partials", ALERT_PARTIAL_SCHEMA)
    return parts.groupBy("day", "from_bic", "severity").agg(
        F.sum("alerts").cast("long").alias("alerts"), F.count_distinct("transaction_id").alias("payments")
    )
