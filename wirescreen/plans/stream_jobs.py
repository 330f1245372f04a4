"""Streaming jobs run over a data folder's stored tables as file streams.

Each function starts its stream with an ``availableNow`` trigger (all data
present at start, then stop), waits for it, and returns the resulting tables
read back.  Outputs and checkpoints go under a fresh folder of the session's
checkpoint root unless ``out`` is given; passing the same ``out`` again resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirescreen.plans import inputs
from wirescreen.session import work_path
from wirescreen.sources import sinks, tables
from wirescreen.streaming import jobs as J


def _out(spark, out, name):
    return out if out is not None else work_path(spark, name)


def payment_intake_stream(spark: SparkSession, data_dir: str, now=None, out: str | None = None) -> DataFrame:
    """Ledger rows written by the intake stream (rendered message as ``message``)."""
    path = _out(spark, out, "intake")
    stream = tables.stream_table(spark, data_dir, "wire_payments")
    J.run_to_end(J.payment_intake_stream(stream, path, f"{path}/_checkpoint", inputs.now_column(now)))
    ledger = sinks.read_sink(spark, f"{path}/ledger", sinks.LEDGER_TABLE_SCHEMA)
    return ledger.select(
        "transaction_id", "transaction_type", "fraud_pattern", "invalid_reason", "risk_score", "is_processed",
        F.col("mt103").alias("message"), "event_date",
    )


def _validation(spark, data_dir, now, path):
    stream = tables.stream_table(spark, data_dir, "wire_events")
    J.run_to_end(J.validation_stream(stream, path, f"{path}/_checkpoint", inputs.now_column(now)))


def validation_stream(spark: SparkSession, data_dir: str, now=None, out: str | None = None) -> DataFrame:
    """Audit rows written by the validation stream, with the forwarding flag."""
    path = _out(spark, out, "validation")
    _validation(spark, data_dir, now, path)
    audit = sinks.read_sink(spark, f"{path}/validations", sinks.VALIDATION_TABLE_SCHEMA)
    return audit.select("event_offset", "transaction_id", "is_valid", "validation_reason", "forwarded")


def screening_stream(spark: SparkSession, data_dir: str, now=None, out: str | None = None) -> DataFrame:
    """Screenings written by the screening stream, fed by the validation stream."""
    path = _out(spark, out, "screening")
    _validation(spark, data_dir, now, f"{path}/validation")
    valid = J.read_valid_events(spark, f"{path}/validation/valid_events")
    J.run_to_end(J.screening_stream(valid, f"{path}/screening", f"{path}/screening/_checkpoint", inputs.now_column(now)))
    screened = sinks.read_sink(spark, f"{path}/screening/screenings", sinks.SCREENING_TABLE_SCHEMA)
    return screened.select("event_offset", "transaction_id", "fraudulent", "fraud_reasons", "alert_count")


def event_outcome_stream(spark: SparkSession, data_dir: str, now=None, out: str | None = None) -> DataFrame:
    """The final outcome of every topic record after validation and screening.

    The two stages share nothing but the topic of valid events.  Each has its own checkpoint and restarts on its own;
    screening leaves out events it has had, so what validation publishes again is not counted again.
    """
    path = _out(spark, out, "outcomes")
    screening_stream(spark, data_dir, now, path)
    return J.event_outcomes(spark, f"{path}/validation", f"{path}/screening").select("event_offset", "transaction_id", "outcome", "fraud_reasons")


def account_velocity_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Hourly payment counts and amounts per sending account, maintained by a stream."""
    path = _out(spark, out, "velocity")
    stream = tables.stream_table(spark, data_dir, "wire_payments")
    J.run_to_end(J.account_velocity_stream(stream, path, f"{path}/_checkpoint"))
    return J.account_velocity(spark, path)


def alert_stream_by_bank(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Daily alert and flagged-payment counts per sending bank and severity, by stream."""
    path = _out(spark, out, "alerts-by-bank")
    stream = tables.stream_table(spark, data_dir, "wire_payments")
    J.run_to_end(J.alert_stream_by_bank(stream, path, f"{path}/_checkpoint"))
    return J.alerts_by_bank(spark, path)
