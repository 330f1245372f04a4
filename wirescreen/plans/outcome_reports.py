"""Reports over the tables the validation and screening stages store: the
validation audit, the screening table and the digest outbox.

Each report reads a stored table given by path, as the streams leave it.  When
no path is given, the table is first built from the data folder's topic with the
same code the streams run per micro-batch (here over the whole topic as one
batch), in a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirescreen.functions.plan import stored
from wirescreen.operators import reports as R
from wirescreen.plans import inputs, store_jobs, stream_jobs, topic_jobs
from wirescreen.session import work_path
from wirescreen.sources import sinks, tables
from wirescreen.streaming import jobs as J


def screen_forwarded_events(spark: SparkSession, data_dir: str, now=None, out: str | None = None) -> str:
    """Screen every forwarded topic event with the screening stage's batch
    handler; return the folder holding ``screenings``, ``alerts``, ``outbox``
    and ``quarantine``.

    The events are stored first, since the handler reads them more than once and
    each of them costs a parse and all message checks."""
    path = out if out is not None else work_path(spark, "screened-events")
    handle = J.screening_handler(path, inputs.now_column(now))
    handle(stored(topic_jobs.forwarded_events(spark, data_dir), "forwarded"), 0)
    return path


def payment_lifecycle(
    spark: SparkSession, data_dir: str, ledger: str | None = None, audit: str | None = None, screenings: str | None = None
) -> DataFrame:
    """Each payment's way through the stored ledger, validation audit and screenings, to find those that
    were lost or rejected between the stages.

    Each table is read from its location if one is given, and it is an error if that can't be read.  Without one, the table is
    first written from the ledger payments or the topic, and read back.
    """
    held = R.scan_table(spark, ledger, sinks.LEDGER_TABLE_SCHEMA) if ledger else store_jobs.write_ledger(spark, data_dir)
    if screenings is None:
        path = work_path(spark, "lifecycle")
        stream_jobs.screening_stream(spark, data_dir, out=path)
        screened = sinks.read_sink(spark, f"{path}/screening/screenings", sinks.SCREENING_TABLE_SCHEMA)
        written = sinks.read_sink(spark, f"{path}/validation/validations", sinks.VALIDATION_TABLE_SCHEMA)
    else:
        screened = R.scan_table(spark, screenings, sinks.SCREENING_TABLE_SCHEMA)
        written = None if audit else store_jobs.write_validations(spark, data_dir)
    audited = R.scan_table(spark, audit, sinks.VALIDATION_TABLE_SCHEMA) if audit else written
    return R.payment_lifecycle(held, audited, screened)


def validation_audit_by_day(spark: SparkSession, data_dir: str, now=None, audit: str | None = None) -> DataFrame:
    """Audited messages per payment day and verdict, with forwarded and distinct
    payment counts, from the validation audit at ``audit`` (or one written from
    the topic)."""
    if audit is None:
        table = store_jobs.write_validations(spark, data_dir, now)
    else:
        table = sinks.read_sink(spark, audit, sinks.VALIDATION_TABLE_SCHEMA)
    return R.audit_by_day(table).select(
        "payment_day", "is_valid", "validation_reason", "messages", "forwarded", "payments"
    )


def alert_outbox_report(spark: SparkSession, data_dir: str, now=None, screened: str | None = None) -> DataFrame:
    """Stored notification digests per day and alert count.

    ``screened`` is a screening output folder (as the screening stream writes
    it); without it the forwarded topic events are screened first.
    """
    path = screened if screened is not None else screen_forwarded_events(spark, data_dir, now)
    outbox = sinks.read_sink(spark, f"{path}/outbox", sinks.OUTBOX_TABLE_SCHEMA)
    return R.outbox_by_day(outbox).select("digest_day", "alert_count", "digests", "payments")


def screening_latency(spark: SparkSession, data_dir: str, now=None, screened: str | None = None) -> DataFrame:
    """Time from broker receipt to screening for every screened topic event."""
    path = screened if screened is not None else screen_forwarded_events(spark, data_dir, now)
    screenings = sinks.read_sink(spark, f"{path}/screenings", sinks.SCREENING_TABLE_SCHEMA)
    return R.screening_latency(screenings, tables.read_raw_events(spark, data_dir))
