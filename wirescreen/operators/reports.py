"""Ledger, audit and screening queries as DataFrame functions.

Each takes the stored table (or a DataFrame of the same shape) and returns a
lazy DataFrame; filters stay declarative so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING = ("transaction_id", "ts", "amount", "currency", "transaction_type")


def _ts(value: dt.datetime | str | Column | None) -> Column | None:
    if value is None or isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp_ntz")


def ledger_stats(ledger: DataFrame) -> DataFrame:
    """One row of total, NORMAL, FRAUD and INVALID counts (zeros when empty)."""
    kind = F.col("transaction_type")
    return ledger.agg(
        F.count("*").alias("total"),
        F.count_if(kind == "NORMAL").alias("normal"),
        F.count_if(kind == "FRAUD").alias("fraud"),
        F.count_if(kind == "INVALID").alias("invalid"),
    )


def recent_payments(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` payments by payment time, ranked 1..n (a top-k)."""
    order = [F.col("ts").desc_nulls_last(), F.col("transaction_id").asc_nulls_last(), F.col("created_at").desc_nulls_last()]
    top = ledger.orderBy(*order).limit(n)
    # At most n rows: numbering them in one partition is bounded by n.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *LISTING)


def payments_by_type(ledger: DataFrame, kind: str) -> DataFrame:
    """Payments whose producer label equals ``kind`` upper-cased."""
    return ledger.where(F.col("transaction_type") == kind.upper())


def payments_on_day(ledger: DataFrame, day: dt.date | str | None = None, date_col: str | None = None) -> DataFrame:
    """Payments with day 00:00 <= ts < next day 00:00 (today by default).

    ``date_col`` names a date partition column (``event_date`` in the stored
    ledger); the same day is then also filtered on it so whole partitions are
    skipped, which the optimizer cannot infer from ``ts`` alone.
    """
    d = F.current_date() if day is None else F.lit(str(day)).cast("date")
    out = ledger.where((F.col("ts") >= d.cast("timestamp_ntz")) & (F.col("ts") < F.date_add(d, 1).cast("timestamp_ntz")))
    return out.where(F.col(date_col) == d) if date_col else out


def fraudulent_payments(screenings: DataFrame, start=None, end=None) -> DataFrame:
    """Flagged screenings; the inclusive range applies only if both bounds are given."""
    out = screenings.where(F.col("fraudulent"))
    lo, hi = _ts(start), _ts(end)
    if lo is not None and hi is not None:
        out = out.where(F.col("ts").between(lo, hi))
    return out


def screened_between(screenings: DataFrame, start, end) -> DataFrame:
    """All screenings with start <= ts <= end."""
    return screenings.where(F.col("ts").between(_ts(start), _ts(end)))


def payments_by_validity(validations: DataFrame, valid: bool) -> DataFrame:
    """Audited payments that passed (``valid``) or failed validation."""
    return validations.where(F.col("is_valid") == F.lit(bool(valid)))


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the stored table at ``path`` under its schema, unordered.

    A table that isn't there, can't be read or lacks a column is an error, never an empty result.
    """
    lacking = set(schema.fieldNames()) - set(spark.read.parquet(path).columns)
    if lacking:
        raise ValueError(f"{path} has no column {', '.join(sorted(lacking))}")
    return spark.read.schema(schema).parquet(path)


def payment_lifecycle(ledger: DataFrame, audit: DataFrame, screenings: DataFrame) -> DataFrame:
    """How often each payment is in the ledger, the validation audit and the screenings, and the state that
    this puts it in.

    The tables meet as counts per payment, added up before the one shuffle.
    """
    counts = ("ledger_rows", "audit_rows", "valid_rows", "screening_rows", "flagged_rows")

    def rows(df: DataFrame, **hits) -> DataFrame:
        return df.select("transaction_id", *[F.coalesce(hits.get(c, F.lit(False)), F.lit(False)).cast("long").alias(c) for c in counts])

    every = F.lit(True)
    met = rows(ledger, ledger_rows=every).unionByName(rows(audit, audit_rows=every, valid_rows=F.col("is_valid"))).unionByName(
        rows(screenings, screening_rows=every, flagged_rows=F.col("fraudulent"))
    )
    summed = met.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(*[F.sum(c).alias(c) for c in counts])
    state = (
        F.when(F.col("ledger_rows") == 0, "not_in_ledger").when(F.col("audit_rows") == 0, "not_received").when(F.col("valid_rows") == 0, "rejected")
        .when(F.col("screening_rows") == 0, "not_screened").when(F.col("flagged_rows") > 0, "flagged").otherwise("clean")
    )
    return summed.withColumn("state", state)


def audit_by_day(audit: DataFrame) -> DataFrame:
    """Audited messages per payment day and verdict (validity and exact reason),
    with how many were forwarded and how many distinct payments they carry.

    A null payment time gives a null day.  The distinct count is planned as a
    partial aggregate keyed by (day, verdict, payment) and then a final count, so
    one dominant day is combined map-side.
    """
    return audit.groupBy(F.col("event_date").alias("payment_day"), "is_valid", "validation_reason").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("forwarded")).alias("forwarded"),
        F.count_distinct("transaction_id").alias("payments"),
    )


def outbox_by_day(outbox: DataFrame) -> DataFrame:
    """Stored notification digests per generation day and alert count, with the
    distinct payments they notify about."""
    day = F.to_date(F.to_timestamp_ntz(F.col("generated"), F.lit("yyyy-MM-dd HH:mm:ss")))
    return outbox.groupBy(day.alias("digest_day"), "alert_count").agg(
        F.count("*").alias("digests"), F.count_distinct("transaction_id").alias("payments")
    )


def screening_latency(screenings: DataFrame, topic: DataFrame) -> DataFrame:
    """Per screened topic event: broker receipt time, screening time and the
    seconds between them.

    The screening rows meet their topic record on the unique record offset; only
    the offset and broker time are read from the topic.  A screening whose record
    is not in the topic keeps a null receipt time and latency.
    """
    s = screenings.where(F.col("event_offset").isNotNull()).select(
        "event_offset", "transaction_id", "fraudulent", F.col("processed_at").alias("screened_at")
    )
    t = topic.select("event_offset", "received_at")
    j = s.join(t, "event_offset", "left")
    micros = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("screened_at"))
    return j.select(
        "event_offset", "transaction_id", "fraudulent", "received_at", "screened_at",
        (micros.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(24,6)").alias("latency_seconds"),
    )


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Transaction ids saved more than once: number of saves, distinct row
    versions (whole rows compared, nulls equal), distinct statuses, first and
    last save time, and the status of the latest save (ties broken by the
    greater status).

    Saves are counted per id first, from the id column alone; whole rows are read and
    compared only for the repeated ids.  Every measure is a mergeable aggregate, so an
    id saved very often is combined map-side.
    """
    known = ledger.where(F.col("transaction_id").isNotNull())
    repeated = known.groupBy("transaction_id").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("transaction_id")
    row = F.struct(*[F.col(c) for c in ledger.columns])
    latest = F.max(F.struct(F.col("created_at"), F.col("status"))).alias("_latest")
    agg = known.join(repeated, "transaction_id", "left_semi").groupBy("transaction_id").agg(
        F.count("*").alias("saves"),
        F.count_distinct(row).alias("versions"),
        F.count_distinct("status").alias("statuses"),
        F.min("created_at").alias("first_saved"),
        F.max("created_at").alias("last_saved"),
        latest,
    )
    return agg.select(
        "transaction_id", "saves", "versions", "statuses", "first_saved", "last_saved",
        F.col("_latest.status").alias("latest_status"),
    )
