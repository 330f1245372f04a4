"""Table sinks: ledger, validation audit, screenings, alerts, quarantine, outbox and events.

Every write goes to a Parquet table partitioned by a date column and a
``batch_id`` column, using dynamic partition overwrite.  Writing the same batch
again (a retried micro-batch, a re-run backfill) replaces exactly that batch's
partitions instead of appending duplicates, which gives idempotent sinks on top
of at-least-once ``foreachBatch`` delivery.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from wirescreen import constants as C
from wirescreen import schemas
from wirescreen.functions.plan import divided
from wirescreen.functions.text import jtrim

BATCH = "batch_id"


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: str | int,
    partition_by: tuple[str, ...] = (),
    sink_format: str = "parquet",
) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, replacing any
    earlier write of the same batch.

    Rows are first brought together by the ``partition_by`` columns, so the number of
    files follows from the data and not from the number of tasks; adaptive execution
    splits a partition that is too large for one file.
    """
    out = df.withColumn(BATCH, F.lit(str(batch_id)))
    if partition_by:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .format(sink_format)
        .save(path)
    )


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a sink table back under its schema (plus partition columns); an
    absent table reads as empty.  Any other failure to read it is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_event_date(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn("event_date", F.to_date(F.col(ts)))


# ------------------------------------------------------------------- ledger


def ledger_rows(df: DataFrame, now: Column, text_col: str = "mt103") -> DataFrame:
    """Labelled ledger rows: the payment columns, the message, the producer label
    with its pattern or fault kind, risk score, processed flag and save stamps."""
    kind = F.col("transaction_type")
    risk = F.lit(None).cast("double")
    for label, score in reversed(list(C.RISK_SCORES.items())):
        risk = F.when(kind == label, F.lit(score)).otherwise(risk)
    stamp = now.cast("timestamp_ntz")
    cols = [F.col(c) for c in schemas.PAYMENT_COLUMNS]
    return with_event_date(
        df.select(
            *cols,
            F.col(text_col).alias("mt103") if text_col in df.columns else F.lit(None).cast("string").alias("mt103"),
            kind,
            F.when(kind == "FRAUD", F.col("fraud_pattern")).alias("fraud_pattern"),
            F.when(kind == "INVALID", F.col("invalid_reason")).alias("invalid_reason"),
            risk.alias("risk_score"),
            F.lit(False).alias("is_processed"),
            stamp.alias("created_at"),
            stamp.alias("updated_at"),
        )
    )


LEDGER_TABLE_SCHEMA = T.StructType(
    schemas.PAYMENT_SCHEMA.fields
    + [
        T.StructField("mt103", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("fraud_pattern", T.StringType()),
        T.StructField("invalid_reason", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("is_processed", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField(BATCH, T.StringType()),
    ]
)


def write_ledger(df: DataFrame, path: str, now: Column | None = None, batch_id: str | int = "0") -> None:
    """Append labelled payments (with their ``mt103`` text) to the ledger."""
    now = F.localtimestamp() if now is None else now
    write_batch(ledger_rows(df, now), path, batch_id, ("event_date",))


# --------------------------------------------------------------- validations

VALIDATION_TABLE_SCHEMA = T.StructType(
    [T.StructField("event_offset", T.LongType())]
    + schemas.PAYMENT_SCHEMA.fields
    + [
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("validation_reason", T.StringType()),
        T.StructField("forwarded", T.BooleanType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField(BATCH, T.StringType()),
    ]
)


def validation_rows(validated: DataFrame, now: Column) -> DataFrame:
    """Audit rows: payment columns and verdict, without the message text."""
    cols = [c for c in VALIDATION_TABLE_SCHEMA.fieldNames() if c not in ("processed_at", "event_date", BATCH)]
    return with_event_date(
        validated.select(*[F.col(c) for c in cols], now.cast("timestamp_ntz").alias("processed_at"))
    )


def write_validations(validated: DataFrame, path: str, now: Column | None = None, batch_id: str | int = "0") -> None:
    now = F.localtimestamp() if now is None else now
    write_batch(validation_rows(validated, now), path, batch_id, ("event_date",))


# ---------------------------------------------------------------- screenings

SCREENING_TABLE_SCHEMA = T.StructType(
    [T.StructField("event_offset", T.LongType())]
    + schemas.PAYMENT_SCHEMA.fields
    + [
        T.StructField("mt103", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("fraudulent", T.BooleanType()),
        T.StructField("fraud_reasons", T.ArrayType(T.StringType())),
        T.StructField("alert_count", T.IntegerType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField(BATCH, T.StringType()),
    ]
)


def screening_rows(screened: DataFrame, now: Column) -> DataFrame:
    d = screened
    if "event_offset" not in d.columns:
        d = d.withColumn("event_offset", F.lit(None).cast("long"))
    if "mt103" not in d.columns:
        d = d.withColumn("mt103", F.lit(None).cast("string"))
    if "created_at" not in d.columns:
        d = d.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    cols = [c for c in SCREENING_TABLE_SCHEMA.fieldNames() if c not in ("alert_count", "processed_at", "event_date", BATCH)]
    return with_event_date(
        d.select(
            *[F.col(c) for c in cols],
            F.size("fraud_reasons").cast("int").alias("alert_count"),
            now.cast("timestamp_ntz").alias("processed_at"),
        )
    )


def write_screenings(screened: DataFrame, path: str, now: Column | None = None, batch_id: str | int = "0") -> None:
    now = F.localtimestamp() if now is None else now
    write_batch(screening_rows(screened, now), path, batch_id, ("event_date",))


ALERT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("event_offset", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("rule_position", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("alert_time", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField(BATCH, T.StringType()),
    ]
)


def write_alerts(alerts: DataFrame, path: str, batch_id: str | int = "0") -> None:
    d = alerts if "event_offset" in alerts.columns else alerts.withColumn("event_offset", F.lit(None).cast("long"))
    d = with_event_date(d)
    cols = [c for c in ALERT_TABLE_SCHEMA.fieldNames() if c != BATCH]
    write_batch(d.select(*cols), path, batch_id, ("event_date",))


QUARANTINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("event_offset", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("record", T.StringType()),
        T.StructField("quarantined_at", T.TimestampNTZType()),
        T.StructField(BATCH, T.StringType()),
    ]
)


def quarantine_rows(df: DataFrame, stage: str, now: Column, record_cols: tuple[str, ...] | None = None) -> DataFrame:
    """Set-aside rows in one shape: stage, reason, offset, id and the record as JSON."""
    cols = [c for c in df.columns if c != "reason"] if record_cols is None else list(record_cols)
    offset = F.col("event_offset") if "event_offset" in df.columns else F.lit(None).cast("long")
    tid = F.col("transaction_id") if "transaction_id" in df.columns else F.col("event_key") if "event_key" in df.columns else F.lit(None).cast("string")
    return df.select(
        F.lit(stage).alias("stage"),
        F.col("reason"),
        offset.alias("event_offset"),
        tid.alias("transaction_id"),
        F.to_json(F.struct(*cols), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("record"),
        now.cast("timestamp_ntz").alias("quarantined_at"),
    )


def write_quarantine(df: DataFrame, path: str, stage: str, now: Column | None = None, batch_id: str | int = "0") -> None:
    now = F.localtimestamp() if now is None else now
    write_batch(quarantine_rows(df, stage, now), path, f"{stage}-{batch_id}")


OUTBOX_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("event_offset", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("alert_count", T.IntegerType()),
        T.StructField("generated", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField(BATCH, T.StringType()),
    ]
)


def write_outbox(digests: DataFrame, path: str, batch_id: str | int = "0") -> None:
    d = digests if "event_offset" in digests.columns else digests.withColumn("event_offset", F.lit(None).cast("long"))
    write_batch(d.select(*[c for c in OUTBOX_TABLE_SCHEMA.fieldNames() if c != BATCH]), path, batch_id)


EVENT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("event_offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField(BATCH, T.StringType()),
    ]
)


def publish_events(
    events: DataFrame, sink: str | dict, batch_id: str | int = "0", skip_blank_keys: bool = True, once: bool = False
) -> None:
    """Write keyed JSON events (``key``, ``value``) to a sink.

    ``sink`` is a folder (a Parquet events table, replay-safe per batch) or a
    dict of Kafka producer options with a ``topic``; Kafka delivery is
    at-least-once.  With ``skip_blank_keys`` (forwarding), events whose key is
    null or blank are not written.

    With ``once``, a batch that the folder already holds is left as it is.  A stream
    that reads the folder takes files it hasn't seen for new events, so a replayed
    micro-batch must not write its events under new names.  A batch's folder appears
    by one rename when all its files are written, so it is never there in part.
    """
    keyed = events.where(F.col("key").isNotNull() & (jtrim(F.col("key")) != "")) if skip_blank_keys else events
    if isinstance(sink, dict):
        keyed.select("key", "value").write.format("kafka").options(**sink).save()
        return
    if once and not read_sink(events.sparkSession, f"{sink}/{BATCH}={batch_id}", EVENT_TABLE_SCHEMA).isEmpty():
        return
    d = keyed if "event_offset" in keyed.columns else keyed.withColumn("event_offset", F.lit(None).cast("long"))
    write_batch(d.select("event_offset", "key", "value"), sink, batch_id)


# ------------------------------------------------------------- stream runs

SEEN_SCHEMA = T.StructType(
    [T.StructField("event_offset", T.LongType()), T.StructField("offset_block", T.LongType()), T.StructField(BATCH, T.StringType())]
)
OFFSET_BLOCK = 1_000_000


def run_name(spark: SparkSession, checkpoint: str) -> str:
    """A name for the run of a stream that ``checkpoint`` belongs to, made when it first starts.

    A stream counts its batches from zero again under a new checkpoint.  Batches named after the run as
    well don't replace those that another run wrote to the same tables.
    """
    path, schema = f"{checkpoint}/_run", T.StructType([T.StructField("run", T.StringType())])
    known = read_sink(spark, path, schema).first()
    if known is not None:
        return known["run"]
    name = uuid.uuid4().hex[:12]
    spark.createDataFrame([(name,)], schema).coalesce(1).write.mode("overwrite").parquet(path)
    return name


def not_seen(batch: DataFrame, path: str, batch_id: str | int) -> DataFrame:
    """The rows of ``batch`` whose ``event_offset`` is in no other batch of the table at ``path``, once each.

    Only the part of the table that holds offsets like the batch's is read.  Rows without an offset all stay.
    Whole events are compared by offset in more tasks the larger the batch is, whatever number a shuffle has.
    """
    block = F.expr(f"event_offset div {OFFSET_BLOCK}")
    low, high = batch.agg(F.min(block), F.max(block)).first()
    if low is None:
        return batch
    known = read_sink(batch.sparkSession, path, SEEN_SCHEMA).where(F.col("offset_block").between(low, high) & (F.col(BATCH) != str(batch_id)))
    named = divided(batch.where(F.col("event_offset").isNotNull()), "event_offset").dropDuplicates(["event_offset"])
    return named.join(known.select("event_offset"), "event_offset", "left_anti").unionByName(batch.where(F.col("event_offset").isNull()))


def write_seen(batch: DataFrame, path: str, batch_id: str | int) -> None:
    """Remember the batch's offsets for :func:`not_seen`; called when all else of the batch is written."""
    offsets = batch.where(F.col("event_offset").isNotNull()).select("event_offset", F.expr(f"event_offset div {OFFSET_BLOCK}").alias("offset_block"))
    write_batch(offsets, path, batch_id, ("offset_block",))


# ------------------------------------------------------------- keyed merge


def _bucket_count(spark: SparkSession, path: str, buckets: int) -> int:
    """The number of buckets the table was made with; ``buckets`` for a new one.

    It lies in a folder that reads of the table skip.
    """
    layout = f"{path}/_layout"
    known = read_sink(spark, layout, T.StructType([T.StructField("buckets", T.IntegerType())])).first()
    if known is None:
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(layout)
    return buckets if known is None else known["buckets"]


def merge_by_key(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    key: str,
    order: tuple[str, ...],
    schema: T.StructType,
    buckets: int = 64,
    max_broadcast_keys: int = 100_000,
    replace: bool = False,
) -> None:
    """Merge ``new`` into the keyed table at ``path``: per key, the row greatest by
    ``order`` (then by the remaining columns) wins.  With ``replace``, a key's new row
    wins over the stored one whatever their order.

    The table is partitioned into ``buckets`` hash buckets of the key; the number is
    set by the first merge and kept beside the table.  Only the
    buckets the new rows touch are read and rewritten (dynamic partition
    overwrite), so re-running a batch, or merging batches in any split and order,
    converges to the same table.

    When the batch has at most ``max_broadcast_keys`` rows, its distinct keys are
    broadcast: stored rows whose key the batch does not carry are copied through
    without a shuffle, and only the stored rows the batch hits, together with the
    batch, are shuffled to pick the winners.  A larger batch (a first load) shuffles
    the touched buckets whole.  Broadcast keys pass through the driver, so their
    number stays small however large a batch is.
    The result is checkpointed to the shared checkpoint folder before the
    overwrite, which cuts the read of the old files out of the plan.
    """
    buckets = _bucket_count(spark, path, buckets)
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    fresh = new.where(F.col(key).isNotNull()).withColumn("key_bucket", bucket)
    cols = [c for c in fresh.columns if c not in ("key_bucket", key)]
    ranked = [*(["_new"] if replace else []), *order, *[c for c in cols if c not in order]]
    old = read_sink(spark, path, schema)
    touched = {r["key_bucket"]: r["count"] for r in fresh.groupBy("key_bucket").count().collect()}  # at most ``buckets`` rows
    stored = old.where(F.col("key_bucket").isin([*touched])).select(*fresh.columns)

    def winners(held: DataFrame) -> DataFrame:
        rows = held.withColumn("_new", F.lit(0)).unionByName(fresh.withColumn("_new", F.lit(1)))
        best = rows.groupBy(key, "key_bucket").agg(F.max(F.struct(*ranked)).alias("_w"))
        return best.select(key, "key_bucket", "_w.*").select(*fresh.columns)

    if sum(touched.values()) <= max_broadcast_keys:
        keys = fresh.select(key).distinct().withColumn("_hit", F.lit(True))
        flagged = stored.join(F.broadcast(keys), key, "left")
        untouched = flagged.where(F.col("_hit").isNull()).select(*fresh.columns)
        hit = flagged.where(F.col("_hit")).select(*fresh.columns)
        merged = untouched.unionByName(winners(hit))
    else:
        merged = winners(stored)
    merged = merged.checkpoint().hint("rebalance", F.col("key_bucket"))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("key_bucket")
        .parquet(path)
    )
