"""Jobs that write the stored tables (ledger, audit, screenings, alerts,
quarantine, events) and return what they wrote, read back.

Output goes to a fresh folder under the session's checkpoint root unless an
``out`` folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirescreen import schemas
from wirescreen.functions.plan import spread, stored
from wirescreen.operators import messages as M
from wirescreen.operators import reports as R
from wirescreen.operators import screening as S
from wirescreen.operators import validation as V
from wirescreen.plans import inputs
from wirescreen.session import work_path
from wirescreen.sources import events as EV
from wirescreen.sources import sinks


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out is not None else work_path(spark, name)


def write_ledger(spark: SparkSession, data_dir: str, now=None, out: str | None = None, batch_id: str = "0") -> DataFrame:
    """Append every ledger payment, rendered as MT103, to a ledger table
    partitioned by payment date; return the table."""
    path = _out(spark, out, "ledger")
    rendered = M.render_columns(spread(inputs.payments(spark, data_dir), times=4))
    sinks.write_ledger(rendered, path, inputs.now_column(now), batch_id)
    return sinks.read_sink(spark, path, sinks.LEDGER_TABLE_SCHEMA)


def _validated_with_forwarding(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    decoded, quarantined = EV.split_events(raw)
    validated = V.validate_messages(decoded)
    validated = validated.withColumn("forwarded", F.col("is_valid") & V.non_blank_id(F.col("transaction_id")))
    return validated, quarantined


def write_validations(spark: SparkSession, data_dir: str, now=None, out: str | None = None, batch_id: str = "0") -> DataFrame:
    """Audit every decodable topic record with its verdict (no message text)."""
    path = _out(spark, out, "validations")
    validated, _ = _validated_with_forwarding(inputs.raw_events(spark, data_dir))
    sinks.write_validations(validated, path, inputs.now_column(now), batch_id)
    return sinks.read_sink(spark, path, sinks.VALIDATION_TABLE_SCHEMA)


def scan_validations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every row of the validation audit stored at ``table``, or of one written from the topic."""
    audit = R.scan_table(spark, table, sinks.VALIDATION_TABLE_SCHEMA) if table else write_validations(spark, data_dir)
    return audit.select("event_offset", "transaction_id", "is_valid", "validation_reason")


def write_screenings(spark: SparkSession, data_dir: str, now=None, out: str | None = None, batch_id: str = "0") -> DataFrame:
    """Screen every ledger payment and append the results to a screenings table;
    rows with a null rule input go to the quarantine table."""
    path = _out(spark, out, "screenings")
    stamp = inputs.now_column(now)
    pays = inputs.payments(spark, data_dir, balanced=True)
    rendered = M.render_columns(pays)
    sinks.write_screenings(S.screen_payments(rendered), f"{path}/screenings", stamp, batch_id)
    sinks.write_quarantine(S.quarantined_inputs(pays), f"{path}/quarantine", "screen", stamp, batch_id)
    return sinks.read_sink(spark, f"{path}/screenings", sinks.SCREENING_TABLE_SCHEMA)


def scan_screenings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every screening row stored at ``table``, or of a table written from the ledger; flagged or clean."""
    screened = R.scan_table(spark, table, sinks.SCREENING_TABLE_SCHEMA) if table else write_screenings(spark, data_dir)
    return screened.select("transaction_id", "amount", "ts", "fraudulent", "fraud_reasons")


def publish_valid_events(spark: SparkSession, data_dir: str, sink: str | dict | None = None, batch_id: str = "0") -> DataFrame:
    """Write forwarded events as keyed JSON to the valid-payments sink; return
    what a folder sink holds."""
    path = sink if sink is not None else work_path(spark, "valid-events")
    validated, _ = _validated_with_forwarding(inputs.raw_events(spark, data_dir))
    forwarded = EV.encode_events(validated.where(F.col("forwarded")))
    sinks.publish_events(forwarded, path, batch_id)
    if isinstance(path, dict):
        return forwarded.select("event_offset", "key", "value")
    return sinks.read_sink(spark, path, sinks.EVENT_TABLE_SCHEMA).select("event_offset", "key", "value")


def validate_event_batch(
    spark: SparkSession,
    data_dir: str,
    from_offset: int | None = None,
    to_offset: int | None = None,
    now=None,
    out: str | None = None,
) -> DataFrame:
    """Backfill the validation audit for an offset range, replacing earlier audit
    rows of the same records (keyed by ``event_offset``), as is the quarantine.

    The range filter reaches the Parquet scan (row groups outside it are
    skipped); undecodable records in range go to the quarantine table.  Records are
    parsed and checked once, and both tables are merged from the stored outcome.
    """
    path = _out(spark, out, "audit")
    raw = inputs.raw_events(spark, data_dir, balanced=False)
    if from_offset is not None:
        raw = raw.where(F.col("event_offset") >= from_offset)
    if to_offset is not None:
        raw = raw.where(F.col("event_offset") <= to_offset)
    stamp = inputs.now_column(now)
    judged = stored(V.judged_records(raw).drop("mt103"), "judged")
    validated, quarantined = V.by_decoding(judged)
    rows = sinks.validation_rows(validated, stamp)
    audit_schema = T.StructType(
        [f for f in sinks.VALIDATION_TABLE_SCHEMA.fields if f.name != sinks.BATCH]
        + [T.StructField("key_bucket", T.IntegerType())]
    )
    sinks.merge_by_key(spark, rows, f"{path}/audit", "event_offset", ("processed_at",), audit_schema, replace=True)
    aside = sinks.quarantine_rows(quarantined, "decode", stamp)
    aside_schema = T.StructType([*aside.schema.fields, T.StructField("key_bucket", T.IntegerType())])
    sinks.merge_by_key(
        spark, aside, f"{path}/quarantine", "event_offset", ("quarantined_at",), aside_schema, replace=True
    )
    audit = sinks.read_sink(spark, f"{path}/audit", audit_schema)
    return audit.select("event_offset", "transaction_id", "is_valid", "validation_reason")


def ledger_upsert(spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1) -> DataFrame:
    """Merge the ledger into a table keyed by transaction id, where the row with
    the latest ``created_at`` wins; return the merged table.

    ``batches`` > 1 merges the ledger in that many hash slices, one after the
    other, which gives the same table as a single merge.
    """
    path = _out(spark, out, "ledger-by-id")
    pays = inputs.payments(spark, data_dir)
    schema = T.StructType(schemas.LEDGER_SCHEMA.fields + [T.StructField("key_bucket", T.IntegerType())])
    slice_of = F.pmod(F.xxhash64("transaction_id", F.lit("slice")), F.lit(batches))
    for b in range(batches):
        part = pays if batches == 1 else pays.where(slice_of == b)
        sinks.merge_by_key(spark, part, path, "transaction_id", ("created_at",), schema)
    return sinks.read_sink(spark, path, schema).drop("key_bucket")


def screen_ledger_backfill(spark: SparkSession, data_dir: str, now=None, out: str | None = None, batch_id: str = "0") -> DataFrame:
    """Screen the stored ledger with the default rules and then the user rules.

    Writes screenings, alerts and quarantine (null rule input, or a user rule
    with an unknown outcome) and returns the screenings.  Every rule is evaluated
    once per payment; the three tables are written from the stored outcome.
    """
    path = _out(spark, out, "backfill")
    stamp = inputs.now_column(now)
    user = S.rules_from_table(inputs.rules(spark, data_dir))
    every = S.default_rules() + user
    reason = F.when(S.null_inputs(), S.NULL_RULE_INPUT).when(S.any_unknown(user), S.NULL_RULE_OUTCOME)
    pays = inputs.payments(spark, data_dir)
    judged = stored(S.with_alerts(pays, every).withColumns({"fraud_reasons": S.reasons_column(every), "reason": reason}), "judged")
    screened = judged.where(F.col("reason").isNull()).withColumn("fraudulent", F.size("fraud_reasons") > 0)
    sinks.write_screenings(screened, f"{path}/screenings", stamp, batch_id)
    alerts = screened.select("*", F.inline("alerts")).withColumn(
        "details",
        F.concat(F.lit("Transaction "), F.col("transaction_id"), F.lit(" triggered fraud rule: "), F.col("rule_name")),
    ).withColumn("alert_time", stamp.cast("timestamp_ntz"))
    sinks.write_alerts(alerts, f"{path}/alerts", batch_id)
    aside = judged.where(F.col("reason").isNotNull()).drop("alerts", "fraud_reasons")
    sinks.write_quarantine(aside, f"{path}/quarantine", "screen", stamp, batch_id)
    screenings = sinks.read_sink(spark, f"{path}/screenings", sinks.SCREENING_TABLE_SCHEMA)
    return screenings.select("transaction_id", "created_at", "fraudulent", "fraud_reasons")
