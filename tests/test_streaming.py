"""Streams equal their batch counterparts, survive restarts and absorb replays."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from wirescreen.operators import analytics as A
from wirescreen.operators import screening as S
from wirescreen.operators import validation as V
from wirescreen.plans import inputs, stream_jobs
from wirescreen.schemas import LEDGER_SCHEMA, RAW_EVENT_SCHEMA
from wirescreen.sources import events as EV
from wirescreen.sources import sinks
from wirescreen.streaming import jobs as J


def _split(spark, src_df, folder, n, order):
    """Write ``src_df`` as ``n`` files in ``folder`` (one per slice of ``order``)."""
    ranked = src_df.withColumn("_slice", F.ntile(n).over(Window.orderBy(order)))
    paths = []
    for i in range(1, n + 1):
        p = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths, upto, stream_dir):
    """Move the files of the first ``upto`` slices into the streamed folder."""
    os.makedirs(stream_dir, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            target = os.path.join(stream_dir, f"slice{i}-{os.path.basename(f)}")
            if not os.path.exists(target):
                os.link(f, target)


@pytest.fixture(scope="module")
def events_slices(spark, mid_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("events"))
    raw = spark.read.schema(RAW_EVENT_SCHEMA).parquet(f"{mid_dir}/wire_events.parquet")
    return _split(spark, raw, base, 3, "event_offset"), base


@pytest.fixture(scope="module")
def payment_slices(spark, mid_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("payments"))
    pays = spark.read.schema(LEDGER_SCHEMA).parquet(f"{mid_dir}/wire_payments.parquet")
    return _split(spark, pays, base, 3, "created_at"), base


def _run_validation(spark, stream_dir, out):
    stream = spark.readStream.schema(RAW_EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(stream_dir)
    J.run_to_end(J.validation_stream(stream, out, f"{out}/_checkpoint", F.lit("2026-04-01 00:00:00").cast("timestamp_ntz")))


def _run_screening(spark, out, scr):
    J.run_to_end(J.screening_stream(J.read_valid_events(spark, f"{out}/valid_events"), scr, f"{scr}/_checkpoint"))


def _forget_last_commit(out):
    """Without its last commit, a restarted query replays that micro-batch."""
    last = max(glob.glob(f"{out}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_validation_stream_restart_and_replay(spark, mid_dir, events_slices, tmp_path):
    paths, _ = events_slices
    stream_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    _stage(paths, 2, stream_dir)
    _run_validation(spark, stream_dir, out)
    _stage(paths, 3, stream_dir)
    _run_validation(spark, stream_dir, out)
    # Screening has seen the forwarded events before the validation replays a batch.
    scr = str(tmp_path / "screen")
    _run_screening(spark, out, scr)
    _forget_last_commit(out)
    _run_validation(spark, stream_dir, out)

    audit = sinks.read_sink(spark, f"{out}/validations", sinks.VALIDATION_TABLE_SCHEMA)
    cols = ["event_offset", "transaction_id", "is_valid", "validation_reason", "forwarded"]
    batch = V.validate_messages(inputs.decoded_events(spark, mid_dir)).withColumn(
        "forwarded", F.col("is_valid") & V.non_blank_id(F.col("transaction_id"))
    )
    assert rows_of_spark(audit, cols) == rows_of_spark(batch, cols)
    valid = sinks.read_sink(spark, f"{out}/valid_events", sinks.EVENT_TABLE_SCHEMA)
    assert valid.count() == batch.where("forwarded").count()
    q = sinks.read_sink(spark, f"{out}/quarantine", sinks.QUARANTINE_TABLE_SCHEMA)
    assert q.count() == EV.quarantine_events(inputs.raw_events(spark, mid_dir)).count()

    # Screening downstream of the forwarded events equals the batch screening.
    _run_screening(spark, out, scr)
    got = sinks.read_sink(spark, f"{scr}/screenings", sinks.SCREENING_TABLE_SCHEMA)
    want = S.screen_payments(V.route_valid(V.validate_messages(inputs.decoded_events(spark, mid_dir))))
    cols = ["event_offset", "transaction_id", "fraudulent", "fraud_reasons"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)
    alerts = sinks.read_sink(spark, f"{scr}/alerts", sinks.ALERT_TABLE_SCHEMA)
    assert alerts.count() == want.select(F.sum(F.size("fraud_reasons"))).first()[0]
    outbox = sinks.read_sink(spark, f"{scr}/outbox", sinks.OUTBOX_TABLE_SCHEMA)
    assert outbox.count() == want.where("fraudulent").count()


def _payments_stream(spark, stream_dir):
    return spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(stream_dir)


def test_running_aggregates_equal_batch_after_restart(spark, mid_dir, payment_slices, tmp_path):
    paths, _ = payment_slices
    stream_dir = str(tmp_path / "in")
    vel, bank = str(tmp_path / "velocity"), str(tmp_path / "bank")
    for upto in (1, 3):
        _stage(paths, upto, stream_dir)
        J.run_to_end(J.account_velocity_stream(_payments_stream(spark, stream_dir), vel, f"{vel}/_checkpoint"))
        J.run_to_end(J.alert_stream_by_bank(_payments_stream(spark, stream_dir), bank, f"{bank}/_checkpoint"))
    pays = inputs.payments(spark, mid_dir)
    cols = ["from_account", "window_start", "payments", "amount_total"]
    assert rows_of_spark(J.account_velocity(spark, vel), cols) == rows_of_spark(A.hourly_velocity(pays), cols)
    alerts = S.detect_alerts(pays)
    want = alerts.groupBy(
        F.to_date("ts").alias("day"), F.upper(F.trim("from_bic")).alias("from_bic"), "severity"
    ).agg(F.count("*").alias("alerts"), F.count_distinct("transaction_id").alias("payments"))
    cols = ["day", "from_bic", "severity", "alerts", "payments"]
    assert rows_of_spark(J.alerts_by_bank(spark, bank), cols) == rows_of_spark(want, cols)


def test_payment_intake_stream(spark, mid_dir, payment_slices, tmp_path):
    paths, _ = payment_slices
    stream_dir, out = str(tmp_path / "in"), str(tmp_path / "out")
    for upto in (2, 3, 3):
        _stage(paths, upto, stream_dir)
        J.run_to_end(J.payment_intake_stream(_payments_stream(spark, stream_dir), out, f"{out}/_checkpoint"))
        if upto == 2:
            _forget_last_commit(out)
    ledger = sinks.read_sink(spark, f"{out}/ledger", sinks.LEDGER_TABLE_SCHEMA)
    pays = inputs.payments(spark, mid_dir)
    assert ledger.count() == pays.count()
    assert ledger.where(F.col("mt103").isNull()).count() == 0
    scores = {r.transaction_type: r.risk_score for r in ledger.select("transaction_type", "risk_score").distinct().collect()}
    assert scores == {"NORMAL": 0.1, "FRAUD": 0.8, "INVALID": 0.0}
    events = sinks.read_sink(spark, f"{out}/events", sinks.EVENT_TABLE_SCHEMA)
    decoded = EV.decode_events(events.select("event_offset", F.col("key").alias("event_key"), F.col("value").alias("event_value")))
    assert decoded.count() == pays.count()
    cols = ["transaction_id", "amount", "ts", "currency", "to_country"]
    assert rows_of_spark(decoded, cols) == rows_of_spark(pays, cols)


def plain_outcomes(spark, data_dir):
    """Each record's outcome from the batch verdicts."""
    decoded = {r.event_offset: r for r in V.validate_messages(inputs.decoded_events(spark, data_dir)).collect()}
    reasons = {r.event_offset: r.fraud_reasons for r in S.screen_payments(inputs.decoded_events(spark, data_dir)).collect()}
    out = []
    for r in inputs.raw_events(spark, data_dir).collect():
        d = decoded.get(r.event_offset)
        if d is None:
            outcome = "undecodable"
        elif not d.is_valid:
            outcome = "invalid"
        elif not (d.transaction_id or "").strip():
            outcome = "blank_id"
        elif r.event_offset not in reasons:
            outcome = "unscreened"
        else:
            outcome = "flagged" if reasons[r.event_offset] else "clean"
        out.append((r.event_offset, d and d.transaction_id, outcome, reasons[r.event_offset] if outcome in ("flagged", "clean") else None))
    return sorted(out)


def test_outcomes_survive_restarts_and_events_published_twice(spark, mid_dir, events_slices, tmp_path):
    paths, _ = events_slices
    stream_dir, out, scr = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "screen")
    _stage(paths, 1, stream_dir)
    _run_validation(spark, stream_dir, out)
    _run_screening(spark, out, scr)
    _stage(paths, 2, stream_dir)
    _run_validation(spark, stream_dir, out)
    # A lost checkpoint: validation starts again from the first record and publishes its events a second time.
    stream = spark.readStream.schema(RAW_EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(stream_dir)
    J.run_to_end(J.validation_stream(stream, out, f"{out}/_new_checkpoint"))
    _run_screening(spark, out, scr)
    _forget_last_commit(scr)
    _run_screening(spark, out, scr)
    _stage(paths, 3, stream_dir)
    J.run_to_end(J.validation_stream(stream, out, f"{out}/_new_checkpoint"))
    J.run_to_end(J.screening_stream(J.read_valid_events(spark, f"{out}/valid_events"), scr, f"{scr}/_new_checkpoint"))
    events = sinks.read_sink(spark, f"{out}/valid_events", sinks.EVENT_TABLE_SCHEMA)
    assert events.count() > events.select("event_offset").distinct().count()
    got = J.event_outcomes(spark, out, scr)
    assert sorted(map(tuple, got.collect())) == plain_outcomes(spark, mid_dir)
    screenings = sinks.read_sink(spark, f"{scr}/screenings", sinks.SCREENING_TABLE_SCHEMA)
    assert screenings.count() == screenings.select("event_offset").distinct().count()


def test_outcome_job_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert sorted(map(tuple, stream_jobs.event_outcome_stream(spark, odd).collect())) == plain_outcomes(spark, odd)


def test_a_large_batch_is_compared_in_more_tasks_than_a_shuffle_has(spark, tmp_path):
    seen = str(tmp_path / "seen")
    sinks.write_seen(spark.range(100).withColumnRenamed("id", "event_offset"), seen, "earlier")
    offsets = F.when(F.col("id") < 2_000, F.expr("id div 2"))  # each twice, and some without
    new = sinks.not_seen(spark.range(0, 2_010, 1, 6).select(offsets.alias("event_offset"), F.lit("{}").alias("value")), seen, "later")
    rows = new.withColumn("part", F.spark_partition_id()).collect()
    assert sorted(r.event_offset for r in rows if r.event_offset is not None) == list(range(100, 1_000))
    assert sum(r.event_offset is None for r in rows) == 10
    assert len({r.part for r in rows if r.event_offset is not None}) == 4 * 6 > int(spark.conf.get("spark.sql.shuffle.partitions"))
