"""Stored tables: round trips, idempotent re-writes and keyed merges."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from wirescreen.functions.plan import spread
from wirescreen.operators import screening as S
from wirescreen.operators import validation as V
from wirescreen.plans import inputs, payment_jobs, store_jobs
from wirescreen.sources import events as EV
from wirescreen.sources import sinks

NOW = dt.datetime(2026, 4, 1, 12, 0)


def test_write_ledger_round_trip_and_same_batch_twice(spark, mid_dir, tmp_path):
    out = str(tmp_path / "ledger")
    first = store_jobs.write_ledger(spark, mid_dir, now=NOW, out=out, batch_id="b1").count()
    again = store_jobs.write_ledger(spark, mid_dir, now=NOW, out=out, batch_id="b1")
    pays = inputs.payments(spark, mid_dir)
    assert first == again.count() == pays.count()
    cols = ["transaction_id", "amount", "ts", "transaction_type"]
    assert rows_of_spark(again, cols) == rows_of_spark(pays, cols)
    assert again.where(F.col("created_at") != F.lit(NOW)).count() == 0
    bad = again.where(
        ((F.col("transaction_type") != "FRAUD") & F.col("fraud_pattern").isNotNull())
        | ((F.col("transaction_type") != "INVALID") & F.col("invalid_reason").isNotNull())
    )
    assert bad.count() == 0
    assert store_jobs.write_ledger(spark, mid_dir, now=NOW, out=out, batch_id="b2").count() == 2 * pays.count()


def test_ledger_upsert_is_order_and_split_independent(spark, mid_dir, tmp_path):
    one = store_jobs.ledger_upsert(spark, mid_dir, out=str(tmp_path / "a"))
    cols = list(one.columns)
    first = rows_of_spark(one, cols)
    three = store_jobs.ledger_upsert(spark, mid_dir, out=str(tmp_path / "b"), batches=3)
    assert rows_of_spark(three, cols) == first
    rerun = store_jobs.ledger_upsert(spark, mid_dir, out=str(tmp_path / "a"))
    assert rows_of_spark(rerun, cols) == first
    pays = inputs.payments(spark, mid_dir)
    assert rerun.count() == pays.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct().count()
    latest = pays.groupBy("transaction_id").agg(F.max("created_at").alias("created_at"))
    assert rows_of_spark(rerun, ["transaction_id", "created_at"]) == rows_of_spark(latest, ["transaction_id", "created_at"])


def test_validate_event_batch_overlapping_ranges(spark, mid_dir, tmp_path):
    out = str(tmp_path / "audit")
    store_jobs.validate_event_batch(spark, mid_dir, 0, 2000, now=NOW, out=out).count()
    store_jobs.validate_event_batch(spark, mid_dir, 1500, None, now=NOW, out=out).count()
    audit = store_jobs.validate_event_batch(spark, mid_dir, 1000, 1600, now=NOW, out=out)
    full = store_jobs.validate_event_batch(spark, mid_dir, now=NOW, out=str(tmp_path / "full"))
    cols = ["event_offset", "transaction_id", "is_valid", "validation_reason"]
    assert audit.count() == audit.select("event_offset").distinct().count()
    assert rows_of_spark(audit, cols) == rows_of_spark(full, cols)


def test_screen_ledger_backfill_quarantines_unknown_outcomes(spark, mid_dir, tmp_path):
    out = str(tmp_path / "backfill")
    got = store_jobs.screen_ledger_backfill(spark, mid_dir, now=NOW, out=out)
    q = spark.read.parquet(f"{out}/quarantine")
    pays = inputs.payments(spark, mid_dir)
    assert got.count() + q.count() == pays.count()
    assert got.where(F.col("fraudulent") != (F.size("fraud_reasons") > 0)).count() == 0
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"null_rule_input", "null_rule_outcome"}
    default_only = S.screen_payments(pays)
    # Default verdicts come first in every reason list.
    joined = got.alias("g").join(default_only.alias("d"), ["transaction_id"]).where(
        F.slice("g.fraud_reasons", 1, F.size("d.fraud_reasons")) != F.col("d.fraud_reasons")
    )
    assert joined.count() == 0


def test_write_screenings_and_validations(spark, mid_dir, tmp_path):
    scr = store_jobs.write_screenings(spark, mid_dir, now=NOW, out=str(tmp_path / "s"))
    assert scr.where(F.col("fraud_reasons").isNull()).count() == 0
    assert scr.count() == S.screen_payments(inputs.payments(spark, mid_dir)).count()
    val = store_jobs.write_validations(spark, mid_dir, now=NOW, out=str(tmp_path / "v"))
    assert "mt103" not in val.columns
    assert val.where(F.col("is_valid") != (F.col("validation_reason") == "Valid")).count() == 0


def test_keyed_merge_broadcast_and_shuffle_paths_agree(spark, tmp_path):
    from pyspark.sql import types as T


    # Made-up keyed rows: repeats, ties on the order column, a null key and a key
    # that only a later batch carries.
    schema = "k string, v long, note string"
    first = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("b", 2, "w"), (None, 9, "n"), ("c", 5, "c1")], schema
    )
    second = spark.createDataFrame([("a", 2, "late"), ("b", 4, "new"), ("d", 1, "d1"), ("c", 5, "c0")], schema)
    stored = T.StructType(first.schema.fields + [T.StructField("key_bucket", T.IntegerType())])
    results = []
    for limit in (5_000_000, 0):
        out = str(tmp_path / f"merge-{limit}")
        for batch in (first, second, first):
            sinks.merge_by_key(spark, batch, out, "k", ("v",), stored, buckets=4, max_broadcast_keys=limit)
        results.append(sorted(map(tuple, spark.read.parquet(out).select("k", "v", "note").collect())))
    want = [("a", 3, "y"), ("b", 4, "new"), ("c", 5, "c1"), ("d", 1, "d1")]
    assert results[0] == results[1] == want


def test_merge_keeps_its_buckets_and_can_replace(spark, tmp_path):
    out, schema = str(tmp_path / "t"), "k long, v int, note string"
    stored = spark.createDataFrame([], schema + ", key_bucket int").schema
    first = spark.range(100).select(F.col("id").alias("k"), F.lit(5).alias("v"), F.lit("old").alias("note"))
    sinks.merge_by_key(spark, first, out, "k", ("v",), stored, buckets=4)
    later = first.where("k < 10").withColumns({"v": F.lit(1), "note": F.lit("new")})
    sinks.merge_by_key(spark, later, out, "k", ("v",), stored, buckets=7)
    assert {(r.note, r["count"]) for r in sinks.read_sink(spark, out, stored).groupBy("note").count().collect()} == {("old", 100)}
    for limit in (5_000_000, 0):
        sinks.merge_by_key(spark, later, out, "k", ("v",), stored, max_broadcast_keys=limit, replace=True)
        got = sinks.read_sink(spark, out, stored).groupBy("note").count().collect()
        assert {(r.note, r["count"]) for r in got} == {("old", 90), ("new", 10)}


def test_quarantine_of_overlapping_ranges_holds_each_record_once(spark, mid_dir, tmp_path):
    out = str(tmp_path / "audit")
    for bounds in ((0, 2000), (1500, None), (None, 1600)):
        store_jobs.validate_event_batch(spark, mid_dir, *bounds, now=NOW, out=out)
    aside = spark.read.parquet(f"{out}/quarantine")
    assert aside.count() == EV.quarantine_events(inputs.raw_events(spark, mid_dir)).count() > 0


def test_files_per_date_do_not_grow_with_the_tasks(spark, tmp_path):
    rows = spark.range(3_000).select("id", F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % 5).cast("int")).alias("event_date"))
    for tasks in (2, 24):
        path = str(tmp_path / str(tasks))
        sinks.write_batch(rows.repartition(tasks), path, "b", ("event_date",))
        assert len(spark.read.parquet(path).inputFiles()) == 5


def test_an_unreadable_table_is_not_an_empty_one(spark, tmp_path):
    assert sinks.read_sink(spark, str(tmp_path / "none"), sinks.EVENT_TABLE_SCHEMA).isEmpty()
    with pytest.raises(Py4JJavaError):
        sinks.read_sink(spark, "nowhere://x/y", sinks.EVENT_TABLE_SCHEMA).count()


def test_rules_jobs_store_what_they_cannot_judge(spark, mid_dir, tmp_path):
    pays = inputs.payments(spark, mid_dir).count()
    kept = payment_jobs.screen_payments(spark, mid_dir, quarantine=str(tmp_path / "q")).count()
    assert kept + spark.read.parquet(str(tmp_path / "q")).count() == pays


def test_a_large_merge_sends_no_keys_through_the_driver(spark, tmp_path, monkeypatch):
    sent, broadcast = [], F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: sent.append(df.count()) or broadcast(df))
    rows = spark.range(300_000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    schema = spark.createDataFrame([], "k string, v int, key_bucket int").schema
    out = str(tmp_path / "t")
    for part in (rows, rows.where("v = 1 and k < '2'"), rows.limit(50)):
        sinks.merge_by_key(spark, part, out, "k", ("v",), schema, buckets=4)
    assert sinks.read_sink(spark, out, schema).count() == 300_000
    assert max(sent) <= 100_000


def test_records_of_one_row_group_are_parsed_by_several_tasks(spark, mid_dir):
    raw = inputs.raw_events(spark, mid_dir, balanced=False).coalesce(1)
    judged = V.judged_records(raw).groupBy(F.spark_partition_id()).count().collect()
    assert len(judged) == 4 and max(r["count"] for r in judged) < 0.3 * raw.count()


def test_small_tables_are_spread_though_cut_for_each_core(spark):
    # All rows are in one of four parts, as in a file with one row group.
    rows = spark.range(0, 1000, 1, 4).where("id < 250")
    assert spread(rows).select(F.spark_partition_id()).distinct().count() == 4


def test_rows_are_not_brought_together_in_fewer_tasks_than_they_are_read_in(spark):
    rows = spark.range(0, 9000, 1, 9)
    assert spread(rows).rdd.getNumPartitions() == 9
    assert spread(rows, times=4).rdd.getNumPartitions() == 36


def test_ledger_rows_are_rendered_in_more_tasks_the_more_files_there_are(spark, small_dir, tmp_path, monkeypatch):
    for n in (2, 8):
        spark.read.parquet(f"{small_dir}/wire_payments.parquet").repartition(n).write.parquet(str(tmp_path / f"{n}/wire_payments.parquet"))
    tasks, render = [], store_jobs.M.render_columns
    monkeypatch.setattr(store_jobs.M, "render_columns", lambda df: tasks.append(df.rdd.getNumPartitions()) or render(df))
    counts = [store_jobs.write_ledger(spark, str(tmp_path / str(n)), out=str(tmp_path / f"ledger-{n}")).count() for n in (2, 8)]
    assert counts[0] == counts[1] > 0 and tasks[1] >= 2 * tasks[0]
