"""Physical plans: filters and projections reach the scan, built-in operators
stay in the JVM, and per-row jobs do not shuffle."""

from __future__ import annotations

import pytest

from wirescreen.plans import payment_jobs, reports, topic_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, mid_dir):
    plan = _plan(reports.payments_by_type(spark, mid_dir, "fraud"))
    assert "PushedFilters: [IsNotNull(transaction_type), EqualTo(transaction_type,FRAUD)]" in plan
    assert "ReadSchema: struct<transaction_id:string,amount:decimal(18,2),currency:string,ts:timestamp_ntz" in plan
    assert "from_iban" not in plan.split("ReadSchema")[1]


def test_recent_payments_is_a_top_k(spark, mid_dir):
    assert "TakeOrderedAndProject" in _plan(reports.recent_payments(spark, mid_dir))


@pytest.mark.parametrize(
    "job",
    [payment_jobs.screen_payments, payment_jobs.detect_alerts, payment_jobs.classify_corridor,
     payment_jobs.flag_high_amount],
)
def test_row_jobs_do_not_shuffle(spark, mid_dir, job):
    plan = _plan(job(spark, mid_dir))
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [topic_jobs.validate_messages, topic_jobs.route_valid, topic_jobs.check_bics])
def test_message_checks_run_once_in_the_jvm(spark, mid_dir, job):
    plan = _plan(job(spark, mid_dir))
    assert "Python" not in plan
    assert "Exchange hashpartitioning" not in plan
    # The JSON value is parsed in exactly one place.
    assert plan.count("parseJson") == 1


def test_bank_dimension_is_broadcast(spark, mid_dir):
    plan = _plan(payment_jobs.enrich_banks(spark, mid_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    from tests.compare import rows_of_spark
    from wirescreen.operators import screening as S
    from wirescreen.operators import validation as V
    from wirescreen.plans import inputs

    decoded = inputs.decoded_events(spark, mid_dir)
    cols = ["event_offset", "validation_reason", "is_valid"]
    assert rows_of_spark(V.validate_messages(decoded), cols) == rows_of_spark(
        V.validate_messages(decoded.repartition(13, "transaction_id")), cols
    )
    pays = inputs.payments(spark, mid_dir)
    cols = ["transaction_id", "created_at", "fraud_reasons"]
    assert rows_of_spark(S.screen_payments(pays), cols) == rows_of_spark(S.screen_payments(pays.repartition(7)), cols)


def test_day_query_prunes_ledger_partitions(spark, mid_dir, tmp_path):
    from wirescreen.operators import reports as R
    from wirescreen.plans import store_jobs

    ledger = store_jobs.write_ledger(spark, mid_dir, out=str(tmp_path / "ledger"))
    day = R.payments_on_day(ledger, "2026-03-05", date_col="event_date")
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-03-05" in plan
    assert day.count() == ledger.where("ts >= '2026-03-05' AND ts < '2026-03-06'").count() > 0


def test_rule_overlap_shuffles_only_partial_counts(spark, mid_dir):
    plan = _plan(payment_jobs.rule_overlap(spark, mid_dir))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    # The rule array is built once; the flagged-only filter reads it.
    assert plan.count("HIGH_AMOUNT_DETECTION,HIGH,Detects") == 1


def test_corridor_flag_rate_is_one_partial_then_final_aggregate(spark, mid_dir):
    plan = _plan(reports.corridor_flag_rate(spark, mid_dir))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<amount:decimal(18,2),currency:string,from_bic:string,to_bic:string,ts:timestamp_ntz" in plan


def test_redelivery_compares_full_messages_only_for_repeated_hashes(spark, mid_dir):
    plan = _plan(topic_jobs.redelivery_report(spark, mid_dir))
    assert "LeftSemi" in plan
    # The count of hashes carries no message text over the network.
    assert "keys=[_hash" in plan and "Exchange hashpartitioning(_hash" in plan


def test_bank_verdicts_decode_the_topic_once(spark, mid_dir):
    assert _plan(topic_jobs.validation_by_bank(spark, mid_dir)).count("parseJson") == 1


def test_ledger_duplicates_finds_repeated_ids_from_the_id_column(spark, mid_dir):
    plan = _plan(reports.ledger_duplicates(spark, mid_dir))
    assert "LeftSemi" in plan and "ReadSchema: struct<transaction_id:string>" in plan


def test_ranks_follow_the_total_order_with_ties_and_nulls(spark):
    from pyspark.sql import functions as F

    from wirescreen.functions.plan import ranked

    rows = [(i % 7 if i % 5 else None, i) for i in range(200)]
    order = [F.col("a").desc(), F.col("b").asc()]
    got = ranked(spark.createDataFrame(rows, "a int, b int"), order, "ranks").orderBy("rank").collect()
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r.a, r.b, r["rank"]) for r in got] == [(*w, i) for i, w in enumerate(want, 1)]
    assert ranked(spark.createDataFrame([], "a int, b int"), order, "ranks").count() == 0
