"""The payment lifecycle, and jobs that read tables already stored."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.compare import rows_of_spark
from wirescreen.operators import reports as R
from wirescreen.plans import outcome_reports, reports, store_jobs, stream_jobs, topic_jobs
from wirescreen.sources import sinks


def table(spark, rows, flag):
    return spark.createDataFrame(rows, f"transaction_id string, {flag} boolean")


def test_each_state(spark):
    ledger = spark.createDataFrame([(x,) for x in ("lost", "bad", "held", "hit", "ok", "ok", None, "Ok")], "transaction_id string")
    audit = table(spark, [("bad", False), ("held", True), ("hit", False), ("hit", True), ("ok", True), ("new", True), (None, True)], "is_valid")
    screened = table(spark, [("hit", False), ("hit", True), ("ok", False), ("other", True)], "fraudulent")
    got = {r.transaction_id: tuple(r)[1:] for r in R.payment_lifecycle(ledger, audit, screened).collect()}
    assert got == {
        "lost": (1, 0, 0, 0, 0, "not_received"), "Ok": (1, 0, 0, 0, 0, "not_received"), "bad": (1, 1, 0, 0, 0, "rejected"),
        "held": (1, 1, 1, 0, 0, "not_screened"), "hit": (1, 2, 1, 2, 1, "flagged"), "ok": (2, 1, 1, 1, 0, "clean"),
        "new": (0, 1, 1, 0, 0, "not_in_ledger"), "other": (0, 0, 0, 1, 1, "not_in_ledger"),
    }


def test_stored_tables_are_read_and_not_recomputed(spark, small_dir, tmp_path):
    ledger, out, nowhere = str(tmp_path / "ledger"), str(tmp_path / "screening"), str(tmp_path / "no data here")
    store_jobs.write_ledger(spark, small_dir, out=ledger)
    stream_jobs.screening_stream(spark, small_dir, out=out)
    audit, screened = f"{out}/validation/validations", f"{out}/screening/screenings"
    got = outcome_reports.payment_lifecycle(spark, nowhere, ledger, audit, screened)
    assert rows_of_spark(got, got.columns) == rows_of_spark(outcome_reports.payment_lifecycle(spark, small_dir), got.columns)
    rows = {c: Counter(r.transaction_id for r in sinks.read_sink(spark, p, s).collect()) for c, p, s in (
        ("ledger_rows", ledger, sinks.LEDGER_TABLE_SCHEMA), ("audit_rows", audit, sinks.VALIDATION_TABLE_SCHEMA), ("screening_rows", screened, sinks.SCREENING_TABLE_SCHEMA))}
    for r in got.collect():
        assert all(r[c] == n[r.transaction_id] for c, n in rows.items())
    assert store_jobs.scan_validations(spark, nowhere, audit).count() == sum(rows["audit_rows"].values())
    assert store_jobs.scan_screenings(spark, nowhere, screened).count() == sum(rows["screening_rows"].values())
    assert topic_jobs.payments_by_validity(spark, nowhere, True, audit).count() + topic_jobs.payments_by_validity(spark, nowhere, False, audit).count() == sum(rows["audit_rows"].values())
    flagged = reports.fraudulent_payments(spark, nowhere, table=screened)
    assert flagged.count() == got.agg({"flagged_rows": "sum"}).first()[0]
    assert reports.screened_between(spark, nowhere, "2026-03-01", "2026-04-01", screened).count() == sum(rows["screening_rows"].values())


def test_a_location_that_cannot_be_read_is_an_error(spark, small_dir, tmp_path):
    (tmp_path / "empty").mkdir()
    for path in (tmp_path / "missing", tmp_path / "empty"):
        with pytest.raises(AnalysisException):
            outcome_reports.payment_lifecycle(spark, small_dir, ledger=str(path))
    with pytest.raises(ValueError, match="has no column"):
        R.scan_table(spark, f"{small_dir}/wire_payments.parquet", sinks.VALIDATION_TABLE_SCHEMA)
