"""Ledger and screening reports: counts, listings, time ranges and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirescreen import constants as C
from wirescreen.functions.plan import ranked
from wirescreen.operators import enrich as E
from wirescreen.operators import reports as R
from wirescreen.operators import screening as S
from wirescreen.plans import inputs
from wirescreen.sources import banks as bank_source
from wirescreen.sources import events as EV
from wirescreen.sources import sinks

LISTING = R.LISTING


def ledger_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: total payments and the NORMAL, FRAUD and INVALID counts (zeros on
    an empty ledger).  One partial and one final aggregate."""
    return R.ledger_stats(inputs.payments(spark, data_dir))


def recent_payments(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest ``n`` payments by payment time (a top-k: TakeOrderedAndProject)."""
    return R.recent_payments(inputs.payments(spark, data_dir), n)


def payments_by_type(spark: SparkSession, data_dir: str, kind: str = "FRAUD") -> DataFrame:
    """Payments of one producer label ``kind``, matched upper-cased (no trimming)."""
    return R.payments_by_type(inputs.payments(spark, data_dir), kind).select(
        "transaction_id", "ts", "amount", "currency", "transaction_type", "fraud_pattern", "invalid_reason", "created_at"
    )


def payments_on_day(spark: SparkSession, data_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Payments with ``day`` 00:00 <= ts < next day 00:00 (today by default)."""
    return R.payments_on_day(inputs.payments(spark, data_dir), day).select(*LISTING)


def scan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row, all columns, unordered."""
    return inputs.payments(spark, data_dir)


def ledger_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids the ledger holds more than once (exact repeats and later
    saves of the same payment), with save and version counts."""
    return R.ledger_duplicates(inputs.payments(spark, data_dir))


def screenings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The screenings stored at ``table``, or those of the ledger's payments."""
    if table:
        return R.scan_table(spark, table, sinks.SCREENING_TABLE_SCHEMA)
    return S.screen_payments(inputs.payments(spark, data_dir))


def fraudulent_payments(spark: SparkSession, data_dir: str, start=None, end=None, table: str | None = None) -> DataFrame:
    """Flagged payments; the inclusive range applies only if both bounds are given."""
    out = R.fraudulent_payments(screenings(spark, data_dir, table), start, end)
    return out.select("transaction_id", "ts", "amount", "currency", "fraud_reasons")


def screened_between(
    spark: SparkSession, data_dir: str, start="2026-03-01 00:00:00", end="2026-03-15 23:59:59.999999", table: str | None = None
) -> DataFrame:
    """All screened payments with start <= ts <= end."""
    out = R.screened_between(screenings(spark, data_dir, table), start, end)
    return out.select("transaction_id", "ts", "fraudulent", "fraud_reasons")


def rule_hits_by_day(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Default-rule alerts per payment day and rule, with distinct payments hit."""
    alerts = S.detect_alerts(inputs.payments(spark, data_dir), inputs.now_column(now))
    return alerts.groupBy(F.to_date("ts").alias("day"), "rule_name").agg(
        F.first("severity").alias("severity"),
        F.count("*").alias("alerts"),
        F.count_distinct("transaction_id").alias("payments"),
    ).select("day", "rule_name", "severity", "alerts", "payments")


def corridor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, euro volume and largest euro amount per (from, to) country corridor."""
    d = E.corridor_columns(S.convert_to_eur(inputs.payments(spark, data_dir)))
    return d.groupBy("from_cc", "to_cc").agg(
        F.count("*").alias("payments"),
        F.sum("amount_eur").cast("decimal(38,4)").alias("volume_eur"),
        F.max("amount_eur").alias("max_eur"),
    )


# Output column for each default rule's hit count in corridor_flag_rate.
RULE_HIT_COLUMNS = {
    C.RULE_HIGH_RISK_COUNTRY: "high_risk_country",
    C.RULE_HIGH_AMOUNT: "high_amount",
    C.RULE_PATTERN_AMOUNT: "pattern_amount",
    C.RULE_OFF_HOURS: "off_hours",
}


def corridor_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country corridor (party countries, filled from the BICs): screened
    payments, payments flagged by any default rule, hits per rule and the
    flagged share.

    Rule outcomes are counted inside one partial-then-final aggregate keyed by
    the corridor, so a dominant corridor is combined map-side; payments with a
    null rule input are not screened and not counted.
    """
    rules = S.default_rules()
    d = E.corridor_columns(S.screenable(inputs.payments(spark, data_dir)))
    flagged = F.lit(False)
    for r in rules:
        flagged = flagged | r.condition()
    agg = d.groupBy("from_cc", "to_cc").agg(
        F.count("*").alias("payments"),
        F.count_if(flagged).alias("flagged"),
        *[F.count_if(r.condition()).alias(RULE_HIT_COLUMNS[r.name]) for r in rules],
    )
    return agg.select(
        "from_cc", "to_cc", "payments", "flagged", *RULE_HIT_COLUMNS.values(),
        (F.col("flagged") / F.col("payments")).alias("flagged_share"),
    )


def bank_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sending banks ranked by euro volume, with directory name and flagged count.

    Aggregated per BIC key first (partial aggregation absorbs a dominant bank);
    the bank names join the aggregate.  Sending BICs are free text and may be many, so
    they are ranked in ranges.
    """
    s = S.screen_payments(inputs.payments(spark, data_dir))
    s = s.withColumn("bic_key", bank_source.bic_key(F.col("from_bic")))
    agg = s.groupBy("bic_key").agg(
        F.count("*").alias("payments"),
        F.sum(S.amount_eur(F.col("amount"), F.col("currency"))).cast("decimal(38,4)").alias("volume_eur"),
        F.count_if(F.col("fraudulent")).alias("flagged"),
    )
    dim = bank_source.bank_dimension(inputs.banks(spark, data_dir)).select("bic_key", F.col("bank_name").alias("bank"))
    joined = agg.join(dim, "bic_key", "left")
    order = [F.col("volume_eur").desc(), F.col("bic_key").asc_nulls_first()]
    return ranked(joined, order, "bank-exposure").select(
        "bic_key", "bank", "payments", "volume_eur", "flagged", F.col("rank").cast("int")
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share of screened payments per producer label and fraud pattern."""
    s = screenings(spark, data_dir)
    agg = s.groupBy("transaction_type", "fraud_pattern").agg(
        F.count("*").alias("payments"), F.count_if(F.col("fraudulent")).alias("flagged")
    )
    return agg.withColumn("flagged_share", F.col("flagged") / F.col("payments"))


def iban_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger IBANs with a bad shape or check digits (the no-IBAN text is skipped)."""
    p = inputs.payments(spark, data_dir)
    sides = F.array(
        F.struct(F.lit("from").alias("side"), F.col("from_iban").alias("iban")),
        F.struct(F.lit("to").alias("side"), F.col("to_iban").alias("iban")),
    )
    d = p.select("transaction_id", F.inline(sides))
    d = d.where(F.col("iban").isNotNull() & (F.col("iban") != F.lit("This country does not use IBAN")))
    return E.with_iban_check(d, "iban").where(~F.col("iban_ok")).select("transaction_id", "side", "iban")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records set aside by decoding (per reason) and by screening (null rule input)."""
    decode = EV.quarantine_events(inputs.raw_events(spark, data_dir)).groupBy("reason").agg(
        F.count("*").alias("records")
    ).select(F.lit("decode").alias("stage"), "reason", "records")
    screen = S.quarantined_inputs(inputs.payments(spark, data_dir)).groupBy("reason").agg(
        F.count("*").alias("records")
    ).select(F.lit("screen").alias("stage"), "reason", "records")
    return decode.unionByName(screen)
