"""Payments seen in the order of time: bank positions, unusual amounts and alert cases.

A bank or an account may have most of the payments.  Its time is therefore cut into
slices: every slice is worked out by itself, and only one row per slice meets the rows of
the others, so no task holds the whole history.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirescreen.operators import screening as S
from wirescreen.operators.analytics import epoch_micros
from wirescreen.sources.banks import bic_key

SECOND = 1_000_000  # microseconds
EARLIER = (Window.unboundedPreceding, -1)
SEVERITIES = ("HIGH", "MEDIUM", "LOW")  # highest first


def settlement_positions(payments: DataFrame) -> DataFrame:
    """What each bank sent and received per day and currency, and its deepest debit of the day.

    ``payments`` holds each payment once, with amount, currency, ts and both BICs.  ``peak_debit``
    is the most by which the bank had sent more than it had received at any moment since midnight;
    payments of the same instant settle together.  Over the banks of a day and
    currency, ``net`` adds up to zero.

    The day is cut into minutes.  A minute has its sum and the highest point its running sum
    reaches; the day's peak is the highest of these, each on top of the minutes before.
    """
    money = lambda c: c.cast("decimal(38,2)")
    amount, none = money(F.col("amount")), money(F.lit(0))
    side = lambda bic, sent, received: F.struct(bic_key(F.col(bic)).alias("bank"), sent.alias("sent"), received.alias("received"))
    sides = payments.select(
        F.to_date("ts").alias("day"), F.upper("currency").alias("currency"), "ts",
        F.inline(F.array(side("from_bic", amount, none), side("to_bic", none, amount))),
    )
    bank = ["day", "currency", "bank"]
    instants = sides.groupBy(*bank, "ts").agg(money(F.sum("sent")).alias("sent"), money(F.sum("received")).alias("received"))
    instants = instants.withColumn("minute", F.date_trunc("minute", "ts"))
    so_far = Window.partitionBy(*bank, "minute").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = instants.withColumn("debit", money(F.sum(F.col("sent") - F.col("received")).over(so_far))).groupBy(*bank, "minute").agg(
        money(F.sum("sent")).alias("sent"), money(F.sum("received")).alias("received"), F.max("debit").alias("highest")
    )
    before = Window.partitionBy(*bank).orderBy("minute").rowsBetween(*EARLIER)
    start = F.coalesce(F.sum(F.col("sent") - F.col("received")).over(before), none)
    return minutes.withColumn("peak", money(start + F.col("highest"))).groupBy(*bank).agg(
        money(F.sum("sent")).alias("sent"),
        money(F.sum("received")).alias("received"),
        money(F.sum("received") - F.sum("sent")).alias("net"),
        F.greatest(F.max("peak"), none).alias("peak_debit"),
    )


def unusual_amounts(payments: DataFrame, factor: int | str = 10, history: int = 5, slice_seconds: int = 3600) -> DataFrame:
    """Payments of more than ``factor`` times the mean that their account paid before.

    ``payments`` holds each payment once, with from_account, amount, currency and ts.  All earlier
    payments of the account count, however old, and unusual ones too; those of the same instant don't.
    An account needs at least ``history`` of them.  The comparison is exact.

    Counts and sums of an account are carried over from slice to slice of ``slice_seconds``, and
    continued from payment to payment within each.
    """
    if slice_seconds < 1:
        raise ValueError("slice_seconds must be at least 1")
    width = slice_seconds * SECOND
    eur = S.amount_eur(F.col("amount"), F.col("currency"))
    paid = payments.select("transaction_id", "from_account", "ts", eur.alias("amount_eur"), epoch_micros(F.col("ts")).alias("_at"))
    paid = paid.withColumns({"_slice": F.expr(f"_at div {width}"), "_n": F.lit(1).cast("long"), "_sum": F.col("amount_eur").cast("decimal(32,4)")})
    slices = paid.groupBy("from_account", "_slice").agg(F.min("_at").alias("_first"), F.sum("_n").alias("_n"), F.sum("_sum").cast("decimal(32,4)").alias("_sum"))
    before = Window.partitionBy("from_account").orderBy("_slice").rowsBetween(*EARLIER)
    carried = slices.select(
        "from_account", "_slice", (F.col("_first") - 1).alias("_at"),
        F.sum("_n").over(before).alias("_n"), F.sum("_sum").over(before).cast("decimal(32,4)").alias("_sum"),
    ).where(F.col("_n").isNotNull())
    within = Window.partitionBy("from_account", "_slice").orderBy("_at").rangeBetween(*EARLIER)
    told = paid.withColumn("_paid", F.lit(True)).unionByName(carried, allowMissingColumns=True).withColumns(
        {"prior_payments": F.sum("_n").over(within), "prior_total_eur": F.sum("_sum").over(within).cast("decimal(38,4)")}
    )
    above = F.col("amount_eur") * F.col("prior_payments").cast("decimal(15,0)") > F.lit(Decimal(str(factor))) * F.col("prior_total_eur").cast("decimal(32,4)")
    return told.where(F.col("_paid") & (F.col("prior_payments") >= history) & above).select(
        "transaction_id", "from_account", "ts", "amount_eur", "prior_payments", "prior_total_eur"
    )


def _highest_severity(rules: list[S.Rule], fired: list[Column]) -> Column:
    found = F.lit(None).cast("string")
    for severity in reversed(SEVERITIES):
        for rule, hit in zip(rules, fired):
            if rule.severity == severity:
                found = F.when(hit, severity).otherwise(found)
    return found


def alert_cases(payments: DataFrame, gap_seconds: int = 24 * 3600, rules: list[S.Rule] | None = None) -> DataFrame:
    """Flagged payments of each sending account, in cases that end where no other follows
    within ``gap_seconds``.

    A case has its first and last payment time, its distinct payments, the rules that fired in rule
    order and the highest severity among them.  Rows that repeat change nothing.  Payments with a null
    rule input can't be screened and belong to no case.

    Payments in one slice as long as the gap always share a case.  So slices are added up first, in any
    order, and then only slices are compared with the one before: a case may last any length of time.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be at least 1")
    rules = S.default_rules() if rules is None else rules
    width, names = gap_seconds * SECOND, [f"_rule{i}" for i in range(len(rules))]
    fired = [F.coalesce(r.condition(), F.lit(False)).alias(n) for r, n in zip(rules, names)]
    flagged = S.screenable(payments).select("from_account", "transaction_id", "ts", epoch_micros(F.col("ts")).alias("_at"), *fired)
    flagged = flagged.where(F.array_contains(F.array(*names), True)).withColumn("_slice", F.expr(f"_at div {width}"))
    either = [F.max(n).alias(n) for n in names]
    per_payment = flagged.groupBy("from_account", "_slice", "transaction_id").agg(F.min("ts").alias("_from"), F.max("ts").alias("_to"), *either)
    slices = per_payment.groupBy("from_account", "_slice").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"), *either)
    in_time = Window.partitionBy("from_account").orderBy("_slice")
    apart = epoch_micros(F.col("_from")) - epoch_micros(F.lag("_to").over(in_time)) > width
    starts = F.when(F.coalesce(apart, F.lit(True)), F.col("_from"))
    slices = slices.withColumn("_start", starts)
    slices = slices.withColumn("case_start", F.last("_start", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    cases = slices.groupBy("from_account", "case_start").agg(F.max("_to").alias("case_end"), *either)
    # A payment saved again with another time may lie in several slices of a case.
    ids = per_payment.select("from_account", "_slice", "transaction_id").join(slices.select("from_account", "_slice", "case_start"), ["from_account", "_slice"])
    counted = ids.groupBy("from_account", "case_start").agg(F.count_distinct("transaction_id").alias("payments"))
    hits = [F.col(n) for n in names]
    return cases.join(counted, ["from_account", "case_start"]).select(
        "from_account", "case_start", "case_end", "payments",
        F.array_compact(F.array(*[F.when(h, r.name) for r, h in zip(rules, hits)])).alias("rules"),
        _highest_severity(rules, hits).alias("severity"),
    )
