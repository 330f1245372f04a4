"""Labelled back-test data from a user's own payments.

:func:`inject_fraud_patterns` rewrites a seeded share of payments with one of
four fraud patterns; :func:`inject_message_faults` damages a seeded share of
rendered messages in one of eight ways.  Both label what they changed, so rules
and the validator can be measured against known answers.

Random choices come from a hash of (seed, purpose, transaction id), not from
``rand()``: the output is reproducible and does not depend on how the input is
partitioned.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen import constants as C
from wirescreen.functions.plan import computed_once
from wirescreen.operators.messages import render_columns


def uniform(seed: int | str, purpose: str, key: Column) -> Column:
    """A pseudo-random number in [0, 1) determined by seed, purpose and key."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), F.coalesce(key.cast("string"), F.lit(""))))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def pick(options: list[Column] | tuple, u: Column) -> Column:
    """One of ``options`` chosen by the uniform number ``u``."""
    arr = F.array(*[o if isinstance(o, Column) else F.lit(o) for o in options])
    return F.element_at(arr, (F.floor(u * len(options)) + 1).cast("int"))


def _between(lo: int, hi: int, u: Column) -> Column:
    """Uniform amount in [lo, hi) rounded half-up to cents."""
    return F.round(F.lit(lo) + u * F.lit(hi - lo), 2).cast("decimal(18,2)")


def inject_fraud_patterns(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rewrite about ``fraction`` of the payments with a fraud pattern.

    Patterns, equally likely: HIGH_AMOUNT (1-10 million); OFF_HOURS (10-100
    thousand, same day, hour from 23-03 or 00-05, random minute and second);
    PATTERN_AMOUNT (999, 9999, 99999 or 999999); HIGH_RISK_COUNTRY (receiver
    country set to a high-risk one, BIC unchanged, medium or high amount).
    Rewritten rows get ``transaction_type`` FRAUD and their ``fraud_pattern``;
    other rows are unchanged.
    """
    tid = F.col("transaction_id")

    def u(purpose: str) -> Column:
        return uniform(seed, purpose, tid)

    chosen = u("select") < fraction
    pattern = pick(list(C.FRAUD_PATTERNS), u("pattern"))
    medium, high = _between(10_000, 100_000, u("medium")), _between(1_000_000, 10_000_000, u("high"))
    late_hour = (F.floor(u("late-hour") * 5) + 23) % 24
    early_hour = F.floor(u("early-hour") * 6)
    hour = F.when(u("hour-set") < 0.5, late_hour).otherwise(early_hour)
    secs = hour * 3600 + F.floor(u("minute") * 60) * 60 + F.floor(u("second") * 60)
    off_ts = F.timestamp_add("SECOND", secs.cast("int"), F.date_trunc("day", F.col("ts")).cast("timestamp_ntz"))
    amount = (
        F.when(pattern == "HIGH_AMOUNT", high)
        .when(pattern == "OFF_HOURS", medium)
        .when(pattern == "PATTERN_AMOUNT", pick([F.lit(Decimal(a)).cast("decimal(18,2)") for a in C.PATTERN_AMOUNTS], u("amount")))
        .otherwise(F.when(u("risk-amount") < 0.5, medium).otherwise(high))
    )
    return df.withColumns(
        {
            "amount": F.when(chosen, amount).otherwise(F.col("amount")),
            "ts": F.when(chosen & (pattern == "OFF_HOURS"), off_ts).otherwise(F.col("ts")),
            "to_country": F.when(
                chosen & (pattern == "HIGH_RISK_COUNTRY"), pick(list(C.HIGH_RISK_COUNTRIES), u("country"))
            ).otherwise(F.col("to_country")),
            "transaction_type": F.when(chosen, F.lit("FRAUD")).otherwise(F.col("transaction_type")),
            "fraud_pattern": F.when(chosen, pattern).otherwise(F.col("fraud_pattern")),
            "invalid_reason": F.when(chosen, F.lit(None).cast("string")).otherwise(F.col("invalid_reason")),
        }
    )


# What a fault puts in the place of a sound value: BICs in the wrong case or too long,
# dates with an impossible month, day or digit, amounts with stray or missing decimals.
WRONG_BICS = ("qxbankzz", "QXBANKZZ0007")
WRONG_DATES = ("261707", "260400", "2605x9")
WRONG_AMOUNTS = ("8,1,4", "77,", "6,125")
STRAY_CONTROLS = ("\x1a", "\x1b", "\x7f")


def message_faults(msg: Column, u: Callable[[str], Column]) -> dict[str, Column]:
    """Each fault kind's version of a sound message: one change, which the check named
    by the kind is the first to meet.  ``u`` gives a uniform number for a purpose."""

    def swap(pattern: str | Column, *values: str) -> Column:
        return F.regexp_replace(msg, pattern if isinstance(pattern, Column) else F.lit(pattern), pick(values, u("value")))

    lines = pick([f"\n{tag}[^\n]*" for tag in (":20:", ":23B:", ":32A:")], u("field"))
    blocks = pick([r"\{1:[^}]*\}", r"\{2:[^}]*\}", r"\{3:\{[^}]*\}\}"], u("block"))
    share = F.lit(0.05) + u("cut") * 0.85  # always ends before the trailer
    return {
        "MISSING_MANDATORY_FIELDS": swap(lines, ""),
        "INVALID_BIC_FORMAT": swap(pick(["(?<=\n:52A:)[^\n]*", "(?<=\n:57A:)[^\n]*"], u("party")), *WRONG_BICS),
        "INVALID_DATE_FORMAT": swap("(?<=\n:32A:)[0-9]{6}", *WRONG_DATES),
        "INVALID_AMOUNT_FORMAT": swap("(?<=\n:32A:[^\n]{9})[^\n]*", *WRONG_AMOUNTS),
        "MISSING_HEADER_BLOCKS": swap(blocks, ""),
        "INVALID_FIELD_STRUCTURE": swap("\n:70:", "\n:70::", "\n:70;"),
        "TRUNCATED_MESSAGES": F.substring(msg, F.lit(1), F.ceil(F.length(msg) * share).cast("int")),
        "INVALID_CHARACTERS": swap("(?<=\\{[12]:)", *STRAY_CONTROLS),
    }


def inject_message_faults(df: DataFrame, fraction: float = 0.3, seed: int = 42, text_col: str = "mt103") -> DataFrame:
    """Render every payment and damage about ``fraction`` of the messages.

    The kinds of :func:`message_faults` are equally likely.  Damaged rows get
    ``transaction_type`` INVALID and ``invalid_reason`` = the kind; payment columns are
    kept.  A message that was sound before fails the check its kind is named for.
    """
    tid = F.col("transaction_id")

    def u(purpose: str) -> Column:
        return uniform(seed, purpose, tid)

    kind = F.when(u("select") < fraction, pick(list(C.FAULT_KINDS), u("kind")))
    out = computed_once(render_columns(df).withColumnRenamed("mt103", "_msg"), _kind=kind)
    damaged = F.col("_msg")
    for name, text in message_faults(F.col("_msg"), u).items():
        damaged = F.when(F.col("_kind") == name, text).otherwise(damaged)
    hurt = F.col("_kind").isNotNull()
    return out.withColumns(
        {
            text_col: damaged,
            "transaction_type": F.when(hurt, F.lit("INVALID")).otherwise(F.col("transaction_type")),
            "invalid_reason": F.coalesce(F.col("_kind"), F.col("invalid_reason")),
            "fraud_pattern": F.when(hurt, F.lit(None).cast("string")).otherwise(F.col("fraud_pattern")),
        }
    ).drop("_msg", "_kind")
