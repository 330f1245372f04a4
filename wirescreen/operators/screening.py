"""Fraud screening: the four default rules, user rules, alerts, verdicts and digests.

Rules are boolean Spark expressions evaluated in one projection per row, so a
table of any size is screened without a shuffle.  Verdict arrays are built as
``array_compact(array(when(...)))``: one fixed-size array per row with the fired
rules in order, and no per-rule explode, join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen import constants as C
from wirescreen import schemas
from wirescreen.functions.plan import computed_once, running_totals
from wirescreen.functions.text import jtrim

NULL_RULE_INPUT = "null_rule_input"
NULL_RULE_OUTCOME = "null_rule_outcome"


@dataclass(frozen=True)
class Rule:
    """A screening rule: a name, a description, a severity and a boolean predicate.

    ``predicate`` is a Column or Spark SQL text over the payment columns.  A null
    outcome is unknown, never clean.
    """

    name: str
    description: str
    predicate: Column | str
    severity: str = "LOW"
    order: int | None = None  # as stored; else the place in the list

    def condition(self) -> Column:
        return F.expr(self.predicate) if isinstance(self.predicate, str) else self.predicate


# ---------------------------------------------------------------- rule inputs


def rate_map(rates: dict[str, str] | None = None) -> Column:
    """Literal map from upper-case currency to its euro rate (exact decimals)."""
    rates = C.EUR_RATES if rates is None else rates
    pairs = []
    for code, rate in rates.items():
        pairs += [F.lit(code), F.lit(Decimal(str(rate))).cast("decimal(9,6)")]
    return F.create_map(*pairs)


def amount_eur(amount: Column, currency: Column, rates: dict[str, str] | None = None) -> Column:
    """amount × rate of the upper-cased currency (1 for any other code), unrounded."""
    rate = F.coalesce(F.try_element_at(rate_map(rates), F.upper(currency)), F.lit(Decimal(1)).cast("decimal(9,6)"))
    return (amount * rate).cast(schemas.EUR_TYPE)


def high_risk_hit(from_country: Column, to_country: Column, countries=C.HIGH_RISK_COUNTRIES):
    src = F.coalesce(from_country.isin(list(countries)), F.lit(False))
    dst = F.coalesce(to_country.isin(list(countries)), F.lit(False))
    return src, dst


def high_amount_hit(amount: Column, currency: Column, threshold: str = C.HIGH_AMOUNT_EUR, rates=None) -> Column:
    return amount_eur(amount, currency, rates) >= F.lit(Decimal(threshold))


def pattern_amount_hit(amount: Column, amounts=C.PATTERN_AMOUNTS, scale: Column | None = None) -> Column:
    """The amount equals a patterned amount numerically; with ``scale`` (the
    amount's written scale) it must also be written with scale 0, so 999 fires
    and 999.00 does not.  A null scale falls back to the numeric test."""
    hit = amount.isin([Decimal(a) for a in amounts])
    return hit if scale is None else hit & F.coalesce(scale == 0, F.lit(True))


def off_hours_hit(ts: Column, start: int = C.OFF_HOURS_START, end: int = C.OFF_HOURS_END) -> Column:
    h = F.hour(ts)
    return (h >= start) | (h < end) if start > end else (h >= start) & (h < end)


def default_rules(
    countries=C.HIGH_RISK_COUNTRIES,
    threshold: str = C.HIGH_AMOUNT_EUR,
    rates=None,
    amounts=C.PATTERN_AMOUNTS,
    off_start: int = C.OFF_HOURS_START,
    off_end: int = C.OFF_HOURS_END,
    exact_scale: bool = False,
) -> list[Rule]:
    """The four built-in rules in evaluation order, with their stored names and texts.

    ``exact_scale`` makes the pattern-amount rule also require the amount to be
    written with scale 0 (rows need an ``amount_scale`` column, see
    :func:`wirescreen.sources.events.decode_events`).
    """
    src, dst = high_risk_hit(F.col("from_country"), F.col("to_country"), countries)
    scale = F.col("amount_scale") if exact_scale else None
    preds = [
        (C.RULE_HIGH_RISK_COUNTRY, src | dst),
        (C.RULE_HIGH_AMOUNT, high_amount_hit(F.col("amount"), F.col("currency"), threshold, rates)),
        (C.RULE_PATTERN_AMOUNT, pattern_amount_hit(F.col("amount"), amounts, scale)),
        (C.RULE_OFF_HOURS, off_hours_hit(F.col("ts"), off_start, off_end)),
    ]
    return [Rule(name, C.DEFAULT_RULE_TEXT[name][1], p, C.DEFAULT_RULE_TEXT[name][0]) for name, p in preds]


# ----------------------------------------------------------- single rules


def null_inputs(cols=schemas.RULE_INPUTS) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def screenable(df: DataFrame, cols=schemas.RULE_INPUTS) -> DataFrame:
    """Rows whose rule inputs are all present."""
    return df.where(~null_inputs(cols))


def quarantined_inputs(df: DataFrame, cols=schemas.RULE_INPUTS) -> DataFrame:
    """Rows a rule cannot evaluate because an input is null, with the reason."""
    return df.where(null_inputs(cols)).withColumn("reason", F.lit(NULL_RULE_INPUT))


def flag_high_risk_country(df: DataFrame, countries=C.HIGH_RISK_COUNTRIES, names=None) -> DataFrame:
    """``fired`` when either country is high-risk (exact, case-sensitive), with the
    matching ``side`` and display names (falling back to the code)."""
    names = C.HIGH_RISK_COUNTRY_NAMES if names is None else names
    d = screenable(df, ("from_country", "to_country"))
    src, dst = high_risk_hit(F.col("from_country"), F.col("to_country"), countries)
    name_map = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return d.select(
        "*",
        (src | dst).alias("fired"),
        F.when(src & dst, "SOURCE & DESTINATION").when(src, "SOURCE").when(dst, "DESTINATION").alias("side"),
        F.coalesce(F.try_element_at(name_map, F.col("from_country")), F.col("from_country")).alias("from_country_name"),
        F.coalesce(F.try_element_at(name_map, F.col("to_country")), F.col("to_country")).alias("to_country_name"),
    )


def convert_to_eur(df: DataFrame, rates: dict[str, str] | None = None) -> DataFrame:
    """Add ``amount_eur`` (DECIMAL(22,4), exact) to rows with amount and currency."""
    d = screenable(df, ("amount", "currency"))
    return d.withColumn("amount_eur", amount_eur(F.col("amount"), F.col("currency"), rates))


def flag_high_amount(df: DataFrame, threshold: str = C.HIGH_AMOUNT_EUR, rates=None) -> DataFrame:
    """``fired`` when the euro amount is at least the threshold (inclusive, in decimal)."""
    d = convert_to_eur(df, rates)
    return d.withColumn("fired", F.col("amount_eur") >= F.lit(Decimal(threshold)))


def flag_pattern_amount(df: DataFrame, amounts=C.PATTERN_AMOUNTS, exact_scale: bool = False) -> DataFrame:
    """``fired`` when the amount numerically equals a patterned amount, any currency;
    with ``exact_scale`` only when it is also written with scale 0 (needs an
    ``amount_scale`` column)."""
    d = screenable(df, ("amount",))
    scale = F.col("amount_scale") if exact_scale else None
    return d.withColumn("fired", pattern_amount_hit(F.col("amount"), amounts, scale))


def flag_off_hours(df: DataFrame, start: int = C.OFF_HOURS_START, end: int = C.OFF_HOURS_END) -> DataFrame:
    """``fired`` from ``start``:00 inclusive to ``end``:00 exclusive on the payment's clock."""
    d = screenable(df, ("ts",))
    return d.withColumn("fired", off_hours_hit(F.col("ts"), start, end))


# ------------------------------------------------------------- rule sets


def _alert_structs(rules: list[Rule], first_position: int = 1) -> list[Column]:
    return [
        F.when(
            r.condition(),
            F.struct(
                F.lit(first_position + i).alias("rule_position"),
                F.lit(r.name).alias("rule_name"),
                F.lit(r.severity).alias("severity"),
                F.lit(r.description).alias("description"),
            ),
        )
        for i, r in enumerate(rules)
    ]


def with_alerts(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``alerts``: the fired rules in order as structs (empty when clean).

    The array is computed once per row, so a later filter on it (only flagged
    payments) reads the column instead of evaluating every rule again.
    """
    rules = default_rules() if rules is None else rules
    base = df.drop("alerts") if "alerts" in df.columns else df
    return computed_once(base, alerts=F.array_compact(F.array(*_alert_structs(rules))))


def reasons_column(rules: list[Rule]) -> Column:
    """'<name>: <description>' of every fired rule, in rule order; never null."""
    return F.array_compact(F.array(*[F.when(r.condition(), F.lit(f"{r.name}: {r.description}")) for r in rules]))


def detect_alerts(df: DataFrame, now: Column | None = None, rules: list[Rule] | None = None) -> DataFrame:
    """One alert per screenable payment and fired rule: position, name, severity,
    description, details and ``alert_time``.  Rows with a null rule input are
    left out (see :func:`quarantined_inputs`)."""
    now = F.localtimestamp() if now is None else now
    rules = default_rules() if rules is None else rules
    d = screenable(df)
    exploded = d.select(
        "*", F.explode(F.array_compact(F.array(*_alert_structs(rules)))).alias("_alert")
    ).select("*", "_alert.*").drop("_alert")
    return exploded.withColumn(
        "details",
        F.concat(F.lit("Transaction "), F.col("transaction_id"), F.lit(" triggered fraud rule: "), F.col("rule_name")),
    ).withColumn("alert_time", now.cast("timestamp_ntz"))


def screen_payments(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One verdict per screenable payment: ``fraudulent`` (any rule fired, LOW
    included) and ``fraud_reasons`` in rule order (empty array when clean)."""
    rules = default_rules() if rules is None else rules
    d = computed_once(screenable(df), fraud_reasons=reasons_column(rules))
    return d.withColumn("fraudulent", F.size("fraud_reasons") > 0)


# ------------------------------------------------------------- user rules

def normalize_severity(col: Column) -> Column:
    s = F.upper(jtrim(col))
    return F.when(s.isNull() | (s == ""), F.lit("LOW")).otherwise(s)


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """User rules from a rules table (rule_name, description, severity, predicate,
    rule_order), in ``rule_order``.

    Predicates are code: the rules come to the driver to be compiled into expressions.
    """
    columns = ["rule_name", "description", normalize_severity(F.col("severity")).alias("severity"), "predicate", "rule_order"]
    rows = rules_df.select(*columns).orderBy("rule_order").collect()
    return [Rule(r.rule_name, r.description, r.predicate, r.severity, r.rule_order) for r in rows]


def screen_custom_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per payment and user rule with ``fired`` = the predicate's outcome
    (null when unknown).  Each rule sees one payment at a time."""
    outcomes = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule_name"),
                F.lit(i if r.order is None else r.order).cast("int").alias("rule_order"),
                F.lit(r.severity).alias("severity"),
                F.lit(r.description).alias("description"),
                r.condition().cast("boolean").alias("fired"),
            )
            for i, r in enumerate(rules, 1)
        ]
    )
    return df.select("*", F.inline(outcomes))


def any_unknown(rules: list[Rule]) -> Column:
    """True when some rule's outcome is null for the row."""
    return F.array_contains(F.array(F.lit(False), *[r.condition().isNull() for r in rules]), True)


# ------------------------------------------------------------- digests


def alert_digests(
    screened: DataFrame,
    now: Column | None = None,
    subject: str = C.DIGEST_SUBJECT,
    keys: tuple[str, ...] = ("transaction_id",),
) -> DataFrame:
    """One notification per flagged payment (rows carrying ``alerts``): subject,
    alert count, generation time as 'yyyy-MM-dd HH:mm:ss' and a numbered body.

    Only flagged rows reach the per-alert formatting, which is the one place a
    higher-order function is used.
    """
    now = F.localtimestamp() if now is None else now
    stamp = F.date_format(now, "yyyy-MM-dd HH:mm:ss")
    flagged = screened.where(F.size("alerts") > 0)

    def entry(a, i):
        return F.concat_ws(
            "\n",
            F.concat(F.lit("Alert #"), (i + 1).cast("string"), F.lit(" - "), a["severity"], F.lit(" Priority")),
            F.concat(F.lit("Transaction ID: "), F.col("transaction_id")),
            F.concat(F.lit("Fraud Rule: "), a["rule_name"]),
            F.concat(F.lit("Description: "), a["description"]),
            F.concat(F.lit("Alert Time: "), stamp),
            F.concat(
                F.lit("Details: Transaction "), F.col("transaction_id"), F.lit(" triggered fraud rule: "), a["rule_name"]
            ),
        )
    return flagged.select(
        *keys,
        F.lit(subject).alias("subject"),
        F.size("alerts").alias("alert_count"),
        stamp.alias("generated"),
        F.array_join(F.transform("alerts", entry), "\n\n").alias("body"),
    )


def rule_overlap(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """How often rules fire together: one row per ordered pair of rules
    (``rule_a`` not after ``rule_b`` in rule order) that fired together on at
    least one screenable payment, with the number of such payments; the pair of
    a rule with itself counts the payments it fired on.

    Each payment yields at most one row per pair of its fired rules, and the
    count per pair is aggregated map-side first, so the shuffle carries at most
    one partial count per pair and task.
    """
    rules = default_rules() if rules is None else rules
    alerts = F.array_compact(F.array(*_alert_structs(rules)))
    fired = computed_once(screenable(df), alerts=alerts).where(F.size("alerts") > 0).select("alerts")
    pairs = fired.select(F.explode("alerts").alias("a"), "alerts").select("a", F.explode("alerts").alias("b"))
    pairs = pairs.where(F.col("b.rule_position") >= F.col("a.rule_position"))
    return pairs.groupBy(
        F.col("a.rule_position").alias("position_a"), F.col("a.rule_name").alias("rule_a"),
        F.col("b.rule_position").alias("position_b"), F.col("b.rule_name").alias("rule_b"),
    ).agg(F.count("*").alias("payments"))


def threshold_curve(labelled: DataFrame, rates=None) -> DataFrame:
    """For every euro amount among ``labelled`` payments, what a high-amount limit there would do.

    ``labelled`` has ``transaction_type`` FRAUD or NORMAL and non-null amounts and currencies.  Rows of an equal or
    greater amount are flagged.  Amounts are neither rounded nor binned.  Rows are first added up
    per amount; the totals from the highest amount down are then taken in ranges of amounts.
    """
    label = lambda kind: F.count_if(F.col("transaction_type") == kind)
    amounts = labelled.groupBy(amount_eur(F.col("amount"), F.col("currency"), rates).alias("threshold")).agg(
        label("FRAUD").alias("fraud"), label("NORMAL").alias("normal")
    )
    curve = running_totals(amounts, [F.col("threshold").desc()], ["fraud", "normal"], "thresholds")
    fraud, normal = F.col("upto_fraud"), F.col("upto_normal")
    return curve.select(
        "threshold", fraud.alias("fraud_flagged"), normal.alias("normal_flagged"),
        (fraud / (fraud + normal)).alias("precision"), F.when(F.col("all_fraud") > 0, fraud / F.col("all_fraud")).alias("recall"),
    )
