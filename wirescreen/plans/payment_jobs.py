"""Jobs over the payment ledger (``wire_payments``) and the bank directory.

Each function takes a session and a data folder and returns a lazy DataFrame
with the documented columns; nothing is collected.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirescreen import constants as C
from wirescreen.operators import backtest as B
from wirescreen.operators import enrich as E
from wirescreen.operators import messages as M
from wirescreen.operators import screening as S
from wirescreen.plans import inputs
from wirescreen.session import work_path
from wirescreen.sources import banks as bank_source
from wirescreen.sources import sinks
from wirescreen.sources import tables


def load_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned bank directory (rows without a BIC set aside)."""
    return bank_source.load_banks(tables.read_bank_directory(spark, data_dir))


def banks_without_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory rows left out of the bank dimension because their BIC is blank."""
    return bank_source.banks_without_bic(tables.read_bank_directory(spark, data_dir))


def enrich_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory bank name and country for both parties of every payment."""
    out = E.enrich_banks(inputs.payments(spark, data_dir), inputs.banks(spark, data_dir))
    return out.select("transaction_id", "from_bank", "from_bank_country", "to_bank", "to_bank_country")


def settlement_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement currency of every payment from its two banks."""
    out = E.settlement_currency(inputs.payments(spark, data_dir), inputs.banks(spark, data_dir))
    return out.select("transaction_id", "settlement")


def classify_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corridor countries, cross-border flag and charges code of every payment."""
    out = E.corridor_columns(inputs.payments(spark, data_dir))
    return out.select("transaction_id", "from_cc", "to_cc", "cross_border", "charges")


def route_intermediary(spark: SparkSession, data_dir: str, routes=None, fallback=C.INTERMEDIARY_FALLBACK) -> DataFrame:
    """Whether each payment needs an intermediary bank, and which one."""
    out = E.route_intermediary(inputs.payments(spark, data_dir), routes, fallback)
    return out.select("transaction_id", "needed", "intermediary")


def party_locations(spark: SparkSession, data_dir: str, places=None, names=None) -> DataFrame:
    """Display locations of both parties of every payment."""
    out = E.party_locations(inputs.payments(spark, data_dir), places, names)
    return out.select("transaction_id", "from_location", "to_location")


def assign_ibans(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pseudonymous IBAN for every distinct (account, BIC) of the payments."""
    return E.assign_ibans(inputs.payments(spark, data_dir, balanced=True), inputs.banks(spark, data_dir))


def render_messages(spark: SparkSession, data_dir: str, narrative: str = "standard") -> DataFrame:
    """Every payment exported as MT103 text (missing bank names filled from the
    directory), with its label for back-testing."""
    pays = E.fill_bank_names(inputs.payments(spark, data_dir, balanced=True), inputs.banks(spark, data_dir))
    out = M.render_columns(pays, narrative)
    return out.select("transaction_id", "transaction_type", "mt103")


def inject_fraud_patterns(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """The ledger with a seeded share of payments rewritten by fraud patterns."""
    out = B.inject_fraud_patterns(inputs.payments(spark, data_dir), fraction, seed)
    return out.select("transaction_id", "amount", "currency", "ts", "from_country", "to_country",
                      "transaction_type", "fraud_pattern")


def inject_message_faults(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Rendered ledger messages with a seeded share damaged and labelled."""
    pays = E.fill_bank_names(inputs.payments(spark, data_dir, balanced=True), inputs.banks(spark, data_dir))
    out = B.inject_message_faults(pays, fraction, seed)
    return out.select("transaction_id", "transaction_type", "invalid_reason", "mt103")


def classify_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrative class (1-7) and remittance text of every payment with amount and time."""
    return M.classify_narrative(inputs.payments(spark, data_dir)).select("transaction_id", "class", "narrative")


def flag_high_risk_country(spark: SparkSession, data_dir: str) -> DataFrame:
    out = S.flag_high_risk_country(inputs.payments(spark, data_dir))
    return out.select("transaction_id", "from_country", "to_country", "fired", "side")


def convert_to_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    out = S.convert_to_eur(inputs.payments(spark, data_dir))
    return out.select("transaction_id", "amount", "currency", "amount_eur")


def flag_high_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flag_high_amount(inputs.payments(spark, data_dir)).select("transaction_id", "amount_eur", "fired")


def flag_pattern_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flag_pattern_amount(inputs.payments(spark, data_dir)).select("transaction_id", "amount", "fired")


def flag_off_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flag_off_hours(inputs.payments(spark, data_dir)).select("transaction_id", "ts", "fired")


def _set_aside(spark: SparkSession, payments: DataFrame, quarantine: str | None, now=None) -> None:
    """Write payments that no rule can judge to the quarantine table, with the reason."""
    path = quarantine if quarantine is not None else work_path(spark, "quarantine")
    sinks.write_quarantine(S.quarantined_inputs(payments), path, "screen", inputs.now_column(now))


def detect_alerts(spark: SparkSession, data_dir: str, now=None, quarantine: str | None = None) -> DataFrame:
    """One alert per payment and fired default rule.  Payments with a null rule input are
    written to the ``quarantine`` table (a new one in the work folder by default)."""
    pays = inputs.payments(spark, data_dir)
    _set_aside(spark, pays, quarantine, now)
    out = S.detect_alerts(pays, inputs.now_column(now))
    return out.select("transaction_id", "rule_position", "rule_name", "severity", "description", "details", "alert_time")


def screen_payments(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """One default-rule verdict per screenable payment; the others go to ``quarantine`` as
    in :func:`detect_alerts`."""
    pays = inputs.payments(spark, data_dir)
    _set_aside(spark, pays, quarantine)
    return S.screen_payments(pays).select("transaction_id", "fraudulent", "fraud_reasons")


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments on which two default rules fired together, per pair of rules in
    rule order (a rule paired with itself: payments it fired on)."""
    return S.rule_overlap(inputs.payments(spark, data_dir)).select("rule_a", "rule_b", "payments")


def alert_digests(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """One notification digest per flagged payment of the ledger."""
    screened = S.with_alerts(S.screenable(inputs.payments(spark, data_dir)))
    return S.alert_digests(screened, inputs.now_column(now))


def screen_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment against every user rule of the rules table."""
    out = S.screen_custom_rules(inputs.payments(spark, data_dir), S.rules_from_table(inputs.rules(spark, data_dir)))
    return out.select("transaction_id", "rule_name", "rule_order", "severity", "description", "fired")


def custom_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user rule: payments where it fired, stayed clean, or had an unknown
    (null) outcome, to back-test new rules before they flag live payments."""
    per_payment = screen_custom_rules(spark, data_dir)
    return per_payment.groupBy("rule_order", "rule_name", "severity").agg(
        F.count_if(F.col("fired")).alias("fired"),
        F.count_if(~F.col("fired")).alias("clean"),
        F.count_if(F.col("fired").isNull()).alias("unknown"),
    )


def just_under_limit(spark: SparkSession, data_dir: str, low: str = "9900.00", high: str = "9999.99") -> DataFrame:
    """Payments just under the reporting limit, in any currency (both ends inclusive)."""
    rule = just_under_limit_rule(low, high)
    out = inputs.payments(spark, data_dir).where(rule.condition())
    return out.select("transaction_id", "from_account", "amount", "currency")


def just_under_limit_rule(low: str = "9900.00", high: str = "9999.99", name: str = "JUST_UNDER_LIMIT",
                          severity: str = "LOW") -> S.Rule:
    """The just-under-the-limit check as a user rule for :func:`screen_custom_rules`."""
    cond = F.col("amount").between(F.lit(Decimal(low)), F.lit(Decimal(high)))
    return S.Rule(name, f"Amounts from {low} up to {high}", F.coalesce(cond, F.lit(False)), severity)
