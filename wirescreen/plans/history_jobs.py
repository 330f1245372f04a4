"""Jobs that look at payments in the order of time, over the payment ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored
from wirescreen.operators import history as H
from wirescreen.operators import screening as S
from wirescreen.operators.latest import latest_payments
from wirescreen.plans import inputs
from wirescreen.session import work_path
from wirescreen.sources import sinks


def _usable(spark: SparkSession, latest: DataFrame, stage: str, quarantine: str | None, now=None) -> DataFrame:
    """The payments without a ``reason``; the others go to the quarantine table."""
    latest = stored(latest, "latest-payments")
    path = quarantine if quarantine is not None else work_path(spark, "quarantine")
    sinks.write_quarantine(latest.where(F.col("reason").isNotNull()), path, stage, inputs.now_column(now))
    return latest.where(F.col("reason").isNull()).drop("reason")


def settlement_positions(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Each bank's sent, received and net amounts per day and currency, with its deepest
    intraday debit, to plan settlement and liquidity.

    A payment counts once, as last saved.  Payments that miss an amount, currency, time or bank, or were last
    saved with different ones, are written to ``quarantine`` (a new table in the work folder by default).
    """
    latest = latest_payments(inputs.payments(spark, data_dir), ("amount", "currency", "ts", "from_bic", "to_bic"), blank_is_missing=True)
    return H.settlement_positions(_usable(spark, latest, "settlement", quarantine))


def unusual_amounts(spark: SparkSession, data_dir: str, factor: int | str = 10, history: int = 5, quarantine: str | None = None) -> DataFrame:
    """Payments far above what their sending account paid before.

    A payment counts once, as last saved; those without an amount, currency or time, or last saved with
    different ones, are written to ``quarantine`` as in :func:`settlement_positions`.
    """
    latest = latest_payments(inputs.payments(spark, data_dir), ("amount", "currency", "ts"), agreed=("from_account",))
    return H.unusual_amounts(_usable(spark, latest, "history", quarantine), factor, history)


def alert_cases(spark: SparkSession, data_dir: str, gap_seconds: int = 24 * 3600) -> DataFrame:
    """Flagged payments of each sending account bundled into investigation cases."""
    return H.alert_cases(inputs.payments(spark, data_dir), gap_seconds)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much labelled fraud every possible high-amount limit catches, and how many normal
    payments it flags, to choose the limit."""
    labelled = F.col("transaction_type").isin("NORMAL", "FRAUD") & F.col("amount").isNotNull() & F.col("currency").isNotNull()
    return S.threshold_curve(inputs.payments(spark, data_dir).where(labelled))
