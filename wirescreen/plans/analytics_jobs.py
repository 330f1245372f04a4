"""Analytics jobs over the payment ledger: structuring, counterparties,
quantiles, linked clusters and the fraud score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirescreen.operators import analytics as A
from wirescreen.operators import model as ML
from wirescreen.operators import screening as S
from wirescreen.plans import inputs
from wirescreen.session import checkpoint_root


def structuring_detection(spark: SparkSession, data_dir: str, limit: str = "1000.00", count: int = 5,
                          window_minutes: int = 60, slots_per_window: int = 60) -> DataFrame:
    """Small payments closing a burst of at least ``count`` within the window;
    ``slots_per_window`` says how finely a dense account's payments are split over tasks."""
    return A.structuring_detection(inputs.payments(spark, data_dir), limit, count, window_minutes, slots_per_window)


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receiving accounts per sending account."""
    return A.counterparties(inputs.payments(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th-percentile amount per currency."""
    return A.amount_quantiles(inputs.payments(spark, data_dir), accuracy)


def account_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into clusters connected by payments."""
    checkpoint_root(spark)
    return A.link_components(inputs.payments(spark, data_dir))


def fraud_label_model(spark: SparkSession, data_dir: str, holdout: float = 0.2) -> DataFrame:
    """Fit a fraud score on NORMAL/FRAUD labels (a seeded 20% of labelled ids held
    out) and score every ledger payment."""
    pays = ML.fraud_features(inputs.payments(spark, data_dir))
    train = ML.training_rows(pays).where(~ML.holdout_flag(share=holdout))
    model = ML.fit_fraud_model(train)
    scored = ML.score(model, pays)
    return scored.select("transaction_id", "created_at", F.coalesce(F.col("score"), F.lit(0.0)).alias("score"))


def fraud_model_holdout_auc(spark: SparkSession, data_dir: str, holdout: float = 0.2) -> float:
    """Area under the ROC curve on the held-out labelled rows."""
    pays = ML.fraud_features(inputs.payments(spark, data_dir))
    labelled = ML.training_rows(pays)
    model = ML.fit_fraud_model(labelled.where(~ML.holdout_flag(share=holdout)))
    return ML.auc(ML.score(model, labelled.where(ML.holdout_flag(share=holdout))))


def sender_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sending account: payments, euro volume, payments flagged by
    the default rules and their share, distinct receivers, and the largest
    structuring burst (0 when none).  A payment without a currency has no euro value.

    Every part is an aggregate keyed by the account (partial then final), so the
    joins meet one row per account on each side and a dominant sender never
    concentrates raw rows in one task.
    """
    pays = inputs.payments(spark, data_dir)
    screened = S.screen_payments(pays).select("from_account", "fraudulent")
    base = pays.groupBy("from_account").agg(
        F.count("*").alias("payments"),
        F.sum(F.when(F.col("currency").isNotNull(), S.amount_eur(F.col("amount"), F.col("currency")))).cast("decimal(38,4)").alias("volume_eur"),
        F.count_distinct("to_account").alias("receivers"),
    )
    flagged = screened.groupBy("from_account").agg(F.count_if(F.col("fraudulent")).alias("flagged"))
    bursts = A.structuring_detection(pays).groupBy("from_account").agg(F.max("burst").alias("max_burst"))
    out = base.join(flagged, "from_account", "left").join(bursts, "from_account", "left")
    return out.select(
        "from_account", "payments", "volume_eur",
        F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
        (F.coalesce("flagged", F.lit(0)) / F.col("payments")).alias("flagged_share"),
        "receivers",
        F.coalesce("max_burst", F.lit(0)).cast("long").alias("max_burst"),
    )
