"""A payment fraud score learned from the producer's labels (Spark MLlib).

Features are built with Spark expressions from the payment columns only
(amount, currency, time, countries, BICs, sending account); the producer's
pattern, fault and type columns are never features.  The model is a
regularised logistic regression, trained and applied on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen import constants as C
from wirescreen.functions.text import jtrim
from wirescreen.operators import screening as S

FEATURES = (
    "log_amount", "log_amount_eur", "whole_thousand", "pattern_amount", "medium_band", "high_band",
    "off_hours", "night", "hour_sin", "hour_cos", "weekend",
    "to_high_risk", "from_high_risk", "to_country_mismatch", "from_country_mismatch", "cross_border",
    "major_currency", "missing_field",
)


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


def fraud_features(df: DataFrame) -> DataFrame:
    """Add the numeric feature columns (nulls become neutral values)."""
    amt = F.coalesce(F.col("amount"), F.lit(0)).cast("double")
    eur = F.coalesce(S.amount_eur(F.col("amount"), F.coalesce(F.col("currency"), F.lit(""))), F.lit(0)).cast("double")
    hour = F.coalesce(F.hour("ts"), F.lit(12)).cast("double")
    to_bic_cc = F.upper(F.substring(jtrim(F.col("to_bic")), 5, 2))
    from_bic_cc = F.upper(F.substring(jtrim(F.col("from_bic")), 5, 2))
    hr = list(C.HIGH_RISK_COUNTRIES)
    feats = {
        "log_amount": F.log1p(amt),
        "log_amount_eur": F.log1p(eur),
        "whole_thousand": _flag((F.col("amount") % 1000) == 0),
        "pattern_amount": _flag(S.pattern_amount_hit(F.col("amount"))),
        "medium_band": _flag((amt >= 10000) & (amt <= 100000)),
        "high_band": _flag(amt >= 1000000),
        "off_hours": _flag(S.off_hours_hit(F.col("ts"))),
        "night": _flag(F.hour("ts") < 6),
        "hour_sin": F.sin(hour * 3.141592653589793 / 12),
        "hour_cos": F.cos(hour * 3.141592653589793 / 12),
        "weekend": _flag(F.dayofweek("ts").isin(1, 7)),
        "to_high_risk": _flag(F.col("to_country").isin(hr)),
        "from_high_risk": _flag(F.col("from_country").isin(hr)),
        "to_country_mismatch": _flag(F.col("to_country") != to_bic_cc),
        "from_country_mismatch": _flag(F.col("from_country") != from_bic_cc),
        "cross_border": _flag(F.col("from_country") != F.col("to_country")),
        "major_currency": _flag(F.upper(F.col("currency")).isin("EUR", "USD", "GBP", "CHF")),
        "missing_field": _flag(F.col("amount").isNull() | F.col("ts").isNull() | F.col("from_country").isNull()),
    }
    return df.withColumns(feats)


def training_rows(df: DataFrame) -> DataFrame:
    """NORMAL rows (label 0) and FRAUD rows (label 1)."""
    kind = F.col("transaction_type")
    return df.where(kind.isin("NORMAL", "FRAUD")).withColumn("label", (kind == "FRAUD").cast("double"))


def holdout_flag(id_col: str = "transaction_id", share: float = 0.2, seed: str = "holdout") -> Column:
    """A deterministic pseudo-random split by id: True for about ``share`` of ids."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(seed), F.col(id_col))), 1, 8), 16, 10).cast("double")
    return (h / 4294967296.0) < share


def fit_fraud_model(train: DataFrame, reg: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Fit the logistic regression pipeline on labelled feature rows."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=max_iter, standardization=True)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the fraud probability in [0, 1]."""
    out = model.transform(df)
    return out.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def auc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored)
