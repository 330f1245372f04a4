"""The one row that counts of a payment saved more than once."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirescreen.functions.text import blank

CONFLICT = "conflicting_latest_rows"
MISSING = "missing_"  # and the field


def latest_payments(df: DataFrame, needed: Iterable[str], agreed: Iterable[str] = (), blank_is_missing: bool = False) -> DataFrame:
    """One row per ``transaction_id``: the ``needed`` and ``agreed`` fields of its row with the
    latest ``created_at``, and ``reason``, null if the payment can be used.

    Rows tied for latest must hold the same values in all these fields, else the payment is set aside as
    conflicting.  So it is if one of the ``needed`` fields is null (or blank text, with
    ``blank_is_missing``).

    The smallest and the largest of the latest rows are kept while rows are added up, before the shuffle
    too, so a payment saved very often is no burden.
    """
    needed = list(needed)
    fields = [*needed, *(c for c in agreed if c not in needed)]
    # Microseconds, so that the latest row is also the smallest by the negative number.
    saved = F.coalesce(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("created_at")), F.lit(-(1 << 62)))
    rows = df.select("transaction_id", saved.alias("_saved"), F.struct(*fields).alias("_row"))
    ends = rows.groupBy("transaction_id").agg(
        F.max(F.struct("_saved", "_row"))["_row"].alias("_row"), F.min(F.struct(-F.col("_saved"), F.col("_row")))["_row"].alias("_other")
    )
    reason = F.when(F.col("transaction_id").isNull(), MISSING + "transaction_id").when(~F.col("_row").eqNullSafe(F.col("_other")), CONFLICT)
    kinds = dict(df.dtypes)
    for c in needed:
        value = F.col(f"_row.{c}")
        reason = reason.when(blank(value) if blank_is_missing and kinds[c] == "string" else value.isNull(), MISSING + c)
    return ends.select("transaction_id", *[F.col(f"_row.{c}").alias(c) for c in fields], reason.alias("reason"))
