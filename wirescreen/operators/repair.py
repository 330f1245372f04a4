"""Rejected MT103 messages written anew from the payments they travel with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen.functions.plan import computed_once
from wirescreen.functions.text import jtrim
from wirescreen.operators.enrich import corridor_columns
from wirescreen.operators.fields import field_value
from wirescreen.operators.messages import amount_text, lt_address, trailer
from wirescreen.operators.validation import validate_messages

_BIC = r"\A[A-Za-z]{8}([A-Za-z]{3})?\z"
_ACCOUNT = r"\A[A-Za-z0-9]+\z"


def unusable_field() -> Column:
    """The first field for which a payment can't be written as a valid message, as a reason; null if it can."""
    usable = {
        "transaction_id": F.col("transaction_id").rlike(r"\A[A-Za-z0-9-]+\z"),
        "amount": F.col("amount") >= 0,
        "currency": F.col("currency").rlike(r"\A[A-Za-z]{3}\z"),
        "ts": F.year("ts").between(2000, 2099),  # the message has two digits for the year
        "from_bic": jtrim(F.col("from_bic")).rlike(_BIC),
        "to_bic": jtrim(F.col("to_bic")).rlike(_BIC),
        "from_account": F.col("from_account").rlike(_ACCOUNT),
        "to_account": F.col("to_account").rlike(_ACCOUNT),
    }
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), f"unusable_{name}") for name, ok in usable.items()])


def rejected_payments(decoded: DataFrame) -> DataFrame:
    """Payments whose message is rejected, with ``old_reason`` (why), the ``remittance`` of the old message
    and ``reason``, null if the message can be repaired."""
    rejected = validate_messages(decoded).where(~F.col("is_valid")).withColumnRenamed("validation_reason", "old_reason")
    return rejected.withColumns({"remittance": field_value(F.col("mt103"), "70"), "reason": unusable_field()}).drop("mt103", "is_valid")


def repair_messages(payments: DataFrame) -> DataFrame:
    """``(event_offset, transaction_id, old_reason, mt103)``: a new valid message per repairable payment.

    ``payments`` come from :func:`rejected_payments`.  The new message holds the payment's own amount, date, banks and
    accounts.  It keeps the old remittance text unless that would have it rejected again.
    """
    bic = lambda c: F.upper(jtrim(F.col(c)))
    reference, currency, amount = F.substring("transaction_id", 1, 16), F.upper("currency"), amount_text(F.col("amount"))
    head = F.concat_ws(
        "\n",
        F.concat(F.lit("{1:F01"), lt_address(F.col("from_bic")), F.lit("}{2:I103"), lt_address(F.col("to_bic")), F.lit("N}{3:{108:"), reference, F.lit("}}")),
        F.lit("{4:"),
        F.concat(F.lit(":20:"), reference),
        F.lit(":23B:CRED"),
        F.concat(F.lit(":32A:"), F.date_format("ts", "yyMMdd"), currency, amount),
        F.concat(F.lit(":50K:/"), F.col("from_account")),
        F.concat(F.lit(":52A:"), bic("from_bic")),
        F.concat(F.lit(":57A:"), bic("to_bic")),
        F.concat(F.lit(":59:/"), F.col("to_account")),
        F.concat(F.lit(":71A:"), F.col("charges")),
    )
    tail = F.concat(F.lit("-}\n"), trailer(F.col("transaction_id")))
    written = computed_once(corridor_columns(payments), _head=head, _tail=tail)
    full = F.concat_ws("\n", "_head", F.concat(F.lit(":70:"), F.col("remittance")), "_tail")
    checked = validate_messages(written.withColumn("_full", full), "_full")
    mt103 = F.when(F.col("is_valid"), F.col("_full")).otherwise(F.concat_ws("\n", "_head", "_tail"))
    return checked.select("event_offset", "transaction_id", "old_reason", mt103.alias("mt103"))
