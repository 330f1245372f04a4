"""Bulk MT103 export: a payments table rendered as message text, one per payment.

The layout is one ``concat_ws`` over the message lines, so rendering is a single
projection.  Values the original producer drew at random (street line, MAC and
checksum) are derived from a hash of the transaction id, which makes an export
reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen import constants as C
from wirescreen.functions.text import jtrim
from wirescreen.operators.enrich import corridor_columns, location, route_intermediary


def lt_address(bic: Column) -> Column:
    """Logical-terminal address of a BIC: trimmed, upper-cased, padded to 12."""
    b = F.upper(jtrim(F.coalesce(bic, F.lit(""))))
    n = F.length(b)
    return F.when(n == 8, F.concat(b, F.lit("XXX0"))).when(n == 12, b).otherwise(F.concat(b, F.lit("0")))


def _text(c: Column) -> Column:
    # A missing value is written as the word null, as string concatenation would.
    return F.coalesce(c.cast("string"), F.lit("null"))


def amount_text(amount: Column) -> Column:
    """Amount with a decimal comma and two places."""
    return F.replace(_text(amount), F.lit("."), F.lit(","))


def id8(id_col: Column) -> Column:
    return F.substring(F.coalesce(id_col, F.lit("")), 1, 8)


def narrative_class(df: DataFrame) -> DataFrame:
    """Add ``class`` (1-7, first match wins) and ``narrative`` for each payment.

    Needs ``cross_border`` (see :func:`corridor_columns`) and non-null amount and ts.
    """
    a, h, i8 = F.col("amount"), F.hour("ts"), id8(F.col("transaction_id"))
    branches = [
        (a >= 15000, F.concat(F.lit("Large value transfer - Ref: "), i8)),
        (a % 1000 == 0, F.concat(F.lit("Business payment - Invoice: "), i8)),
        (h.between(2, 5), F.concat(F.lit("Urgent payment required - Ref: "), i8)),
        ((a >= 9999) & (a < 10000), F.concat(F.lit("Trade settlement - Contract: "), i8)),
        (a < 1000, F.lit("Service payment - Multiple invoices")),
        (F.col("cross_border"), F.concat(F.lit("International trade payment - Ref: "), i8)),
    ]
    cls = F.lit(7)
    text = F.concat(F.lit("Commercial payment - TXN: "), i8)
    for k in range(len(branches) - 1, -1, -1):
        cond, t = branches[k]
        cls = F.when(cond, F.lit(k + 1)).otherwise(cls)
        text = F.when(cond, t).otherwise(text)
    return df.withColumn("class", cls.cast("int")).withColumn("narrative", text)


def classify_narrative(df: DataFrame) -> DataFrame:
    """Narrative class and remittance text for payments with amount and time."""
    d = df.where(F.col("amount").isNotNull() & F.col("ts").isNotNull())
    return narrative_class(corridor_columns(d))


def standard_narrative(id_col: Column, cross_border: Column) -> Column:
    base = F.concat(F.lit("Payment for services - TXN ID: "), id8(id_col))
    return F.when(cross_border, F.concat(base, F.lit(" - Cross-border transfer"))).otherwise(base)


def _hash_hex(id_col: Column, purpose: str) -> Column:
    return F.upper(F.md5(F.concat_ws(":", F.lit(purpose), F.coalesce(id_col, F.lit("")))))


def trailer(id_col: Column) -> Column:
    """The closing block, with stand-ins for MAC and checksum."""
    hexs = _hash_hex(id_col, "trailer")
    return F.concat(F.lit("{5:{MAC:"), F.substring(hexs, 1, 8), F.lit("}{CHK:"), F.substring(hexs, 9, 12), F.lit("}}"))


def street(id_col: Column, purpose: str) -> Column:
    idx = F.conv(F.substring(_hash_hex(id_col, purpose), 1, 8), 16, 10).cast("long") % len(C.ADDRESS_LINES)
    return F.element_at(F.array(*[F.lit(s) for s in C.ADDRESS_LINES]), (idx + 1).cast("int"))


def has_iban(iban: Column) -> Column:
    return iban.isNotNull() & (iban != "") & (iban != C.NO_IBAN)


def render_columns(
    df: DataFrame,
    narrative: str = "standard",
    routes: dict[str, str] | None = None,
    places: dict[str, str] | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``mt103``: the rendered message of each payment row.

    ``narrative`` is "standard" (payment for services) or "classified" (the
    seven-class remittance text of :func:`narrative_class`).
    """
    places = C.COUNTRY_CITIES if places is None else places
    names = C.COUNTRY_NAMES if names is None else names
    d = route_intermediary(corridor_columns(df), routes)
    if narrative == "classified":
        d = narrative_class(d).withColumnRenamed("narrative", "_narrative").drop("class")
    else:
        d = d.withColumn("_narrative", standard_narrative(F.col("transaction_id"), F.col("cross_border")))
    tid = F.col("transaction_id")
    ref = F.substring(F.coalesce(tid, F.lit("")), 1, 16)
    amt = amount_text(F.col("amount"))
    cur = _text(F.col("currency"))
    from_acct = F.when(has_iban(F.col("from_iban")), F.col("from_iban")).otherwise(_text(F.col("from_account")))
    to_acct = F.when(has_iban(F.col("to_iban")), F.col("to_iban")).otherwise(_text(F.col("to_account")))
    fbic, tbic = _text(F.col("from_bic")), _text(F.col("to_bic"))
    lines = [
        F.concat(
            F.lit("{1:F01"), lt_address(F.col("from_bic")), F.lit("}{2:I103"), lt_address(F.col("to_bic")),
            F.lit("N}{3:{108:"), ref, F.lit("}}"),
        ),
        F.lit("{4:"),
        F.concat(F.lit(":20:"), ref),
        F.lit(":23B:CRED"),
        F.concat(F.lit(":32A:"), F.coalesce(F.date_format("ts", "yyMMdd"), F.lit("null")), cur, amt),
        F.concat(F.lit(":33B:"), cur, amt),
        F.concat(F.lit(":71A:"), F.col("charges")),
        F.concat(F.lit(":50K:/"), from_acct),
        _text(F.col("from_bank_name")),
        street(tid, "from-street"),
        location(F.col("from_country"), places, names),
        F.concat(F.lit(":52A:"), fbic),
        F.concat(F.lit(":53B:/"), fbic),
        F.when(F.col("needed"), F.concat(F.lit(":56A:"), F.col("intermediary"))),
        F.concat(F.lit(":57A:"), tbic),
        F.concat(F.lit(":59:/"), to_acct),
        _text(F.col("to_bank_name")),
        street(tid, "to-street"),
        location(F.col("to_country"), places, names),
        F.concat(F.lit(":70:"), F.col("_narrative")),
        F.concat(F.lit(":72:/INS/"), fbic),
        F.lit("}"),
        trailer(tid),
    ]
    return d.withColumn("mt103", F.concat_ws("\n", *lines)).drop(
        "_narrative", "needed", "intermediary", "from_cc", "to_cc", "cross_border", "charges"
    )


def render_messages(df: DataFrame, narrative: str = "standard", **lookups) -> DataFrame:
    """Export payments as ``transaction_id, mt103`` (one message per row)."""
    return render_columns(df, narrative, **lookups).select("transaction_id", "mt103")
