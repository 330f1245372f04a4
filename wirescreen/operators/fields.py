"""Typed fields of MT103 messages: parsing them, comparing them with payments, and writing them as ISO 20022.

All of it is built-in expressions over one row, so messages are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen import constants as C
from wirescreen.functions.plan import computed_once
from wirescreen.functions.text import blank, jtrim
from wirescreen.operators.enrich import with_iban_check
from wirescreen.schemas import AMOUNT_TYPE
from wirescreen.sources.banks import bic_key

# A line that begins with a tag, or that closes the message's text block.
_NEXT = r"\n:[0-9]{2}[A-Z]?:|\n-?\}|\z"
PARSED = (
    "reference", "value_date", "currency", "amount", "charges", "sender_account", "sender_bic", "receiver_bic", "receiver_account", "remittance",
)


def _present(value: Column) -> Column:
    return F.when(value != "", value)


def field_value(text: Column, tag: str) -> Column:
    """The trimmed value of the first field ``tag`` of a message; null if absent or empty.

    A field begins at a line that starts with its tag and ends before the next line with a tag, a line that
    closes the block, or at the end of the text.
    """
    return _present(jtrim(F.regexp_extract(text, rf"(?s)(?:\A|\n):{tag}:(.*?)(?:{_NEXT})", 1)))


def _account(party: Column) -> Column:
    """The account in the first line of a party field, after a slash."""
    return F.when(party.startswith("/"), _present(jtrim(F.substring_index(F.substring(party, 2, 1 << 30), "\n", 1))))


def parse_messages(df: DataFrame, text_col: str = "mt103") -> DataFrame:
    """Add the fields of each message: ``PARSED``, null where missing or malformed.

    Value date, currency and amount come from field 32A.  The date must exist, the currency have three letters, and the
    amount digits with at most two decimals after a comma or point.
    """
    text, digits = F.col(text_col), F.substring("_32A", 1, 6)
    date = F.concat(F.lit("20"), F.substring(digits, 1, 2), F.lit("-"), F.substring(digits, 3, 2), F.lit("-"), F.substring(digits, 5, 2))
    code, rest = F.substring("_32A", 7, 3), jtrim(F.substring(F.col("_32A"), 10, 1 << 30))
    letters = code.rlike(r"\A[A-Za-z]{3}\z")
    number = F.when(letters & rest.rlike(r"\A[0-9]+([,.][0-9]{1,2})?\z"), F.translate(rest, ",", ".").try_cast(AMOUNT_TYPE))
    tags = {"_32A": "32A", "_50K": "50K", "_59": "59", "reference": "20", "charges": "71A", "sender_bic": "52A", "receiver_bic": "57A", "remittance": "70"}
    found = computed_once(df.drop(*PARSED), **{name: field_value(text, tag) for name, tag in tags.items()})
    return found.select(
        *[c for c in df.columns if c not in PARSED], "reference",
        F.when(digits.rlike(r"\A[0-9]{6}\z"), date.try_cast("date")).alias("value_date"),
        F.when(letters, code).alias("currency"), number.alias("amount"), "charges",
        _account(F.col("_50K")).alias("sender_account"), "sender_bic", "receiver_bic", _account(F.col("_59")).alias("receiver_account"), "remittance",
    )


def _known(value: Column) -> Column:
    """The value, unless it is blank or says that there is none."""
    return F.when(~blank(value) & (value != C.NO_IBAN), value)


def message_mismatches(decoded: DataFrame) -> DataFrame:
    """One row per field in which a message differs from the payment it travels with.

    ``decoded`` has ``event_offset``, the payment columns and ``mt103``.  BICs are compared by their match key, currencies
    without regard to case, and accounts with the payment's account number and IBAN, one of which must be equal.  What is missing
    on one side is no mismatch.
    """
    payment = {f"_{c}": F.col(c) for c in ("amount", "currency", "ts")}
    both = parse_messages(decoded.withColumns(payment))
    same = lambda x: x

    def compare(field: str, own: Column, key=same) -> Column:
        said = F.col(field)
        return _difference(field, said, own, key(said) != key(own))

    def account(field: str, number: str, iban: str) -> Column:
        said, number, iban = _known(F.col(field)), _known(F.col(number)), _known(F.col(iban))
        either = F.coalesce(said == number, F.lit(False)) | F.coalesce(said == iban, F.lit(False))
        return _difference(field, said, number, said.isNotNull() & F.coalesce(number, iban).isNotNull() & ~either)

    fields = [
        compare("amount", F.col("_amount")), compare("currency", _known(F.col("_currency")), F.upper), compare("value_date", F.to_date("_ts")),
        compare("sender_bic", _known(F.col("from_bic")), bic_key), compare("receiver_bic", _known(F.col("to_bic")), bic_key),
        account("sender_account", "from_account", "from_iban"), account("receiver_account", "to_account", "to_iban"),
    ]
    return both.select("event_offset", "transaction_id", F.inline(F.array_compact(F.array(*fields))))


def _difference(field: str, said: Column, own: Column, differs: Column) -> Column:
    text = F.struct(F.lit(field).alias("field"), said.cast("string").alias("message_value"), own.cast("string").alias("payment_value"))
    return F.when(differs, text)


# ------------------------------------------------------------------ ISO 20022

NAMESPACE = "urn:iso:std:iso:20022:tech:xsd:pacs.008.001.08"
NEEDED = ("reference", "value_date", "currency", "amount", "sender_bic", "receiver_bic")
# Who bears the charges, by the message's code; shared for any other.
CHARGES = {"OUR": "DEBT", "BEN": "CRED"}
LINE = 140  # characters of one piece of remittance text
_FORBIDDEN = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def missing_field() -> Column:
    """Why a parsed message can't be written as a document; null if it can."""
    reason = F.lit(None).cast("string")
    for c in reversed(NEEDED):
        reason = F.when(F.col(c).isNull(), "missing_" + c).otherwise(reason)
    return reason


def _escaped(text: Column) -> Column:
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\r", "&#13;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def _allowed(text: Column) -> Column:
    return F.regexp_replace(text, _FORBIDDEN, "")


def _element(name: str, *inner: Column | str) -> Column:
    return F.concat(F.lit(f"<{name}>"), *[F.lit(x) if isinstance(x, str) else x for x in inner], F.lit(f"</{name.split(' ')[0]}>"))


def _text(name: str, value: Column) -> Column:
    return _element(name, _escaped(_allowed(value.cast("string"))))


def credit_transfers(parsed: DataFrame) -> DataFrame:
    """``(event_offset, document)``: a pacs.008 document per parsed message that has all ``NEEDED`` fields."""
    checked = with_iban_check(with_iban_check(parsed, "sender_account", "_sender_iban"), "receiver_account", "_receiver_iban")
    none = F.lit("")

    def account(name: str, value: str, is_iban: str) -> Column:
        number = F.when(F.col(is_iban), _text("IBAN", F.col(value))).otherwise(_element("Othr", _text("Id", F.col(value))))
        return F.coalesce(_element(name, _element("Id", number)), none)

    agent = lambda name, bic: _element(name, _element("FinInstnId", _text("BICFI", F.col(bic))))
    said = _allowed(F.coalesce("remittance", none))
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.length(said) - 1) / LINE).cast("int")), lambda i: _element("Ustrd", _escaped(F.substring(said, i * LINE + 1, F.lit(LINE)))))
    bearer = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in CHARGES.items() for x in pair]), F.coalesce("charges", none)), F.lit("SHAR"))
    amount = F.concat(F.lit('<IntrBkSttlmAmt Ccy="'), F.upper("currency"), F.lit('">'), F.col("amount").cast("string"), F.lit("</IntrBkSttlmAmt>"))
    header = _element(
        "GrpHdr", _text("MsgId", F.col("event_offset")), _element("CreDtTm", F.col("value_date").cast("string"), "T00:00:00"),
        "<NbOfTxs>1</NbOfTxs><SttlmInf><SttlmMtd>INDA</SttlmMtd></SttlmInf>",
    )
    transfer = _element(
        "CdtTrfTxInf", _element("PmtId", _text("EndToEndId", F.col("reference"))), amount, _text("IntrBkSttlmDt", F.col("value_date")),
        _element("ChrgBr", bearer), "<Dbtr/>", account("DbtrAcct", "sender_account", "_sender_iban"), agent("DbtrAgt", "sender_bic"),
        agent("CdtrAgt", "receiver_bic"), "<Cdtr/>", account("CdtrAcct", "receiver_account", "_receiver_iban"),
        F.when(F.length(said) > 0, _element("RmtInf", F.array_join(pieces, ""))).otherwise(none),
    )
    document = F.concat(F.lit(f'<?xml version="1.0" encoding="UTF-8"?><Document xmlns="{NAMESPACE}">'), _element("FIToFICstmrCdtTrf", header, transfer), F.lit("</Document>"))
    return checked.select("event_offset", document.alias("document"))
