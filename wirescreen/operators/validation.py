"""MT103 message validation as a data-quality job over a table of messages.

Each check is a Spark expression returning its exact failure reason, or null when
the message passes.  :func:`validate_messages` evaluates them in a fixed order in
one projection (``CASE WHEN`` short-circuits at the first failure), so a table of
any size is validated in a single pass with no shuffle and no Python.

Only the message text is inspected; payment columns never influence a verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen.functions.plan import computed_once, divided
from wirescreen.functions.text import (
    blank,
    cut_at_next_field,
    field_after,
    jtrim,
    ltrim_controls,
    strip_whitespace,
)
from wirescreen.sources import events as EV

VALID = "Valid"
BIC_TAGS = (":52A:", ":57A:")
MANDATORY_TAGS = (":20:", ":23B:", ":32A:")

_HEADER_1 = r"\{1:F01[A-Z]{11}[0-9]\}"
_HEADER_2 = r"\{2:I103[A-Z]{11}[0-9][A-Z]\}"
_DIGIT_HEADER_1 = r"\{1:F01[A-Z0-9]{11}[0-9]\}"
_DIGIT_HEADER_2 = r"\{2:I103[A-Z0-9]{11}[0-9][A-Z]\}"
_TRAILER = r"\{5:\{MAC:[A-F0-9]+\}\{CHK:[A-F0-9]+\}\}\z"
# A line that, after stripping leading characters up to U+0020 (other than the
# line break itself), starts with ':', two digits, an optional letter and ';'.
_SEMICOLON_TAG = r"(?:\A|\n)[\x00-\x09\x0B-\x20]*:[0-9]{2}[A-Z]?;"
_BIC_FORMAT = r"\A[A-Z]{6}[A-Z0-9]{2}([A-Z0-9]{3})?\z"
_AMOUNT_FORMAT = r"\A[0-9]+([,.][0-9]{1,2})?\z"


def _clean(text: Column) -> Column:
    return strip_whitespace(text)


def envelope_reason(text: Column, clean: Column | None = None) -> Column:
    """Blank message, or one of the five blocks missing."""
    clean = _clean(text) if clean is None else clean
    blocks_ok = (
        clean.startswith("{1:")
        & clean.contains("{2:")
        & clean.contains("{3:")
        & clean.contains("{4:")
        & clean.contains("{5:")
        & clean.endswith("}")
    )
    return F.when(blank(text), F.lit("Content is null or blank")).when(
        ~blocks_ok, F.lit("Missing required MT103 structure blocks")
    )


def header_reason(clean: Column, allow_digit_bics: bool = False) -> Column:
    """Sender (block 1) and receiver (block 2) headers need 11 letters plus a digit.

    A legal BIC with a digit in its location code fails unless ``allow_digit_bics``.
    """
    h1, h2 = (_DIGIT_HEADER_1, _DIGIT_HEADER_2) if allow_digit_bics else (_HEADER_1, _HEADER_2)
    return F.when(~clean.rlike(h1), F.lit("Invalid header block 1 format")).when(
        ~clean.rlike(h2), F.lit("Invalid header block 2 format")
    )


def mandatory_reason(text: Column) -> Column:
    """The first of :20:, :23B:, :32A: absent from the raw text."""
    out = None
    for tag in MANDATORY_TAGS:
        cond, reason = ~text.contains(tag), F.lit(f"Missing mandatory field: {tag}")
        out = F.when(cond, reason) if out is None else out.when(cond, reason)
    return out


def trailer_reason(clean: Column) -> Column:
    """Trailer must end the message as {5:{MAC:<hex>}{CHK:<hex>}}; no checksum is verified."""
    return F.when(~clean.rlike(_TRAILER), F.lit("Invalid trailer block 5 format"))


def structure_reason(text: Column) -> Column:
    """Double colons anywhere, or a tag closed by a semicolon."""
    return F.when(text.contains("::"), F.lit("Invalid field structure: double colons found")).when(
        text.rlike(_SEMICOLON_TAG), F.lit("Invalid field structure: semicolon instead of colon")
    )


def bic_value(text: Column, tag: str) -> Column:
    """The BIC a field holds: text after the tag up to the next field, first line, trimmed."""
    after = cut_at_next_field(field_after(text, tag))
    return jtrim(F.substring_index(jtrim(after), "\n", 1))


def bic_reason(text: Column, bics: dict[str, Column] | None = None) -> Column:
    """BICs in :52A: then :57A:; over 11 characters, or 8-11 and malformed, fails."""
    out = None
    for tag in BIC_TAGS:
        bic = bic_value(text, tag) if bics is None else bics[tag]
        n = F.length(bic)
        too_long = n > 11
        bad = (n >= 8) & ~bic.rlike(_BIC_FORMAT)
        r_long = F.concat(F.lit(f"Invalid BIC in field {tag}: BIC length invalid: "), bic)
        r_bad = F.concat(F.lit(f"Invalid BIC in field {tag}: BIC format invalid: "), bic)
        out = (F.when(too_long, r_long) if out is None else out.when(too_long, r_long)).when(bad, r_bad)
    return out


def value_field(text: Column) -> Column:
    """f32: the text after the first :32A:, trimmed, cut before the next field.

    Trimming the whole rest of the message and then cutting equals trimming the
    start, cutting, and trimming the end only when nothing was cut (a field
    separator contains ':', so it never lies in trailing whitespace); this way
    the end of a long message is not scanned.
    """
    rest = ltrim_controls(field_after(text, ":32A:"))
    pos = F.instr(rest, "\n:")
    return F.when(pos > 1, F.substring(rest, 1, pos - 1)).otherwise(jtrim(rest))


def date_reason(f32: Column) -> Column:
    """Value date: six digits with month 01-12 and day 01-31 (calendar not checked)."""
    month = F.substring(f32, 3, 2).try_cast("int")
    day = F.substring(f32, 5, 2).try_cast("int")
    return (
        F.when(F.length(f32) < 6, F.lit("Date field too short in :32A:"))
        .when(~F.substring(f32, 1, 6).rlike(r"\A[0-9]{6}\z"), F.lit("Invalid date format in :32A:"))
        .when(
            ~month.between(1, 12) | ~day.between(1, 31),
            F.lit("Invalid date values in :32A:"),
        )
    )


def amount_reason(f32: Column) -> Column:
    """Amount after date and currency: digits with an optional 1-2 place fraction,
    after dropping every character other than digits, ',', '.' and '-'."""
    amt = jtrim(F.substring(f32, 10, 1 << 30))
    cleaned = F.regexp_replace(amt, r"[^0-9,.\-]", "")
    return (
        F.when(F.length(f32) <= 9, F.lit("Amount field too short in :32A:"))
        .when(amt == "", F.lit("Empty amount in :32A:"))
        .when(~cleaned.rlike(_AMOUNT_FORMAT), F.concat(F.lit("Invalid amount format: "), amt))
    )


def _with_clean(df: DataFrame, text_col: str) -> DataFrame:
    # A separate projection: the optimizer keeps a costly expression used many
    # times in its own projection rather than inlining copies of it.
    return df.withColumn("_clean", _clean(F.col(text_col)))


def _failures(df: DataFrame, reason: Column, keep: tuple[str, ...]) -> DataFrame:
    # explode(array_compact(...)) keeps failing rows without a Filter node, so the
    # reason is computed once instead of once in a pushed-down filter and again
    # in the projection.
    return df.select(*keep, F.explode(F.array_compact(F.array(reason))).alias("reason"))


def _non_null(df: DataFrame, text_col: str) -> DataFrame:
    return df.where(F.col(text_col).isNotNull())


def check_envelope(df: DataFrame, text_col: str = "mt103", keep: tuple[str, ...] = ("event_offset",)) -> DataFrame:
    """Messages that are blank or miss one of the five blocks, with the reason."""
    d = _with_clean(df, text_col)
    return _failures(d, envelope_reason(F.col(text_col), F.col("_clean")), keep)


def check_headers(df, text_col="mt103", keep=("event_offset",), allow_digit_bics=False) -> DataFrame:
    """Non-null messages whose block 1 or block 2 header is malformed."""
    d = _with_clean(_non_null(df, text_col), text_col)
    return _failures(d, header_reason(F.col("_clean"), allow_digit_bics), keep)


def check_mandatory_fields(df, text_col="mt103", keep=("event_offset",)) -> DataFrame:
    """Non-null messages lacking :20:, :23B: or :32A: (first missing tag reported)."""
    return _failures(_non_null(df, text_col), mandatory_reason(F.col(text_col)), keep)


def check_trailer(df, text_col="mt103", keep=("event_offset",)) -> DataFrame:
    """Non-null messages whose trailer lacks the MAC and checksum shape."""
    d = _with_clean(_non_null(df, text_col), text_col)
    return _failures(d, trailer_reason(F.col("_clean")), keep)


def check_field_structure(df, text_col="mt103", keep=("event_offset",)) -> DataFrame:
    """Non-null messages with double colons or a semicolon closing a tag."""
    return _failures(_non_null(df, text_col), structure_reason(F.col(text_col)), keep)


def _bic_col(tag: str) -> str:
    return "_bic" + tag.strip(":")


def check_bics(df, text_col="mt103", keep=("event_offset",)) -> DataFrame:
    """Non-null messages with a malformed BIC in :52A: or :57A:."""
    d = computed_once(_non_null(df, text_col), **{_bic_col(t): bic_value(F.col(text_col), t) for t in BIC_TAGS})
    return _failures(d, bic_reason(F.col(text_col), {t: F.col(_bic_col(t)) for t in BIC_TAGS}), keep)


def _with_f32(df: DataFrame, text_col: str) -> DataFrame:
    d = df.where(F.col(text_col).isNotNull() & F.col(text_col).contains(":32A:"))
    return d.withColumn("_f32", value_field(F.col(text_col)))


def check_value_date(df, text_col="mt103", keep=("event_offset",)) -> DataFrame:
    """Messages with :32A: whose value date is short, non-numeric or implausible."""
    return _failures(_with_f32(df, text_col), date_reason(F.col("_f32")), keep)


def check_amount(df, text_col="mt103", keep=("event_offset",)) -> DataFrame:
    """Messages with :32A: whose amount is short, empty or malformed."""
    return _failures(_with_f32(df, text_col), amount_reason(F.col("_f32")), keep)


def verdict(
    text: Column, clean: Column, f32: Column, allow_digit_bics: bool = False, bics: dict[str, Column] | None = None
) -> Column:
    """The reason of the first failing check, in the fixed order, else 'Valid'."""
    has_text = text.isNotNull()
    has_32a = F.coalesce(text.contains(":32A:"), F.lit(False))
    return F.coalesce(
        envelope_reason(text, clean),
        F.when(has_text, header_reason(clean, allow_digit_bics)),
        F.when(has_text, mandatory_reason(text)),
        F.when(has_text, trailer_reason(clean)),
        F.when(has_text, structure_reason(text)),
        F.when(has_text, bic_reason(text, bics)),
        F.when(has_32a, date_reason(f32)),
        F.when(has_32a, amount_reason(f32)),
        F.lit(VALID),
    )


def _message_parts(df: DataFrame, text_col: str) -> tuple[DataFrame, list[str]]:
    """Add the intermediate columns the checks share, each evaluated once.

    First the whitespace-free text and the text after each tag, then the values
    cut from them, so no long substring is rebuilt inside another expression.
    """
    text = F.col(text_col)
    first = {"_clean": _clean(text), "_rest32": ltrim_controls(field_after(text, ":32A:"))}
    first.update({f"_after{t.strip(':')}": field_after(text, t) for t in BIC_TAGS})
    d = computed_once(df, **first)
    pos = F.instr(F.col("_rest32"), "\n:")
    second = {"_f32": F.when(pos > 1, F.substring(F.col("_rest32"), 1, pos - 1)).otherwise(jtrim(F.col("_rest32")))}
    for t in BIC_TAGS:
        cut = cut_at_next_field(F.col(f"_after{t.strip(':')}"))
        second[_bic_col(t)] = jtrim(F.substring_index(jtrim(cut), "\n", 1))
    d = computed_once(d, **second)
    return d, [*first, *second]


def validate_messages(df: DataFrame, text_col: str = "mt103", allow_digit_bics: bool = False) -> DataFrame:
    """Add ``validation_reason`` (first failure's exact text, or 'Valid') and
    ``is_valid`` to every row.  No row is dropped and nothing is shuffled."""
    text = F.col(text_col)
    d, parts = _message_parts(df, text_col)
    bics = {tag: F.col(_bic_col(tag)) for tag in BIC_TAGS}
    reason = verdict(text, F.col("_clean"), F.col("_f32"), allow_digit_bics, bics)
    out = computed_once(d, validation_reason=reason).drop(*parts)
    return out.withColumn("is_valid", F.col("validation_reason") == F.lit(VALID))


def non_blank_id(col: Column) -> Column:
    """True when a transaction id is present and not blank after trimming."""
    return col.isNotNull() & (jtrim(col) != "")


def route_valid(validated: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Valid messages with a non-blank transaction id, to forward unchanged."""
    return validated.where(F.col("is_valid") & non_blank_id(F.col(id_col)))


def judged_records(raw: DataFrame) -> DataFrame:
    """Every topic record, parsed and checked in one pass: its payment, message, verdict and
    whether it is ``forwarded``, or why it doesn't decode and the record as it is.

    For :func:`by_decoding`; persist it if both halves are written.
    """
    parsed = EV.parse_events(divided(raw))
    aside = F.col("decode_error").isNotNull()
    records = [F.when(aside, F.col(c)).alias(c) for c in ("event_key", "event_value")]
    judged = validate_messages(parsed.select("event_offset", "decode_error", *records, *EV.decoded_columns()))
    return judged.withColumn("forwarded", F.col("is_valid") & non_blank_id(F.col("transaction_id")))


def by_decoding(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(validated, quarantined) from :func:`judged_records`."""
    records = ("event_key", "event_value")
    validated = judged.where(F.col("decode_error").isNull()).drop("decode_error", *records)
    quarantined = judged.where(F.col("decode_error").isNotNull()).select("event_offset", *records, F.col("decode_error").alias("reason"))
    return validated, quarantined
