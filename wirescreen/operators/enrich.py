"""Enrichment of a payments table: banks, settlement currency, corridor,
intermediary routing, party locations and pseudonymous IBANs.

Dimensions are small and fixed-size (a bank directory, a few lookup maps).  Maps
are literal ``MapType`` columns; the bank dimension is joined by broadcast after
a row-count check, and its keys are unique, so a join never multiplies payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen import constants as C
from wirescreen.functions.joins import broadcast_if_small
from wirescreen.functions.plan import computed_once
from wirescreen.sources.banks import bank_dimension, bic_key


def _lit_map(d: dict[str, str]) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def _side(dim: DataFrame, prefix: str, cols: tuple[str, ...]) -> DataFrame:
    return dim.select(
        F.col("bic_key").alias(f"_{prefix}_key"), *[F.col(c).alias(f"{prefix}_bank_{c}") for c in cols]
    )


def join_banks(
    df: DataFrame,
    banks: DataFrame,
    cols: tuple[str, ...] = ("bank_name", "country"),
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left-join directory attributes ``cols`` for both parties, as
    ``from_bank_<col>`` and ``to_bank_<col>``.  ``banks`` is a loaded directory."""
    dim = bank_dimension(banks)
    dim = broadcast_if_small(dim) if max_broadcast_rows is None else broadcast_if_small(dim, max_broadcast_rows)
    out = df
    for side in ("from", "to"):
        s = _side(dim, side, cols)
        out = out.withColumn(f"_{side}_key", bic_key(F.col(f"{side}_bic")))
        out = out.join(s, on=f"_{side}_key", how="left").drop(f"_{side}_key")
    return out


def enrich_banks(df: DataFrame, banks: DataFrame) -> DataFrame:
    """Attach ``from_bank``, ``from_bank_country``, ``to_bank``, ``to_bank_country``.

    Null when the BIC is null, matches no directory row, or matches rows that
    disagree on name or country."""
    out = join_banks(df, banks, ("bank_name", "country"))
    return (
        out.withColumnRenamed("from_bank_bank_name", "from_bank")
        .withColumnRenamed("from_bank_country", "from_bank_country")
        .withColumnRenamed("to_bank_bank_name", "to_bank")
    )


def fill_bank_names(df: DataFrame, banks: DataFrame) -> DataFrame:
    """Fill missing ``from_bank_name``/``to_bank_name`` from the directory."""
    out = join_banks(df, banks, ("bank_name",))
    return out.withColumns(
        {
            "from_bank_name": F.coalesce(F.col("from_bank_name"), F.col("from_bank_bank_name")),
            "to_bank_name": F.coalesce(F.col("to_bank_name"), F.col("to_bank_bank_name")),
        }
    ).drop("from_bank_bank_name", "to_bank_bank_name")


def settlement_currency(
    df: DataFrame, banks: DataFrame, eur_countries=C.EUR_SETTLEMENT_COUNTRIES
) -> DataFrame:
    """``settlement``: EUR when both bank countries settle in euro, else USD when
    either is US, else the sending bank's directory currency."""
    out = join_banks(df, banks, ("country", "currency"))
    fc, tc = F.col("from_bank_country"), F.col("to_bank_country")
    eur = F.coalesce(fc.isin(list(eur_countries)) & tc.isin(list(eur_countries)), F.lit(False))
    usd = F.coalesce(fc == "US", F.lit(False)) | F.coalesce(tc == "US", F.lit(False))
    return out.withColumn(
        "settlement", F.when(eur, "EUR").when(usd, "USD").otherwise(F.col("from_bank_currency"))
    ).drop("to_bank_currency")


def bic_country(bic: Column) -> Column:
    """Characters 5-6 of a BIC as stored; null when shorter than 6."""
    return F.when(F.length(bic) >= 6, F.substring(bic, 5, 2))


def corridor_columns(df: DataFrame) -> DataFrame:
    """Add ``from_cc``, ``to_cc``, ``cross_border`` and ``charges``."""
    fcc = F.coalesce(F.col("from_country"), bic_country(F.col("from_bic")))
    tcc = F.coalesce(F.col("to_country"), bic_country(F.col("to_bic")))
    out = df.withColumn("from_cc", fcc).withColumn("to_cc", tcc)
    cross = F.coalesce(F.col("from_cc") != F.col("to_cc"), F.lit(False))
    return out.withColumn("cross_border", cross).withColumn(
        "charges", F.when(F.col("cross_border"), "SHA").otherwise("OUR")
    )


classify_corridor = corridor_columns


def route_intermediary(
    df: DataFrame, routes: dict[str, str] | None = None, fallback: str = C.INTERMEDIARY_FALLBACK
) -> DataFrame:
    """``needed`` when the two BIC countries differ (or a BIC is missing or short);
    ``intermediary`` by the receiving BIC's country, else ``fallback``."""
    routes = C.INTERMEDIARY_BANKS if routes is None else routes
    fb, tb = bic_country(F.col("from_bic")), bic_country(F.col("to_bic"))
    needed = fb.isNull() | tb.isNull() | (fb != tb)
    pick = F.coalesce(F.try_element_at(_lit_map(routes), tb), F.lit(fallback))
    return df.withColumn("needed", needed).withColumn("intermediary", F.when(needed, pick))


def location(code: Column, places: dict[str, str], names: dict[str, str]) -> Column:
    """'city, country' for a country code, else 'Financial District, <name>'."""
    name = F.coalesce(F.try_element_at(_lit_map(names), code), F.lit("Unknown Country"))
    return F.when(code.isNull(), F.lit("Unknown City, Unknown Country")).otherwise(
        F.coalesce(F.try_element_at(_lit_map(places), code), F.concat(F.lit("Financial District, "), name))
    )


def party_locations(df: DataFrame, places: dict[str, str] | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """Add ``from_location`` and ``to_location`` from the parties' country columns."""
    places = C.COUNTRY_CITIES if places is None else places
    names = C.COUNTRY_NAMES if names is None else names
    return df.withColumn("from_location", location(F.col("from_country"), places, names)).withColumn(
        "to_location", location(F.col("to_country"), places, names)
    )


# ------------------------------------------------------------------ IBANs

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letters_to_digits(s: Column) -> Column:
    """Replace each upper-case letter by its two-digit value (A=10 ... Z=35)."""
    for i, ch in enumerate(_LETTERS):
        s = F.replace(s, F.lit(ch), F.lit(str(10 + i)))
    return s


def mod97(digits: Column, width: int = 81) -> Column:
    """A digit string's value modulo 97, exactly.

    The string is folded in 9-digit chunks, which keeps every intermediate value
    inside a long.  Up to ``width`` digits the steps are written out and stay in
    generated code; a longer string is folded over its own length.
    """
    padded = F.lpad(digits, width, "0")
    r = F.lit(0).cast("long")
    for k in range(0, width, 9):
        chunk = F.substring(padded, k + 1, 9).cast("long")
        r = (r * F.lit(1_000_000_000) + chunk) % F.lit(97)
    steps = F.ceil(F.length(digits) / 9).cast("int")
    whole = F.lpad(digits, steps * 9, "0")
    fold = F.aggregate(
        F.sequence(F.lit(0), steps - 1),
        F.lit(0).cast("long"),
        lambda acc, k: (acc * 1_000_000_000 + F.substring(whole, k * 9 + 1, F.lit(9)).cast("long")) % 97,
    )
    return F.when(F.length(digits) <= width, r).otherwise(fold)


def java_string_hash(s: Column) -> Column:
    """Java's 32-bit ``String.hashCode`` (sum of UTF-16 units × 31^k, wrapping), signed.

    A fold over the UTF-16 code units, read as big-endian byte pairs.  It runs
    once per distinct account, not per payment.
    """
    hexs = F.hex(F.encode(s, "UTF-16BE"))
    n_units = F.length(hexs) / 4
    idx = F.sequence(F.lit(0), (n_units - 1).cast("int"))
    folded = F.aggregate(
        idx,
        F.lit(0).cast("long"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(F.substring(hexs, i * 4 + 1, 4), 16, 10).cast("long"), F.lit(4294967296)
        ),
    )
    h = F.when(n_units == 0, F.lit(0).cast("long")).otherwise(folded)
    # Unsigned to signed 32-bit, referencing the hash once.
    return F.pmod(h + F.lit(2147483648), F.lit(4294967296)) - F.lit(2147483648)


def iban_parts(account: Column, code_digits: Column, prefix: Column, iban_length: Column) -> dict[str, Column]:
    """Bank code, account part and the digit string whose mod-97 gives the check.

    Expects the column ``_account_hash`` (:func:`java_string_hash` of the account).
    """
    code = F.substring(code_digits, 1, 8)
    n0 = iban_length - 4 - F.length(code)
    n = F.when(n0 > 0, n0).otherwise(F.lit(10))
    h = F.abs(F.col("_account_hash"))
    part_num = F.when(n >= 10, h).otherwise(h % F.pow(F.lit(10), n).cast("long"))
    part = F.lpad(part_num.cast("string"), n.cast("int"), "0")
    return {"_code": code, "_part": part, "_check_digits": F.concat(code, part, letters_to_digits(prefix), F.lit("00"))}


def iban_from_parts(prefix: Column, iban_length: Column) -> Column:
    """The IBAN from the columns of :func:`iban_parts`, or the no-IBAN text."""
    check = F.lit(98) - mod97(F.col("_check_digits"))
    iban = F.concat(prefix, F.lpad(check.cast("string"), 2, "0"), F.col("_code"), F.col("_part"))
    return F.when(iban_length.isNull() | (iban_length == 0), F.lit(C.NO_IBAN)).otherwise(iban)


def with_iban(df: DataFrame, account: str, code_digits: Column, prefix: str, iban_length: str, out: str = "iban") -> DataFrame:
    """Add a deterministic IBAN with valid check digits (or the no-IBAN text)."""
    d = computed_once(df, _account_hash=java_string_hash(F.col(account)))
    parts = iban_parts(F.col(account), code_digits, F.col(prefix), F.col(iban_length))
    d = computed_once(d, **parts)
    d = d.withColumn(out, iban_from_parts(F.col(prefix), F.col(iban_length)))
    return d.drop(*parts, "_account_hash")


def assign_ibans(payments: DataFrame, banks: DataFrame) -> DataFrame:
    """Every distinct (account, bic) of the payments with a pseudonymous IBAN.

    The IBAN is null when the bank is unknown or ambiguous, and the no-IBAN text
    when the bank's IBAN length is null or 0.  Accounts are de-duplicated before
    the per-character hash fold, so that work scales with distinct accounts.
    """
    pairs = (
        payments.select(F.col("from_account").alias("account"), F.col("from_bic").alias("bic"))
        .unionByName(payments.select(F.col("to_account").alias("account"), F.col("to_bic").alias("bic")))
        .where(F.col("account").isNotNull() & F.col("bic").isNotNull())
        .distinct()
    )
    dim = broadcast_if_small(
        bank_dimension(banks).select("bic_key", "bank_name", "routing_number", "iban_prefix", "iban_length")
    )
    joined = pairs.withColumn("bic_key", bic_key(F.col("bic"))).join(dim, "bic_key", "left")
    digits = F.regexp_replace(F.coalesce(F.col("routing_number"), F.lit("")), r"[^0-9]", "")
    out = with_iban(joined, "account", digits, "iban_prefix", "iban_length", "_iban")
    return out.select("account", "bic", F.when(F.col("bank_name").isNotNull(), F.col("_iban")).alias("iban"))


def with_iban_check(df: DataFrame, iban: str, out: str = "iban_ok") -> DataFrame:
    """Add ``out``: the IBAN has the right shape (2 letters, 2 digits, 1-30
    letters or digits) and its rearranged digits are 1 modulo 97."""
    col = F.col(iban)
    shape = col.rlike(r"\A[A-Z]{2}[0-9]{2}[A-Z0-9]{1,30}\z")
    moved = F.concat(F.substring(col, 5, 64), F.substring(col, 1, 4))
    d = computed_once(df, _iban_digits=F.when(shape, letters_to_digits(moved)))
    ok = F.coalesce(shape & (mod97(F.col("_iban_digits")) == 1), F.lit(False))
    return d.withColumn(out, ok).drop("_iban_digits")
