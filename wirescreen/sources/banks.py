"""The bank directory: loading raw rows and building a unique BIC-keyed dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirescreen.functions.text import jtrim

DIRECTORY_COLUMNS = (
    "bic", "country", "country_name", "bank_name", "routing_number",
    "currency", "iban_prefix", "iban_length",
)


def _loaded(raw: DataFrame) -> DataFrame:
    t = {c: jtrim(F.col(c)) for c in DIRECTORY_COLUMNS}
    prefix = F.when((t["iban_prefix"].isNull()) | (t["iban_prefix"] == ""), t["country"]).otherwise(
        t["iban_prefix"]
    )
    length = F.when(t["iban_length"].rlike(r"\A[0-9]+\z"), t["iban_length"].try_cast(T.IntegerType()))
    return raw.select(
        *[t[c].alias(c) for c in DIRECTORY_COLUMNS if c not in ("iban_prefix", "iban_length")],
        prefix.alias("iban_prefix"),
        length.alias("iban_length"),
    )


def load_banks(raw: DataFrame) -> DataFrame:
    """Clean directory rows: every field trimmed of characters up to U+0020,
    an empty IBAN prefix defaulted to the country, an empty or non-numeric IBAN
    length turned into null.  Rows without a BIC are left out (see
    :func:`banks_without_bic`); repeated rows stay repeated."""
    loaded = _loaded(raw)
    return loaded.where(F.col("bic").isNotNull() & (F.col("bic") != ""))


def banks_without_bic(raw: DataFrame) -> DataFrame:
    """Directory rows set aside by :func:`load_banks` because the BIC is blank."""
    loaded = _loaded(raw)
    return loaded.where(F.col("bic").isNull() | (F.col("bic") == "")).withColumn(
        "reason", F.lit("missing_bic")
    )


def read_bank_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a directory CSV file with a header line, every column as text.

    The columns are taken from the header (a file may omit ``iban_prefix`` or
    other columns; missing ones read as null), so a file with fewer columns
    than expected is not shifted.  Returns ``(rows, ragged)``: rows whose field
    count differs from the header are set aside in ``ragged`` with their text.
    """
    header = spark.read.text(path).limit(1).first()
    names = [h.strip().lower() for h in header.value.split(",")] if header else list(DIRECTORY_COLUMNS)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField("_corrupt", T.StringType())])
    df = (
        spark.read.option("header", True).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt").schema(schema).csv(path)
    )
    # Every column is read on both sides, so the field-count check sees the
    # whole row whatever columns a caller later selects.
    ragged = df.where(F.col("_corrupt").isNotNull()).select(*names, F.col("_corrupt").alias("line"))
    ok = df.where(F.col("_corrupt").isNull()).select(*names)
    rows = ok.select(*[(F.col(c) if c in names else F.lit(None).cast("string")).alias(c) for c in DIRECTORY_COLUMNS])
    return rows, ragged


def bic_key(bic: Column) -> Column:
    """Match key of a BIC: trimmed, upper-cased, with 'XXX' added to 8 characters."""
    k = F.upper(jtrim(bic))
    return F.when(F.length(k) == 8, F.concat(k, F.lit("XXX"))).otherwise(k)


def _agreed(c: str) -> Column:
    """The value every row of a group holds, else null."""
    return F.when(F.min(c) == F.max(c), F.min(c))


def bank_dimension(banks: DataFrame) -> DataFrame:
    """One row per BIC match key.

    A key whose directory rows disagree on bank name or country is ambiguous: its
    attributes are null, so a payment never picks one of two conflicting banks.
    Keys are unique, so a left join with this table never multiplies payments.
    """
    grouped = banks.groupBy(bic_key(F.col("bic")).alias("bic_key")).agg(
        F.size(F.collect_set(F.struct("bank_name", "country"))).alias("_variants"),
        F.min("bank_name").alias("bank_name"),
        F.min("country").alias("country"),
        _agreed("country_name").alias("country_name"),
        _agreed("currency").alias("currency"),
        _agreed("routing_number").alias("routing_number"),
        _agreed("iban_prefix").alias("iban_prefix"),
        _agreed("iban_length").alias("iban_length"),
    )
    unique = F.col("_variants") == 1
    return grouped.select(
        "bic_key",
        *[F.when(unique, F.col(c)).alias(c) for c in (
            "bank_name", "country", "country_name", "currency",
            "routing_number", "iban_prefix", "iban_length",
        )],
    )
