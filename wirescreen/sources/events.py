"""The raw payment topic: reading records, decoding JSON values and quarantining junk.

A record value is parsed once into a VARIANT (``try_parse_json``), which keeps the
exact JSON type of every field.  That lets the decoder tell a JSON number from a
numeric-looking string, and a missing field from an explicit null, without a
second parse and without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirescreen import schemas
from wirescreen.functions.plan import computed_once
from wirescreen.sources import tables

# Quarantine reasons, checked in this order.
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_TRANSACTION = "missing_transaction"
BAD_FIELD = "bad_field"

_NUMERIC_VARIANT = r"\A(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"
# ISO local date-time: date, 'T', hours and minutes, optional seconds and 1-9 fraction digits.
_ISO_LOCAL_DATE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"
_PARSED = "_event"


def read_events(
    spark: SparkSession,
    source: str | dict,
    start: str = "earliest",
    streaming: bool = False,
) -> DataFrame:
    """Read raw topic records as ``event_offset, topic, topic_partition, event_key,
    event_value, received_at``.

    ``source`` is either a data folder holding ``wire_events.parquet`` (stored
    records, read as a table or as a file stream from the first file), or a dict
    of Kafka options (``{"kafka.bootstrap.servers": ..., "subscribe": ...}``) for
    a live topic.  For Kafka, ``start`` maps to ``startingOffsets`` ("earliest"
    for the raw topic, "latest" for the valid-payments topic).
    """
    if isinstance(source, dict):
        reader = spark.readStream if streaming else spark.read
        opts = {"startingOffsets": start, **source}
        if not streaming and start == "latest":
            opts["startingOffsets"] = "latest"
        raw = reader.format("kafka").options(**opts).load()
        return raw.select(
            F.col("offset").alias("event_offset"),
            "topic",
            F.col("partition").alias("topic_partition"),
            F.col("key").cast("string").alias("event_key"),
            F.col("value").cast("string").alias("event_value"),
            F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        )
    if streaming:
        return tables.stream_table(spark, source, "wire_events")
    return tables.read_raw_events(spark, source)


def _vget(path: str, type_: str) -> Column:
    """A field of the record's value, which is the first element of what was parsed."""
    return F.try_variant_get(F.col(_PARSED), path.replace("$", "$[0]", 1), type_)


def _present(path: str) -> Column:
    v = _vget(path, "variant")
    return v.isNotNull() & ~F.is_variant_null(v)


def _reason() -> Column:
    value = F.col("event_value")
    tx = _vget("$.transaction", "variant")
    amount = _vget("$.transaction.amount", "variant")
    stamp = _vget("$.transaction.timestamp", "variant")
    bad_amount = _present("$.transaction.amount") & (
        ~F.schema_of_variant(amount).rlike(_NUMERIC_VARIANT)
        | _vget("$.transaction.amount", "decimal(18,2)").isNull()
    )
    bad_stamp = _present("$.transaction.timestamp") & (
        (F.schema_of_variant(stamp) != F.lit("STRING"))
        | ~F.coalesce(_vget("$.transaction.timestamp", "string").rlike(_ISO_LOCAL_DATE_TIME), F.lit(False))
        | _vget("$.transaction.timestamp", "timestamp_ntz").isNull()
    )
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit(EMPTY))
        .when(~_whole() | ~value.rlike(r"\A[ \t\n\r]*\{"), F.lit(MALFORMED))
        .when(
            ~_present("$.transaction") | ~F.schema_of_variant(tx).startswith("OBJECT"),
            F.lit(MISSING_TRANSACTION),
        )
        .when(bad_amount | bad_stamp, F.lit(BAD_FIELD))
    )


def _whole() -> Column:
    """The value was one JSON text and nothing after it: its length follows as the second
    and last element."""
    size = F.try_variant_get(F.col(_PARSED), "$[1]", "int")
    more = F.try_variant_get(F.col(_PARSED), "$[2]", "variant")
    return F.coalesce((size == F.length("event_value")) & more.isNull(), F.lit(False))


def parse_events(raw: DataFrame) -> DataFrame:
    """Attach the parsed value and a ``decode_error`` reason (null when decodable).

    The result keeps every raw column, so it can be split into decoded rows and
    quarantined rows without reading or parsing the input twice.  The parser stops
    at the end of the first JSON text, so the value is parsed as an element of an array.
    An object may repeat a property: the last one counts, for which the session's
    ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = F.col("event_value")
    framed = F.concat(F.lit("["), value, F.lit(","), F.length(value).cast("string"), F.lit("]"))
    parsed = computed_once(raw, **{_PARSED: F.try_parse_json(framed)})
    return computed_once(parsed, decode_error=_reason())


# A JSON number following an "amount" key; a key is the only place where two
# unescaped quotes around a word are followed by a colon.
_AMOUNT_NUMBER = r'"amount"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)'


def amount_scale() -> Column:
    """The scale of the amount as written in the record: fraction digits minus
    the exponent (``999`` and ``9.99e2`` have scale 0, ``999.00`` scale 2).

    A parsed value keeps only the number, so the text is read from the raw value.
    The first number under an ``amount`` key is used only if it equals the
    transaction's amount; otherwise (another property named ``amount`` comes
    first) the scale is null.
    """
    text = F.regexp_extract(F.col("event_value"), _AMOUNT_NUMBER, 1)
    frac = F.length(F.regexp_extract(text, r"\.([0-9]+)", 1))
    exp = F.coalesce(F.regexp_extract(text, r"[eE]([-+]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    same = text.try_cast("decimal(38,10)") == _vget("$.transaction.amount", "decimal(38,10)")
    return F.when((text != "") & F.coalesce(same, F.lit(False)), frac - exp)


def decoded_columns(with_scale: bool = False) -> list[Column]:
    """The payment fields and the message of a record from :func:`parse_events`."""
    cols = [
        _vget(f"$.transaction.{wire}", t.simpleString()).alias(name)
        for name, wire, t in schemas.PAYMENT_FIELDS
    ]
    cols.append(_vget("$.mt103Content", "string").alias("mt103"))
    return cols + [amount_scale().alias("amount_scale")] if with_scale else cols


def decode_events(raw: DataFrame, keep: tuple[str, ...] = ("event_offset",), with_scale: bool = False) -> DataFrame:
    """Typed flat payment rows, one per decodable record (redeliveries kept).

    Unknown properties are ignored; amounts become DECIMAL(18,2) rounded half-up,
    timestamps TIMESTAMP_NTZ cut to microseconds, and strings keep their exact
    text with JSON escapes resolved.  ``keep`` names raw columns carried along.
    ``with_scale`` adds ``amount_scale``, the written scale of the amount (see
    :func:`amount_scale`), for screening that tells 999 from 999.00.
    """
    parsed = parse_events(raw)
    return parsed.where(F.col("decode_error").isNull()).select(*keep, *decoded_columns(with_scale))


def quarantine_events(raw: DataFrame) -> DataFrame:
    """Records that do not decode, unchanged, with the first reason that applies.

    Decodable plus quarantined records are exactly the input records.
    """
    parsed = parse_events(raw)
    return parsed.where(F.col("decode_error").isNotNull()).select(
        "event_offset", "event_key", "event_value", F.col("decode_error").alias("reason")
    )


def split_events(raw: DataFrame, keep: tuple[str, ...] = ("event_offset",)) -> tuple[DataFrame, DataFrame]:
    """(decoded, quarantined) from one parse; persist ``raw`` or the parse first
    when both halves are written, so the value is parsed once."""
    parsed = parse_events(raw)
    decoded = parsed.where(F.col("decode_error").isNull()).select(*keep, *decoded_columns())
    quarantined = parsed.where(F.col("decode_error").isNotNull()).select(
        "event_offset", "event_key", "event_value", F.col("decode_error").alias("reason")
    )
    return decoded, quarantined


def encode_events(df: DataFrame, text_col: str = "mt103") -> DataFrame:
    """Keyed JSON events: ``key`` is the transaction id; ``value`` holds a
    ``transaction`` object of the fifteen payment fields under their camelCase
    names and ``mt103Content``.  Timestamps keep microseconds."""
    tx = F.struct(*[F.col(name).alias(wire) for name, wire, _ in schemas.PAYMENT_FIELDS])
    value = F.to_json(
        F.struct(tx.alias("transaction"), F.col(text_col).alias("mt103Content")),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    return df.withColumn("key", F.col("transaction_id")).withColumn("value", value)
