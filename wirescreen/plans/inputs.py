"""Shared inputs of the jobs: stored tables of a data folder, loaded and shaped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirescreen import schemas
from wirescreen.functions.plan import spread
from wirescreen.sources import banks as bank_source
from wirescreen.sources import events as event_source
from wirescreen.sources import tables


def payments(spark: SparkSession, data_dir: str, balanced: bool = False) -> DataFrame:
    """The payment ledger; ``balanced`` spreads a low-split scan over all cores."""
    df = tables.read_payments(spark, data_dir)
    return spread(df) if balanced else df


def raw_events(spark: SparkSession, data_dir: str, balanced: bool = True) -> DataFrame:
    """Raw topic records; spread over all cores by default, since every consumer
    parses each record."""
    df = tables.read_raw_events(spark, data_dir)
    return spread(df) if balanced else df


def decoded_events(spark: SparkSession, data_dir: str, keep=("event_offset",), with_scale: bool = False) -> DataFrame:
    return event_source.decode_events(raw_events(spark, data_dir), keep, with_scale)


def banks(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_source.load_banks(tables.read_bank_directory(spark, data_dir))


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_screening_rules(spark, data_dir)


def as_timestamp(value: dt.datetime | str | Column | None) -> Column | None:
    """A zone-less timestamp literal from a datetime, ISO text or Column."""
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def now_column(now: dt.datetime | str | Column | None) -> Column:
    """The processing time to stamp on output rows; the local clock by default."""
    return as_timestamp(now) if now is not None else F.localtimestamp()


PAYMENT_COLUMNS = schemas.PAYMENT_COLUMNS
