"""Reading the stored tables of a data folder with fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wirescreen import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "wire_payments": schemas.LEDGER_SCHEMA,
    "wire_events": schemas.RAW_EVENT_SCHEMA,
    "bank_directory": schemas.BANK_DIRECTORY_SCHEMA,
    "screening_rules": schemas.SCREENING_RULES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` under its declared schema.

    Declaring the schema skips footer-based inference and keeps the column types
    stable across files; Catalyst still prunes columns and pushes filters into
    the scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment ledger as the producer wrote it (one row per emitted payment)."""
    return read_table(spark, data_dir, "wire_payments")


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the incoming payment topic, unchanged and undecoded."""
    return read_table(spark, data_dir, "wire_events")


def read_bank_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_directory")


def read_screening_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screening_rules")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = 256) -> DataFrame:
    """Read a stored table as a stream from its first file onwards (file source).

    A table stored as a folder of files is streamed as is; a table stored as a
    single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
