"""Helpers to run per-document Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows that are Python objects at once, on the way in and out: whole texts take several
# times their size as strings.
IN_ROWS, OUT_ROWS = 500, 2_000
# Most rows of an Arrow batch, which the executor and its worker both hold.
BATCH_ROWS, BATCH_SETTING = 2_000, "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """``rows`` turns an iterator over the tuples of one partition into output tuples.

    Columns are taken and returned by position.  Input and output move in Arrow
    batches, so a partition is never held as a whole.  Where the session allows batches
    of more than ``BATCH_ROWS`` rows, its setting is lowered to that.
    """

    def columns(part: Iterator[tuple]) -> Iterator[tuple]:
        ready: list[tuple] = []
        for row in rows(part):
            ready.append(row)
            if len(ready) >= OUT_ROWS:
                yield tuple(zip(*ready))
                ready = []
        if ready:
            yield tuple(zip(*ready))

    return map_columns(df, columns, schema)


def map_columns(df: DataFrame, columns: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """As :func:`map_rows`, but the output comes as tuples of equally long columns: lists, numpy or Arrow arrays.

    This spares a Python object for each of many small rows.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(BATCH_SETTING, BATCH_ROWS)
    out = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in columns(_tuples(batches)):
            whole = _batch(found, arrow)
            for start in range(0, whole.num_rows, OUT_ROWS):
                yield whole.slice(start, OUT_ROWS)
        pa.default_memory_pool().release_unused()  # the worker lives on, idle or with other work

    return df.mapInArrow(run, out)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, IN_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, IN_ROWS).columns))


def _batch(columns: tuple, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
