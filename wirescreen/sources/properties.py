"""Which JSON properties the records of a topic hold, known to the decoder or not."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirescreen import schemas

KNOWN = ["/transaction", "/mt103Content", *(f"/transaction/{wire}" for _, wire, _ in schemas.PAYMENT_FIELDS)]
FLUSH = 100_000  # properties that a task counts before it passes them on


class Properties(list):
    """An object's names and values, repeated names included."""


def _refused(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _type(value: object) -> str:
    if value is None:
        return "null"
    for kind, name in ((Properties, "object"), (list, "array"), (str, "string"), (bool, "boolean")):
        if isinstance(value, kind):
            return name
    return "number"


def properties_of(text: str | None) -> set[tuple[str, str]]:
    """``(JSON Pointer, type)`` of every property of an object, at any depth but not in arrays.

    Text that isn't a JSON object has none.
    """
    try:  # numbers may have any number of digits, and only their type matters
        value = json.loads(text or "", object_pairs_hook=Properties, parse_constant=_refused, parse_int=len, parse_float=len)
    except (ValueError, RecursionError):
        return set()
    found, todo = set(), [("", value)] if isinstance(value, Properties) else []
    while todo:
        above, inner = todo.pop()
        for name, child in inner:
            path = f"{above}/{name.replace('~', '~0').replace('/', '~1')}"
            found.add((path, _type(child)))
            if isinstance(child, Properties):
                todo.append((path, child))
    return found


def property_profile(raw: DataFrame) -> DataFrame:
    """``(path, json_type, records, first_offset, last_offset, known)`` of every property in the
    topic's values, with ``known`` for those that decoding reads.

    A record counts once for a property of one type, also where it repeats the name.  Tasks add up their own records, so
    only distinct properties are shuffled.
    """
    columns = ["path", "json_type", "records", "first_offset", "last_offset"]

    def batch(seen: dict) -> pa.RecordBatch:
        rows = [(path.encode("utf-8", "replace").decode(), kind, *counts) for (path, kind), counts in seen.items()]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], tuple[int, int, int]] = {}
        for part in batches:
            for offset, value in zip(*(c.to_pylist() for c in part.columns)):
                for found in properties_of(value):
                    n, first, last = seen.get(found, (0, offset, offset))
                    seen[found] = (n + 1, min(first, offset), max(last, offset))
                if len(seen) > FLUSH:
                    yield batch(seen)
                    seen = {}
        if seen:
            yield batch(seen)

    counted = raw.select("event_offset", "event_value").mapInArrow(count, "path string, json_type string, records long, first_offset long, last_offset long")
    return counted.groupBy("path", "json_type").agg(
        F.sum("records").alias("records"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")
    ).withColumn("known", F.col("path").isin(KNOWN))
