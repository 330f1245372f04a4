"""Token ids of a corpus in compressed blocks that open document by document.

A store is a folder with three Parquet tables, so every task's output is committed as a
whole and any file system that Spark writes to will do:

``dictionary``
    one row: the zstandard dictionary (``content``) and its ``hash``.
``blocks``
    ``frames`` holds one zstandard frame per document, end to end.  The offset index
    beside it has each document's id, the end of its frame and its number of tokens, so
    one document is read by cutting out and opening its frame alone.  Blocks of a part
    and documents of a block ascend by document id; ``dictionary_hash`` names what
    opens them.
``parts``
    tokens before each part in the whole store.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import accumulate

import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirescreen.llm.batches import map_rows
from wirescreen.llm.tokens import encoder, read_tokenizer

# The dictionary is trained on this many documents' ids, of at most so many bytes each.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 2_000, 8_192
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
BLOCKS = "part int, block int, before long, dictionary_hash string, doc_ids array<long>, ends array<int>, tokens array<int>, frames binary"


def train_dictionary(docs: DataFrame, content: str, id_col: str, text_col: str) -> bytes:
    """A dictionary from the ids of a bounded sample; empty if there is too little to learn from.

    Documents are drawn by a hash at a rate that leaves about twice the sample, so tasks
    send the driver no more of a large corpus than of a small one.  Each gives a part from
    a place that a hash chooses, so the dictionary knows more than how texts begin.
    """
    order = F.xxhash64(id_col, text_col)
    rate = min(1.0, 2 * SAMPLE_DOCUMENTS / max(1, docs.count()))
    drawn = docs.where((F.length(text_col) > 0) & (F.pmod(order, F.lit(1 << 30)) <= int(rate * (1 << 30))))
    place = F.pmod(F.xxhash64(order), F.greatest(F.length(text_col) - SAMPLE_BYTES, F.lit(0)) + 1)
    part = F.substring(F.col(text_col), (place + 1).cast("int"), F.lit(SAMPLE_BYTES))
    rows = drawn.select(part, order.alias("h")).orderBy("h").limit(SAMPLE_DOCUMENTS).collect()
    encode, samples = encoder(content).encode, []
    for text, h in rows:
        ids = encode(text)
        start = 4 * (zlib.crc32(str(h).encode()) % (max(0, len(ids) - SAMPLE_BYTES) // 4 + 1))
        samples.append(ids[start : start + SAMPLE_BYTES])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform documents
        return b""


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every document, with ``end_id`` after it, and write the store at ``path``.

    Documents are stored in ascending order of their integer id (nulls first, rows that
    repeat an id in order of their text).  A null text counts as empty.
    """
    spark, content = docs.sparkSession, read_tokenizer(tokenizer)
    dictionary, end = train_dictionary(docs, content, id_col, text_col), end_id.to_bytes(4, "little")
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "hash string, content binary").write.parquet(f"{path}/dictionary")

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        encode, number = encoder(content).encode, TaskContext.get().partitionId()
        shared = _shared(dictionary)
        press = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        block, before, size, keys, frames, tokens = 0, 0, 0, [], [], []

        def packed() -> tuple:
            return number, block, before, name, keys, list(accumulate(map(len, frames))), tokens, b"".join(frames)

        for key, text in part:
            ids = encode(text or "") + end
            keys.append(key)
            frames.append(press.compress(ids))
            tokens.append(len(ids) // 4)
            size += len(frames[-1])
            if size >= BLOCK_BYTES:
                yield packed()
                block, before, size, keys, frames, tokens = block + 1, before + sum(tokens), 0, [], [], []
        if keys:
            yield packed()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    map_rows(ordered, rows, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")).write.parquet(f"{path}/parts")


def _opener(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row["hash"], bytes(row["content"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids binary)`` of every stored document: its
    little-endian unsigned 32-bit ids, and the number of ids before it."""
    return _read(spark, path, lambda ids: bytes(ids), "ids binary")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_tokens`, with the checksum ``ids_crc32`` in place of the ids."""
    return _read(spark, path, zlib.crc32, "ids_crc32 long")


def _read(spark: SparkSession, path: str, value, column: str) -> DataFrame:
    name, dictionary = _opener(spark, path)

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        opened = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))
        for start, found, keys, ends, tokens, frames in part:
            if found != name:
                raise ValueError(f"a block needs dictionary {found}, the store has {name}")
            for key, a, b, n in zip(keys, [0, *ends], ends, tokens):
                yield key, start, n, value(opened.decompress(frames[a:b]))
                start += n

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    starts = spark.read.parquet(f"{path}/parts")
    placed = blocks.join(starts, "part").select(
        F.col("part_start") + F.col("before"), "dictionary_hash", "doc_ids", "ends", "tokens", "frames"
    )
    return map_rows(placed, rows, f"doc_id long, start long, n_tokens long, {column}")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """Ids of each stored document with this id; only its own frame is fetched and opened."""
    name, dictionary = _opener(spark, path)
    spots = F.filter(F.sequence(F.lit(1), F.size("doc_ids")), lambda i: F.element_at("doc_ids", i) == doc_id)
    begin = F.when(F.col("i") > 1, F.element_at("ends", F.col("i") - 1)).otherwise(0)
    rows = (
        spark.read.schema(BLOCKS).parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id)))
        .select("*", F.explode(spots).alias("i"))
        .select(F.substring("frames", begin + 1, F.element_at("ends", F.col("i")) - begin).alias("frame"))
    )
    opened = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))
    return [memoryview(opened.decompress(bytes(r["frame"]))).cast("I").tolist() for r in rows.collect()]
