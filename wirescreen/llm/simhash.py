"""Near-duplicate documents by SimHash fingerprints and shared bit blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wirescreen.functions.plan import stored
from wirescreen.llm.batches import map_rows
from wirescreen.operators.components import connected_components

SEED = 42
# Fingerprints compared with each other in one go; a larger bucket is split into tiles.
TILE = 2_048


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the lower-cased word shingles, as a signed 64-bit integer."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle, len(words))
    starts = [0, *ends[: len(words) - k].tolist()]
    hashes = np.array([xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends[k - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint long)`` per document."""

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        return ((key, fingerprint(text, shingle)) for key, text in part)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(F.col(id_col), F.col(text_col).cast("binary")), rows, f"`{id_col}` {kind}, fingerprint long")


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks (signed) of all ways to keep ``blocks - max_bits`` of the 64 bits' blocks.

    Two fingerprints that differ in at most ``max_bits`` bits differ in at most as
    many blocks, so they agree on all bits of at least one mask.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(members: list[int], others: list[int] | None, max_bits: int) -> Iterable[tuple[int, int]]:
    """A few close pairs that connect whatever the close pairs among ``members``
    (or between ``members`` and ``others``) connect."""
    left = np.array(members + (others or []), np.int64)
    side = np.arange(len(left)) < len(members)
    open_ = np.ones(len(left), bool)
    for start in range(len(left)):
        if not open_[start]:
            continue
        open_[start], queue = False, [start]
        while queue:
            i = queue.pop()
            rest = np.flatnonzero(open_ & (side != side[i])) if others else np.flatnonzero(open_)
            near = rest[np.bitwise_count(left[rest] ^ left[i]) <= max_bits]
            open_[near] = False
            queue += near.tolist()
            for j in near.tolist():
                yield int(left[i]), int(left[j])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3, blocks: int = 6
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach, the document's own included.

    Equal fingerprints are one node, so copies never meet in pairs.  Nodes meet in
    buckets of equal bits under each of :func:`block_masks`, and every pair in a
    bucket is compared.  Only the pairs that hold a bucket's groups together leave
    it, so links grow with the nodes and not with their pairs.  A bucket of more than
    ``TILE`` nodes is cut into tiles, each pair of which is a group of its own.

    Null and empty texts have fingerprint zero and link like others.  Rows that
    repeat an id share its component; a null id takes part under its text's
    fingerprint and gets the component of the others there (null if there are none).
    An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "nodes")
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits, blocks)])
    placed = nodes.select(F.posexplode(masks).alias("way", "mask"), "fingerprint").select(
        "way", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"), "fingerprint"
    )
    shared = placed.groupBy("way", "bits").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    met = placed.join(shared, ["way", "bits"]).select("way", "bits", "fingerprint", tiles.alias("tiles"))
    met = met.withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
    met = met.select("*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    groups = met.groupBy("way", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("fingerprint"))).alias("members"),
        F.collect_list(F.when(F.col("own") > F.col("other"), F.col("fingerprint"))).alias("others"),
    )

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        for members, others, alone in part:
            if alone or others:
                yield from _spanning_links(members, None if alone else others, max_bits)

    links = map_rows(groups.select("members", "others", F.col("a") == F.col("b")), rows, "a long, b long").distinct()
    parts = connected_components(links, "a", "b")
    first = nodes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
