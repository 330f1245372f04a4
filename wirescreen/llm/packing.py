"""Packing documents into training sequences under several capacities at once."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored
from wirescreen.llm.batches import map_rows
from wirescreen.llm.tokens import encoder, read_tokenizer

# Pieces that one task packs together; enough that what is left open at its end doesn't matter.
GROUP = 5_000


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of each document: ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its token ids and ``end_id``.  One of more than ``length`` tokens is
    cut into full pieces, with the rest as its first piece.  A text that follows itself is
    encoded once.
    """
    content, end = read_tokenizer(tokenizer), end_id.to_bytes(4, "little")

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        encode, before, ids = encoder(content).encode, None, b""
        for key, text in part:
            if not ids or text != before:
                before, ids = text, encode(text or "") + end
            total = len(ids) // 4
            cuts = [0, *range(total % length or length, total, length), total]
            for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                yield key, n, a, b - a, zlib.crc32(ids[4 * a : 4 * b])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(
        docs.select(id_col, text_col), rows, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long"
    )


def vector_best_fit(
    lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Bin and token offset of each item, the longest items first.

    An item takes its tokens, one document and its squared length (the cost of
    attention within it) from a bin's ``capacity``.  Of the open bins that have room in
    every respect it goes to the one that fits best: with ``weights``, the largest
    weighted dot product of the item's and the bin's used shares; without, the bin whose
    remaining shares have the smallest norm once the item is in.  Bins in the same state
    are alike, so states are compared, not bins.
    """
    full = np.array(capacity, np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left = np.empty((256, 3), np.int64)  # what each state has left
    where: dict[tuple, int] = {}
    members: list[list[int]] = []
    used, opened = 0, 0
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        need = np.array((n, 1, n * n), np.int64)
        fits = np.flatnonzero((left[:used] >= need).all(1))
        if len(fits):
            if weights is None:
                score = -(((left[fits] - need) / full) ** 2).sum(1)
            else:
                score = ((1 - left[fits] / full) * (need / full) * weights).sum(1)
            state = int(fits[score.argmax()])
            box, rest = members[state].pop(), left[state].copy()
            if not members[state]:
                del where[tuple(rest.tolist())]
                left[state] = -1
                free.append(state)
        else:
            box, rest, opened = opened, full.copy(), opened + 1
        bins[i], offsets[i] = box, full[0] - rest[0]
        rest -= need
        if rest.min() < 0 or rest[0] == 0 or rest[1] == 0:
            continue
        key = tuple(rest.tolist())
        if key in where:
            members[where[key]].append(box)
            continue
        if free:
            state = free.pop()
        else:
            state, used = used, used + 1
            members.append([])
            if used > len(left):
                left = np.concatenate([left, np.empty_like(left)])
        left[state], where[key], members[state] = rest, state, [box]
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    max_documents: int = 2048,
    max_attention: int | None = None,
    end_id: int = 0,
    weights: tuple[float, float, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents (see :func:`token_pieces`) with the sequence and the
    ``offset`` each is packed at.

    A sequence holds at most ``length`` tokens, ``max_documents`` pieces and
    ``max_attention`` summed squared piece lengths (by default what one full piece
    costs, so that it never forbids what the tokens allow).  Full pieces are sequences
    of their own.  The others are dealt evenly to groups of about ``GROUP`` pieces,
    packed by :func:`vector_best_fit`; their texts stay behind, only lengths move.

    A null text counts as empty and still takes its end token.  Rows that repeat an id
    are packed one by one.  An empty table gives an empty result.
    """
    capacity = (length, max_documents, max_attention or length * length)
    if min(capacity) < 1 or capacity[2] < length * length:
        raise ValueError("a sequence must have room for one full piece")
    pieces = stored(token_pieces(docs, tokenizer, end_id, length, id_col, text_col), "pieces")
    groups = -(-pieces.where(F.col("length") < length).count() // GROUP) or 1
    row = F.monotonically_increasing_id()
    dealt = pieces.withColumn("_row", row).withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)).cast("long"))
    whole = dealt.where(F.col("length") == length).select(
        *pieces.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        box, offset = vector_best_fit(group["length"].to_numpy(), capacity, weights)
        group["sequence_id"], group["offset"] = box + (int(group["_group"][0]) << 32), offset
        return group.drop(columns=["_row", "_group"])

    part = dealt.where(F.col("length") < length)
    return whole.unionByName(part.groupBy("_group").applyInPandas(pack, whole.schema))
