"""Exact top-k search by inner product with one KD-tree per shard."""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored

LEAF = 64


class KDTree:
    """Median splits along the widest side, each node with the tight box around its vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.low, self.high, self.first, self.spans, self.children = [], [], [], [], []
        stack, done = [(order, -1, 0)], []
        placed = 0
        while stack:
            rows, parent, side = stack.pop()
            node, part = len(self.low), vectors[rows]
            self.low.append(part.min(0))
            self.high.append(part.max(0))
            self.first.append(ids[rows].min())
            self.children.append([-1, -1])
            if parent >= 0:
                self.children[parent][side] = node
            spread = self.high[node] - self.low[node]
            if len(rows) <= LEAF or not spread.any():
                self.spans.append((placed, placed + len(rows)))
                done.append(np.sort(rows))
                placed += len(rows)
                continue
            self.spans.append((0, 0))
            axis, half = int(spread.argmax()), len(rows) // 2
            cut = np.argpartition(part[:, axis], half)
            stack += [(rows[cut[:half]], node, 0), (rows[cut[half:]], node, 1)]
        order = np.concatenate(done)
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high, self.first = np.array(self.low), np.array(self.high), np.array(self.first)

    def bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, ids=self.ids, vectors=self.vectors, low=self.low, high=self.high, first=self.first, spans=self.spans, children=self.children)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> KDTree:
        tree = cls.__new__(cls)
        tree.__dict__.update(np.load(io.BytesIO(data)))
        tree.spans, tree.children = tree.spans.tolist(), tree.children.tolist()
        return tree

    def search(self, queries: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """``(query's row, vector id, score)`` of each query's ``k`` best vectors but its
        own id, as far as they reach its floor.  Equal scores go to the smaller id.

        Boxes are opened best first.  No vector in a box scores above the box's bound, so
        a query ends at the first box below its k-th best score so far.
        """
        # Whole numbers below 2**53 stay exact as doubles, which multiply much faster.
        reach = float(np.abs(queries).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * queries.shape[1]
        kind = np.float64 if reach < 2**53 else np.int64
        queries, vectors = queries.astype(kind), self.vectors.astype(kind)
        bounds = np.maximum(queries, 0) @ self.high.T.astype(kind) + np.minimum(queries, 0) @ self.low.T.astype(kind)
        for q, (vector, mine, floor) in enumerate(zip(queries, own.tolist(), floors.tolist())):
            bound, best = bounds[q].tolist(), []  # best: (score, -id), the worst first
            heap = [(-bound[0], 0)]
            while heap:
                top, node = heapq.heappop(heap)
                worst = best[0] if len(best) == k else (floor, -np.inf)
                if -top < worst[0]:
                    break
                if -top == worst[0] and -int(self.first[node]) < worst[1]:
                    continue
                left, right = self.children[node]
                if left >= 0:
                    heapq.heappush(heap, (-bound[left], left))
                    heapq.heappush(heap, (-bound[right], right))
                    continue
                a, b = self.spans[node]
                scores = vectors[a:b] @ vector
                good = np.flatnonzero(scores >= worst[0])
                if len(good) > k + 1:  # ids ascend within a leaf, so a stable order settles ties
                    good = good[np.argsort(-scores[good], kind="stable")[: k + 1]]
                for score, key in zip(scores[good].tolist(), self.ids[a:b][good].tolist()):
                    if key == mine:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, (score, -key))
                    elif (score, -key) > best[0]:
                        heapq.heapreplace(best, (score, -key))
            yield from ((q, -key, int(score)) for score, key in best)


def top_k_inner_product(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector",
    shard_rows: int = 20_000, block_rows: int = 4_096,
) -> DataFrame:
    """``(query_id, rank, <id>, score)``: each query's ``k`` largest inner products with
    all other rows, equal scores in order of id.

    ``vectors`` holds distinct ids and arrays of whole numbers; the rows for which
    ``is_query`` is true are searched for.  Null, empty and incomplete vectors take no
    part, and vectors of different lengths don't meet.

    Rows are dealt by hash to shards of about ``shard_rows``, each with a KD-tree, and
    queries to blocks of about ``block_rows``.  A block first searches one shard.  The
    k-th score found there goes along to all other shards, as the floor below which
    their trees need not be opened.  One task holds one tree and one block at most.
    """
    real = F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    rows = stored(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), is_query.alias("query"))
        .where(F.col("id").isNotNull() & real)
        .withColumn("dim", F.size("vector")),
        "vectors",
    )
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-asked // block_rows))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    def plant(group: pd.DataFrame) -> pd.DataFrame:
        tree = KDTree(group["id"].to_numpy(), np.stack(group["vector"].to_numpy()))
        return pd.DataFrame({"dim": group["dim"][:1], "shard": group["shard"][:1], "tree": [tree.bytes()]})

    trees = stored(dealt.groupBy("dim", "shard").applyInPandas(plant, "dim int, shard int, tree binary"), "trees")
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int")
    queries = rows.where("query").select("dim", block.alias("block"), "id", "vector")

    def search(tree: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(tree) and len(block):
            own = block["id"].to_numpy()
            hits = KDTree.load(tree["tree"][0]).search(np.stack(block["vector"].to_numpy()), own, block["floor"].to_numpy(), k)
            found = [(int(own[q]), key, score) for q, key, score in hits]
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    def meet(trees: DataFrame, queries: DataFrame) -> DataFrame:
        keys = ["dim", "shard", "block"]
        pairs = trees.groupBy(*keys).cogroup(queries.groupBy(*keys))
        return stored(pairs.applyInPandas(search, "query_id long, id long, score long"), "hits")

    home = F.pmod(F.col("block"), F.lit(shards)).cast("int")
    all_blocks, all_shards = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, shards))
    spread = trees.select("*", all_blocks.alias("block"))
    lowest = F.lit(float("-inf"))
    first = meet(spread.where(F.col("shard") == home), queries.select("*", home.alias("shard"), lowest.alias("floor")))
    floors = first.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).otherwise(lowest).alias("floor")
    )
    known = queries.join(floors, queries["id"] == floors["query_id"], "left").select(
        "dim", "block", "id", "vector", F.coalesce("floor", lowest).alias("floor"), all_shards.alias("shard")
    )
    rest = meet(spread.where(F.col("shard") != home), known.where(F.col("shard") != home))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = first.unionByName(rest).select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score")
    return ranked.where(F.col("rank") <= k)
