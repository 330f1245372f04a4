"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, component)`` for every node that ``edges`` links to another one.

    ``component`` is the smallest node reachable.  Nodes may be of any orderable
    type; edges with a null end and loops are ignored, repeated edges count once.

    Each round re-hangs the graph twice.  First every node's larger neighbours are
    linked to the smallest node around it, then every node and its smaller
    neighbours are.  Both steps keep the components, and the edges end as stars
    around each smallest node after a number of rounds that grows with the
    logarithm of the graph, long chains included, so there is no limit on rounds.
    Minima are combined before the shuffle; a hub's edges meet its minimum in a
    join that adaptive execution can split.  Each round's edges are written to the
    shared work folder, and the driver sees two numbers per round.
    """
    a, b = F.col("a"), F.col("b")
    real = F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst))
    links = edges.where(real).select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
    links, state = stored(links.distinct(), "links"), None
    while True:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        outward = both.where(b > a).join(lowest, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        links = stored(inward.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(b.alias("node"), b.alias("component")).distinct()
    return links.select(a.alias("node"), b.alias("component")).unionByName(roots)
