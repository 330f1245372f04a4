"""Mixing sources to target weights by fitting documents into word budgets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored

WORD = r"[^\x20\x09-\x0D]+"
# So many words of a budget, or so many documents of middle size, are fitted exactly, not greedily.
EXACT_WORDS, EXACT_DOCUMENTS = 1 << 14, 16
# A whole budget is fitted exactly if that takes no more than so many bits.
EXACT_BITS = 1 << 28


def subset_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to as much of
    ``budget`` as possible, at most ``counts`` of each.

    Bounded knapsack over reachable sums: each size enters in lots of 1, 2, 4, ...
    documents, and bit ``s`` of a number says whether sum ``s`` can be reached.
    """
    reach, steps, taken = 1, [], np.zeros(len(sizes), np.int64)
    most = (1 << (budget + 1)) - 1
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, left, lot = int(sizes[i]), int(counts[i]), 1
        left = min(left, budget // size) if size else 0
        while left and not reach >> budget & 1:
            n = min(lot, left)
            steps.append((i, n, n * size, reach))
            reach |= (reach << n * size) & most
            left, lot = left - n, 2 * lot
    rest = reach.bit_length() - 1
    for i, n, weight, before in reversed(steps):
        if not before >> rest & 1:
            taken[i] += n
            rest -= weight
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each exact size so that they add up to ``budget`` words, or
    as near below as can be.

    Every size first gives the same share of its documents, so that the choice looks
    like the whole; then single documents fill up, the longest first.  The last words,
    enough for several documents, are left for :func:`subset_counts` to fit.  If words
    are still missing and the documents are few, it fits the whole budget instead.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    middle = int(sizes[order := np.argsort(sizes, kind="stable")][np.searchsorted(counts[order].cumsum(), counts.sum() / 2)])
    spare = max(EXACT_WORDS, EXACT_DOCUMENTS * middle)
    shared = max(0, budget - spare)
    taken = np.array([int(c) * shared // total for c in counts.tolist()], np.int64)
    left = budget - int((sizes * taken).sum())
    for keep in (spare, 0):  # where only documents much longer than most are left, one may still fit
        for i in order[::-1]:
            if left <= 2 * spare:
                break
            if 0 < sizes[i] <= left - keep:
                n = min(int(counts[i] - taken[i]), (left - keep) // int(sizes[i]))
                taken[i] += n
                left -= n * int(sizes[i])
    taken += subset_counts(sizes, counts - taken, min(left, 2 * spare))
    lots = sum(int(c).bit_length() for c in counts.tolist())
    if int((sizes * taken).sum()) < budget and lots * budget <= EXACT_BITS:
        return subset_counts(sizes, counts, budget)
    return taken


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``repeats``: how
    often the mix takes each document.

    Sources, in code point order with null last, have the ``weights`` in turn and share
    ``total`` times all words.  No target exceeds ``max_repeats`` times its source's
    size; what is above goes to the others by weight.  A source gives its documents
    whole as often as they fit, and :func:`fit_budget` says how many of each exact size
    are taken once more.  Which ones follows from a seeded hash of the id, so reruns
    agree.

    One source or size may hold most documents: the border between taken and left is
    first found among slices of the hash, and documents are ranked only in the slice
    that has it.  Rows that repeat an id share its fate.  A null text has size 0;
    documents of size 0 follow their source's whole repeats.  Columns of ``docs`` named
    like the added ones are replaced.
    """
    added = ["size", "source_size", "target", "repeats"]
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    sized = stored(docs.select(F.col(source_col).alias("_source"), size.alias("_size"), order.alias("_order")), "sizes")
    bits = max(6, (sized.count() // 100_000).bit_length())
    sized = sized.withColumn("_slice", F.shiftright("_order", 64 - bits))
    slices = stored(sized.groupBy("_source", "_size", "_slice").agg(F.count("*").alias("_n")), "slices")
    classes = slices.groupBy("_source", "_size").agg(F.sum("_n").alias("_n"))
    sources = classes.groupBy("_source").agg(F.sum(F.col("_size") * F.col("_n")).alias("_total"))

    # The level at which targets (weight times level, or the source's most) add up: the
    # highest of those that come out when the sources that fill up first are taken as full.
    # One row per source from here.
    turn = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    most = max_repeats * F.col("_total")
    by_fill = Window.orderBy(most / F.col("_weight"), F.col("_source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum(most).over(before), F.lit(0))
    level = (F.lit(float(total)) * F.sum("_total").over(every) - full) / F.sum("_weight").over(after)
    targets = (
        sources.withColumn("_weight", weight)
        .withColumn("_level", level)
        .withColumn("_target", F.least(most.cast("double"), F.col("_weight") * F.max("_level").over(every)))
        .select(F.col("_source").alias("_of"), "_total", "_target")
    )

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_size", ignore_index=True)
        words, target = int(group["_total"][0]), float(group["_target"][0])
        whole = min(max_repeats, int(target // words)) if words else 0
        budget = round(target - whole * words) if whole < max_repeats else 0
        group["_whole"] = whole
        group["_more"] = fit_budget(group["_size"].to_numpy(), group["_n"].to_numpy(), budget) if words else 0
        return group

    planned = classes.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    kind = docs.schema[source_col].dataType.simpleString()
    columns = f"_source {kind}, _size long, _n long, _total long, _target double, _whole long, _more long"
    planned = stored(planned.groupBy("_source").applyInPandas(plan, columns), "plan")

    # The last hash taken of each size: in the slice where the count is reached.
    same = lambda a, b: a["_source"].eqNullSafe(b["_source"]) & (a["_size"] == b["_size"])
    some = planned.where((F.col("_more") > 0) & (F.col("_more") < F.col("_n"))).select("_source", "_size", "_more")
    so_far = Window.partitionBy("_source", "_size").orderBy("_slice")
    reached = slices.withColumn("_upto", F.sum("_n").over(so_far))
    border = reached.join(some, same(reached, some)).where(
        (F.col("_upto") >= F.col("_more")) & (F.col("_upto") - F.col("_n") < F.col("_more"))
    ).select(reached["_source"], reached["_size"], "_slice", (F.col("_more") - F.col("_upto") + F.col("_n")).alias("_need"))
    within = sized.join(border, same(sized, border) & (sized["_slice"] == border["_slice"])).select(
        sized["_source"], sized["_size"], "_order", "_need",
        F.row_number().over(Window.partitionBy(sized["_source"], sized["_size"]).orderBy("_order")).alias("_rank"),
    )
    last = within.where(F.col("_rank") == F.col("_need")).select("_source", "_size", F.col("_order").alias("_last"))
    plan_rows = planned.join(last, same(planned, last), "left").select(
        planned["_source"].alias("_of"), planned["_size"].alias("_long"), "_total", "_target", "_whole",
        F.when(F.col("_more") == F.col("_n"), F.lit((1 << 63) - 1)).otherwise(F.col("_last")).alias("_last"),
    )
    plan_rows = stored(plan_rows, "mix")
    own = docs.drop(*added).withColumn("size", size)
    more = F.coalesce((order <= F.col("_last")).cast("int"), F.lit(0))
    return own.join(plan_rows, F.col(source_col).eqNullSafe(F.col("_of")) & (F.col("size") == F.col("_long"))).select(
        *own.columns, F.col("_total").alias("source_size"), F.col("_target").alias("target"), (F.col("_whole") + more).alias("repeats")
    )
