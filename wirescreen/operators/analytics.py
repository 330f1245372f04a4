"""Account analytics: structuring bursts, counterparties, amount quantiles,
linked account clusters and hourly velocity.

All of them are written to stay balanced when one account dominates the data
(a single corporate account may send a large share of all payments): work is
keyed by (account, time bucket) or by account pairs, and aggregates are
combinable so the shuffle carries partial results rather than raw rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirescreen.functions.text import jtrim
from wirescreen.operators.components import connected_components

_MICROS_PER_MINUTE = 60_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def structuring_detection(
    df: DataFrame, limit: str = "1000.00", count: int = 5, window_minutes: int = 60, slots_per_window: int = 60
) -> DataFrame:
    """Small payments (amount below ``limit``) that close a burst of at least
    ``count`` small payments from the same account within ``window_minutes``.

    ``burst`` counts the small payments of the account with ts in
    (p.ts - window, p.ts], p included.  It is a running sum: each small payment
    adds one when it is made and takes one away a window later.  The sum is first
    taken over slots of 1/``slots_per_window`` of the window, one row per account
    and slot, and then continued payment by payment within each slot.  So rows of
    an account meet only within one slot, however dense its windows are.
    """
    if slots_per_window < 1:
        raise ValueError("slots_per_window must be at least 1")
    w = window_minutes * _MICROS_PER_MINUTE
    small = df.where(F.col("ts").isNotNull() & (F.col("amount") < F.lit(Decimal(limit))))
    small = small.select("transaction_id", "from_account", "ts", "amount", epoch_micros(F.col("ts")).alias("_t"))
    changes = _changes(small, w, -(-w // slots_per_window))
    slots = changes.groupBy("from_account", "_slot").agg(F.sum("_change").alias("_sum"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("from_account").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(
        "from_account", "_slot", (F.col("_first") - 1).alias("_at"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_change")
    )
    so_far = Window.partitionBy("from_account", "_slot").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.unionByName(carried, allowMissingColumns=True).withColumn("burst", F.sum("_change").over(so_far))
    return counted.where(F.col("_made") & (F.col("burst") >= count)).select(
        "transaction_id", "from_account", "ts", "amount", "burst"
    )


def _changes(small: DataFrame, window: int, width: int) -> DataFrame:
    """Two rows per payment: it enters the count at its time and leaves it a ``window`` later."""
    steps = F.array(
        F.struct(F.col("_t").alias("_at"), F.lit(1).cast("long").alias("_change"), F.lit(True).alias("_made")),
        F.struct((F.col("_t") + window).alias("_at"), F.lit(-1).cast("long").alias("_change"), F.lit(False).alias("_made")),
    )
    both = small.select("transaction_id", "from_account", "ts", "amount", F.inline(steps))
    return both.withColumn("_slot", F.expr(f"_at div {width}"))


def counterparties(df: DataFrame) -> DataFrame:
    """Per sending account: ``payments`` (rows) and ``receivers`` (distinct
    non-null receiving accounts).

    The distinct count is exact.  Spark plans it as a de-duplication keyed by the
    (sender, receiver) pair followed by a partial count per sender, so a sender
    with a huge fan-out is spread over the pair shuffle and never collected in
    one place.  Exactness is kept on purpose: the count must be exact for small
    fan-outs, which a HyperLogLog sketch does not guarantee.
    """
    return df.groupBy("from_account").agg(
        F.count("*").alias("payments"), F.count_distinct("to_account").alias("receivers")
    )


def counterparties_sketch(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Like :func:`counterparties` with a HyperLogLog++ estimate (relative
    standard deviation ``rsd``); one shuffle of small sketches per sender."""
    return df.groupBy("from_account").agg(
        F.count("*").alias("payments"), F.approx_count_distinct("to_account", rsd).alias("receivers")
    )


def amount_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per currency (trimmed, upper-cased; null is its own group): payment count,
    and approximate median and 99th percentile of the amount.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    aggregate is partial-then-final and its rank error is at most
    ``payments / accuracy``.  Each result is an amount of the group.
    """
    d = df.where(F.col("amount").isNotNull()).withColumn("currency", F.upper(jtrim(F.col("currency"))))
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return d.groupBy("currency").agg(F.count("*").alias("payments"), q.alias("_q")).select(
        "currency", "payments", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )


def hourly_velocity(df: DataFrame) -> DataFrame:
    """Payments and amount total per sending account and hour of ``ts`` (batch form)."""
    return df.where(F.col("ts").isNotNull()).groupBy(
        "from_account", F.date_trunc("hour", "ts").alias("window_start")
    ).agg(F.count("*").alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("amount_total"))


def link_components(df: DataFrame) -> DataFrame:
    """Connected components of the account graph (payments as undirected edges).

    One row per account: ``cluster`` is the smallest account string of its
    component, ``cluster_size`` the number of accounts in it.  An account that
    pays only itself, or whose payments name no partner, is its own cluster.
    """
    pairs = df.select("from_account", "to_account").distinct()
    nodes = (
        pairs.select(F.col("from_account").alias("node"))
        .unionByName(pairs.select(F.col("to_account").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    linked = connected_components(pairs, "from_account", "to_account")
    labels = nodes.join(linked, "node", "left").select(
        F.col("node").alias("account"), F.coalesce("component", "node").alias("cluster")
    )
    sizes = labels.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "cluster").select("account", "cluster", "cluster_size")
