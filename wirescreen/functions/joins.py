"""Join helpers that keep broadcast decisions behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check runs a bounded count (at most ``max_rows + 1`` rows are read), so
    it is cheap for a dimension and stops early for a large table.  A table over
    the bound is returned unmarked and joined by a shuffle (sort-merge or
    shuffled hash join, with adaptive skew splitting).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
