"""Join helpers that only broadcast sides of a checked size.

``checked_broadcast`` counts at most ``max_rows + 1`` rows of the small side (a
cheap job over an already small input) and marks it for broadcast only when it
fits; otherwise the join stays a shuffle join, where adaptive execution can still
split skewed partitions or switch strategy from runtime statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension that may be shipped to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df


def lookup_join(fact: DataFrame, dim: DataFrame, keys: list, how: str = "inner",
                max_broadcast: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a dimension unique on ``keys``, computing the fact table once.

    The dimension is broadcast when its row count is checked to be at most
    ``max_broadcast``: no shuffle of the fact table at all. Otherwise both sides are shuffled,
    and adaptive execution splits the partitions that a hot key, or NULL, makes too large.
    """
    return fact.join(checked_broadcast(dim, max_broadcast), keys, how)
