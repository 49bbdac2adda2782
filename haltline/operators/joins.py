"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are shipped to every task.
BROADCAST_ROW_LIMIT = 200_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven small.

    Beyond the limit the hint is left off and Spark plans a shuffle join
    (adaptive execution may still broadcast it from runtime statistics).
    """
    return F.broadcast(df) if fits(df, max_rows) else df
