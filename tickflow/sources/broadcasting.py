"""Broadcast a join side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension table may have to be broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """df with a broadcast hint when it has at most max_rows rows, else unchanged.

    Counting runs a job on the (small) dimension table; a larger table is
    joined by shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
