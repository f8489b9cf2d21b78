"""Broadcasts behind a check of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    A larger one is left to the join strategy that Spark chooses, so the result
    is the same. Counting reads ``df`` once: pass a written table.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
