"""Joins against relations whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.config import BROADCAST_MAX_ROWS


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is an action: call this on relations that are cheap to count, such as
    dimension tables read back from storage. Larger relations are returned unmarked,
    so the planner falls back to a shuffle join.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def lookup(df: DataFrame, dim: DataFrame, on: Column | list, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join ``df`` to dimension ``dim``, broadcasting ``dim`` when it is small."""
    return df.join(bounded_broadcast(dim, max_rows), on, "left")
