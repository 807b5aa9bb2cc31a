"""Joins that broadcast their small side only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many narrow rows (a few MB) a side is broadcast; beyond it the join is shuffled.
BROADCAST_ROWS = 500_000


def sized(small: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``small``, marked for broadcast if it has at most ``limit`` rows. It is evaluated once to count it."""
    return F.broadcast(small) if small.limit(limit + 1).count() <= limit else small
