"""Join helpers: broadcast only what has been measured small."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is shipped to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    The side is persisted and counted first; beyond the limit it is returned
    unmarked, so the join falls back to a shuffle join (which adaptive
    execution can still split on skewed keys).
    """
    kept = small.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(kept) if kept.count() <= max_rows else kept
