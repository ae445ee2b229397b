"""Size-checked broadcast of small join sides.

A side is broadcast only after counting shows it holds at most `max_rows`
rows (the count stops at max_rows + 1, so checking a large side costs one
bounded scan). Beyond the bound the join stays a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code sets (one BIGINT and a flag per row) up to this many rows are
# broadcast: about 32 MB per executor at the bound.
MAX_BROADCAST_CODES = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_CODES) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
