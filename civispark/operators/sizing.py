"""Broadcasting a join side only behind a checked size.

A broadcast copies a table to every executor, so it is only safe for tables
whose size is bounded. ``broadcast_if_small`` counts the rows of the side
(a cheap action on a small dimension table) and hints a broadcast only below
the limit; above it the join is left to the optimizer, which then shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a dimension table is broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
