"""Join-side sizing: broadcast a side only after checking how big it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is broadcast (a few hundred bytes per row keeps it well under
# the memory an executor sets aside for broadcasts).
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged, so the
    join falls back to a shuffle join (with adaptive skew splitting).

    Counting is one aggregate; use it on sides that are cheap to count (checkpointed or
    projected from a small table).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
