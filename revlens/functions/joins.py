"""Size-checked broadcasting.

A side is broadcast only when the optimizer's size estimate for it is known
and below a byte bound.  For file scans the estimate is the size of the files
read, an upper bound that needs no extra job.  Where no bound is known (after
an aggregation, say) the plain join is kept and adaptive execution picks a
broadcast at run time from the measured shuffle size, so nothing whose size
grows with the data is ever shipped whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables and word lists stay far below this.
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when unknown."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_checked(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is known to be below ``max_bytes``, else ``df``."""
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df
