"""Seeded, partition-independent random numbers.

A draw is a pure function of ``(seed, purpose, key)``: the first 13 hex digits
of ``md5('seed:purpose:key')`` read as an integer ``h`` give
``u = (h + 0.5) / 2**52`` in (0, 1).  The same seed therefore gives the same
rows however the data is partitioned, retried or re-run, and draws made for
different purposes are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform double in (0, 1) for each row, keyed by ``keys``."""
    parts = [F.lit(str(seed)), F.lit(purpose)]
    parts += [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_POW_52)


def uniform_sql(seed: int, purpose: str, key_sql: str) -> str:
    """The same draw written as DuckDB SQL, for reference queries."""
    return (
        f"((('0x' || substr(md5('{seed}:{purpose}:' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT"
        f" + 0.5) / {TWO_POW_52!r})"
    )
