"""Expressions over a four-class probability array ``probs`` (classes 0..3)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_CLASSES = 4


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def argmax(probs: Column | str) -> Column:
    """Index of the largest probability; the lowest index wins ties."""
    p = _c(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def threshold_label(probs: Column | str, threshold: float | Column) -> Column:
    """Positive (1) when ``probs[1] > threshold`` (strict), else the likeliest of 0, 2, 3.

    Ties among 0, 2 and 3 go to the lowest index.  This is a cut on the
    positive class only; the other classes are not rescaled.
    """
    p = _c(probs)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    p0, p1, p2, p3 = (p.getItem(i) for i in range(NUM_CLASSES))
    best = F.greatest(p0, p2, p3)
    rest = F.when(p0 == best, 0).when(p2 == best, 2).otherwise(3)
    return F.when(p1 > t, F.lit(1)).otherwise(rest).cast("int")


def top_margin(probs: Column | str) -> Column:
    """Highest minus second-highest probability (0 when the top two are equal)."""
    s = F.sort_array(_c(probs), asc=False)
    return s.getItem(0) - s.getItem(1)
