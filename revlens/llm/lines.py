"""Fuzzy line deduplication: near-equal lines by the characters they share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.llm.minhash import Resemblance, near_copies

# At a similarity of 0.8 a pair shares a band with probability 1 - (1 - 0.8^4)^10 = 0.995.
LINES = Resemblance(by="characters", shingle=8, bands=10, rows=4)


def repeated_lines(docs: DataFrame, how: Resemblance = LINES) -> DataFrame:
    """The lines to remove so that one line of each group of near-equal lines stays; see ``near_copies``.

    Case and white space are ignored, and blank lines are left alone.
    """
    return near_copies(docs, how)
