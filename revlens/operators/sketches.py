"""Bounded-memory frequent-item estimates (Misra-Gries summaries).

Each task folds its rows into a summary of at most ``counters`` words: when
the summary overflows, the (counters + 1)-th largest count is subtracted from
every entry and non-positive entries are dropped.  Summaries are mergeable,
so Spark sums them per word in an ordinary aggregation.  Every estimate is a
lower bound within ``T / (counters + 1)`` of the true count, where T is the
number of items, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.rank import top_k

DEFAULT_COUNTERS = 4096


def _fold(summary: pd.Series, counters: int) -> pd.Series:
    if len(summary) <= counters:
        return summary
    cut = summary.nlargest(counters + 1).iloc[-1]
    kept = summary[summary > cut] - cut
    return kept


def misra_gries(words: DataFrame, word_col: str = "word", counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """``(word, count)`` lower-bound estimates, at most ``counters`` words per task before merging."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[word_col].value_counts()
            summary = _fold(summary.add(counts, fill_value=0).astype("int64"), counters)
        yield pd.DataFrame({"word": summary.index.astype(str), "count": summary.values.astype("int64")})

    partial = words.select(F.col(word_col)).mapInPandas(summarize, "word string, count long")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


def approx_top_words(words: DataFrame, k: int, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Estimated k most frequent words with ``rank`` by estimated count, ties by word."""
    est = misra_gries(words, "word", counters).withColumn("_all", F.lit(0))
    ranked = top_k(est, ["_all"], [F.desc("count"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", F.col("count").cast("bigint").alias("count"))
