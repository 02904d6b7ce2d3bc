"""Nearest words by cosine similarity: exact search in blocks, and a stored index for large vocabularies.

Words that are asked for meet the vocabulary in tasks of at most two blocks,
where NumPy multiplies the two unit matrices and keeps only each word's best
neighbours.  No task ever holds more than two blocks, and only top-k rows leave it.

The index groups the vocabulary around k-means centres, about as many as the square root of
its size, and keeps one list of words per centre.  A search opens only the lists nearest to each
word, so compared pairs grow more slowly than the square of the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.constants import DEFAULT_SEED

TOP_NEIGHBOURS = 5
MIN_SIMILARITY = 0.7
BLOCK_SIZE = 2048
# Lists of the index that a search opens for each word.
PROBES = 8
# Words per centre that k-means is fitted on; every word is put into a list.
FIT_WORDS = 256
OUTPUT_SCHEMA = "word string, neighbour string, similarity double"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``(word, unit array<double>)``; words whose vector has zero length are dropped."""
    # The sum is a variable of the last step, so it is computed once per word and not once per value.
    unit = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"),
                       lambda total: F.when(total > 0, F.transform("vector", lambda x: x.cast("double") / F.sqrt(total))))
    return vectors.select("word", unit.alias("unit")).where("unit is not null")


def _pair_top_k(k: int, min_sim: float):
    def run(wanted: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or words.empty:
            return pd.DataFrame({"word": [], "neighbour": [], "similarity": []})
        one, other = wanted["word"].to_numpy(), words["word"].to_numpy()
        sims = np.stack(wanted["unit"].to_numpy()) @ np.stack(words["unit"].to_numpy()).T
        row, col = np.nonzero((sims >= min_sim) & (one[:, None] != other[None, :]))
        # Best first, ties by word; then each word's first k.
        order = np.lexsort((other[col], -sims[row, col], row))
        row, col = row[order], col[order]
        first = np.searchsorted(row, row)
        top = np.arange(len(row)) - first < k
        return pd.DataFrame({"word": one[row[top]], "neighbour": other[col[top]], "similarity": sims[row[top], col[top]]})

    return run


def best_matches(wanted: DataFrame, words: DataFrame, k: int = TOP_NEIGHBOURS, min_sim: float = MIN_SIMILARITY,
                 block_size: int = BLOCK_SIZE) -> DataFrame:
    """The ``k`` best neighbours of each wanted word among ``words``; both are ``(list, word, unit)`` and meet within a list.

    Each side of a list is dealt into blocks of about ``block_size`` words, and every pair of blocks is one task.  The
    result is ranked per word by similarity descending, then neighbour.
    """

    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("*") / block_size).cast("int").alias(name))

    sizes = blocks(wanted, "wanted_blocks").join(blocks(words, "word_blocks"), "list")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("word"), F.col(own)).cast("int").alias(own[:-1])
        # New names: both sides may come from one table.
        own_columns = [F.col(c).alias(c) for c in ("list", "word", "unit")]
        return table.join(sizes, "list").select(*own_columns, block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]))

    cell = ["list", "wanted_block", "word_block"]
    found = dealt(wanted, "wanted_blocks", "word_blocks").groupBy(*cell).cogroup(
        dealt(words, "word_blocks", "wanted_blocks").groupBy(*cell)).applyInPandas(_pair_top_k(k, min_sim), OUTPUT_SCHEMA)
    w = Window.partitionBy("word").orderBy(F.desc("similarity"), F.asc("neighbour"))
    ranked = found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("word", F.col("rank").cast("int").alias("rank"), "neighbour", "similarity")


def nearest_words(vectors: DataFrame, k: int = TOP_NEIGHBOURS, min_sim: float = MIN_SIMILARITY,
                  block_size: int = BLOCK_SIZE, wanted: DataFrame | None = None) -> DataFrame:
    """Exact: each word, or only those of ``wanted (word)``, compared with every other word."""
    units = unit_vectors(vectors).withColumn("list", F.lit(0))
    asked = units if wanted is None else units.join(wanted.select("word").distinct(), "word", "left_semi")
    return best_matches(asked, units, k, min_sim, block_size)


def _nearest_centres(centres: np.ndarray, count: int):
    def run(units: pd.Series) -> pd.Series:
        near = np.stack(units.to_numpy()) @ centres.T
        return pd.Series(list(np.argsort(-near, axis=1, kind="stable")[:, :count].astype(np.int32)))

    return F.pandas_udf(run, "array<int>")


def build_index(vectors: DataFrame, path: str, lists: int | None = None, seed: int = DEFAULT_SEED) -> None:
    """Write an index of ``vectors (word, vector)`` to ``path``: the centres and one folder of words per centre.

    The centres are fitted on at most ``FIT_WORDS`` words each, drawn at random; all words are indexed.
    """
    units = unit_vectors(vectors)
    size = units.count()
    lists = lists or max(1, round(size**0.5))
    units.sample(min(1.0, FIT_WORDS * lists / max(size, 1)), seed).select("unit").write.parquet(f"{path}/sample")
    sample = units.sparkSession.read.parquet(f"{path}/sample").select(array_to_vector("unit").alias("features"))
    model = KMeans(k=lists, seed=seed, maxIter=10, initSteps=1, distanceMeasure="cosine").fit(sample)
    # As many centres as the square root of the vocabulary at most.
    centres = np.stack([c / np.linalg.norm(c) for c in model.clusterCenters()])
    units.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "list int, centre array<double>").write.parquet(f"{path}/centres")
    (units.withColumn("list", _nearest_centres(centres, 1)("unit")[0]).repartition("list")
     .write.partitionBy("list").parquet(f"{path}/words"))


def search_index(spark: SparkSession, path: str, wanted: DataFrame | None = None, k: int = TOP_NEIGHBOURS, min_sim: float = MIN_SIMILARITY,
                 probes: int = PROBES, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Near-complete: the best neighbours of all indexed words, or only of ``wanted (word)``, from the ``probes`` nearest lists of each.

    Similarities are exact; a neighbour in a list that isn't opened is missed.
    """
    centres = np.stack([r["centre"] for r in spark.read.parquet(f"{path}/centres").orderBy("list").collect()])
    words = spark.read.parquet(f"{path}/words")
    asked = words if wanted is None else words.join(wanted.select("word").distinct(), "word", "left_semi")
    probed = asked.select("word", "unit", F.explode(_nearest_centres(centres, probes)("unit")).alias("list"))
    return best_matches(probed, words, k, min_sim, block_size)


def pair_similarity(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the cosine similarity of ``word_a`` and ``word_b``; NULL when a word has no (non-zero) vector."""
    units = unit_vectors(vectors)
    a = units.select(F.col("word").alias("word_a"), F.col("unit").alias("_ua"))
    b = units.select(F.col("word").alias("word_b"), F.col("unit").alias("_ub"))
    j = pairs.join(a, "word_a", "left").join(b, "word_b", "left")
    dot = F.aggregate(F.zip_with("_ua", "_ub", lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)
    return j.select(*pairs.columns, dot.alias("similarity"))
