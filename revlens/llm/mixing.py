"""Mixing sources to target weights by temperature.

Source shares are raised to an exponent between 0 (all sources equal) and 1 (as
they are) and normalised.  The exponent is found by bisection: the flattest mix
that repeats no source more often than allowed, or the one with a wanted
entropy.  The weights are then realised as a schedule of blocks.  Every source
is read in passes, each a new permutation of its documents, and each block takes
its budgeted share of tokens from every source.

Only built-in expressions, joins and windows are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.joins import broadcast_checked
from revlens.llm.common import unused, written

BLOCK_TOKENS = 4_000_000
MAX_EPOCHS = 1.5
# Random draws are cut into this many parts per source and pass, so that running sums are taken part by part.
PARTS = 512


def find_exponent(sources: DataFrame, max_epochs: float | None = MAX_EPOCHS, target_entropy: float | None = None) -> float:
    """Bisect the exponent in [0, 1] over a table with the tokens of each source.

    The flattest mix that meets the limit wins: weights with an entropy of at most
    ``target_entropy`` (in nats) if given, else at most ``max_epochs`` passes over any source.
    Limits that no mix meets give 1, the sources as they are.
    """
    total, least, most = sources.agg(F.sum("source_tokens"), F.min("source_tokens"), F.max("source_tokens")).first()
    if not total:
        return 1.0

    def entropy(exponent: float) -> float:
        raised = F.pow(F.col("source_tokens") / F.lit(total), F.lit(exponent))
        scale, logs = sources.agg(F.sum(raised), F.sum(raised * F.log(raised))).first()
        return math.log(scale) - logs / scale

    def fits(exponent: float) -> bool:
        if target_entropy is not None:
            return entropy(exponent) <= target_entropy
        return (most / least) ** (1 - exponent) <= max_epochs

    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(30):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def source_plan(rows: DataFrame, max_epochs: float | None = MAX_EPOCHS, target_entropy: float | None = None) -> DataFrame:
    """Per source ``key``: its tokens, its weight in the mix, and the passes over it when the largest source is read once."""
    sources = written(rows.groupBy("key").agg(F.sum("tokens").alias("source_tokens")), "sources")
    exponent = F.lit(find_exponent(sources, max_epochs, target_entropy))
    most = sources.agg(F.max("source_tokens")).first()[0] or 1
    raised = F.pow(F.col("source_tokens") / most, exponent)
    scale = sources.agg(F.sum(raised)).first()[0] or 1.0
    return sources.select("key", "source_tokens", (raised / scale).alias("weight"),
                          F.pow(F.col("source_tokens") / most, exponent - 1).alias("passes"))


def token_count(text: str):
    """Words of a text, at least 1, so that every document has its place in the schedule."""
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))).cast("long")


def _draw(seed: int, *key):
    """A number from 0 to 2^62 - 1 that depends on the seed and the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 2)


def mix_schedule(docs: DataFrame, max_epochs: float | None = MAX_EPOCHS, target_entropy: float | None = None,
                 block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """The order of training: ``doc_id, source, tokens, epoch, block, place``, one row per use of a document.

    Every document is used at least once; those of small sources come again in later epochs
    until their source has its weight.  A block holds each source's share of ``block_tokens``,
    to within a document, in random order (``place``).  A null source is a source of its own.
    Repeated rows are scheduled one by one; other columns are ignored.
    """
    rows = written(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("key"), "source", token_count("text").alias("tokens"))
                   .withColumn("row", F.monotonically_increasing_id()), "source_tokens")
    plan = source_plan(rows, max_epochs, target_entropy)
    uses = (rows.join(broadcast_checked(plan), "key")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
            .withColumn("draw", _draw(seed, "epoch", "doc_id")))
    uses = uses.withColumn("part", F.expr(f"cast(draw div {2**62 // PARTS} as int)"))
    # Running token sums per source: over whole parts first, a small table, then within each part.
    parts = uses.groupBy("key", "epoch", "part").agg(F.sum("tokens").alias("part_tokens"))
    order = Window.partitionBy("key").orderBy("epoch", "part")
    parts = parts.withColumn("before", F.sum("part_tokens").over(order) - F.col("part_tokens")).drop("part_tokens")
    within = Window.partitionBy("key", "epoch", "part").orderBy("draw", "row")
    at = F.col("before") + F.sum("tokens").over(within) - F.col("tokens")
    placed = (uses.join(parts, ["key", "epoch", "part"]).withColumn("at", at)
              .where((F.col("epoch") == 0) | (F.col("at") < F.col("passes") * F.col("source_tokens")))
              .withColumn("block", F.floor(F.col("at") / (F.col("weight") * block_tokens)).cast("long")))
    place = F.row_number().over(Window.partitionBy("block").orderBy(_draw(seed, F.lit("place"), "epoch", "doc_id"), "row", "epoch")) - 1
    return placed.select("doc_id", "source", "tokens", "epoch", "block", place.alias("place"))


def mix_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents themselves with all their columns, each as often as the schedule uses it.

    Rows that share a doc_id are repeated alike; a row without one is used once.
    """
    key, times, use = (unused(n, docs) for n in ("again_id", "again", "use"))
    again = (mix_schedule(docs, **limits).where("epoch > 0 and doc_id is not null")
             .groupBy(F.col("doc_id").alias(key)).agg(F.max("epoch").alias(times)))
    uses = F.explode(F.sequence(F.lit(0), F.coalesce(times, F.lit(0))))
    return docs.join(again, docs["doc_id"] == again[key], "left").withColumn(use, uses).select(*docs.columns)
