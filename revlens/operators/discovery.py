"""Finding words in text without spaces: strings whose characters stick together and whose neighbours vary.

All figures follow from one count of the strings of up to seven characters.  A string's neighbours are the
strings one character longer, and its parts are shorter ones.  At most ``1 / LEAST_SHARE`` strings of a length can be frequent enough to be
words, whatever the size of the corpus, so everything after the count is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HAN_RUN = r"\p{IsHan}+"
LONGEST = 6
LEAST_COUNT = 10
# A word makes up at least this share of all characters.
LEAST_SHARE = 1 / 50_000
COHESION = 30.0
FREEDOM = 1.0
# Places of a run that are read together.
STRETCH = 256


def string_counts(texts: DataFrame, longest: int) -> DataFrame:
    """``(word, n)``: occurrences of every string of up to ``longest`` characters within runs of Han characters.

    Each place is counted once, with the longest string that begins there; the shorter ones follow from these counts.
    """
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(HAN_RUN), F.lit(0))).alias("run"))
    # Finding a place takes time in proportion to the text before it, so long runs are read in stretches.
    stretches = runs.select("run", F.explode(F.sequence(F.lit(1), F.length("run"), F.lit(STRETCH))).alias("start")).select(
        F.substring("run", F.col("start"), F.lit(STRETCH + longest - 1)).alias("run"), F.least(F.lit(STRETCH), F.length("run") - F.col("start") + 1).alias("places"))
    ahead = stretches.select("run", F.explode(F.sequence(F.lit(1), "places")).alias("at")).select(F.substring("run", F.col("at"), F.lit(longest)).alias("ahead"))
    counted = ahead.groupBy("ahead").agg(F.count("*").alias("n"))
    beginnings = F.array(*[F.when(F.length("ahead") >= k, F.substring("ahead", 1, k)) for k in range(1, longest + 1)])
    return counted.select("n", F.explode(beginnings).alias("word")).where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))


def discover_words(texts: DataFrame, stopwords: DataFrame, work: str) -> DataFrame:
    """``(word, count, cohesion, freedom)`` of the words of two to six characters in ``texts (text)``, stop words left out.

    ``cohesion``: how much more often the word occurs than its two parts would meet by chance, for the
    likeliest cut.  ``freedom``: the lower entropy of the characters before and after it; the edge of a run is a neighbour
    unlike any other.  The string counts are written to the folder ``work``.
    """
    string_counts(texts, LONGEST + 1).write.parquet(work)
    counts = texts.sparkSession.read.parquet(work)
    total = counts.where(F.length("word") == 1).agg(F.sum("n")).first()[0] or 0
    frequent = counts.where((F.col("n") >= LEAST_COUNT) & (F.col("n") >= total * LEAST_SHARE))
    words = frequent.where(F.length("word").between(2, LONGEST)).join(stopwords.select("word"), "word", "left_anti")

    # Parts of a frequent string are at least as frequent.
    cuts = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("at")).select(
        "word", "n", F.substring("word", F.lit(1), F.col("at")).alias("head"), F.substring("word", F.col("at") + 1, F.length("word")).alias("tail"))
    head, tail = (frequent.select(F.col("word").alias(part), F.col("n").cast("double").alias(f"{part}_n")) for part in ("head", "tail"))
    cohesion = cuts.join(head, "head").join(tail, "tail").groupBy("word", "n").agg(
        F.min(F.col("n") * F.lit(float(total)) / (F.col("head_n") * F.col("tail_n"))).alias("cohesion")).where(F.col("cohesion") >= COHESION)

    # With n(x) occurrences beside neighbour x, the entropy is ln n - sum(n(x) ln n(x)) / n; edges have n(x) = 1 and add nothing to the sum.
    longer = counts.where(F.length("word") > 2)
    for side, rest in (("after", F.substring("word", F.lit(1), F.length("word") - 1)), ("before", F.substring("word", F.lit(2), F.length("word")))):
        sums = longer.select(rest.alias("word"), (F.col("n") * F.log("n")).alias("part")).join(
            cohesion.select("word"), "word", "left_semi").groupBy("word").agg(F.sum("part").alias(side))
        cohesion = cohesion.join(sums, "word", "left")
    sides = [F.log("n") - F.coalesce(side, F.lit(0.0)) / F.col("n") for side in ("after", "before")]
    return cohesion.select("word", F.col("n").alias("count"), "cohesion", F.least(*sides).alias("freedom")).where(F.col("freedom") >= FREEDOM)
