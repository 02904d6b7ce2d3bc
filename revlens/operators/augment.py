"""Text augmentation: car-name templates, template filling, synonym replacement, quality.

Every random choice is a seeded hash draw keyed by the output row (and piece
position), so the same seed gives the same rows under any partitioning.
Words are found by joining the substrings of each text to the word list, and
only the pieces that change are put back into the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.constants import DEFAULT_SEED
from revlens.functions.joins import broadcast_checked
from revlens.functions.random import uniform
from revlens.functions.text import tokens
from revlens.operators.matching import cut_words, replaced
from revlens.operators.sampling import number_rows

SLOT = "{car_name}"
MIN_TEMPLATE_CHARS = 10
MAX_TEMPLATE_CHARS = 500
SYNONYM_PROBABILITY = 0.3
VARIANTS_PER_ROW = 5
TEMPLATE_SHARE = 0.6
SYNONYM_SHARE = 0.4
# Numbers of the commonest words' vectors that a task keeps in memory, 32 MB in all.
HELD_VALUES = 4_000_000


def extract_templates(labelled: DataFrame, car_models: DataFrame, min_chars: int = MIN_TEMPLATE_CHARS,
                      max_chars: int = MAX_TEMPLATE_CHARS) -> DataFrame:
    """Distinct ``(label, template)``: car names replaced by ``{car_name}``, longest name first."""
    rows = labelled.filter(F.col("label").isNotNull()).select("label", "content", F.sha2("content", 256).alias("_text"))
    cuts = cut_words(rows.dropDuplicates(["_text"]), "_text", "content", car_models, "car_name")
    edits = F.transform("cuts", lambda c: F.struct(c["start"].alias("start"), F.length(c["word"]).alias("length"), F.lit(SLOT).alias("new")))
    replaced_names = rows.join(cuts, "_text").select("label", replaced(F.col("content"), edits).alias("template"))
    n = F.length("template")
    return replaced_names.filter(n.between(min_chars, max_chars)).distinct()


def fill_templates(draws: DataFrame, templates: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Template augmentation for ``draws`` (``draw_id, label, car_name, content``).

    A template of the row's label is drawn uniformly and its slots filled with
    the car name; if that reproduces the source text, one redraw is made.
    With no template for the label the text stays as it is.
    """
    pool = number_rows(templates, seed, "template:number", "template", "t_no", keys=["label"])
    sizes = pool.groupBy("label").agg(F.count(F.lit(1)).alias("pool"))
    rows = draws.join(broadcast_checked(sizes), "label", "left")

    def pick(purpose):
        return (F.floor(uniform(seed, purpose, "draw_id") * F.col("pool")) + 1).cast("bigint")

    rows = rows.withColumn("_p1", pick("template:first")).withColumn("_p2", pick("template:redraw"))
    first = pool.select("label", F.col("t_no").alias("_p1"), F.col("template").alias("_t1"))
    second = pool.select("label", F.col("t_no").alias("_p2"), F.col("template").alias("_t2"))
    j = rows.join(first, ["label", "_p1"], "left").join(second, ["label", "_p2"], "left")
    f1 = F.replace(F.col("_t1"), F.lit(SLOT), F.col("car_name"))
    f2 = F.replace(F.col("_t2"), F.lit(SLOT), F.col("car_name"))
    new = F.when(F.col("_t1").isNull(), F.col("content")).when(f1 == F.col("content"), f2).otherwise(f1)
    return j.withColumn("content", new).drop("_p1", "_p2", "_t1", "_t2", "pool")


def replace_synonyms(draws: DataFrame, vocabulary: DataFrame, neighbours: DataFrame, protected: DataFrame,
                     seed: int = DEFAULT_SEED, probability: float = SYNONYM_PROBABILITY) -> DataFrame:
    """Synonym augmentation for ``draws`` (``draw_id, car_name, content``).

    The text is cut left to right into the longest vocabulary words, else
    single characters.  Each piece that is not a protected term or the row's
    car name becomes, with ``probability``, one of its neighbours chosen
    uniformly; the pieces are joined back without a separator.
    """
    cuts = cut_words(draws, "draw_id", "content", vocabulary, "word")
    pieces = (cuts.select("draw_id", F.inline("cuts").alias("pos", "piece"))
              .join(draws.select("draw_id", "car_name"), "draw_id"))
    counts = neighbours.groupBy(F.col("word").alias("piece")).agg(F.count(F.lit(1)).alias("_n"))
    terms = protected.select(F.col("term").alias("piece")).distinct().withColumn("_protected", F.lit(True))
    tagged = pieces.join(counts, "piece", "left").join(broadcast_checked(terms), "piece", "left")
    key = F.concat_ws(":", F.col("draw_id").cast("string"), F.col("pos").cast("string"))
    eligible = (F.col("_n").isNotNull() & F.col("_protected").isNull() & (F.col("piece") != F.col("car_name"))
                & (uniform(seed, "synonym:replace", key) < probability))
    chosen = tagged.withColumn("_rank", F.when(eligible, (F.floor(uniform(seed, "synonym:pick", key) * F.col("_n"))
                                                         + 1).cast("int")))
    nb = neighbours.select(F.col("word").alias("piece"), F.col("rank").alias("_rank"), F.col("neighbour"))
    edits = chosen.join(nb, ["piece", "_rank"]).groupBy("draw_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("pos").alias("start"), F.length("piece").alias("length"), F.col("neighbour").alias("new")))).alias("_edits"))
    return draws.join(edits, "draw_id", "left").withColumn("content", replaced(F.col("content"), F.col("_edits"))).drop("_edits")


def augment(sources: DataFrame, templates: DataFrame, vocabulary: DataFrame, neighbours: DataFrame,
            protected: DataFrame, seed: int = DEFAULT_SEED, variants: int = VARIANTS_PER_ROW,
            template_share: float = TEMPLATE_SHARE, synonym_share: float = SYNONYM_SHARE) -> DataFrame:
    """``int(variants * N)`` new rows from N sources: the template share by templates, the rest by synonyms.

    Each row's source is drawn uniformly with replacement; ``id`` runs 1..rows
    (template rows first) and the originals are not in the output.
    """
    spark = sources.sparkSession
    n = sources.count()
    total = int(variants * n)
    n_template = int(template_share * total)
    n_synonym = int(synonym_share * total)
    if n == 0 or total == 0:
        return spark.createDataFrame([], "id bigint, source_id bigint, car_name string, content string, "
                                         "like_count string, sub_comment_count string, label int, aug_method string")
    numbered = number_rows(sources, seed, "augment:number", "id", "_no")
    draws = spark.range(1, n_template + n_synonym + 1).withColumnRenamed("id", "draw_id").withColumn(
        "aug_method", F.when(F.col("draw_id") <= n_template, "template_replace").otherwise("word2vec_similar")
    ).withColumn("_no", (F.floor(uniform(seed, "augment:source", "draw_id") * n) + 1).cast("bigint"))
    picked = draws.join(numbered.select("_no", F.col("id").alias("source_id"), "car_name", "content", "like_count",
                                        "sub_comment_count", "label"), "_no").drop("_no")
    by_template = fill_templates(picked.filter(F.col("aug_method") == "template_replace"), templates, seed)
    by_synonym = replace_synonyms(picked.filter(F.col("aug_method") == "word2vec_similar"), vocabulary, neighbours,
                                  protected, seed)
    out = by_template.unionByName(by_synonym)
    return out.select(F.col("draw_id").alias("id"), "source_id", "car_name", "content", "like_count",
                      "sub_comment_count", F.col("label").cast("int").alias("label"), "aug_method")


def token_count_cosine(df: DataFrame, id_col: str, a_col: str, b_col: str) -> DataFrame:
    """Cosine of the token-count vectors of two texts per row (0 when either has no tokens)."""
    sides = df.select(id_col, F.explode(tokens(F.col(a_col))).alias("token"), F.lit(1).alias("_a")).unionByName(
        df.select(id_col, F.explode(tokens(F.col(b_col))).alias("token"), F.lit(0).alias("_a")))
    per_token = sides.groupBy(id_col, "token").agg(F.sum("_a").alias("a"), F.sum(1 - F.col("_a")).alias("b"))
    per_row = per_token.groupBy(id_col).agg(
        F.sum(F.col("a") * F.col("b")).alias("dot"), F.sum(F.col("a") * F.col("a")).alias("na"),
        F.sum(F.col("b") * F.col("b")).alias("nb"))
    cos = F.when((F.col("na") > 0) & (F.col("nb") > 0), F.col("dot") / F.sqrt(F.col("na") * F.col("nb")))
    return df.select(id_col).join(per_row, id_col, "left").select(id_col, F.coalesce(cos, F.lit(0.0)).alias("cosine"))


def text_key(text: str):
    """What stands for a text in joins."""
    return F.sha2(text, 256)


def vocabulary_pieces(texts: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(key, words)``: the pieces of each distinct text of ``texts (content)`` that are words with a vector, repeats included.

    Texts are cut as for synonyms: left to right into the longest words.
    """
    distinct = texts.select("content", text_key("content").alias("key")).dropDuplicates(["key"])
    return cut_words(distinct, "key", "content", vectors, "word").select("key", F.col("cuts.word").alias("words"))


def piece_weights(pieces: DataFrame, corpus: DataFrame) -> DataFrame:
    """``(word, weight)``: ``ln((N + 1) / (d + 1))`` with d of the N rows of ``corpus (content)`` holding the word."""
    rows = corpus.groupBy(text_key("content").alias("key")).agg(F.count("*").alias("rows"))
    held = pieces.join(rows, "key", "left").select("rows", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("d"))
    return held.select("word", F.log(F.lit(float(corpus.count() + 1)) / (F.col("d") + 1)).alias("weight"))


def meaning_similarity(pairs: DataFrame, pieces: DataFrame, weights: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs (source_content, content)`` with ``similarity``: the cosine of the two texts' summed word vectors.

    Rare words weigh more.  A text without a weighted word has similarity 0 to any other, itself included.
    """
    weighted = weights.where("weight > 0").join(vectors.select("word", F.col("vector").cast("array<double>").alias("vector")), "word")
    width = (weighted.select(F.size("vector").alias("width")).first() or {"width": 1})["width"]
    # The commonest words weigh least.
    held = weighted.orderBy("weight", "word").limit(max(1, HELD_VALUES // max(1, width))).collect()
    matrix = np.array([[r["weight"] * x for x in r["vector"]] for r in held]).reshape(len(held), width)
    places = {r["word"]: i for i, r in enumerate(held)}
    texts, columns = pieces, ["words"]
    if weighted.count() > len(held):
        # Vectors of rarer words are added up by text beforehand.
        common = F.broadcast(pairs.sparkSession.createDataFrame([(word,) for word in places], "word string"))
        rare = pieces.select("key", F.explode("words").alias("word")).join(weighted.join(common, "word", "left_anti"), "word")
        sums = rare.groupBy("key").agg(Summarizer.sum(array_to_vector("vector"), F.col("weight")).alias("rest"))
        texts, columns = pieces.join(sums.select("key", vector_to_array("rest").alias("rest")), "key", "left"), ["words", "rest"]

    def total(words: np.ndarray | None, rest: np.ndarray | None = None) -> np.ndarray:
        place, n = np.unique([places[w] for w in (() if words is None else words) if w in places], return_counts=True)
        return n @ matrix[place.astype(int)] + (0.0 if rest is None else rest)

    def cosines(*sides: pd.Series) -> pd.Series:
        found = []
        for row in zip(*sides):
            a, b = total(*row[:len(columns)]), total(*row[len(columns):])
            length = np.sqrt((a @ a) * (b @ b))
            found.append(a @ b / length if length > 0 else 0.0)
        return pd.Series(found, dtype=float)

    found = pairs.withColumns({"_a": text_key("source_content"), "_b": text_key("content")})
    for side in ("_a", "_b"):
        found = found.join(texts.select(F.col("key").alias(side), *[F.col(c).alias(side + c) for c in columns]), side, "left")
    sides = [side + c for side in ("_a", "_b") for c in columns]
    return found.select(*pairs.columns, F.pandas_udf(cosines, "double")(*sides).alias("similarity"))
