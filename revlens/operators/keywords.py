"""Tokens, keyword counts and keyword rankings per car, per category and corpus-wide.

Tokenising is a built-in expression (``functions.text.tokens``) exploded with
``posexplode``; stop words are removed with a size-checked broadcast join.
Counting aggregates partially on the map side, so the shuffle carries one row
per (car, label, word) and map task rather than one per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.constants import ANY_LABEL_SLICE
from revlens.functions.joins import broadcast_checked
from revlens.functions.text import ascii_lower, is_all_ascii, is_all_digits, tokens
from revlens.operators.comments import category_bridge, known_entities
from revlens.operators.matching import with_matched_terms
from revlens.operators.rank import top_k

TOP_KEYWORDS = 70
TOP_VOCABULARY = 500
TOP_TFIDF = 30
TOP_DRILLDOWN = 20


def comment_tokens(comments: DataFrame, stopwords: DataFrame, drop_ascii: bool = True,
                   extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(comment_id, pos, token, is_keyword, is_stopword)`` for every comment with text.

    ``is_keyword``: not a stop word, longer than one character, not all digits
    and (with ``drop_ascii``) not all ASCII.  Case is kept.
    """
    exploded = comments.filter("has_text").select(
        "comment_id", *extra_cols, F.posexplode(tokens("text")).alias("pos", "token")
    )
    return _with_keyword_flags(exploded.withColumn("pos", F.col("pos").cast("int")), stopwords, drop_ascii)


def _with_keyword_flags(rows: DataFrame, stopwords: DataFrame, drop_ascii: bool = True) -> DataFrame:
    """``rows`` with ``is_keyword`` and ``is_stopword`` of their ``token``."""
    sw = broadcast_checked(stopwords.select(F.col("word").alias("_sw")).distinct())
    joined = rows.join(sw, rows["token"] == sw["_sw"], "left")
    stop = F.col("_sw").isNotNull()
    keyword = ~stop & (F.length("token") > 1) & ~is_all_digits(F.col("token"))
    if drop_ascii:
        keyword = keyword & ~is_all_ascii(F.col("token"))
    return joined.select(*rows.columns, keyword.alias("is_keyword"), stop.alias("is_stopword"))


def keyword_counts(comments: DataFrame, car_models: DataFrame, stopwords: DataFrame,
                   drop_ascii: bool = True) -> DataFrame:
    """Occurrences per ``(entity_id, sentiment_type, word)`` of keyword tokens in labelled comments of known cars.

    Slices 0..3 are the labels and slice 4 sums a word over all four; both come
    from one scan through grouping sets.
    """
    rows = known_entities(comments.filter(F.col("label").isNotNull()), car_models)
    toks = comment_tokens(rows, stopwords, drop_ascii=drop_ascii, extra_cols=("entity_id", "label")).filter(
        "is_keyword").select("entity_id", "label", F.col("token").alias("word"))
    counted = toks.groupingSets([["entity_id", "label", "word"], ["entity_id", "word"]],
                                "entity_id", "label", "word").agg(F.count(F.lit(1)).alias("count"))
    return counted.select("entity_id", F.coalesce("label", F.lit(ANY_LABEL_SLICE)).cast("int").alias("sentiment_type"),
                          "word", "count")


def _ranked_keywords(sliced: DataFrame, keys: list[str], k: int) -> DataFrame:
    ranked = top_k(sliced, [*keys, "sentiment_type"], [F.desc("count"), F.asc("word")], k)
    return ranked.select(
        *keys, F.col("sentiment_type").cast("int").alias("sentiment_type"), F.col("rank").cast("int").alias("rank"),
        "word", F.col("count").cast("bigint").alias("count"),
    )


def keywords_by_entity(counts: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Top-k keywords per car and slice by occurrences, ties by word."""
    return _ranked_keywords(counts, ["entity_id"], k)


def keywords_by_category(counts: DataFrame, car_models: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Top-k keywords per category and slice, counts summed over the category's cars first."""
    bridge = broadcast_checked(category_bridge(car_models).select("entity_id", "category"))
    per_cat = counts.join(bridge, "entity_id").groupBy("category", "sentiment_type", "word").agg(
        F.sum("count").alias("count"))
    return _ranked_keywords(per_cat, ["category"], k)


def cloud_weights(counts: DataFrame, car_models: DataFrame) -> DataFrame:
    """The keyword lists of cars and categories with display weights: 100 for a list's commonest word, others in proportion."""
    lists = keywords_by_entity(counts).select(F.lit("car").alias("selection_type"), F.col("entity_id").cast("string").alias("selection"),
                                              "sentiment_type", "word", "count")
    lists = lists.unionByName(keywords_by_category(counts, car_models).select(
        F.lit("type").alias("selection_type"), F.col("category").alias("selection"), "sentiment_type", "word", "count"))
    most = F.max("count").over(Window.partitionBy("selection_type", "selection", "sentiment_type"))
    return lists.withColumn("weight", F.lit(100.0) * F.col("count") / most)


def vocabulary_counts(comments: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Corpus-wide occurrences of tokens longer than one character that are not stop words."""
    toks = comment_tokens(comments, stopwords)
    return toks.filter(~F.col("is_stopword") & (F.length("token") > 1)).groupBy(
        F.col("token").alias("word")
    ).agg(F.count(F.lit(1)).alias("count"))


def vocabulary_top(comments: DataFrame, stopwords: DataFrame, k: int = TOP_VOCABULARY) -> DataFrame:
    """The corpus's k most frequent words, by count then word."""
    counts = vocabulary_counts(comments, stopwords).withColumn("_all", F.lit(0))
    ranked = top_k(counts, ["_all"], [F.desc("count"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", F.col("count").cast("bigint").alias("count"))


def tfidf_keywords(comments: DataFrame, car_models: DataFrame, stopwords: DataFrame,
                   k: int = TOP_TFIDF) -> DataFrame:
    """Per car, the k keywords with the highest ``tf * ln(N / df)``.

    A document is a comment of a known car with at least one keyword token;
    ``df`` counts documents containing the word, ``tf`` the word's occurrences
    in the car's comments.
    """
    rows = known_entities(comments, car_models).filter("has_text")
    n_docs = comment_tokens(rows, stopwords).filter("is_keyword").select("comment_id").distinct().count()
    # Each comment gives its tokens twice, with repeats for tf and without for the documents: one count with
    # partial sums gives both frequencies, and the keyword rule meets the counts, not the tokens.
    found = rows.select("entity_id", tokens("text").alias("words"))
    sides = found.select("entity_id", F.inline(F.array(
        F.struct("words", F.lit(1).alias("tf"), F.lit(0).alias("docs")),
        F.struct(F.array_distinct("words").alias("words"), F.lit(0).alias("tf"), F.lit(1).alias("docs")))))
    tf = sides.select("entity_id", "tf", "docs", F.explode("words").alias("token")).groupBy("entity_id", "token").agg(
        F.sum("tf").alias("tf"), F.sum("docs").alias("docs"))
    tf = _with_keyword_flags(tf, stopwords).filter("is_keyword").withColumnRenamed("token", "word")
    # A word has one row per car at most.
    scored = tf.withColumn("df", F.sum("docs").over(Window.partitionBy("word"))).withColumn(
        "score", F.col("tf") * F.log(F.lit(float(max(n_docs, 1))) / F.col("df"))
    )
    ranked = top_k(scored, ["entity_id"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("entity_id", F.col("rank").cast("int").alias("rank"), "word",
                         F.col("tf").cast("bigint").alias("tf"), F.col("df").cast("bigint").alias("df"), "score")


def lexicon_filter(comments: DataFrame, lexicon_ascii_folded: DataFrame) -> DataFrame:
    """Comments mentioning any lexicon term, with each matched term once, sorted."""
    texts = comments.filter("has_text").select("comment_id", "entity_id", "total", ascii_lower("text").alias("text"))
    return with_matched_terms(texts, "text", lexicon_ascii_folded).filter(F.size("matched_terms") > 0)


def keyword_drilldown(comments: DataFrame, lexicon_ascii_folded: DataFrame, k: int = TOP_DRILLDOWN) -> DataFrame:
    """For each lexicon term, its k most engaged mentioning comments (total desc, comment_id)."""
    matches = lexicon_filter(comments, lexicon_ascii_folded).select(
        "comment_id", "entity_id", "total", F.explode("matched_terms").alias("term")
    )
    ranked = top_k(matches, ["term"], [F.desc("total"), F.asc("comment_id")], k)
    return ranked.select("term", F.col("rank").cast("int").alias("rank"), "comment_id", "entity_id", "total")


def domain_relevance(comments: DataFrame, lexicon_terms: DataFrame) -> DataFrame:
    """Per comment with text: distinct lexicon hits, distinct tokens and ``least(1, hits / max(tokens, 2))``."""
    return text_relevance(comments.filter("has_text"), "comment_id", "text", lexicon_terms)


def text_relevance(rows: DataFrame, key: str, text: str, lexicon_terms: DataFrame) -> DataFrame:
    """``key, hits, tokens, relevance`` of any text column; see ``domain_relevance``."""
    texts = rows.select(key, F.size(F.array_distinct(tokens(text))).cast("int").alias("tokens"), F.col(text).alias("_text"))
    hits = F.size("matched_terms").cast("int").alias("hits")
    return with_matched_terms(texts, "_text", lexicon_terms).select(key, hits, "tokens").withColumn(
        "relevance", F.least(F.lit(1.0), F.col("hits") / F.greatest(F.col("tokens"), F.lit(2))))
