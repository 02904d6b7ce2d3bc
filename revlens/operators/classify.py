"""Four-class sentiment models: a count-based naive Bayes and an MLlib pipeline.

The naive Bayes model is a pair of small tables built with ``groupBy``:
token counts per class and class sizes.  Continuing training means adding
counts, and scoring is a join of each text's tokens with the per-token log
probabilities followed by a sum per row, all inside Spark.  The MLlib model
is a ``Pipeline`` of hashed term frequencies, engagement features and a
multinomial logistic regression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.constants import LABELS
from revlens.functions.joins import broadcast_checked
from revlens.functions.probs import argmax
from revlens.functions.text import is_all_digits, tokens


# Tokens a classifier reads of each text, and what marks the tokens that stand for likes and replies.
MAX_TOKENS = 128
ENGAGEMENT_MARK = "#"


def engagement_tokens() -> list[Column]:
    """The likes and replies of a row as two tokens, in buckets that double in width."""
    return [F.concat(F.lit(f"{ENGAGEMENT_MARK}{c}:"), F.floor(F.log2(F.lit(1.0) + F.col(c))).cast("string"))
            for c in ("likes", "replies")]


def model_tokens(df: DataFrame, text_col: str, stopwords: DataFrame, id_col: str = "id",
                 engagement: bool = False, max_tokens: int | None = None) -> DataFrame:
    """``(id, token)`` with repeats: comment tokens that are not stop words, longer than one
    character and not all digits (ASCII words count).  With ``max_tokens`` only a text's first
    tokens are read; with ``engagement``, bucketed likes and replies are two extra tokens."""
    found = tokens(F.col(text_col))
    exploded = df.select(id_col, F.explode(found if max_tokens is None else F.slice(found, 1, max_tokens)).alias("token"))
    sw = broadcast_checked(stopwords.select(F.col("word").alias("token")).distinct())
    kept = exploded.join(sw, "token", "left_anti").filter((F.length("token") > 1) & ~is_all_digits(F.col("token")))
    if not engagement:
        return kept
    return kept.unionByName(df.select(id_col, F.explode(F.array(*engagement_tokens())).alias("token")))


@dataclass
class NaiveBayesModel:
    """Token counts per class (``token, c0..c3``) and class sizes (``label, n``)."""

    token_counts: DataFrame
    class_sizes: DataFrame

    def merged_with(self, other: "NaiveBayesModel") -> "NaiveBayesModel":
        """The model trained on both data sets: counts simply add up."""
        counts = self.token_counts.unionByName(other.token_counts).groupBy("token").agg(
            *[F.sum(f"c{k}").alias(f"c{k}") for k in LABELS])
        sizes = self.class_sizes.unionByName(other.class_sizes).groupBy("label").agg(F.sum("n").alias("n"))
        return NaiveBayesModel(counts, sizes)

    def kept_on_executors(self) -> "NaiveBayesModel":
        """The model for scoring without a broadcast, which would send all of it through the driver for every batch of rows."""
        return NaiveBayesModel(self.token_counts.hint("merge"), self.class_sizes)

    def save(self, path: str) -> None:
        self.token_counts.write.mode("errorifexists").parquet(f"{path}/token_counts")
        self.class_sizes.write.mode("errorifexists").parquet(f"{path}/class_sizes")

    @staticmethod
    def load(spark, path: str) -> "NaiveBayesModel":
        return NaiveBayesModel(spark.read.parquet(f"{path}/token_counts"), spark.read.parquet(f"{path}/class_sizes"))


def fit_naive_bayes(train: DataFrame, stopwords: DataFrame, text_col: str = "content", id_col: str = "id",
                    label_col: str = "label", engagement: bool = False, max_tokens: int | None = None) -> NaiveBayesModel:
    """Count tokens per class over labelled training rows."""
    rows = train.filter(F.col(label_col).isNotNull())
    # The labels are as many as the training rows: a merge join keeps them on the executors.
    toks = model_tokens(rows, text_col, stopwords, id_col, engagement, max_tokens).join(
        rows.select(id_col, F.col(label_col).alias("_label")).hint("merge"), id_col)
    counts = toks.groupBy("token").agg(*[F.count_if(F.col("_label") == k).cast("bigint").alias(f"c{k}")
                                         for k in LABELS])
    sizes = rows.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return NaiveBayesModel(counts, sizes)


def _log_tables(model: NaiveBayesModel, alpha: float = 1.0):
    """Per-token log P(w | c) and per-class log priors, with additive smoothing ``alpha`` over |V|."""
    stats = model.token_counts.agg(
        F.count(F.lit(1)).alias("v"), *[F.sum(f"c{k}").alias(f"t{k}") for k in LABELS]).collect()[0]
    sizes = {r["label"]: r["n"] for r in model.class_sizes.collect()}
    n_total = sum(sizes.values())
    v = stats["v"]
    log_p = model.token_counts.select(
        "token", *[F.log((F.col(f"c{k}") + alpha) / F.lit(float((stats[f"t{k}"] or 0) + alpha * v))).alias(f"lp{k}")
                   for k in LABELS])
    priors = [math.log(sizes[k] / n_total) if sizes.get(k) else None for k in LABELS]
    return log_p, priors


def score_naive_bayes(model: NaiveBayesModel, rows: DataFrame, stopwords: DataFrame, text_col: str = "content",
                      id_col: str = "id", engagement: bool = False, alpha: float = 1.0,
                      max_tokens: int | None = None) -> DataFrame:
    """``(id, probs, pred)`` for every row; tokens outside the vocabulary are ignored.

    ``alpha`` is the additive smoothing (1 is Laplace).  A class without
    training rows gets probability 0.
    """
    log_p, priors = _log_tables(model, alpha)
    toks = model_tokens(rows, text_col, stopwords, id_col, max_tokens=max_tokens)
    sums = toks.join(log_p, "token").groupBy(id_col).agg(*[F.sum(f"lp{k}").alias(f"s{k}") for k in LABELS])
    if engagement:
        # Every row has these two tokens, so they are looked up in place instead of meeting on a few join keys.
        known = {r["token"]: r for r in log_p.filter(F.col("token").startswith(ENGAGEMENT_MARK)).collect()}
        found = [F.create_map(*[F.lit(x) for t, r in known.items() for x in (t, r[f"lp{k}"])]) if known else None for k in LABELS]
        extra = [sum((F.coalesce(F.try_element_at(m, t), F.lit(0.0)) for t in engagement_tokens()), F.lit(0.0))
                 if m is not None else F.lit(0.0) for m in found]
    else:
        extra = [F.lit(0.0)] * len(LABELS)
    # The sums are as many as the rows: a merge join keeps them on the executors, whatever the size of a batch.
    scored = rows.select(id_col, *[e.alias(f"e{k}") for k, e in zip(LABELS, extra)]).join(sums.hint("merge"), id_col, "left").select(
        id_col, *[(F.coalesce(f"s{k}", F.lit(0.0)) + F.col(f"e{k}")).alias(f"s{k}") for k in LABELS])
    scores = [F.lit(priors[k]) + F.coalesce(F.col(f"s{k}"), F.lit(0.0)) if priors[k] is not None else None
              for k in LABELS]
    present = [s for s in scores if s is not None]
    top = F.greatest(*present) if len(present) > 1 else present[0]
    exps = [F.exp(s - top) if s is not None else F.lit(0.0) for s in scores]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    probs = F.array(*[e / total for e in exps])
    return scored.select(id_col, probs.alias("probs")).withColumn("pred", argmax("probs"))


# --- MLlib pipeline -------------------------------------------------------------------------


def featurize(df: DataFrame, text_col: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Model input: the first ``max_tokens`` kept tokens of the text, plus log likes and replies."""
    toks = F.slice(tokens(F.col(text_col)), 1, max_tokens)
    return df.withColumn("tokens", toks).withColumn("log_likes", F.log1p("likes")).withColumn(
        "log_replies", F.log1p("replies"))


def logistic_pipeline(max_iter: int, reg_param: float, num_features: int = 1 << 16):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, VectorAssembler

    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=1),
        VectorAssembler(inputCols=["tfidf", "log_likes", "log_replies"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=max_iter,
                           regParam=reg_param, elasticNetParam=0.0),
    ])


def pipeline_scores(model, features: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, probs, pred)`` from a fitted pipeline."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(features)
    probs = vector_to_array("probability")
    return out.select(id_col, probs.alias("probs")).withColumn("pred", argmax("probs"))

