"""Toxic documents by multiple-instance learning.

A document is a bag of sentences and is toxic if any of them is, so sentence
scores are combined by noisy-or: ``1 - prod(1 - p(sentence))``.  Only documents
carry labels; the sentence model, a logistic model over words and word
beginnings, is fitted through the noisy-or and afterwards tells which sentences
offend.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents the model is fitted on at most, half of each class if there are enough.
SAMPLE_DOCUMENTS = 8_000
# Word beginnings used as features beside whole words: they carry over to inflected forms.
PREFIXES = (3, 4, 5, 6)
# Features kept: strongest association with the label first (chi-square, at least MIN_CHI2), in at least MIN_DOCUMENTS toxic documents.
MAX_FEATURES = 20_000
MIN_DOCUMENTS = 3
MIN_CHI2 = 8.0
STEPS, LEARNING_RATE, RIDGE = 300, 0.1, 1e-3

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W\d_]+")
SCORE_TYPE = ("score double, sentence int, sentence_start int, sentence_length int, "
              "offending array<struct<start:int,length:int,score:double>>")


def features(word: str) -> Iterator[str]:
    yield word
    for n in PREFIXES:
        if len(word) > n:
            yield word[:n] + "*"


class _WordWeights(dict):
    """Weight of a word: the sum over its features, computed once per word."""

    LIMIT = 500_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return value


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[str, float]

    def score(self, texts: Iterable[str | None]) -> list[tuple]:
        """Per text: noisy-or score, the worst sentence's number, start, length, and all sentences scoring at least 0.5."""
        weigh = _WordWeights(self.weights).__getitem__
        out = []
        for text in texts:
            spans = [(m.start(), m.end()) for m in SENTENCE.finditer(text or "")]
            if not spans:
                out.append((0.0, None, None, None, []))
                continue
            raw = np.array([sum(map(weigh, WORD.findall(text[s:e].lower()))) for s, e in spans]) + self.bias
            worst = int(raw.argmax())
            bad = [{"start": spans[i][0], "length": spans[i][1] - spans[i][0], "score": float(1 / (1 + np.exp(-raw[i])))}
                   for i in np.nonzero(raw >= 0)[0]]
            score = float(-np.expm1(-np.logaddexp(0, raw).sum()))
            out.append((score, worst, spans[worst][0], spans[worst][1] - spans[worst][0], bad))
        return out


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Fit the sentence model to document labels; ``weight`` undoes the sample's class balance.

    Without both classes nothing can be learnt and every text scores near 0.
    """
    toxic = np.asarray(toxic, dtype=bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(-30.0, {})
    # Only features of several toxic documents are counted elsewhere: the many rare words stay out of memory.
    parts = lambda text: {f for w in set(WORD.findall((text or "").lower())) for f in features(w)}
    seen, clean = Counter(), Counter()
    for text in (t for t, label in zip(texts, toxic) if label):
        seen.update(parts(text))
    seen = {f: n for f, n in seen.items() if n >= MIN_DOCUMENTS}
    for text in (t for t, label in zip(texts, toxic) if not label):
        clean.update(f for f in parts(text) if f in seen)
    n1, n0 = int(toxic.sum()), int((~toxic).sum())
    chi2 = {}
    for f, a in seen.items():
        b = clean[f]
        if a * n0 > b * n1 and a + b < len(texts):
            chi2[f] = (a * (n0 - b) - b * (n1 - a)) ** 2 * (n0 + n1) / ((a + b) * n1 * n0 * (n0 + n1 - a - b))
    chosen = sorted((f for f, x in chi2.items() if x >= MIN_CHI2), key=lambda f: (-chi2[f], f))[:MAX_FEATURES]
    index = {f: i for i, f in enumerate(chosen)}

    # Sentences without a chosen feature all score the bias: only their number counts.
    cols, rows, owner = [], [], []
    plain = np.zeros(len(texts))
    for d, text in enumerate(texts):
        for sentence in SENTENCE.finditer(text or ""):
            hits = [index[f] for w in WORD.findall(sentence.group().lower()) for f in features(w) if f in index]
            if hits:
                cols += hits
                rows += [len(owner)] * len(hits)
                owner.append(d)
            else:
                plain[d] += 1
    cols, rows, owner = (np.array(x, dtype=np.int64) for x in (cols, rows, owner))
    theta, moments = np.zeros(len(chosen) + 1), np.zeros((2, len(chosen) + 1))
    theta[-1] = -5.0
    weight = np.asarray(weight, dtype=float) / np.sum(weight)
    for step in range(1, STEPS + 1):
        z = theta[-1] + np.bincount(rows, theta[cols], len(owner))
        log_clean = np.bincount(owner, np.logaddexp(0, z), len(texts)) + plain * np.logaddexp(0, theta[-1])
        pull = weight * np.where(toxic, -1 / np.expm1(np.maximum(log_clean, 1e-9)), 1.0)
        slope = pull[owner] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(cols, slope[rows], len(chosen)), slope.sum() + (pull * plain).sum() / (1 + np.exp(-theta[-1])))
        gradient[:-1] += RIDGE * theta[:-1] / max(1, len(chosen)) ** 0.5
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient**2
        theta -= LEARNING_RATE * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(float(theta[-1]), dict(zip(chosen, theta[:-1].tolist())))


def held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """True for the fold of documents that no model is fitted on: crc32 of the id as text is divisible by ``folds``."""
    value = F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary"))
    return F.coalesce(value % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents outside the held-out fold.

    Which documents are drawn depends on their ids alone.  A doc_id labelled
    twice is toxic if either label says so; null labels and ids are left out.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    totals = {int(r["toxic"]): r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {k: min(n, max(sample // 2, sample - totals.get(1 - k, 0))) for k, n in totals.items()}
    drawn = None
    for k, n in share.items():
        part = known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        drawn = part if drawn is None else drawn.unionByName(part)
    if drawn is None:
        return fit([], np.array([]), np.array([]))
    # At most `sample` rows of two numbers: safe to broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").collect()
    toxic = np.array([r["toxic"] for r in rows])
    return fit([r["text"] or "" for r in rows], toxic, np.array([totals[int(t)] / share[int(t)] for t in toxic]))


def toxicity(text: str, model: ToxicityModel) -> Column:
    """A struct with the score of the whole text and the places of its offending sentences; empty and null texts score 0."""

    @F.pandas_udf(SCORE_TYPE)
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.score(texts), columns=["score", "sentence", "sentence_start", "sentence_length", "offending"]).astype(
            {"sentence": "Int32", "sentence_start": "Int32", "sentence_length": "Int32"})

    return run(F.col(text))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document its score, verdict (1 from 0.5 on) and offending sentences; other columns are ignored."""
    return (docs.select("doc_id", toxicity("text", model).alias("t"))
            .select("doc_id", held_out("doc_id").alias("held_out"), F.col("t.score").alias("score"),
                    (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                    "t.sentence", "t.sentence_start", "t.sentence_length", "t.offending"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    return docs.where(toxicity("text", model)["score"] < 0.5)
