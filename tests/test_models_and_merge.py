"""Naive Bayes against a brute-force count, held-out accuracy, and label-merge rules."""

import math
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from revlens.operators import classify as clf
from revlens.operators import sampling as smp
from revlens.plans import models
from revlens.plans.common import labelled


def test_scores_of_a_batch_are_not_gathered_for_a_broadcast(spark):
    # made-up labelled texts
    rows = spark.createDataFrame([(1, "座椅舒服", 1), (2, "座椅很差", 0), (2, "座椅很差", 0)], "id bigint, content string, label int")
    stop = spark.createDataFrame([], "word string")
    scored = clf.score_naive_bayes(clf.fit_naive_bayes(rows, stop), rows, stop)
    assert sorted((r.id, r.pred) for r in scored.collect()) == [(1, 1), (2, 0), (2, 0)]
    top = next(line for line in scored._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line)
    assert "SortMergeJoin" in top and "LeftOuter" in top


def test_naive_bayes_matches_brute_force(spark):
    # made-up labelled texts
    train = [(1, "座椅舒服", 1), (2, "座椅很差", 0), (3, "外观漂亮", 1), (4, "外观一般", 2)]
    df = spark.createDataFrame(train, "id bigint, content string, label int")
    stop = spark.createDataFrame([], "word string")
    model = clf.fit_naive_bayes(df, stop)
    test = spark.createDataFrame([(9, "座椅漂亮未知", None)], "id bigint, content string, label int")
    probs = clf.score_naive_bayes(model, test, stop).collect()[0].probs

    def pairs(s):
        return [s[i:i + 2] for i in range(len(s) - 1)]

    counts = {c: Counter() for c in range(4)}
    for _, text, label in train:
        counts[label].update(pairs(text))
    vocab = set().union(*counts.values())
    scores = []
    for c in range(4):
        n_c = sum(1 for r in train if r[2] == c)
        if n_c == 0:
            scores.append(None)
            continue
        total = sum(counts[c].values())
        s = math.log(n_c / len(train)) + sum(math.log((counts[c][w] + 1) / (total + len(vocab)))
                                             for w in pairs("座椅漂亮未知") if w in vocab)
        scores.append(s)
    top = max(s for s in scores if s is not None)
    exps = [math.exp(s - top) if s is not None else 0.0 for s in scores]
    expected = [e / sum(exps) for e in exps]
    assert all(abs(a - b) < 1e-9 for a, b in zip(probs, expected))
    assert probs[3] == 0.0


def test_naive_bayes_beats_majority_on_held_out_rows(spark):
    rows = labelled(spark, data_dir("sf0.01")).filter(F.col("label").isNotNull())
    split = smp.stratified_split(rows, 42)
    train = split.filter("split = 'train'")
    valid = split.filter("split = 'validation'")
    model = clf.fit_naive_bayes(train, spark.createDataFrame([], "word string"), engagement=True)
    scored = clf.score_naive_bayes(model, valid, spark.createDataFrame([], "word string"), engagement=True)
    acc = scored.join(valid.select("id", "label"), "id").select(
        F.avg((F.col("pred") == F.col("label")).cast("double"))).collect()[0][0]
    majority = valid.groupBy("label").count().agg(F.max("count")).collect()[0][0] / valid.count()
    assert acc > majority


def test_naive_bayes_scores_match_reference_sql(spark):
    folder = data_dir("sf0.001")
    assert_same(models.naive_bayes_scores(spark, folder), duck(folder), models.NAIVE_BAYES_SQL)


def test_label_merge_rules(spark):
    raw = spark.createDataFrame([(1, 2), (2, 2), (3, None), (4, 1)], "id bigint, sentiment_analysis_results int")
    # made-up change feed: unchanged, changed, NULL label, unknown id, late older update, tie on time
    updates = spark.createDataFrame([
        (10, 1, 2, "2024-10-02 00:00:00"), (11, 2, 3, "2024-10-02 00:00:00"), (12, 3, None, "2024-10-02 00:00:00"),
        (13, 99, 1, "2024-10-02 00:00:00"), (14, 2, 0, "2024-10-01 00:00:00"), (15, 4, 3, "2024-10-03 00:00:00"),
        (16, 4, 0, "2024-10-03 00:00:00"), (16, 4, 0, "2024-10-03 00:00:00"),
    ], "update_id bigint, comment_id bigint, new_label int, updated_at string").withColumn(
        "updated_at", F.to_timestamp("updated_at"))
    merged = {r.comment_id: (r.label, r.changed) for r in
              models.apply_label_winners(raw, models.winning_updates(updates)).collect()}
    assert merged == {1: (2, False), 2: (3, True), 3: (None, False), 4: (0, True)}


def test_label_merge_matches_reference_sql(spark):
    folder = data_dir("odd")
    assert_same(models.label_merge_job(spark, folder), duck(folder), models.LABEL_MERGE_SQL)


def test_incremental_scoring_resumes_and_second_run_writes_nothing(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="scoring-", dir=os.environ.get("TMPDIR", "/tmp"))
    first = models.run_incremental_scoring(spark, folder, out, batch_size=100)
    n = first.count()
    assert n == first.select("comment_id").distinct().count() > 0
    probs_ok = first.select(F.max(F.abs(F.aggregate("probs", F.lit(0.0), lambda a, b: a + b) - 1))).collect()[0][0]
    assert probs_ok < 1e-6
    before = sorted(os.listdir(os.path.join(out, "scores")))
    again = models.run_incremental_scoring(spark, folder, out, batch_size=100)
    assert sorted(os.listdir(os.path.join(out, "scores"))) == before
    assert again.count() == n
    quarantined = spark.read.parquet(os.path.join(out, "quarantine", "*")).count()
    assert quarantined > 0
