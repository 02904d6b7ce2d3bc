"""Batch scoring after failures, the released model, the classifier's inputs and leak-free templates."""

import random

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from revlens.functions.text import tokens
from revlens.operators import classify as clf
from revlens.operators import metrics as mt
from revlens.plans import augmentation, models
from revlens.session import new_run_dir
from revlens.sources.delimited import read_labelled_export


def test_failed_batches_stop_the_job_and_a_restart_completes_it(spark, monkeypatch):
    folder, out = data_dir("sf0.001"), new_run_dir(spark, "test_scoring")
    score, calls = models.score_pending, []

    def failing(model, pending, cars, threshold):
        calls.append(1)
        if len(calls) in (2, 3):
            raise OSError("made up for the test")
        return score(model, pending, cars, threshold)

    monkeypatch.setattr(models, "score_pending", failing)
    with pytest.raises(RuntimeError, match="1 of"):
        models.run_incremental_scoring(spark, folder, out, batch_size=200, max_retries=2)
    lost = spark.read.parquet(f"{out}/dead_letter/*").count()
    done = models.committed_scores(spark, out).count()
    assert lost > 0 and done > 0
    monkeypatch.setattr(models, "score_pending", score)
    scores = models.run_incremental_scoring(spark, folder, out, batch_size=200)
    assert scores.count() == scores.select("comment_id").distinct().count() == done + lost


def test_a_stop_before_the_snapshot_is_made_good_by_the_next_run(spark, monkeypatch):
    folder, out = data_dir("sf0.001"), new_run_dir(spark, "test_snapshot")

    def stop(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(models, "write_label_snapshot", stop)
        with pytest.raises(OSError):
            models.run_incremental_scoring(spark, folder, out)
    assert not models.list_children(spark, f"{out}/snapshots")
    scores = models.run_incremental_scoring(spark, folder, out)
    models.run_incremental_scoring(spark, folder, out)
    assert len(models.list_children(spark, f"{out}/snapshots")) == 1
    labels = spark.read.parquet(f"{out}/snapshots/*").join(scores, "comment_id")
    assert labels.count() == scores.count() > 0 and labels.where("label != sentiment_analysis_results").count() == 0


def test_released_model_scores_the_pending_comments(spark, monkeypatch):
    out, used = new_run_dir(spark, "test_release"), []
    load = clf.NaiveBayesModel.load
    monkeypatch.setattr(clf.NaiveBayesModel, "load", staticmethod(lambda s, path: used.append(path) or load(s, path)))
    monkeypatch.setattr(models, "train_scoring_model", lambda *_: pytest.fail("another model was trained"))
    steps = {r["step"]: r["value"] for r in models.run_model_release_cycle(spark, data_dir("sf0.001"), out).collect()}
    assert set(used) == {f"{out}/model"} and steps["rescored_rows"] > 0


def test_batches_do_not_send_the_model_through_the_driver(spark, monkeypatch):
    score, plans = models.score_pending, []

    def noted(*args):
        scores = score(*args)
        plans.append(scores._jdf.queryExecution().executedPlan().toString())
        return scores

    monkeypatch.setattr(models, "score_pending", noted)
    models.run_incremental_scoring(spark, data_dir("sf0.001"), new_run_dir(spark, "test_model_joins"), batch_size=400)
    assert len(plans) > 1 and all("SortMergeJoin [token" in p for p in plans)


def test_batches_grow_with_the_pending_comments(spark, monkeypatch):
    monkeypatch.setattr(models, "BATCH_ROWS", 10, raising=False)
    out = new_run_dir(spark, "test_batches")
    assert models.run_incremental_scoring(spark, data_dir("sf0.001"), out).count() > 10 * 8
    assert len(models.list_children(spark, f"{out}/scores")) == 8


def test_training_labels_stay_on_the_executors(spark):
    rows = spark.createDataFrame([(1, "座椅舒服", 1), (2, "座椅很差", 0)], "id long, content string, label int")
    plan = clf.fit_naive_bayes(rows, models.no_stopwords(spark)).token_counts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [id" in plan


def test_shipped_threshold_needs_no_cluster_file():
    assert models.decision_threshold(None) == 0.4


def test_engagement_counts_like_two_more_tokens(spark):
    none = spark.createDataFrame([], "word string")
    rows = spark.createDataFrame([(i, f"座椅{'舒服' if i % 2 else '很差'}", float(i % 5), float(i % 3), i % 2) for i in range(40)],
                                 "id long, content string, likes double, replies double, label int")
    model = clf.fit_naive_bayes(rows, none, engagement=True)
    log_p, priors = clf._log_tables(model)
    sums = clf.model_tokens(rows, "content", none, engagement=True).join(log_p, "token").groupBy("id").agg(
        F.sum("lp0").alias("a"), F.sum("lp1").alias("b"))
    want = {r["id"]: 1 / (1 + 2.718281828459045 ** (r["b"] + priors[1] - r["a"] - priors[0])) for r in sums.collect()}
    got = {r["id"]: r["probs"][0] for r in clf.score_naive_bayes(model, rows, none, engagement=True).collect()}
    assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-9 for i in want)


def test_classifier_reads_a_texts_first_tokens(spark):
    rows = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(300)))], "id long, content string")
    none = spark.createDataFrame([], "word string")
    assert clf.model_tokens(rows, "content", none, max_tokens=clf.MAX_TOKENS).count() == 128
    assert clf.model_tokens(rows, "content", none).count() == 300


def test_rare_han_characters_pair_like_others(spark):
    df = spark.createDataFrame([("𠮷野",), ("a𠮷b",), ("野𠮷家",)], "t string")
    assert [r[0] for r in df.select(tokens("t")).collect()] == [["𠮷野"], ["a", "𠮷", "b"], ["野𠮷", "𠮷家"]]


def test_labelled_export_follows_its_header(spark):
    path = new_run_dir(spark, "test_export")
    spark.createDataFrame([("id|content|note|car_name",), ("7|很好|x|小车",)], "value string").coalesce(1).write.text(path)
    row = read_labelled_export(spark, path).collect()[0]
    assert (row["id"], row["content"], row["car_name"], row["like_count"]) == (7, "很好", "小车", None)


def test_close_thresholds_stay_apart(spark):
    rows = spark.createDataFrame([(1, [0.3, 0.403, 0.297, 0.0]), (0, [0.5, 0.2, 0.3, 0.0])], "label int, probs array<double>")
    got = {r["setting"]: r for r in mt.threshold_sweep(rows, [0.402, 0.404, 0.4]).collect()}
    assert set(got) == {"argmax", "0.40", "0.402", "0.404"}


def test_a_fine_grid_equals_predictions_one_by_one(spark):
    """Probabilities made up for the test, some of them exactly on a threshold."""
    rng = random.Random(4)
    grid = [i / 400 for i in range(1, 400)]
    rows = []
    for _ in range(300):
        p = [rng.choice([rng.random(), rng.choice(grid)]) for _ in range(4)]
        rows.append((rng.randrange(4), p))
    got = {r["threshold"]: r for r in mt.threshold_sweep(spark.createDataFrame(rows, "label int, probs array<double>"), grid).collect()}
    assert len(got) == 400
    for t in (None, *grid[::37]):
        pred = [p.index(max(p)) if t is None else 1 if p[1] > t else max((0, 2, 3), key=lambda k: (p[k], -k)) for _, p in rows]
        hits = sum(a == 1 and b == 1 for (a, _), b in zip(rows, pred))
        assert got[t]["accuracy"] == pytest.approx(sum(a == b for (a, _), b in zip(rows, pred)) / len(rows))
        assert got[t]["p_pos"] == pytest.approx(hits / max(pred.count(1), 1))
        assert got[t]["r_pos"] == pytest.approx(hits / sum(a == 1 for a, _ in rows))


def test_grouped_set_fills_only_templates_of_its_own_split(spark):
    out = new_run_dir(spark, "test_grouped")
    augmentation.run_grouped_v4(spark, data_dir("sf0.001"), out)
    cars = augmentation.car_models(spark, data_dir("sf0.001"))
    for name in ("train", "validation", "test"):
        own = spark.read.parquet(f"{out}/source_split").filter(F.col("split") == name)
        made = augmentation.aug.extract_templates(own, cars)
        used = augmentation.aug.extract_templates(
            spark.read.parquet(f"{out}/variants_{name}").filter("aug_method = 'template_replace'"), cars)
        foreign = used.join(made, ["label", "template"], "left_anti").count()
        assert foreign == 0
