"""Model jobs: training, evaluation, staged training, scoring pending comments and merging labels."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timezone
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.constants import (
    DEFAULT_SEED, NAME_SEPARATOR, SHIPPED_THRESHOLD, THRESHOLD_GRID, UNKNOWN_CAR_NAME,
)
from revlens.functions.joins import broadcast_checked
from revlens.functions.probs import threshold_label
from revlens.functions.text import parse_count
from revlens.operators import aggregate as agg
from revlens.operators import classify as clf
from revlens.operators import metrics as mt
from revlens.operators import sampling as smp
from revlens.operators.comments import labelled_set
from revlens.plans.common import LABELLED_SET_SQL, canonical, car_models, labelled, raw_comments, run_dir
from revlens.plans.datasets import load_labelled_input
from revlens.sources.delimited import read_labelled_export
from revlens.sources.reports import load_threshold, write_json_report
from revlens.sources.tables import list_children, committed, publish, read_published, read_table

SCORE_COLUMNS = ["comment_id", "label", "probs"]
LOG = logging.getLogger(__name__)


def no_stopwords(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "word string")


def decision_threshold(spark: SparkSession, config: str | None = None) -> float:
    """``best_threshold`` of the config at ``config`` on the cluster's file system, else of the one shipped in the package."""
    if config:
        return load_threshold(spark, config)
    shipped = resources.files("revlens.resources").joinpath("threshold_config.json").read_text(encoding="utf-8")
    return float(json.loads(shipped)["best_threshold"])


def _weighted_f1(scored: DataFrame) -> float:
    conf = mt.confusion(scored.withColumn("_k", F.lit(0)), ["_k"])
    report = mt.classification_report(conf, ["_k"]).filter(F.col("row_name") == "weighted avg")
    row = report.select("f1").collect()
    return float(row[0]["f1"]) if row else 0.0


# --- naive Bayes over the labelled export --------------------------------------------------


def run_naive_bayes_scores(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit the count model on hand labels, save it, and score every labelled-export row."""
    rows = labelled(spark, source)
    stop = _stopwords(spark, source)
    model = clf.fit_naive_bayes(rows, stop)
    model.save(f"{output}/model")
    saved = clf.NaiveBayesModel.load(spark, f"{output}/model")
    return clf.score_naive_bayes(saved, rows, stop)


def _stopwords(spark: SparkSession, folder: str) -> DataFrame:
    from revlens.sources.wordlists import stopword_list

    return stopword_list(read_table(spark, folder, "stopword_lines"))


def naive_bayes_scores(spark: SparkSession, folder: str) -> DataFrame:
    return run_naive_bayes_scores(spark, folder, run_dir(spark, "naive_bayes_scores"))


AUDIT_FOLDS = 5


def run_label_audit(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Find hand labels that a model which never saw them contradicts, and list them for relabelling, most confident first.

    Rows fall into folds by id, and each fold is scored by a naive Bayes model of the other folds' rows only.
    """
    rows = labelled(spark, source).where("label is not null")
    stop = _stopwords(spark, source)
    fold = F.pmod("id", F.lit(AUDIT_FOLDS))
    for k in range(AUDIT_FOLDS):
        held_out = rows.where(fold == k)
        clf.fit_naive_bayes(rows.where(fold != k), stop).save(f"{output}/model_{k}")
        scored = clf.score_naive_bayes(clf.NaiveBayesModel.load(spark, f"{output}/model_{k}"), held_out, stop)
        scored.join(held_out.select("id", "label"), "id").where("pred != label").select(
            "id", F.col("label").cast("int").alias("label"), "pred", F.col("probs")[F.col("pred")].alias("confidence"),
            F.col("probs")[F.col("label")].alias("label_probability")).write.parquet(f"{output}/doubtful/fold={k}")
    publish(spark.read.parquet(f"{output}/doubtful").drop("fold").orderBy(F.desc("confidence"), "id"), f"{output}/relabelling_list")
    return read_published(spark, f"{output}/relabelling_list")


def label_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_label_audit(spark, folder, run_dir(spark, "label_audit_job"))


# --- MLlib classifier -------------------------------------------------------------------------


def dataset_split(rows: DataFrame, version: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train/validation assignment of the v1, v2 or v3 recipe."""
    rows = rows.filter(F.col("label").isNotNull()).withColumn(
        "weight", F.lit(1.0) + F.log1p("likes") + F.log1p("replies"))
    if version == "v1":
        rows = smp.balanced_sample(rows, 1000, seed)
    elif version == "v2":
        rows = smp.balanced_sample(rows, 3000, seed, weight_col="weight")
    elif version != "v3":
        raise ValueError(f"unknown dataset version {version}")
    return smp.stratified_split(rows, seed)


def prepared_split(spark: SparkSession, folder: str) -> DataFrame:
    """The train, validation and test files that a v4 dataset job wrote to ``folder``; ids are unique within a split."""
    parts = [labelled_set(read_labelled_export(spark, f"{folder}/{name}")).withColumn("split", F.lit(name)) for name in ("train", "validation", "test")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


NB_CANDIDATES = (("naive_bayes", 1.0), ("naive_bayes", 0.5), ("naive_bayes", 0.2))
LOGISTIC_CANDIDATES = (("logistic", 10, 0.01), ("logistic", 25, 0.01))


def fit_candidate(spec: tuple, train: DataFrame):
    if spec[0] == "naive_bayes":
        return clf.fit_naive_bayes(train, no_stopwords(train.sparkSession), engagement=True, max_tokens=clf.MAX_TOKENS)
    return clf.logistic_pipeline(spec[1], spec[2]).fit(clf.featurize(train, "content").withColumn(
        "label", F.col("label").cast("double")))


def score_candidate(spec: tuple, model, rows: DataFrame) -> DataFrame:
    """``(id, probs, pred)`` of a fitted candidate for rows with ``id, content, likes, replies``."""
    if spec[0] == "naive_bayes":
        return clf.score_naive_bayes(model, rows, no_stopwords(rows.sparkSession), engagement=True, alpha=spec[1],
                                       max_tokens=clf.MAX_TOKENS)
    return clf.pipeline_scores(model, clf.featurize(rows, "content"))


def save_candidate(spec: tuple, model, path: str) -> None:
    if spec[0] == "naive_bayes":
        model.save(path)
    else:
        model.write().save(path)


def load_candidate(spark: SparkSession, spec: tuple, path: str):
    if spec[0] == "naive_bayes":
        return clf.NaiveBayesModel.load(spark, path)
    from pyspark.ml import PipelineModel

    return PipelineModel.load(path)


def run_classifier_training(spark: SparkSession, input_path: str, output: str, dataset: str = "v3",
                            candidates: tuple[tuple, ...] = NB_CANDIDATES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train every candidate on the train split and keep the best by validation weighted F1.

    Candidates are naive Bayes settings (smoothing) or logistic-regression
    pipelines (``("logistic", max_iter, reg_param)``); the earliest wins ties.
    ``input_path`` is the labelled export or, for dataset v4, the folder that its job wrote.
    Saves the chosen model under ``output/model`` (its spec in
    ``output/model_spec.json``) and per-candidate metrics under
    ``output/candidates``; returns the chosen model's validation scores.
    """
    split = prepared_split(spark, input_path) if dataset == "v4" else dataset_split(
        labelled_set(load_labelled_input(spark, input_path)), dataset, seed)
    split.write.mode("errorifexists").parquet(f"{output}/split")
    split = spark.read.parquet(f"{output}/split")
    train = split.filter(F.col("split") == "train")
    valid = split.filter(F.col("split") == "validation")
    truth = valid.select("id", F.col("label").cast("int"))
    results = []
    best = None
    fitted = {}
    for i, spec in enumerate(candidates):
        key = spec[0] if spec[0] == "naive_bayes" else spec
        if key not in fitted:
            fitted[key] = fit_candidate(spec, train)
        scored = score_candidate(spec, fitted[key], valid).join(truth, "id")
        f1 = _weighted_f1(scored)
        results.append((i, str(spec), f1))
        if best is None or f1 > best[0]:
            best = (f1, spec, fitted[key])
    spark.createDataFrame(results, "candidate int, spec string, f1_weighted double").write.mode(
        "errorifexists").parquet(f"{output}/candidates")
    spec = best[1]
    save_candidate(spec, best[2], f"{output}/model")
    write_json_report(spark, {"spec": list(spec), "dataset": dataset}, f"{output}/model_spec.json")
    chosen = load_candidate(spark, spec, f"{output}/model")
    return score_candidate(spec, chosen, valid).join(truth, "id").select("id", "label", "probs", "pred")


def trained_classifier(spark: SparkSession, output: str):
    """The chosen model of a training run and a function scoring ``id, content, likes, replies`` rows."""
    from revlens.sources.reports import read_json_report

    spec = tuple(read_json_report(spark, f"{output}/model_spec.json")["spec"])
    model = load_candidate(spark, spec, f"{output}/model")
    return lambda rows: score_candidate(spec, model, rows)


def classifier_training_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_classifier_training(spark, f"{folder}/labelled_comments.parquet", run_dir(spark, "classifier_training_job"))


def run_model_evaluation(spark: SparkSession, input_path: str, output: str, dataset: str = "v3") -> DataFrame:
    """Train the classifier, score its held-out split, write the confusion matrix and a JSON report.

    Dataset v4 has a test split of its own; earlier ones are judged on their validation split.
    """
    scores = run_classifier_training(spark, input_path, f"{output}/training", dataset)
    if dataset == "v4":
        test = spark.read.parquet(f"{output}/training/split").where("split = 'test'")
        scores = trained_classifier(spark, f"{output}/training")(test).join(test.select("id", "label"), "id")
    conf = mt.confusion(scores.withColumn("_k", F.lit(0)), ["_k"])
    report = mt.classification_report(conf, ["_k"]).drop("_k")
    publish(conf.drop("_k"), f"{output}/confusion_matrix")
    rows = report.collect()
    write_json_report(spark, {
        "model_version": f"classifier-{dataset}",
        "evaluated_at": datetime.now(timezone.utc).isoformat(),
        "metrics": [r.asDict() for r in rows],
    }, f"{output}/evaluation_report.json")
    return report.select("row_name", "precision", "recall", "f1", "support", "accuracy")


def model_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_model_evaluation(spark, f"{folder}/labelled_comments.parquet", run_dir(spark, "model_evaluation_job"))


# --- scoring pending comments ----------------------------------------------------------------


def model_input(comments: DataFrame, cars: DataFrame) -> DataFrame:
    """Model text ``name：text`` for validated rows (an unknown car is named 未知车型)."""
    names = broadcast_checked(cars.select(F.col("car_id").cast("int").alias("entity_id"), "car_name"))
    named = comments.join(names, "entity_id", "left")
    name = F.coalesce(F.col("car_name"), F.lit(UNKNOWN_CAR_NAME))
    return named.withColumn("content", F.concat(name, F.lit(NAME_SEPARATOR), F.col("text")))


def train_scoring_model(spark: SparkSession, folder: str) -> clf.NaiveBayesModel:
    """The sentiment model used for write-backs: counts over every hand-labelled row."""
    rows = labelled(spark, folder)
    return clf.fit_naive_bayes(rows, no_stopwords(spark), engagement=True)


def score_pending(model: clf.NaiveBayesModel, pending: DataFrame, cars: DataFrame, threshold: float) -> DataFrame:
    """``(comment_id, label, probs)`` for pending rows with text, labelled by the threshold rule."""
    rows = model_input(pending, cars).select(F.col("comment_id").alias("id"), "content", "likes", "replies")
    scored = clf.score_naive_bayes(model, rows, no_stopwords(pending.sparkSession), engagement=True)
    return scored.select(F.col("id").alias("comment_id"), threshold_label("probs", threshold).alias("label"), "probs")


def committed_scores(spark: SparkSession, output: str) -> DataFrame | None:
    """Scores of every committed batch of earlier runs into ``output``."""
    paths = [f"{output}/scores/{n}" for n in sorted(list_children(spark, f"{output}/scores"))
             if n.startswith("batch=") and committed(spark, f"{output}/scores/{n}")]
    return spark.read.parquet(*paths) if paths else None


def write_label_snapshot(spark: SparkSession, comments: DataFrame, output: str) -> None:
    """Write all comments with their labels, new ones included, unless the latest snapshot already holds every committed score."""
    stamps = {kind: [n.split("=")[1].split("-")[0] for n in list_children(spark, f"{output}/{kind}") if committed(spark, f"{output}/{kind}/{n}")]
              for kind in ("scores", "snapshots")}
    if max(stamps["scores"], default="") <= max(stamps["snapshots"], default=""):
        return
    scores = committed_scores(spark, output)
    snapshot = comments.join(scores.select("comment_id", F.col("label").alias("_new")), "comment_id", "left")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    snapshot.select("comment_id", "source_table", F.coalesce("_new", "raw_label").alias("sentiment_analysis_results")
                    ).write.mode("errorifexists").parquet(f"{output}/snapshots/run={stamp}")


# Pending rows that are scored and committed together, unless that makes more batches than this: every batch reads the whole model.
BATCH_ROWS = 200_000
MAX_BATCHES = 8


def run_incremental_scoring(spark: SparkSession, source: str, output: str, model_version: str = "nb-v1",
                            batch_size: int | None = None, max_retries: int = 3,
                            threshold_config: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score every comment without a label and write the labels back, resuming after a stop.

    Rows are validated before the name prefix is added: pending rows without
    text go to ``quarantine`` (table, reason, id).  The rest are written once,
    in batches of about ``batch_size`` rows by hash (by default 200,000, or an eighth of the
    rows if that is more), and each batch reads its own part; its scores are a committed folder, so a restart skips committed rows
    and a run with no pending rows writes nothing.  If batches fail
    ``max_retries`` times, their rows are recorded in ``dead_letter`` and the job
    fails once the others are done.  Finally a new labelled snapshot is written, also by a
    run that finds nothing pending because the one before stopped just short of it.

    ``model_path`` names a saved model; without it the one under ``output`` is
    used, and trained first if there is none.
    """
    threshold = decision_threshold(spark, threshold_config)
    cars = car_models(spark, source)
    comments = canonical(spark, source, keep_raw=True)
    pending = comments.filter(F.col("raw_label").isNull())
    done = committed_scores(spark, output)
    if done is not None:
        pending = pending.join(done.select("comment_id"), "comment_id", "left_anti")
    quarantine_runs = [f"{output}/quarantine/{n}" for n in list_children(spark, f"{output}/quarantine")
                       if committed(spark, f"{output}/quarantine/{n}")]
    if quarantine_runs:
        pending = pending.join(spark.read.parquet(*quarantine_runs).select("comment_id"), "comment_id", "left_anti")
    blank = pending.filter(~F.col("has_text")).select("source_table", F.lit("blank_text").alias("reason"),
                                                      "comment_id")
    todo = pending.filter("has_text")
    n_todo = todo.count()
    has_blank = blank.limit(1).count() > 0
    empty = spark.createDataFrame([], "comment_id bigint, label int, probs array<double>")
    if n_todo == 0:
        write_label_snapshot(spark, comments, output)
    if n_todo == 0 and not has_blank:
        return done.select(*SCORE_COLUMNS) if done is not None else empty
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    if has_blank:
        blank.write.mode("errorifexists").parquet(f"{output}/quarantine/run={stamp}")
    if n_todo == 0:
        return done.select(*SCORE_COLUMNS) if done is not None else empty
    own_model = model_path is None
    model_path = model_path or f"{output}/models/{model_version}"
    if own_model and not committed(spark, f"{model_path}/class_sizes"):
        train_scoring_model(spark, source).save(model_path)
    model = clf.NaiveBayesModel.load(spark, model_path).kept_on_executors()
    n_batches = max(1, -(-n_todo // (batch_size or max(BATCH_ROWS, -(-n_todo // MAX_BATCHES)))))
    batches = f"{output}/pending/run={stamp}"
    todo.select("comment_id", "source_table", "entity_id", "text", "likes", "replies",
                F.pmod(F.xxhash64("comment_id"), F.lit(n_batches)).cast("int").alias("batch")
                ).repartition("batch").write.mode("errorifexists").partitionBy("batch").parquet(batches)
    todo = spark.read.parquet(batches)
    failed: list[int] = []
    for b in range(n_batches):
        part = todo.filter(F.col("batch") == b)
        for attempt in range(max_retries):
            try:
                score_pending(model, part, cars, threshold).write.mode("errorifexists").parquet(
                    f"{output}/scores/batch={stamp}-{b:05d}" + (f"-retry{attempt}" if attempt else ""))
                break
            except Exception as exc:
                if attempt == max_retries - 1:
                    failed.append(b)
                    LOG.warning("batch %d failed %d times: %s", b, max_retries, str(exc)[:300])
    if failed:
        dead = todo.filter(F.col("batch").isin(failed)).select(
            "source_table", F.lit("scoring_failed").alias("reason"), "comment_id")
        dead.write.mode("errorifexists").parquet(f"{output}/dead_letter/run={stamp}")
        raise RuntimeError(f"{len(failed)} of {n_batches} batches could not be scored; see {output}/dead_letter")
    write_label_snapshot(spark, comments, output)
    scores = committed_scores(spark, output)
    return scores.select(*SCORE_COLUMNS)


def incremental_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_incremental_scoring(spark, folder, run_dir(spark, "incremental_scoring_job"))


def run_rescore_and_refresh(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Score pending comments, merge the labels, then refresh the per-car sentiment counts."""
    scores = run_incremental_scoring(spark, source, f"{output}/scoring")
    comments = canonical(spark, source, keep_raw=True)
    merged = comments.join(scores.select("comment_id", F.col("label").alias("_new")), "comment_id", "left").withColumn(
        "label", F.coalesce("_new", "label"))
    counts = agg.sentiment_counts(merged, car_models(spark, source))
    publish(counts, f"{output}/car_evaluation_stats")
    out = read_published(spark, f"{output}/car_evaluation_stats")
    return out.select("entity_id", *agg.COUNT_COLUMNS, sum(F.col(c) for c in agg.COUNT_COLUMNS).alias(
        "labelled_total"))


def rescore_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return run_rescore_and_refresh(spark, folder, run_dir(spark, "rescore_and_refresh"))


# --- label merge ------------------------------------------------------------------------------


def usable_updates(updates: DataFrame) -> DataFrame:
    """Distinct deliveries with a known-looking id and a label 0..3."""
    return updates.dropDuplicates(["update_id"]).filter(
        F.col("comment_id").isNotNull() & F.col("new_label").between(0, 3))


def winning_updates(updates: DataFrame) -> DataFrame:
    """Per comment, the update with the latest ``updated_at`` (highest ``update_id`` on ties)."""
    return usable_updates(updates).groupBy("comment_id").agg(
        F.max(F.struct("updated_at", "update_id", "new_label")).alias("_w")).select(
        "comment_id", F.col("_w.updated_at").alias("updated_at"), F.col("_w.update_id").alias("update_id"),
        F.col("_w.new_label").alias("new_label"))


def apply_label_winners(raw: DataFrame, winners: DataFrame) -> DataFrame:
    """One row per comment: the winning label or the stored one, and whether it really changed."""
    stored = raw.select(F.col("id").alias("comment_id"), F.col("sentiment_analysis_results").alias("_old"))
    j = stored.join(winners.select("comment_id", "new_label"), "comment_id", "left")
    changed = F.col("new_label").isNotNull() & ~F.col("new_label").eqNullSafe(F.col("_old"))
    return j.select("comment_id", F.coalesce("new_label", "_old").cast("int").alias("label"), changed.alias("changed"))


def run_label_merge(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Apply the change feed, write a new comments snapshot (the input is never touched), report changes."""
    raw = raw_comments(spark, source)
    merged = apply_label_winners(raw, winning_updates(read_table(spark, source, "label_updates")))
    merged.write.mode("errorifexists").parquet(f"{output}/snapshot")
    result = spark.read.parquet(f"{output}/snapshot")
    write_json_report(spark, {"changed_rows": result.filter("changed").count()}, f"{output}/merge_report.json")
    return result


def label_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_label_merge(spark, folder, run_dir(spark, "label_merge_job"))


# --- staged training and the release cycle ---------------------------------------------------


def _stage_split(spark: SparkSession, source: str, rows: DataFrame, stage: str, output: str, seed: int) -> DataFrame:
    """The stage's rows with ``split`` and ``source_id``, the comment that each was made from."""
    if stage != "v4":
        return dataset_split(rows, stage, seed).withColumn("source_id", F.col("id"))
    from revlens.plans.augmentation import run_grouped_v4

    run_grouped_v4(spark, source, f"{output}/{stage}/grouped", seed)
    made = [spark.read.parquet(f"{output}/{stage}/grouped/variants_{name}") for name in ("train", "validation", "test")]
    # Ids start anew in each split.
    return made[0].unionByName(made[1]).unionByName(made[2]).withColumn("likes", parse_count("like_count")).withColumn(
        "replies", parse_count("sub_comment_count"))


def run_staged_training(spark: SparkSession, source: str, output: str, seed: int = DEFAULT_SEED,
                        stages: tuple[str, ...] = ("v1", "v2", "v3", "v4")) -> DataFrame:
    """Train stage by stage on the v1..v4 sets, each stage adding its training counts to the previous model.

    A stage is validated only on comments, and on variants of comments, that no stage so far has trained on.
    Returns per-stage validation metrics: ``(stage, train_rows, validation_rows, accuracy, f1_weighted)``.
    """
    rows = labelled(spark, source)
    stop = _stopwords(spark, source)
    model = None
    trained_on = []
    results = []
    for stage in stages:
        split = _stage_split(spark, source, rows, stage, output, seed)
        split.write.mode("errorifexists").parquet(f"{output}/{stage}/split")
        split = spark.read.parquet(f"{output}/{stage}/split")
        train = split.filter(F.col("split") == "train")
        trained_on.append(train.select("source_id"))
        valid = split.filter(F.col("split") == "validation").join(reduce(DataFrame.union, trained_on), "source_id", "left_anti")
        step = clf.fit_naive_bayes(train, stop)
        model = step if model is None else model.merged_with(step)
        model.save(f"{output}/{stage}/model")
        model = clf.NaiveBayesModel.load(spark, f"{output}/{stage}/model")
        scored = clf.score_naive_bayes(model, valid, stop).join(valid.select("id", "label"), "id")
        conf = mt.confusion(scored.withColumn("_k", F.lit(0)), ["_k"])
        rep = mt.classification_report(conf, ["_k"]).filter(F.col("row_name") == "weighted avg").collect()[0]
        results.append((stage, train.count(), valid.count(), float(rep["accuracy"]), float(rep["f1"])))
    return spark.createDataFrame(results, "stage string, train_rows bigint, validation_rows bigint, "
                                          "accuracy double, f1_weighted double")


def staged_training(spark: SparkSession, folder: str) -> DataFrame:
    return run_staged_training(spark, folder, run_dir(spark, "staged_training"))


def run_model_release_cycle(spark: SparkSession, source: str, output: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train, evaluate, tune the threshold on validation data, publish the config, rescore pending comments.

    Returns one row per step with its key figure.
    """
    rows = labelled(spark, source)
    split = dataset_split(rows, "v3", seed)
    split.write.mode("errorifexists").parquet(f"{output}/split")
    split = spark.read.parquet(f"{output}/split")
    train = split.filter(F.col("split") == "train")
    valid = split.filter(F.col("split") == "validation")
    model = clf.fit_naive_bayes(train, no_stopwords(spark), engagement=True)
    model.save(f"{output}/model")
    model = clf.NaiveBayesModel.load(spark, f"{output}/model").kept_on_executors()
    scored = clf.score_naive_bayes(model, valid, no_stopwords(spark), engagement=True).join(
        valid.select("id", "label").hint("merge"), "id")
    scored.write.mode("errorifexists").parquet(f"{output}/validation_scores")
    scored = spark.read.parquet(f"{output}/validation_scores")
    sweep = mt.threshold_sweep(scored, list(THRESHOLD_GRID)).collect()
    best = [r for r in sweep if r["is_best"]]
    chosen = best[0]["threshold"] if best else 0.5
    argmax_row = [r for r in sweep if r["threshold"] is None][0]
    config = f"{output}/threshold_config.json"
    write_json_report(spark, {"best_threshold": chosen, "description": "tuned on the validation split",
                              "model_version": "nb-release", "optimization_date":
                                  datetime.now(timezone.utc).strftime("%Y-%m-%d")}, config)
    scores = run_incremental_scoring(spark, source, f"{output}/scoring", model_version="nb-release",
                                     threshold_config=config, model_path=f"{output}/model")
    return spark.createDataFrame([
        ("validation_accuracy", float(argmax_row["accuracy"])),
        ("validation_f1_weighted", float(argmax_row["f1_weighted"])),
        ("best_threshold", float(chosen)),
        ("rescored_rows", float(scores.count())),
    ], "step string, value double")


def model_release_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return run_model_release_cycle(spark, folder, run_dir(spark, "model_release_cycle"))


# --- reference SQL (DuckDB) --------------------------------------------------

LABEL_MERGE_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM label_updates),
ok AS (SELECT * FROM u WHERE comment_id IS NOT NULL AND new_label BETWEEN 0 AND 3),
w AS (SELECT comment_id, arg_max(new_label, (updated_at, update_id)) AS new_label FROM ok GROUP BY 1)
SELECT r.id AS comment_id, CAST(COALESCE(w.new_label, r.sentiment_analysis_results) AS INTEGER) AS label,
       w.new_label IS NOT NULL AND w.new_label IS DISTINCT FROM r.sentiment_analysis_results AS changed
FROM review_comments r LEFT JOIN w ON w.comment_id = r.id
"""

_NB_TOKENS = r"""stop AS (
  SELECT DISTINCT w AS word FROM (
    SELECT regexp_replace(value, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS w
    FROM stopword_lines) WHERE w <> '' AND NOT starts_with(w, '#')),
toks AS (
  SELECT id, unnest(flatten(list_transform(regexp_extract_all(content, '[A-Za-z0-9]+|\p{Han}+'),
           lambda r: CASE WHEN regexp_matches(r, '^[A-Za-z0-9]') OR length(r) = 1 THEN [r]
                          ELSE list_transform(range(1, length(r)), lambda i: substr(r, i, 2)) END))) AS token
  FROM lab),
kept AS (SELECT id, token FROM toks WHERE token NOT IN (SELECT word FROM stop) AND length(token) > 1
         AND NOT regexp_matches(token, '^[0-9]+$'))"""

NAIVE_BAYES_SQL = f"""WITH lab AS ({LABELLED_SET_SQL}), {_NB_TOKENS},
train AS (SELECT k.token, l.label FROM kept k JOIN lab l USING (id) WHERE l.label IS NOT NULL),
voc AS (SELECT DISTINCT token FROM train),
v AS (SELECT count(*) AS v FROM voc),
tot AS (SELECT c.k AS label, (SELECT count(*) FROM train t WHERE t.label = c.k) AS total
        FROM (SELECT unnest([0, 1, 2, 3]) AS k) c),
cnt AS (SELECT voc.token, c.k AS label,
               (SELECT count(*) FROM train t WHERE t.token = voc.token AND t.label = c.k) AS n
        FROM voc, (SELECT unnest([0, 1, 2, 3]) AS k) c),
lp AS (SELECT cnt.token, cnt.label, ln((n + 1.0) / (tot.total + v.v)) AS lp FROM cnt JOIN tot USING (label), v),
pri AS (SELECT label, count(*) AS n, ln(count(*) / sum(count(*)) OVER ()) AS lprior
        FROM lab WHERE label IS NOT NULL GROUP BY label),
s AS (SELECT l.id, p.label, p.lprior + COALESCE((SELECT sum(lp.lp) FROM kept k JOIN lp ON lp.token = k.token
                                                WHERE k.id = l.id AND lp.label = p.label), 0) AS s
      FROM lab l, pri p),
e AS (SELECT id, label, exp(s - max(s) OVER (PARTITION BY id)) AS e FROM s),
p AS (SELECT id, label, e / sum(e) OVER (PARTITION BY id) AS p FROM e),
allp AS (SELECT l.id, c.k AS label, COALESCE(p.p, 0.0) AS p FROM lab l CROSS JOIN (SELECT unnest([0, 1, 2, 3]) AS k) c
         LEFT JOIN p ON p.id = l.id AND p.label = c.k),
arr AS (SELECT id, list(p ORDER BY label) AS probs FROM allp GROUP BY id)
SELECT id, probs, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS pred FROM arr
"""

# Each fold is scored with its own labels hidden from the model.
LABEL_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT id, l.label, pred, probs[pred + 1] AS confidence, probs[l.label + 1] AS label_probability
FROM ({NAIVE_BAYES_SQL.replace(LABELLED_SET_SQL, f"SELECT * REPLACE (CASE WHEN id % {AUDIT_FOLDS} <> {k} THEN label END AS label) FROM ({LABELLED_SET_SQL})")}) p
JOIN ({LABELLED_SET_SQL}) l USING (id) WHERE l.label <> pred AND id % {AUDIT_FOLDS} = {k}""" for k in range(AUDIT_FOLDS))
