"""Training, evaluation and staged training: what they return and the files they leave."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from revlens.plans import augmentation, models
from revlens.sources.reports import read_json_report
from revlens.sources.tables import read_published


@pytest.fixture(scope="module")
def grouped(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("grouped"))
    augmentation.run_grouped_v4(spark, data_dir("sf0.01"), folder)
    return folder


def test_training_beats_the_commonest_class_and_saves_the_best_candidate(spark, tmp_path):
    scores = models.run_classifier_training(spark, f"{data_dir('sf0.01')}/labelled_comments.parquet", str(tmp_path)).toPandas()
    assert (scores.pred == scores.label).mean() > scores.label.value_counts(normalize=True).max()
    assert scores.probs.map(lambda p: abs(sum(p) - 1) < 1e-6 and min(p) >= 0).all()
    tried = spark.read.parquet(f"{tmp_path}/candidates").orderBy(F.desc("f1_weighted"), "candidate").collect()
    assert len(tried) == len(models.NB_CANDIDATES)
    assert read_json_report(spark, f"{tmp_path}/model_spec.json")["spec"] == list(models.NB_CANDIDATES[tried[0]["candidate"]])


def test_evaluation_uses_the_test_split_of_the_augmented_set(spark, grouped, tmp_path):
    report = {r["row_name"]: r for r in models.run_model_evaluation(spark, grouped, str(tmp_path), "v4").collect()}
    test = spark.read.parquet(f"{grouped}/variants_test")
    assert report["weighted avg"]["support"] == test.count() == sum(report[str(k)]["support"] for k in range(4))
    cells = read_published(spark, f"{tmp_path}/confusion_matrix").collect()
    right = sum(c["count"] for c in cells if c["true_label"] == c["pred_label"])
    assert report["weighted avg"]["accuracy"] == pytest.approx(right / test.count())
    written = read_json_report(spark, f"{tmp_path}/evaluation_report.json")
    assert written["model_version"] == "classifier-v4" and len(written["metrics"]) == len(report)


def test_stages_are_validated_on_comments_they_never_saw(spark, tmp_path):
    stages = models.run_staged_training(spark, data_dir("sf0.01"), str(tmp_path)).collect()
    assert [s["stage"] for s in stages] == ["v1", "v2", "v3", "v4"]
    seen = set()
    for s in stages:
        split = spark.read.parquet(f"{tmp_path}/{s['stage']}/split").select("source_id", "split").toPandas()
        seen |= set(split.source_id[split.split == "train"])
        assert s["train_rows"] == (split.split == "train").sum()
        assert s["validation_rows"] == (~split.source_id[split.split == "validation"].isin(seen)).sum() > 0
        assert 0 < s["accuracy"] <= 1


def test_doubtful_labels_match_reference_sql(spark):
    assert_same(models.label_audit_job(spark, data_dir("sf0.001")), duck(data_dir("sf0.001")), models.LABEL_AUDIT_SQL)
