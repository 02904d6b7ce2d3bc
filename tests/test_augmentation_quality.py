"""The augmentation job's files and its quality report, recomputed from the rows it wrote."""

from collections import Counter

import pytest

from oracle import data_dir
from revlens.functions.text import tokens
from revlens.plans import augmentation
from revlens.plans.common import labelled
from revlens.sources.reports import read_json_report


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("augmentation"))
    return folder, augmentation.run_augmentation_job(spark, data_dir("sf0.001"), folder)


def test_one_folder_per_method_holds_the_same_rows(spark, job):
    folder, made = job
    parts = spark.read.parquet(f"{folder}/by_method").select(*made.columns)
    assert parts.exceptAll(made).count() == 0 and made.exceptAll(parts).count() == 0
    for method in ("template_replace", "word2vec_similar"):
        assert spark.read.parquet(f"{folder}/by_method/aug_method={method}").count() == made.where(f"aug_method = '{method}'").count() > 0


def test_shared_words_are_compared_with_the_source(spark, job):
    folder, made = job
    sources = labelled(spark, data_dir("sf0.001")).where("label is not null")
    words = {r["content"]: Counter(r["t"]) for r in made.select("content").union(sources.select("content")).distinct().withColumn("t", tokens("content")).collect()}
    source = {r["id"]: r["content"] for r in sources.collect()}
    cosines = {r["id"]: r["cosine"] for r in spark.read.parquet(f"{folder}/quality_detail").collect()}
    rows = made.collect()
    assert len(cosines) == len(rows)
    for r in rows:
        a, b = words[r["content"]], words[source[r["source_id"]]]
        size = (sum(n * n for n in a.values()) * sum(n * n for n in b.values())) ** 0.5
        assert cosines[r["id"]] == pytest.approx(sum(n * b[w] for w, n in a.items()) / size if size else 0.0)


def test_report_sums_up_the_predictions(spark, job):
    folder, made = job
    preds = spark.read.parquet(f"{folder}/predictions")
    shares = {r["aug_method"]: r for r in augmentation.label_consistency_of(made, preds).collect()}
    pred = {r["id"]: r["pred"] for r in preds.collect()}
    report = {r["aug_method"]: r for r in read_json_report(spark, f"{folder}/quality_report.json")["methods"]}
    assert set(report) == {*shares, "all"}
    for method, row in shares.items():
        here = [r for r in made.collect() if r["aug_method"] == method]
        right = sum(pred[r["id"]] == r["label"] for r in here)
        assert (row["row_count"], row["consistent_rows"]) == (len(here), right)
        assert report[method]["consistency"] == pytest.approx(right / len(here))
        assert report[method]["consistency_pass"] == (right / len(here) >= augmentation.CONSISTENCY_PASS)
