"""Keyword jobs and score metrics against reference SQL, plus hand-made edge cases."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from revlens.functions.probs import argmax, threshold_label
from revlens.operators import keywords as kw
from revlens.operators import metrics as mt
from revlens.plans import evaluation, text_jobs, vector_jobs

TEXT_QUERIES = [
    (text_jobs.stopword_list, text_jobs.STOPWORD_LIST_SQL),
    (text_jobs.comment_tokens, text_jobs.COMMENT_TOKENS_SQL),
    (text_jobs.entity_keywords_job, text_jobs.ENTITY_KEYWORDS_SQL),
    (text_jobs.category_keywords_job, text_jobs.CATEGORY_KEYWORDS_SQL),
    (text_jobs.corpus_vocabulary_job, text_jobs.CORPUS_VOCABULARY_SQL),
    (text_jobs.tfidf_keywords, text_jobs.TFIDF_KEYWORDS_SQL),
    (text_jobs.lexicon_filter, text_jobs.LEXICON_FILTER_SQL),
    (text_jobs.keyword_drilldown, text_jobs.KEYWORD_DRILLDOWN_SQL),
    (text_jobs.domain_relevance_scores, text_jobs.DOMAIN_RELEVANCE_SQL),
    (evaluation.labelled_set_load, evaluation.LABELLED_SET_LOAD_SQL),
    (evaluation.label_distribution_report, evaluation.LABEL_DISTRIBUTION_SQL),
    (evaluation.threshold_predictions, evaluation.THRESHOLD_PREDICTIONS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.roc_auc_ovr, evaluation.ROC_AUC_SQL),
    (evaluation.log_loss, evaluation.LOG_LOSS_SQL),
    (evaluation.best_model, evaluation.BEST_MODEL_SQL),
    (evaluation.error_cases, evaluation.ERROR_CASES_SQL),
    (evaluation.uncertainty_sample, evaluation.UNCERTAINTY_SAMPLE_SQL),
    (evaluation.threshold_search_job, evaluation.THRESHOLD_SEARCH_SQL),
    (vector_jobs.word_vector_load, vector_jobs.WORD_VECTOR_LOAD_SQL),
    (vector_jobs.nearest_words, vector_jobs.NEAREST_WORDS_SQL),
]


@pytest.mark.parametrize("query,sql", TEXT_QUERIES, ids=[q.__name__ for q, _ in TEXT_QUERIES])
def test_matches_reference_sql(spark, query, sql):
    folder = data_dir("odd")
    assert_same(query(spark, folder), duck(folder), sql)


def test_slice_four_sums_labels_and_category_is_a_true_top_list(spark):
    cars = spark.createDataFrame([(1, "a", "t1", "SUV", "燃油"), (2, "b", "t2", "SUV", "燃油")],
                                 "car_id int, car_name string, table_name string, car_type string, power_type string")
    rows = [(1, 1, "座椅座椅", True, 1), (2, 1, "外观外观", True, 1), (3, 1, "外观", True, 0),
            (4, 2, "外观", True, 2), (5, 2, "空间空间", True, 2), (6, 2, "空间空间", True, 2)]
    comments = spark.createDataFrame(rows, "comment_id bigint, entity_id int, text string, has_text boolean, label int")
    stop = spark.createDataFrame([("的",)], "word string")
    counts = kw.keyword_counts(comments, cars, stop)
    by = {(r.entity_id, r.sentiment_type, r.word): r["count"] for r in counts.collect()}
    assert by[(1, 4, "外观")] == by[(1, 1, "外观")] + by[(1, 0, "外观")]
    top = kw.keywords_by_category(counts, cars, k=1).filter("sentiment_type = 4").collect()
    assert [(r.category, r.word) for r in top] == [("SUV", "外观"), ("燃油", "外观")]


def test_keyword_rule_drops_ascii_only_on_request(spark):
    comments = spark.createDataFrame([(1, "座椅好 2024 ABS A柱")], "comment_id bigint, text string").withColumn(
        "has_text", F.lit(True))
    stop = spark.createDataFrame([("椅好",)], "word string")
    strict = {r.token for r in kw.comment_tokens(comments, stop).filter("is_keyword").collect()}
    loose = {r.token for r in kw.comment_tokens(comments, stop, drop_ascii=False).filter("is_keyword").collect()}
    assert strict == {"座椅"}
    assert loose == {"座椅", "ABS"}


def test_threshold_rule_is_strict_and_ties_go_low(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.2, 0.2],), ([0.45, 0.41, 0.07, 0.07],), ([0.1, 0.3, 0.3, 0.3],)],
                               "probs array<double>")
    got = [r[0] for r in df.select(threshold_label("probs", 0.4)).collect()]
    assert got == [0, 1, 2]
    assert [r[0] for r in df.select(argmax("probs")).collect()] == [1, 0, 1]


def test_never_predicted_class_has_zero_precision_and_equal_scores_give_half_auc(spark):
    rows = spark.createDataFrame([("v", 1, 0, [0.25, 0.25, 0.25, 0.25]), ("v", 2, 1, [0.25, 0.25, 0.25, 0.25]),
                                  ("v", 3, 2, [0.25, 0.25, 0.25, 0.25])],
                                 "model_version string, id bigint, label int, probs array<double>").withColumn(
        "pred", argmax("probs"))
    report = mt.classification_report(mt.confusion(rows, ["model_version"]), ["model_version"])
    by = {r.row_name: r for r in report.collect()}
    assert by["3"].precision == 0.0 and by["1"].precision == 0.0
    auc = {r.row_name: r.auc for r in mt.roc_auc_ovr(rows, ["model_version"]).collect()}
    assert auc["0"] == 0.5 and auc["3"] is None and auc["mean"] == 0.5


def test_frequent_word_estimates_stay_within_bounds(spark):
    from revlens.operators.sketches import approx_top_words

    # made-up word stream: a few heavy words and a long tail, spread over many partitions
    words = [("hot",)] * 3000 + [("warm",)] * 1200 + [(f"w{i}",) for i in range(6000)] * 2
    df = spark.createDataFrame(words, "word string").repartition(7)
    total = len(words)
    est = {r.word: r["count"] for r in approx_top_words(df, 5, counters=64).collect()}
    assert abs(est["hot"] - 3000) <= total / 65 and abs(est["warm"] - 1200) <= total / 65
    assert len(est) <= 5


def test_approx_vocabulary_matches_exact_within_error(spark):
    folder = data_dir("sf0.01")
    exact = {r.word: r["count"] for r in text_jobs.corpus_vocabulary_job(spark, folder).collect()}
    approx = {r.word: r["count"] for r in text_jobs.approx_vocabulary_top(spark, folder).collect()}
    total = sum(exact.values())
    assert all(abs(approx[w] - exact[w]) <= 0.001 * total for w in approx if w in exact)
    assert len(approx) <= 500


def test_tfidf_counts_the_tokens_once(spark):
    """Comments made up for the test: one repeats its word, one has no keyword."""
    comments = spark.createDataFrame([(1, 1, "座椅，座椅"), (2, 1, "座椅"), (3, 2, "外观"), (4, 2, "ok")], "comment_id long, entity_id int, text string").selectExpr(
        "*", "true as has_text")
    cars = spark.createDataFrame([(1,), (2,)], "car_id int")
    found = kw.tfidf_keywords(comments, cars, spark.createDataFrame([], "word string"))
    assert sorted((r.entity_id, r.word, r.tf, r.df) for r in found.collect()) == [(1, "座椅", 3, 2), (2, "外观", 1, 1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
