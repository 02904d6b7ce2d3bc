"""Answers to requested cars and categories, sentiment by aspect, and profiles of the training sets."""

import pytest

from oracle import assert_same, data_dir, duck
from revlens.operators import aggregate as agg
from revlens.operators.sampling import split_profile
from revlens.plans import augmentation, lookup, text_jobs
from revlens.plans.common import LABELLED_SET_SQL
from revlens.sources.tables import read_published

TOTALS_SQL = f"""WITH rows AS (SELECT * FROM ({LABELLED_SET_SQL}) WHERE label IS NOT NULL)
SELECT 'total' AS split, coalesce(CAST(label AS VARCHAR), 'all') AS class, count(*) AS row_count,
       100.0 * count(*) / (SELECT count(*) FROM rows) AS share, avg(likes) AS mean_likes, avg(replies) AS mean_replies
FROM rows GROUP BY GROUPING SETS ((label), ())"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_aspects_match_reference_sql(spark, folder):
    assert_same(text_jobs.aspect_sentiment_job(spark, data_dir(folder)), duck(data_dir(folder)), text_jobs.ASPECT_SENTIMENT_SQL)


def test_comment_counts_once_for_each_aspect_it_mentions(spark):
    cars = spark.createDataFrame([(1,), (2,)], "car_id int")
    comments = spark.createDataFrame([(1, "HUD好 座椅好", 1), (1, "hud差", 0), (1, "座椅", None), (9, "hud", 1)],
                                     "entity_id int, text string, label int").selectExpr("*", "true as has_text")
    terms = spark.createDataFrame([("hud", "智能"), ("hud", "内饰"), ("座椅", "内饰"), ("座椅", "内饰")], "term string, aspect string")
    got = {(r.entity_id, r.aspect): (r.negative_count, r.positive_count, r.evaluation_rate)
           for r in agg.aspect_sentiment(comments, cars, terms).collect()}
    assert got == {(1, "智能"): (1, 1, 50.0), (1, "内饰"): (1, 1, 50.0), (2, "智能"): (0, 0, None), (2, "内饰"): (0, 0, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lookup_matches_reference_sql_and_reports_unanswered_requests(spark, folder, tmp_path):
    source = data_dir(folder)
    text_jobs.run_all_results_refresh(spark, source, f"{tmp_path}/results")
    found = lookup.run_result_lookup(spark, source, f"{tmp_path}/results", str(tmp_path))
    assert_same(found, duck(source), lookup.RESULT_LOOKUP_SQL)
    asked = {r[0] for r in duck(source).execute("SELECT request_id FROM lookup_requests").fetchall()}
    missed = {r.request_id for r in read_published(spark, f"{tmp_path}/lookup_unanswered").collect()}
    assert missed == asked - {r.request_id for r in found.select("request_id").distinct().collect()} and missed


def test_shares_are_those_of_the_split(spark):
    rows = spark.createDataFrame([("train", 0, 1.0, 0.0), ("train", 1, 3.0, 2.0), ("train", 1, 5.0, 1.0), ("test", 1, 2.0, 0.0)],
                                 "split string, label int, likes double, replies double")
    got = {(r["split"], r["class"]): (r.row_count, round(r.share, 3), r.mean_likes) for r in split_profile(rows).collect()}
    assert got == {("train", "0"): (1, 33.333, 1.0), ("train", "1"): (2, 66.667, 4.0), ("train", "all"): (3, 100.0, 3.0),
                   ("test", "1"): (1, 100.0, 2.0), ("test", "all"): (1, 100.0, 2.0)}


def test_training_set_profile_agrees_with_the_labelled_rows(spark):
    profile = augmentation.split_profile(spark, data_dir("sf0.001")).cache()
    for name in ("v1", "v2", "v3"):
        total = profile.where(f"dataset = '{name}' and split = 'total'").drop("dataset")
        assert_same(total, duck(data_dir("sf0.001")), TOTALS_SQL)
    counts = {(r.dataset, r["split"], r["class"]): r.row_count for r in profile.collect()}
    for name in ("v3", "v4"):
        for kind in ("0", "1", "2", "3", "all"):
            parts = sum(counts.get((name, s, kind), 0) for s in ("train", "validation", "test"))
            assert parts == counts[name, "total", kind]
