"""Per-car and per-category jobs on hand-made comments, and against reference SQL on the test tables."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from revlens.operators import aggregate as agg
from revlens.operators import rank
from revlens.operators.comments import canonical_comments, validate_comments
from revlens.plans import dashboard

CARS = [(1, "甲Pro", "t_one", "SUV", "电动", "X"), (2, "乙GT", "t_two", "轿车", "燃油", None)]
CAR_SCHEMA = "car_id int, car_name string, table_name string, car_type string, power_type string, origin_country string"
RAW_SCHEMA = ("id bigint, source_table string, car_id string, user_id string, content string, like_count string, "
              "sub_comment_count string, sentiment_analysis_results int")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_counts_rank_numerically_and_total_adds(spark):
    cars = spark.createDataFrame(CARS, CAR_SCHEMA)
    raw = _raw(spark, [(1, "t_one", "1", "u", "a", "9", "0", 1), (2, "t_one", "001", "u", "b", "100", "5", 0),
                       (3, "t_one", " 1", "u", "c", "100", "1", None), (4, "t_two", None, "u", "d", "5", "1", 2)])
    comments = canonical_comments(raw, cars, keep_raw=True)
    top = rank.top_comments_by_entity(comments, cars).filter("entity_id = 1 AND interaction_type = 0")
    assert [r.comment_id for r in top.orderBy("rank").collect()] == [2, 3, 1]
    totals = {r.comment_id: r.total for r in comments.collect()}
    assert totals[4] == 6.0


def test_unscored_car_gets_zero_counts_and_null_shares(spark):
    cars = spark.createDataFrame(CARS, CAR_SCHEMA)
    raw = _raw(spark, [(1, "t_one", "1", "u", "a", "1", "0", None), (2, "t_two", "2", "u", "b", "1", "0", 1)])
    shares = agg.entity_sentiment_shares(canonical_comments(raw, cars), cars)
    one = shares.filter("entity_id = 1").collect()
    assert [r["count"] for r in one] == [0, 0, 0, 0]
    assert all(r.share is None for r in one)


def test_unknown_car_drops_and_electric_suv_counts_twice(spark):
    cars = spark.createDataFrame(CARS, CAR_SCHEMA)
    raw = _raw(spark, [(1, "t_one", "1", "u", "a", "1", "0", 1), (2, "t_other", "99", "u", "b", "1", "0", 1)])
    cat = agg.category_sentiment(canonical_comments(raw, cars), cars).filter("sentiment = 1")
    counts = {r.category: r["count"] for r in cat.collect()}
    assert counts["SUV"] == 1 and counts["新能源"] == 1 and counts["全部"] == 1 and counts["MPV"] == 0
    assert cat.filter("category = '电动'").count() == 0


def test_quarantine_reasons_in_order(spark):
    cars = spark.createDataFrame(CARS, CAR_SCHEMA)
    raw = _raw(spark, [(1, "t_other", "x", "u", None, "1", "0", 7), (2, "t_one", "1", "u", " 　", None, None, 1),
                       (3, "t_one", "1", "u", "fine", "n/a", "", 2)])
    reasons = {r.comment_id: r.reasons for r in validate_comments(raw, cars).collect()}
    assert reasons[1] == ["null_text", "invalid_label", "unknown_entity"]
    assert reasons[2] == ["blank_text"]
    assert reasons[3] == []


QUERIES = [
    (dashboard.sentiment_count_job, dashboard.SENTIMENT_COUNTS_SQL),
    (dashboard.entity_sentiment_api, dashboard.ENTITY_SENTIMENT_SHARES_SQL),
    (dashboard.category_sentiment_api, dashboard.CATEGORY_SENTIMENT_SQL),
    (dashboard.entity_top_comments_job, dashboard.ENTITY_TOP_COMMENTS_SQL),
    (dashboard.category_top_comments_job, dashboard.CATEGORY_TOP_COMMENTS_SQL),
    (dashboard.comment_page_api, dashboard.COMMENT_PAGES_SQL),
    (dashboard.entity_engagement_summary, dashboard.ENGAGEMENT_SUMMARY_SQL),
    (dashboard.entity_leaderboard, dashboard.ENTITY_LEADERBOARD_SQL),
    (dashboard.category_engagement_share, dashboard.CATEGORY_ENGAGEMENT_SHARE_SQL),
    (dashboard.scoring_backlog, dashboard.SCORING_BACKLOG_SQL),
    (dashboard.source_table_status, dashboard.SOURCE_TABLE_STATUS_SQL),
    (dashboard.canonical_comments, dashboard.CANONICAL_SQL),
    (dashboard.validate_and_quarantine, dashboard.QUARANTINE_SQL),
    (dashboard.null_profile, dashboard.NULL_PROFILE_SQL),
    (dashboard.text_quality_profile, dashboard.TEXT_QUALITY_PROFILE_SQL),
    (dashboard.entity_search_api, dashboard.ENTITY_SEARCH_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_reference_sql(spark, query, sql):
    folder = data_dir("sf0.001")
    assert_same(query(spark, folder), duck(folder), sql)
