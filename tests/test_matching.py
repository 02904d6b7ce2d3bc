"""Word-list matching: hand-made cases, a long list, and the lexicon queries' reference SQL."""

import pytest

from oracle import assert_same, data_dir, duck
from revlens.operators import matching
from revlens.operators.aggregate import rival_mentions
from revlens.operators.augment import replace_synonyms
from revlens.operators.matching import cut_words, with_matched_terms
from revlens.plans import augmentation, text_jobs


def test_terms_overlap_repeat_and_miss(spark):
    rows = spark.createDataFrame([(1, "abcabc𠮷野"), (2, ""), (3, None), (3, None), (4, "x\nab")], "id int, text string")
    terms = spark.createDataFrame([("ab",), ("abc",), ("𠮷",), ("野",), ("\na",), ("ab",)], "term string")
    got = sorted((r.id, r.matched_terms) for r in with_matched_terms(rows, "text", terms).collect())
    assert got == [(1, ["ab", "abc", "野", "𠮷"]), (2, []), (3, []), (3, []), (4, ["\na", "ab"])]
    assert {tuple(r.matched_terms) for r in with_matched_terms(rows, "text", terms.limit(0)).collect()} == {()}


def test_longest_word_wins_and_cuts_never_overlap_in_a_list_of_150000(spark):
    words = spark.range(150_000).selectExpr("concat('w', id, ';') as word").union(
        spark.createDataFrame([("ab",), ("abcd",), ("cde",), ("e",)], "word string"))
    texts = spark.createDataFrame([(1, "abcdeab w149999;"), (2, "none"), (3, "zz")], "k int, text string")
    got = {r.k: [(c.start, c.word) for c in r.cuts] for r in cut_words(texts, "k", "text", words, "word").collect()}
    assert got == {1: [(0, "abcd"), (4, "e"), (5, "ab"), (8, "w149999;")], 2: [(3, "e")]}


def test_texts_are_cut_in_place_and_a_longer_list_is_joined_alike(spark, monkeypatch):
    words = spark.createDataFrame([("ab",), ("abcd",), ("cde",), ("e",), ("𠮷野",), ("",), (None,)], "word string")
    texts = spark.createDataFrame([(1, "abcdeab𠮷野cd"), (2, "ab"), (3, "zz"), (4, None)], "k int, text string")

    def cuts():
        found = cut_words(texts, "k", "text", words, "word")
        return {r.k: [(c.start, c.word) for c in r.cuts] for r in found.collect()}, found._jdf.queryExecution().toString()

    got, plan = cuts()
    assert got == {1: [(0, "abcd"), (4, "e"), (5, "ab"), (7, "𠮷野")], 2: [(0, "ab")]} and "Join" not in plan and "Exchange" not in plan
    monkeypatch.setattr(matching, "MOST_WORDS", 2)
    assert cuts()[0] == got


def test_synonyms_spare_protected_words_and_the_car_name(spark):
    draws = spark.createDataFrame([(1, "car", "car fast red.old"), (2, "car", "none")], "draw_id long, car_name string, content string")
    near = spark.createDataFrame([("car", 1, "bus"), ("fast", 1, "quick"), ("red", 1, "blue"), ("old", 1, "aged")],
                                 "word string, rank int, neighbour string")
    kept = spark.createDataFrame([("red",)], "term string")
    got = {r.draw_id: r.content for r in replace_synonyms(draws, near.select("word"), near, kept, probability=1.1).collect()}
    assert got == {1: "car quick red.aged", 2: "none"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (text_jobs.lexicon_filter, text_jobs.LEXICON_FILTER_SQL), (text_jobs.keyword_drilldown, text_jobs.KEYWORD_DRILLDOWN_SQL),
    (text_jobs.domain_relevance_scores, text_jobs.DOMAIN_RELEVANCE_SQL), (text_jobs.rival_mentions_job, text_jobs.RIVAL_MENTIONS_SQL),
    (augmentation.template_extraction, augmentation.TEMPLATE_EXTRACTION_SQL)])
def test_word_list_queries_match_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_longest_rival_counts_once_and_namesakes_are_none(spark):
    """Cars and comments made up for the test."""
    cars = spark.createDataFrame([(1, "Ant"), (2, "ant pro"), (3, "Bee"), (4, "bee"), (5, "")], "car_id int, car_name string")
    comments = spark.createDataFrame([(1, 1, "ANT PRO beats ant pro, bee", 0), (2, 1, "ant", 1), (3, 3, "bee like Bee or ant", None), (4, 9, "bee", 1),
                                      (5, 1, "Bee", 7)], "comment_id long, entity_id int, text string, label int").selectExpr("*", "true as has_text")
    got = {(r.entity_id, r.rival_id): (r.comment_count, r.negative_count, r.share) for r in rival_mentions(comments, cars).collect()}
    assert got == {(1, 2): (1, 1, 50.0), (1, 3): (2, 1, 100.0), (1, 4): (2, 1, 100.0), (3, 1): (1, 0, 100.0)}
