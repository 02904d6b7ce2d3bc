"""Word-cloud weights and word-pair similarity against their reference queries."""

import pytest

from oracle import assert_same, data_dir, duck
from revlens.plans import text_jobs, vector_jobs


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cloud_weights_match_reference_sql(spark, name):
    assert_same(text_jobs.keyword_cloud_weights(spark, data_dir(name)), duck(data_dir(name)), text_jobs.KEYWORD_CLOUD_WEIGHTS_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pair_similarity_matches_reference_sql(spark, name):
    assert_same(vector_jobs.word_pair_similarity(spark, data_dir(name)), duck(data_dir(name)), vector_jobs.WORD_PAIR_SIMILARITY_SQL)
