"""Monthly trend, merged re-crawls and overturned labels against their reference queries."""

import pytest

from oracle import assert_same, data_dir, duck
from revlens.plans import history


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (history.sentiment_trend_job, history.SENTIMENT_TREND_SQL),
    (history.review_override_report, history.REVIEW_OVERRIDE_SQL),
    (history.crawl_health_job, history.CRAWL_HEALTH_SQL)])
def test_history_reports_match_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_recrawls_match_reference_sql(spark, folder):
    merged = history.recrawl_merge_job(spark, data_dir(folder))
    # Times compare as text: the two engines return them with different zone objects.
    text = merged.withColumn("last_crawled_at", merged["last_crawled_at"].cast("long"))
    sql = f"SELECT * REPLACE (CAST(floor(epoch(last_crawled_at)) AS BIGINT) AS last_crawled_at) FROM ({history.RECRAWL_MERGE_SQL})"
    assert_same(text, duck(data_dir(folder)), sql)
