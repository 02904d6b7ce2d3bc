"""Dashboard jobs: per-car and per-category counts, top comments, lookups and profiles.

Each ``*_job`` function is an entry point taking source and target locations;
the two-argument functions ``name(spark, folder)`` run the same code over the
tables in ``folder`` and return the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import aggregate as agg
from revlens.operators import comments as cm
from revlens.operators import rank
from revlens.plans.common import CANONICAL_COMMENTS_SQL, canonical, car_models, raw_comments, run_dir
from revlens.sources.tables import publish, read_published

# --- entry points -----------------------------------------------------------


def run_sentiment_count_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Count each car's comments per class and publish ``car_evaluation_stats`` under ``target``.

    Rows per source table are noted in ``source_table_status``.  A failed write
    raises, failing the job.
    """
    raw = raw_comments(spark, source)
    cars = car_models(spark, source)
    publish(cm.source_table_status(raw, cars), f"{target}/source_table_status")
    counts = agg.sentiment_counts(cm.canonical_comments(raw, cars), cars)
    publish(counts, f"{target}/car_evaluation_stats")
    return read_published(spark, f"{target}/car_evaluation_stats")


def run_entity_top_comments_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish each car's top-50 comment lists (one schema for all three types)."""
    out = rank.top_comments_by_entity(canonical(spark, source, keep_raw=True), car_models(spark, source))
    publish(out, f"{target}/car_comments")
    return read_published(spark, f"{target}/car_comments")


def run_category_top_comments_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish each category's top-50 comment lists."""
    out = rank.top_comments_by_category(canonical(spark, source, keep_raw=True), car_models(spark, source))
    publish(out, f"{target}/car_type_comments")
    return read_published(spark, f"{target}/car_type_comments")


def run_engagement_summary_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish the per-car engagement summary stamped with its update time."""
    out = agg.engagement_summary(canonical(spark, source), car_models(spark, source))
    publish(out.withColumn("updated_at", F.current_timestamp()), f"{target}/car_engagement_summary")
    return read_published(spark, f"{target}/car_engagement_summary").drop("updated_at")


def run_validation_job(spark: SparkSession, source: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Route rows that cannot be scored or counted to a quarantine table; return (quarantine, passed)."""
    validated = cm.validate_comments(raw_comments(spark, source), car_models(spark, source))
    bad, good = cm.split_quarantine(validated)
    publish(bad.select("comment_id", "entity_id", "source_table", "reasons"), f"{target}/quarantine")
    return read_published(spark, f"{target}/quarantine"), good


# --- queries over a folder of tables ----------------------------------------


def sentiment_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_sentiment_count_job(spark, folder, run_dir(spark, "sentiment_count_job"))


def entity_top_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_entity_top_comments_job(spark, folder, run_dir(spark, "entity_top_comments_job"))


def category_top_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_category_top_comments_job(spark, folder, run_dir(spark, "category_top_comments_job"))


def entity_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return run_engagement_summary_job(spark, folder, run_dir(spark, "entity_engagement_summary"))


def canonical_comments(spark: SparkSession, folder: str) -> DataFrame:
    return canonical(spark, folder)


def validate_and_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    quarantine, _ = run_validation_job(spark, folder, run_dir(spark, "validate_and_quarantine"))
    return quarantine.select("comment_id", "entity_id", "reasons")


def source_table_status(spark: SparkSession, folder: str) -> DataFrame:
    return cm.source_table_status(raw_comments(spark, folder), car_models(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cm.null_profile(raw_comments(spark, folder))


def text_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cm.text_quality_profile(canonical(spark, folder))


def entity_sentiment_api(spark: SparkSession, folder: str) -> DataFrame:
    return agg.entity_sentiment_shares(canonical(spark, folder), car_models(spark, folder))


def category_sentiment_api(spark: SparkSession, folder: str) -> DataFrame:
    return agg.category_sentiment(canonical(spark, folder), car_models(spark, folder))


def entity_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return agg.entity_leaderboard(canonical(spark, folder), car_models(spark, folder))


def category_engagement_share(spark: SparkSession, folder: str) -> DataFrame:
    return agg.category_engagement_share(canonical(spark, folder), car_models(spark, folder))


def scoring_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return agg.scoring_backlog(canonical(spark, folder, keep_raw=True), car_models(spark, folder))


def comment_page_api(spark: SparkSession, folder: str) -> DataFrame:
    lists = rank.top_comments_by_entity(canonical(spark, folder, keep_raw=True), car_models(spark, folder))
    return rank.paginate(lists, ["entity_id", "interaction_type"]).select(
        "entity_id", "interaction_type", "page", "position", "comment_id", "comment",
        "interaction_count", "total_count",
    )


def entity_search_api(spark: SparkSession, folder: str, q: str = "gt") -> DataFrame:
    return rank.search_entities(car_models(spark, folder), q)


# --- reference SQL (DuckDB) --------------------------------------------------

_CANON = f"canon AS ({CANONICAL_COMMENTS_SQL})"
_KNOWN = "known AS (SELECT c.* FROM canon c WHERE c.entity_id IN (SELECT car_id FROM car_models))"
_COUNTS = """counts AS (
  SELECT m.car_id AS entity_id, m.car_name,
         CAST(count(*) FILTER (WHERE c.label = 0) AS BIGINT) AS negative_count,
         CAST(count(*) FILTER (WHERE c.label = 1) AS BIGINT) AS positive_count,
         CAST(count(*) FILTER (WHERE c.label = 2) AS BIGINT) AS neutral_count,
         CAST(count(*) FILTER (WHERE c.label = 3) AS BIGINT) AS irrelevant_count
  FROM car_models m LEFT JOIN canon c ON c.entity_id = m.car_id
  GROUP BY m.car_id, m.car_name)"""
_BRIDGE = """bridge AS (
  SELECT car_id AS entity_id, 'body' AS axis, car_type AS category FROM car_models
  UNION ALL SELECT car_id, 'power', CASE WHEN power_type = '电动' THEN '新能源' ELSE power_type END FROM car_models)"""

SENTIMENT_COUNTS_SQL = f"WITH {_CANON}, {_COUNTS} SELECT * FROM counts"

ENTITY_SENTIMENT_SHARES_SQL = f"""
WITH {_CANON}, {_COUNTS},
long AS (
  SELECT entity_id, car_name, s.sentiment,
         CASE s.sentiment WHEN 0 THEN negative_count WHEN 1 THEN positive_count
                          WHEN 2 THEN neutral_count ELSE irrelevant_count END AS count,
         negative_count + positive_count + neutral_count + irrelevant_count AS total
  FROM counts, (SELECT unnest([0, 1, 2, 3]) AS sentiment) s)
SELECT entity_id, car_name, CAST(sentiment AS INTEGER) AS sentiment, CAST(count AS BIGINT) AS count,
       CASE WHEN total > 0 THEN round(100.0 * count / total, 2) END AS share
FROM long
"""

CATEGORY_SENTIMENT_SQL = f"""
WITH {_CANON}, {_COUNTS}, {_BRIDGE},
cats AS (SELECT unnest(['全部', 'SUV', 'MPV', '轿车', '燃油', '新能源']) AS category),
members AS (SELECT entity_id, category FROM bridge UNION ALL SELECT car_id, '全部' FROM car_models),
summed AS (
  SELECT k.category,
         COALESCE(sum(negative_count), 0) AS n0, COALESCE(sum(positive_count), 0) AS n1,
         COALESCE(sum(neutral_count), 0) AS n2, COALESCE(sum(irrelevant_count), 0) AS n3
  FROM cats k LEFT JOIN members b ON b.category = k.category
       LEFT JOIN counts c ON c.entity_id = b.entity_id
  GROUP BY k.category),
long AS (
  SELECT category, s.sentiment,
         CASE s.sentiment WHEN 0 THEN n0 WHEN 1 THEN n1 WHEN 2 THEN n2 ELSE n3 END AS count,
         n0 + n1 + n2 + n3 AS total
  FROM summed, (SELECT unnest([0, 1, 2, 3]) AS sentiment) s)
SELECT category, CAST(sentiment AS INTEGER) AS sentiment, CAST(count AS BIGINT) AS count,
       CASE WHEN total > 0 THEN round(100.0 * count / total, 2) END AS share, total > 0 AS found
FROM long
"""

ENTITY_TOP_COMMENTS_SQL = f"""
WITH {_CANON}, {_KNOWN},
m AS (
  SELECT entity_id, comment_id, left(raw_content, 255) AS comment, t.interaction_type,
         CASE t.interaction_type WHEN 0 THEN likes WHEN 1 THEN replies ELSE total END AS interaction_count
  FROM known, (SELECT unnest([0, 1, 2]) AS interaction_type) t),
r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id, interaction_type
                               ORDER BY interaction_count DESC, comment_id) AS rank
  FROM m)
SELECT entity_id, CAST(interaction_type AS INTEGER) AS interaction_type, CAST(rank AS INTEGER) AS rank,
       comment_id, comment, interaction_count
FROM r WHERE rank <= 50
"""

COMMENT_PAGES_SQL = f"""
WITH lists AS ({ENTITY_TOP_COMMENTS_SQL})
SELECT entity_id, interaction_type, CAST(ceil(rank / 10.0) AS INTEGER) AS page,
       CAST(rank - 10 * (ceil(rank / 10.0) - 1) AS INTEGER) AS position,
       comment_id, comment, interaction_count,
       CAST(count(*) OVER (PARTITION BY entity_id, interaction_type) AS BIGINT) AS total_count
FROM lists
"""

CATEGORY_TOP_COMMENTS_SQL = f"""
WITH {_CANON}, {_BRIDGE},
m AS (
  SELECT b.category, c.comment_id, c.raw_content AS content, t.interaction_type,
         CASE t.interaction_type WHEN 0 THEN likes WHEN 1 THEN replies ELSE total END AS interaction_count
  FROM canon c JOIN bridge b ON b.entity_id = c.entity_id, (SELECT unnest([0, 1, 2]) AS interaction_type) t),
r AS (
  SELECT *, row_number() OVER (PARTITION BY category, interaction_type
                               ORDER BY interaction_count DESC, comment_id) AS rank
  FROM m)
SELECT category, CAST(interaction_type AS INTEGER) AS interaction_type, CAST(rank AS INTEGER) AS rank,
       comment_id, content, interaction_count
FROM r WHERE rank <= 50
"""

ENGAGEMENT_SUMMARY_SQL = f"""
WITH {_CANON}
SELECT m.car_id AS entity_id, m.car_name,
       CAST(count(*) FILTER (WHERE c.label = 1) AS BIGINT) AS positive_count,
       CAST(count(*) FILTER (WHERE c.label = 0) AS BIGINT) AS negative_count,
       CAST(count(*) FILTER (WHERE c.label = 2) AS BIGINT) AS neutral_count,
       CAST(count(c.label) AS BIGINT) AS total_evaluation_count,
       CASE WHEN count(c.label) > 0
            THEN round(100.0 * count(*) FILTER (WHERE c.label = 1) / count(c.label), 2) END AS evaluation_rate,
       COALESCE(sum(c.likes), 0.0) AS total_likes,
       COALESCE(sum(c.replies), 0.0) AS total_replies
FROM car_models m LEFT JOIN canon c ON c.entity_id = m.car_id
GROUP BY m.car_id, m.car_name
"""

ENTITY_LEADERBOARD_SQL = f"""
WITH {_CANON}, {_BRIDGE},
per_car AS (
  SELECT m.car_id AS entity_id, m.car_name,
         sum(c.likes) AS likes, sum(c.replies) AS replies, sum(c.total) AS total,
         count(*) FILTER (WHERE c.label = 0) AS n0, count(*) FILTER (WHERE c.label = 1) AS n1,
         count(*) FILTER (WHERE c.label = 2) AS n2, count(c.label) AS four
  FROM car_models m JOIN canon c ON c.entity_id = m.car_id
  GROUP BY m.car_id, m.car_name),
members AS (SELECT entity_id, category FROM bridge UNION ALL SELECT car_id, '全部' FROM car_models),
m AS (
  SELECT b.category, p.entity_id, p.car_name, t.interaction_type,
         CASE t.interaction_type WHEN 0 THEN likes WHEN 1 THEN replies ELSE total END AS value,
         CASE WHEN four > 0 THEN round(100.0 * n1 / four, 2) END AS positive_share,
         CASE WHEN four > 0 THEN round(100.0 * n0 / four, 2) END AS negative_share,
         CASE WHEN four > 0 THEN round(100.0 * n2 / four, 2) END AS neutral_share
  FROM per_car p JOIN members b ON b.entity_id = p.entity_id, (SELECT unnest([0, 1, 2]) AS interaction_type) t),
r AS (SELECT *, row_number() OVER (PARTITION BY category, interaction_type ORDER BY value DESC, entity_id) AS rank
      FROM m)
SELECT category, CAST(interaction_type AS INTEGER) AS interaction_type, CAST(rank AS INTEGER) AS rank,
       entity_id, car_name, value, positive_share, negative_share, neutral_share
FROM r WHERE rank <= 10
"""

CATEGORY_ENGAGEMENT_SHARE_SQL = f"""
WITH {_CANON}, {_BRIDGE},
per_cat AS (
  SELECT b.axis, b.category, sum(c.likes) AS likes, sum(c.replies) AS replies, sum(c.total) AS total
  FROM canon c JOIN bridge b ON b.entity_id = c.entity_id GROUP BY b.axis, b.category),
rows AS (
  SELECT * FROM per_cat
  UNION ALL SELECT axis, '全部', sum(likes), sum(replies), sum(total) FROM per_cat GROUP BY axis),
axis_sum AS (SELECT axis, sum(likes) AS sl, sum(replies) AS sr, sum(total) AS st FROM per_cat GROUP BY axis)
SELECT r.axis, r.category, r.likes, r.replies, r.total,
       CASE WHEN sl <> 0 THEN round(100.0 * r.likes / sl, 2) END AS likes_share,
       CASE WHEN sr <> 0 THEN round(100.0 * r.replies / sr, 2) END AS replies_share,
       CASE WHEN st <> 0 THEN round(100.0 * r.total / st, 2) END AS total_share
FROM rows r JOIN axis_sum a USING (axis)
"""

SCORING_BACKLOG_SQL = f"""
WITH {_CANON}
SELECT m.car_id AS entity_id,
       CAST(count(*) FILTER (WHERE c.raw_label IS NULL AND c.has_text) AS BIGINT) AS pending_count,
       CAST(count(*) FILTER (WHERE c.raw_label IS NULL AND NOT c.has_text) AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE c.raw_label IS NOT NULL AND c.raw_label NOT BETWEEN 0 AND 3) AS BIGINT)
         AS invalid_count
FROM car_models m LEFT JOIN canon c ON c.entity_id = m.car_id
GROUP BY m.car_id
"""

SOURCE_TABLE_STATUS_SQL = """
SELECT r.source_table, CAST(count(*) AS BIGINT) AS row_count, m.car_id, m.car_id IS NOT NULL AS known
FROM review_comments r LEFT JOIN car_models m ON m.table_name = r.source_table
GROUP BY r.source_table, m.car_id
"""

CANONICAL_SQL = f"""
SELECT comment_id, entity_id, source_table, user_id, text, has_text, likes, replies, total, weight, label
FROM ({CANONICAL_COMMENTS_SQL})
"""

QUARANTINE_SQL = f"""
WITH {_CANON},
flags AS (
  SELECT comment_id, entity_id,
         list_filter([CASE WHEN raw_content IS NULL THEN 'null_text' END,
                      CASE WHEN raw_content IS NOT NULL AND NOT has_text THEN 'blank_text' END,
                      CASE WHEN raw_label IS NOT NULL AND raw_label NOT BETWEEN 0 AND 3 THEN 'invalid_label' END,
                      CASE WHEN entity_id IS NULL OR entity_id NOT IN (SELECT car_id FROM car_models)
                           THEN 'unknown_entity' END], lambda x: x IS NOT NULL) AS reasons
  FROM canon)
SELECT comment_id, entity_id, reasons FROM flags WHERE len(reasons) > 0
"""

NULL_PROFILE_SQL = """
SELECT column_name, null_count, (SELECT count(*) FROM review_comments) AS row_count FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE id IS NULL) AS id,
                  count(*) FILTER (WHERE source_table IS NULL) AS source_table,
                  count(*) FILTER (WHERE car_id IS NULL) AS car_id,
                  count(*) FILTER (WHERE user_id IS NULL) AS user_id,
                  count(*) FILTER (WHERE content IS NULL) AS content,
                  count(*) FILTER (WHERE like_count IS NULL) AS like_count,
                  count(*) FILTER (WHERE sub_comment_count IS NULL) AS sub_comment_count,
                  count(*) FILTER (WHERE sentiment_analysis_results IS NULL) AS sentiment_analysis_results,
                  count(*) FILTER (WHERE posted_at IS NULL) AS posted_at,
                  count(*) FILTER (WHERE crawled_at IS NULL) AS crawled_at
           FROM review_comments)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

TEXT_QUALITY_PROFILE_SQL = f"""
WITH {_CANON}
SELECT count(*) AS text_rows, count(DISTINCT text) AS distinct_texts,
       count(*) - count(DISTINCT text) AS duplicate_texts,
       avg(length(text)) AS mean_length,
       count(*) FILTER (WHERE length(text) < 10) AS short_count,
       count(*) FILTER (WHERE length(text) > 500) AS long_count
FROM canon WHERE has_text
"""

ENTITY_SEARCH_SQL = """
SELECT car_id, car_name, car_type, power_type, origin_country FROM car_models
WHERE contains(lower(car_name), lower('gt'))
"""
