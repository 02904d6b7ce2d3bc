"""Jobs over the time columns: monthly reputation, re-crawled copies, and reviews that overturn a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import parse_count, strip_ws
from revlens.operators.comments import canonical_comments, known_entities
from revlens.plans.common import CANONICAL_COMMENTS_SQL, car_models, count_sql, raw_comments, run_dir, strip_sql
from revlens.sources.tables import publish, read_published, read_table

CLASS_COUNTS = ("negative_count", "positive_count", "neutral_count", "irrelevant_count")


def monthly_sentiment(comments: DataFrame, cars: DataFrame) -> DataFrame:
    """Per car and calendar month (UTC) of posting: label counts, the positive rate and its change.

    The change is NULL when the month directly before is missing or has no rate.
    """
    month = F.to_date(F.date_trunc("month", F.to_utc_timestamp("posted_at", F.current_timezone())))
    counts = known_entities(comments.where("posted_at is not null"), cars).groupBy("entity_id", month.alias("month")).agg(
        F.count("*").alias("comment_count"), *[F.count_if(F.col("label") == i).alias(c) for i, c in enumerate(CLASS_COUNTS)])
    rated = counts.withColumn("evaluation_rate", F.expr(
        f"round(100.0D * positive_count / nullif({' + '.join(CLASS_COUNTS)}, 0), 2)"))
    before = Window.partitionBy("entity_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return rated.withColumn("rate_change", F.when(follows, F.col("evaluation_rate") - F.lag("evaluation_rate").over(before)))


def merge_recrawls(comments: DataFrame) -> DataFrame:
    """One row per comment: copies share source table, user, raw text and post time, none of them NULL.

    Engagement is that of the newest copy, the label that of the newest labelled one.
    """
    same = ["source_table", "user_id", "raw_content", "posted_at"]
    complete = F.lit(True)
    for c in same:
        complete = complete & F.col(c).isNotNull()
    alone = comments.where(~complete).select("comment_id", "entity_id", "likes", "replies", "label",
                                             F.lit(1).cast("bigint").alias("copy_count"), F.col("crawled_at").alias("last_crawled_at"))
    # The digest stands for the text, so that the shuffle carries narrow rows.
    keyed = comments.where(complete).withColumn("raw_content", F.sha2("raw_content", 256))
    merged = keyed.groupBy(*same).agg(
        F.min("comment_id").alias("comment_id"), F.max(F.struct("crawled_at", "comment_id", "entity_id", "likes", "replies")).alias("newest"),
        F.max(F.when(F.col("label").isNotNull(), F.struct("crawled_at", "comment_id", "label"))).alias("labelled"),
        F.count("*").alias("copy_count"))
    return merged.select("comment_id", "newest.entity_id", "newest.likes", "newest.replies", "labelled.label", "copy_count",
                         F.col("newest.crawled_at").alias("last_crawled_at")).unionByName(alone)


# Days before a day that tell how many rows to expect.
CRAWL_HISTORY = 28


def crawl_health(raw: DataFrame) -> DataFrame:
    """Per source table and day (UTC) of crawling: rows, incomplete rows, days without rows until the next one, and an alert.

    A day is unusual when its rows differ from the mean of the 28 days before by more than three standard
    deviations; days without rows count as zero, and a table needs 28 days of history.
    """
    day = F.to_date(F.to_utc_timestamp("crawled_at", F.current_timezone()))
    unreadable = parse_count("like_count", None).isNull() | parse_count("sub_comment_count", None).isNull()
    days = raw.groupBy("source_table", day.alias("day")).agg(
        F.count("*").alias("row_count"), F.count_if(F.coalesce(strip_ws("content"), F.lit("")) == "").alias("blank_count"),
        F.count_if(unreadable).alias("unreadable_count")).withColumn("number", F.unix_date("day"))
    # One row per table and day from here on.
    table = Window.partitionBy("source_table")
    before = table.orderBy("number").rangeBetween(-CRAWL_HISTORY, -1)
    latest = days.agg(F.max("number").alias("latest"))
    days = days.crossJoin(F.broadcast(latest)).withColumns({
        "gap_days": F.coalesce(F.lead("number").over(table.orderBy("number")) - F.col("number") - 1, F.col("latest") - F.col("number")),
        "total": F.coalesce(F.sum("row_count").over(before), F.lit(0)),
        "squares": F.coalesce(F.sum(F.col("row_count") * F.col("row_count")).over(before), F.lit(0)),
        "enough": F.min("number").over(table) <= F.col("number") - CRAWL_HISTORY})
    # In whole numbers, so that a difference of exactly three deviations is no alert.
    spread = CRAWL_HISTORY * F.col("squares") - F.col("total") * F.col("total")
    away = CRAWL_HISTORY * F.col("row_count") - F.col("total")
    return days.select("source_table", "day", "row_count", "blank_count", "unreadable_count", F.col("gap_days").cast("int").alias("gap_days"),
                       F.when(F.col("enough"), F.col("total") / CRAWL_HISTORY).alias("expected"),
                       F.when(F.col("enough"), F.sqrt(spread) / CRAWL_HISTORY).alias("spread"),
                       (F.col("enough") & (away * away > 9 * spread)).alias("alert"))


def run_crawl_health(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish ``crawl_health`` and, apart from it, the days that call for a look as ``crawl_alerts``."""
    publish(crawl_health(raw_comments(spark, source)), f"{target}/crawl_health")
    found = read_published(spark, f"{target}/crawl_health")
    publish(found.where("alert"), f"{target}/crawl_alerts")
    return found


def crawl_health_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_crawl_health(spark, folder, run_dir(spark, "crawl_health_job"))


def review_overrides(updates: DataFrame) -> DataFrame:
    """How often a review confirms or overturns the latest strictly earlier model label of the same comment."""
    valid = updates.distinct().where("comment_id is not null and new_label between 0 and 3")
    review = F.col("origin").eqNullSafe("review")
    instants = valid.groupBy("comment_id", "updated_at").agg(
        F.max(F.when(~review, F.struct("update_id", "origin", F.col("new_label").alias("model_label")))).alias("model"),
        F.collect_list(F.when(review, F.col("new_label"))).alias("reviews"))
    earlier = Window.partitionBy("comment_id").orderBy("updated_at").rowsBetween(Window.unboundedPreceding, -1)
    pairs = (instants.withColumn("model", F.last("model", ignorenulls=True).over(earlier)).where("model is not null")
             .select("model.origin", "model.model_label", F.explode("reviews").alias("review_label")))
    counts = pairs.groupBy("origin", "model_label", "review_label").agg(F.count("*").alias("review_count"))
    total = F.sum("review_count").over(Window.partitionBy("origin", "model_label"))
    return counts.withColumn("share", F.lit(100.0) * F.col("review_count") / total)


def _timed_comments(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_comments(raw_comments(spark, folder), car_models(spark, folder), keep_raw=True, extra=("posted_at", "crawled_at"))


def sentiment_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_sentiment(_timed_comments(spark, folder), car_models(spark, folder))


def run_recrawl_merge(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish the merged comments as a new snapshot under ``target``; the input stays as it is."""
    publish(merge_recrawls(_timed_comments(spark, source)), f"{target}/merged_comments")
    return read_published(spark, f"{target}/merged_comments")


def recrawl_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_recrawl_merge(spark, folder, run_dir(spark, "recrawl_merge_job"))


def review_override_report(spark: SparkSession, folder: str) -> DataFrame:
    return review_overrides(read_table(spark, folder, "label_updates"))


_TIMED = "canon AS (" + CANONICAL_COMMENTS_SQL.replace("SELECT r.id", "SELECT r.posted_at, r.crawled_at, r.id", 1) + ")"

SENTIMENT_TREND_SQL = f"""WITH {_TIMED},
m AS (SELECT entity_id, CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS comment_count,
             count(*) FILTER (label = 0) AS negative_count, count(*) FILTER (label = 1) AS positive_count,
             count(*) FILTER (label = 2) AS neutral_count, count(*) FILTER (label = 3) AS irrelevant_count,
             round(100.0 * count(*) FILTER (label = 1) / nullif(count(label), 0), 2) AS evaluation_rate
      FROM canon WHERE posted_at IS NOT NULL AND entity_id IN (SELECT car_id FROM car_models) GROUP BY 1, 2)
SELECT m.*, m.evaluation_rate - p.evaluation_rate AS rate_change
FROM m LEFT JOIN m p ON p.entity_id = m.entity_id AND p.month = m.month - INTERVAL 1 MONTH
"""

RECRAWL_MERGE_SQL = f"""WITH {_TIMED},
k AS (SELECT *, CASE WHEN source_table IS NULL OR user_id IS NULL OR raw_content IS NULL OR posted_at IS NULL
                     THEN row_number() OVER () END AS alone FROM canon),
r AS (SELECT *, row_number() OVER (PARTITION BY alone, source_table, user_id, raw_content, posted_at
                                   ORDER BY crawled_at DESC NULLS LAST, comment_id DESC) AS age FROM k)
SELECT min(comment_id) AS comment_id, arg_min(entity_id, age) AS entity_id, arg_min(likes, age) AS likes,
       arg_min(replies, age) AS replies, arg_min(label, age) FILTER (label IS NOT NULL) AS label,
       count(*) AS copy_count, max(crawled_at) AS last_crawled_at
FROM r GROUP BY alone, source_table, user_id, raw_content, posted_at
"""

REVIEW_OVERRIDE_SQL = """WITH u AS (SELECT DISTINCT * FROM label_updates WHERE comment_id IS NOT NULL AND new_label BETWEEN 0 AND 3),
p AS (SELECT m.origin, m.new_label AS model_label, r.new_label AS review_label
      FROM u r JOIN u m ON m.comment_id = r.comment_id AND m.updated_at < r.updated_at AND m.origin IS DISTINCT FROM 'review'
      WHERE r.origin = 'review'
      QUALIFY row_number() OVER (PARTITION BY r.update_id, r.comment_id, r.new_label, r.updated_at
                                 ORDER BY m.updated_at DESC, m.update_id DESC) = 1)
SELECT *, 100.0 * review_count / sum(review_count) OVER (PARTITION BY origin, model_label) AS share
FROM (SELECT origin, model_label, review_label, count(*) AS review_count FROM p GROUP BY ALL)
"""

CRAWL_HEALTH_SQL = f"""
WITH d AS (
  SELECT source_table, CAST(crawled_at AS DATE) AS day, count(*) AS row_count,
         count(*) FILTER (COALESCE({strip_sql('content')}, '') = '') AS blank_count,
         count(*) FILTER ({count_sql('like_count', 'NULL')} IS NULL OR {count_sql('sub_comment_count', 'NULL')} IS NULL) AS unreadable_count
  FROM review_comments GROUP BY 1, 2),
h AS (
  SELECT a.source_table, a.day, COALESCE(sum(b.row_count), 0) AS s, COALESCE(sum(b.row_count * b.row_count), 0) AS q
  FROM d a LEFT JOIN d b ON b.source_table = a.source_table AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY 1, 2),
f AS (SELECT source_table, min(day) AS first_day FROM d GROUP BY 1)
SELECT d.*, CAST(COALESCE(lead(day) OVER (PARTITION BY source_table ORDER BY day) - day - 1, (SELECT max(day) FROM d) - day) AS INTEGER) AS gap_days,
       CASE WHEN first_day <= day - 28 THEN s / 28.0 END AS expected,
       CASE WHEN first_day <= day - 28 THEN sqrt(28 * q - s * s) / 28 END AS spread,
       first_day <= day - 28 AND (28 * row_count - s) * (28 * row_count - s) > 9 * (28 * q - s * s) AS alert
FROM d JOIN h USING (source_table, day) JOIN f USING (source_table)
"""
