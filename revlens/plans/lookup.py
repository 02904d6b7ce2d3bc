"""Answering tables of requested cars and categories from the published dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.joins import broadcast_checked
from revlens.operators import aggregate as agg
from revlens.plans.common import car_models, run_dir
from revlens.plans.dashboard import CATEGORY_SENTIMENT_SQL, CATEGORY_TOP_COMMENTS_SQL, ENTITY_SENTIMENT_SHARES_SQL, ENTITY_TOP_COMMENTS_SQL
from revlens.plans.text_jobs import CATEGORY_KEYWORDS_SQL, ENTITY_KEYWORDS_SQL, run_all_results_refresh
from revlens.sources.tables import publish, read_published, read_table


def published_lists(spark: SparkSession, results: str, cars: DataFrame) -> DataFrame:
    """Every published count, keyword and top comment as ``car_id, category, section, type, rank, text, value``.

    Rows of a car have no category and rows of a category no ``car_id``.
    """

    def rows(table: DataFrame, section: str, kind: str, rank: str, text: str, value: str) -> DataFrame:
        car = "entity_id" if "entity_id" in table.columns else "cast(null as int)"
        category = "category" if "category" in table.columns else "cast(null as string)"
        return table.selectExpr(f"{car} as car_id", f"{category} as category", f"'{section}' as section", f"{kind} as type",
                                f"{rank} as rank", f"{text} as text", f"cast({value} as double) as value")

    per_car = read_published(spark, f"{results}/car_evaluation_stats")
    parts = [rows(counts, "count", "cast(sentiment as int)", "1", "cast(null as string)", "count")
             for counts in (agg.to_long_counts(per_car, ["entity_id"]), agg.category_totals(per_car, cars))]
    parts += [rows(read_published(spark, f"{results}/{name}"), "keyword", "sentiment_type", "rank", "word", "count")
              for name in ("car_keywords", "car_type_keywords")]
    parts += [rows(read_published(spark, f"{results}/{name}"), "comment", "interaction_type", "rank", text, "interaction_count")
              for name, text in (("car_comments", "comment"), ("car_type_comments", "content"))]
    lists = parts[0]
    for part in parts[1:]:
        lists = lists.unionByName(part)
    return lists


def answer_requests(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """The published rows of each request's car or, where it names none, of its category."""
    by_car = requests.where("car_id is not null").select("request_id", "car_id")
    by_category = requests.where("car_id is null and category is not null").select("request_id", "category")
    columns = ["request_id", "section", "type", "rank", "text", "value"]
    of_cars = by_car.join(broadcast_checked(lists.where("car_id is not null").drop("category")), "car_id").select(columns)
    return of_cars.unionByName(
        by_category.join(broadcast_checked(lists.where("category is not null").drop("car_id")), "category").select(columns))


def run_result_lookup(spark: SparkSession, source: str, results: str, target: str) -> DataFrame:
    """Answer ``lookup_requests`` from the tables that ``run_all_results_refresh`` published below ``results``.

    Publishes ``lookup_results`` and, for requests that found nothing, ``lookup_unanswered``.
    """
    requests = read_table(spark, source, "lookup_requests")
    publish(answer_requests(requests, published_lists(spark, results, car_models(spark, source))), f"{target}/lookup_results")
    found = read_published(spark, f"{target}/lookup_results")
    # Every answered request has counts, so one row of them stands for the answer.
    answered = found.where("section = 'count' and type = 0").select("request_id")
    publish(requests.join(answered, "request_id", "left_anti"), f"{target}/lookup_unanswered")
    return found


def result_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard tables of ``folder`` and answer its requests from them."""
    output = run_dir(spark, "result_lookup")
    run_all_results_refresh(spark, folder, f"{output}/results")
    return run_result_lookup(spark, folder, f"{output}/results", output)


# --- reference SQL (DuckDB) --------------------------------------------------

PUBLISHED_LISTS_SQL = f"""
  SELECT entity_id AS car_id, NULL AS category, 'count' AS section, sentiment AS type, 1 AS rank, NULL AS text,
         CAST(count AS DOUBLE) AS value FROM ({ENTITY_SENTIMENT_SHARES_SQL})
  UNION ALL SELECT NULL, category, 'count', sentiment, 1, NULL, count FROM ({CATEGORY_SENTIMENT_SQL})
  UNION ALL SELECT entity_id, NULL, 'keyword', sentiment_type, rank, word, count FROM ({ENTITY_KEYWORDS_SQL})
  UNION ALL SELECT NULL, category, 'keyword', sentiment_type, rank, word, count FROM ({CATEGORY_KEYWORDS_SQL})
  UNION ALL SELECT entity_id, NULL, 'comment', interaction_type, rank, comment, interaction_count FROM ({ENTITY_TOP_COMMENTS_SQL})
  UNION ALL SELECT NULL, category, 'comment', interaction_type, rank, content, interaction_count FROM ({CATEGORY_TOP_COMMENTS_SQL})
"""

RESULT_LOOKUP_SQL = f"""WITH lists AS ({PUBLISHED_LISTS_SQL})
SELECT r.request_id, l.section, l.type, l.rank, l.text, l.value
FROM lookup_requests r JOIN lists l ON r.car_id = l.car_id OR (r.car_id IS NULL AND r.category = l.category)
"""
