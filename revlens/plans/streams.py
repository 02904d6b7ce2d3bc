"""Streaming jobs over the tables of a folder: the table files are the stream's input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.common import car_models, raw_comments, run_dir
from revlens.plans.models import LABEL_MERGE_SQL, decision_threshold, train_scoring_model
from revlens.plans.lookup import PUBLISHED_LISTS_SQL, published_lists
from revlens.plans.text_jobs import stopwords
from revlens.sources.tables import read_table
from revlens.streaming import jobs
from revlens.streaming.results import run_incremental_results


def table_files(folder: str, name: str) -> str:
    """A glob matching the Parquet file(s) of table ``name`` in ``folder``."""
    return f"{folder}/{name}*.parquet"


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    out = jobs.run_stream_quarantine(spark, table_files(folder, "review_comments"), raw_comments(spark, folder).schema,
                                     car_models(spark, folder), run_dir(spark, "stream_quarantine"))
    return out.select("comment_id", "entity_id", "reasons")


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    output = run_dir(spark, "stream_scoring")
    train_scoring_model(spark, folder).save(f"{output}/model")
    from revlens.operators.classify import NaiveBayesModel

    model = NaiveBayesModel.load(spark, f"{output}/model")
    threshold = decision_threshold(spark)
    return jobs.run_stream_scoring(spark, table_files(folder, "review_comments"), raw_comments(spark, folder).schema,
                                   car_models(spark, folder), model, threshold, output)


def incremental_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_incremental_rollup(spark, table_files(folder, "review_comments"),
                                       raw_comments(spark, folder).schema, car_models(spark, folder),
                                       run_dir(spark, "incremental_rollup"))


def stream_label_merge(spark: SparkSession, folder: str) -> DataFrame:
    updates = read_table(spark, folder, "label_updates")
    return jobs.run_stream_label_merge(spark, table_files(folder, "label_updates"), updates.schema,
                                       raw_comments(spark, folder), run_dir(spark, "stream_label_merge"))


def incremental_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every published row of the dashboard tables after both feeds of the folder went through the incremental job."""
    output = run_dir(spark, "incremental_results_job")
    cars = car_models(spark, folder)
    run_incremental_results(spark, table_files(folder, "review_comments"), raw_comments(spark, folder).schema,
                            table_files(folder, "label_updates"), read_table(spark, folder, "label_updates").schema,
                            cars, stopwords(spark, folder), output)
    return result_rows(spark, output, cars)


def result_rows(spark: SparkSession, results: str, cars: DataFrame) -> DataFrame:
    """The tables published below ``results`` as one: cars' counts, and keywords and top comments of cars and categories."""
    of_car = F.col("category").isNull()
    return published_lists(spark, results, cars).where(of_car | (F.col("section") != "count")).select(
        F.when(of_car, F.lit("car")).otherwise(F.lit("type")).alias("selection_type"),
        F.when(of_car, F.col("car_id").cast("string")).otherwise(F.col("category")).alias("selection"),
        "section", F.col("type").cast("int").alias("type"), F.col("rank").cast("int").alias("rank"), "text", "value")


# --- reference SQL (DuckDB) --------------------------------------------------

# A full rebuild in which every comment has the label that wins in the change feed.
INCREMENTAL_RESULTS_SQL = f"""
WITH merged AS ({LABEL_MERGE_SQL}),
relabelled AS (SELECT r.* REPLACE (m.label AS sentiment_analysis_results) FROM review_comments r JOIN merged m ON m.comment_id = r.id),
lists AS ({PUBLISHED_LISTS_SQL.replace("FROM review_comments r", "FROM relabelled r")})
SELECT CASE WHEN category IS NULL THEN 'car' ELSE 'type' END AS selection_type,
       COALESCE(category, CAST(car_id AS VARCHAR)) AS selection, section, type, rank, text, value
FROM lists WHERE category IS NULL OR section <> 'count'
"""
