"""Shared pieces of the jobs: reading inputs, output folders, and SQL fragments.

The SQL fragments restate the canonical cleaning rules in DuckDB's dialect; the
reference queries of the individual jobs are built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.functions.text import ASCII_DIGIT_VALUES, CODE_PATTERN, NON_ASCII_DIGITS, WHITESPACE_CLASS
from revlens.operators.comments import canonical_comments, labelled_set
from revlens.session import new_run_dir
from revlens.sources.tables import read_table


def raw_comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_comments")


def car_models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_models")


def canonical(spark: SparkSession, folder: str, keep_raw: bool = False) -> DataFrame:
    return canonical_comments(raw_comments(spark, folder), car_models(spark, folder), keep_raw=keep_raw)


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_set(read_table(spark, folder, "labelled_comments"))


def run_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


# --- DuckDB fragments -------------------------------------------------------

_STRIP = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{_STRIP}', '', 'g')"


def count_sql(expr: str, unreadable: str = "0.0") -> str:
    kept = f"regexp_replace({expr}, '[^\\p{{Nd}}.]', '', 'g')"
    return f"COALESCE(TRY_CAST(translate({kept}, '{NON_ASCII_DIGITS}', '{ASCII_DIGIT_VALUES}') AS DOUBLE), {unreadable})"


def _entity_sql() -> str:
    s = strip_sql("r.car_id")
    return (f"CAST(COALESCE(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END,"
            f" m.car_id) AS INTEGER)")


CANONICAL_COMMENTS_SQL = f"""
SELECT r.id AS comment_id,
       {_entity_sql()} AS entity_id,
       r.source_table,
       r.user_id,
       {strip_sql('r.content')} AS text,
       COALESCE({strip_sql('r.content')} <> '', false) AS has_text,
       {count_sql('r.like_count')} AS likes,
       {count_sql('r.sub_comment_count')} AS replies,
       {count_sql('r.like_count')} + {count_sql('r.sub_comment_count')} AS total,
       1 + ln(1 + {count_sql('r.like_count')}) + ln(1 + {count_sql('r.sub_comment_count')}) AS weight,
       CASE WHEN r.sentiment_analysis_results BETWEEN 0 AND 3 THEN r.sentiment_analysis_results END AS label,
       r.content AS raw_content,
       r.sentiment_analysis_results AS raw_label
FROM review_comments r LEFT JOIN car_models m ON r.source_table = m.table_name
"""

# Label text read as a whole number 0..3, else NULL.
LABELLED_SET_SQL = f"""
SELECT id, car_name, content,
       {count_sql('like_count')} AS likes,
       {count_sql('sub_comment_count')} AS replies,
       CAST(NULLIF(regexp_extract(sentiment_analysis_results, '{CODE_PATTERN}', 1), '') AS INTEGER) AS label
FROM (SELECT DISTINCT * FROM labelled_comments)
"""
