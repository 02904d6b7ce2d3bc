"""Cleaning raw comments into one canonical, typed frame, and profiling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.constants import ALL_CATEGORY, BODY_TYPES, POWER_DISPLAY
from revlens.functions.joins import broadcast_checked
from revlens.functions.text import parse_count, parse_int_code, strip_ws

CANONICAL_COLUMNS = [
    "comment_id", "entity_id", "source_table", "user_id", "text", "has_text",
    "likes", "replies", "total", "weight", "label",
]


def _valid_label(col):
    return F.when(col.between(0, 3), col).cast("int")


def canonical_comments(raw: DataFrame, car_models: DataFrame, keep_raw: bool = False,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """One typed, cleaned row per raw comment; no row is dropped or merged.

    ``entity_id`` is the stripped ``car_id`` read as a decimal integer, falling
    back to the car whose ``table_name`` is the row's ``source_table``.  Counts
    are parsed (``parse_count``), the text is stripped of Unicode whitespace,
    and labels outside 0..3 become NULL.  With ``keep_raw`` the stored
    ``content`` and ``sentiment_analysis_results`` are kept as ``raw_content``
    and ``raw_label``; ``extra`` names further stored columns to keep.
    """
    tables = broadcast_checked(
        car_models.select(F.col("table_name").alias("_table"), F.col("car_id").alias("_table_car"))
    )
    stripped_id = strip_ws("car_id")
    parsed_id = F.when(stripped_id.rlike(r"^[+-]?[0-9]+$"), stripped_id.try_cast("int"))
    likes = parse_count("like_count")
    replies = parse_count("sub_comment_count")
    text = strip_ws("content")
    out = (
        raw.join(tables, raw["source_table"] == tables["_table"], "left")
        .select(
            F.col("id").cast("bigint").alias("comment_id"),
            F.coalesce(parsed_id, F.col("_table_car")).cast("int").alias("entity_id"),
            "source_table",
            "user_id",
            text.alias("text"),
            (text.isNotNull() & (text != "")).alias("has_text"),
            likes.alias("likes"),
            replies.alias("replies"),
            (likes + replies).alias("total"),
            (F.lit(1.0) + F.log1p(likes) + F.log1p(replies)).alias("weight"),
            _valid_label(F.col("sentiment_analysis_results")).alias("label"),
            F.col("content").alias("raw_content"),
            F.col("sentiment_analysis_results").alias("raw_label"),
            *extra,
        )
    )
    return out if keep_raw else out.select(*CANONICAL_COLUMNS, *extra)


def known_entities(comments: DataFrame, car_models: DataFrame) -> DataFrame:
    """Comments whose entity is a car of the dimension (unknown cars drop out)."""
    cars = broadcast_checked(car_models.select(F.col("car_id").alias("entity_id")))
    return comments.join(cars, "entity_id", "left_semi")


def category_bridge(car_models: DataFrame, include_all: bool = False) -> DataFrame:
    """``(entity_id, axis, category)``: each car once per axis.

    Axis ``body`` is the car type, axis ``power`` the power type with electric
    shown as new energy.  ``include_all`` adds axis ``all`` holding every car
    under the category 全部.
    """
    power = F.col("power_type")
    for raw_name, shown in POWER_DISPLAY.items():
        power = F.when(F.col("power_type") == raw_name, F.lit(shown)).otherwise(power)
    parts = [
        car_models.select(F.col("car_id").alias("entity_id"), F.lit("body").alias("axis"),
                          F.col("car_type").alias("category")),
        car_models.select(F.col("car_id").alias("entity_id"), F.lit("power").alias("axis"),
                          power.alias("category")),
    ]
    if include_all:
        parts.append(car_models.select(F.col("car_id").alias("entity_id"), F.lit("all").alias("axis"),
                                       F.lit(ALL_CATEGORY).alias("category")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_names(include_all: bool = False) -> list[str]:
    names = list(BODY_TYPES) + list(POWER_DISPLAY.values())
    return ([ALL_CATEGORY] if include_all else []) + names


REASON_ORDER = ("null_text", "blank_text", "invalid_label", "unknown_entity")


def validate_comments(raw: DataFrame, car_models: DataFrame) -> DataFrame:
    """Canonical rows with ``reasons``: every reason the row cannot be scored or counted.

    Reasons, in order: ``null_text``, ``blank_text``, ``invalid_label``,
    ``unknown_entity``.  Unreadable counts are never a reason (they read as 0).
    """
    canon = canonical_comments(raw, car_models, keep_raw=True)
    cars = broadcast_checked(car_models.select(F.col("car_id").alias("_known")))
    flagged = canon.join(cars, canon["entity_id"] == cars["_known"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("raw_content").isNull(), F.lit("null_text")),
            F.when(F.col("raw_content").isNotNull() & ~F.col("has_text"), F.lit("blank_text")),
            F.when(F.col("raw_label").isNotNull() & ~F.col("raw_label").between(0, 3), F.lit("invalid_label")),
            F.when(F.col("_known").isNull(), F.lit("unknown_entity")),
        )
    )
    return flagged.withColumn("reasons", reasons).drop("_known")


def split_quarantine(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with at least one reason, rows with none)."""
    bad = validated.filter(F.size("reasons") > 0)
    good = validated.filter(F.size("reasons") == 0)
    return bad, good


def labelled_set(raw: DataFrame) -> DataFrame:
    """The hand-labelled export, typed: exact repeats read once, counts parsed, labels 0..3 or NULL."""
    code = parse_int_code("sentiment_analysis_results")
    return raw.distinct().select(
        F.col("id").cast("bigint").alias("id"),
        "car_name",
        "content",
        parse_count("like_count").alias("likes"),
        parse_count("sub_comment_count").alias("replies"),
        code.alias("label"),
        F.col("like_count").alias("like_count"),
        F.col("sub_comment_count").alias("sub_comment_count"),
    )


def source_table_status(raw: DataFrame, car_models: DataFrame) -> DataFrame:
    """Row count per source table and whether the car dimension knows it."""
    counts = raw.groupBy("source_table").agg(F.count(F.lit(1)).alias("row_count"))
    tables = broadcast_checked(car_models.select(F.col("table_name").alias("source_table"), "car_id"))
    return counts.join(tables, "source_table", "left").select(
        "source_table", "row_count", F.col("car_id").cast("int").alias("car_id"),
        F.col("car_id").isNotNull().alias("known"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column plus the table's row count, one row per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return wide.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, null_count)", "__rows as row_count")


def text_quality_profile(comments: DataFrame, short_under: int = 10, long_over: int = 500) -> DataFrame:
    """Repeated texts, mean length and very short or very long texts, in one row."""
    texts = comments.filter("has_text").select("text", F.length("text").alias("n"))
    return texts.agg(
        F.count(F.lit(1)).alias("text_rows"),
        F.count_distinct("text").alias("distinct_texts"),
        F.avg("n").alias("mean_length"),
        F.count_if(F.col("n") < short_under).alias("short_count"),
        F.count_if(F.col("n") > long_over).alias("long_count"),
    ).select(
        "text_rows", "distinct_texts", (F.col("text_rows") - F.col("distinct_texts")).alias("duplicate_texts"),
        "mean_length", "short_count", "long_count",
    )
