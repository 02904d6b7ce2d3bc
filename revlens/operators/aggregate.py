"""Per-car and per-category aggregates of canonical comments.

All of these reduce the comment rows with a partial (map-side) aggregation to
one row per car first; only that small result meets the car dimension and the
category bridge, so skew in the comment table never reaches a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.constants import ALL_CATEGORY, LABEL_NAMES, LABELS
from revlens.functions.joins import broadcast_checked
from revlens.functions.text import ascii_lower
from revlens.operators.comments import category_bridge, category_names, known_entities
from revlens.operators.matching import cut_words, with_matched_terms

COUNT_COLUMNS = ("negative_count", "positive_count", "neutral_count", "irrelevant_count")


def _label_counts():
    return [F.count_if(F.col("label") == k).alias(name) for k, name in zip(LABELS, COUNT_COLUMNS)]


def entity_stats(comments: DataFrame) -> DataFrame:
    """Per entity: the four label counts and the engagement sums over all rows."""
    return comments.groupBy("entity_id").agg(
        *_label_counts(),
        F.sum("likes").alias("total_likes"),
        F.sum("replies").alias("total_replies"),
        F.sum("total").alias("total_engagement"),
    )


def sentiment_counts(comments: DataFrame, car_models: DataFrame) -> DataFrame:
    """Four label counts per car of the dimension; cars without rows get zeros."""
    per_car = comments.groupBy("entity_id").agg(*_label_counts())
    cars = car_models.select(F.col("car_id").cast("int").alias("entity_id"), "car_name")
    out = cars.join(per_car, "entity_id", "left")
    return out.select("entity_id", "car_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                 for c in COUNT_COLUMNS])


def to_long_counts(counts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Wide four-count rows to ``(key..., sentiment, count)``."""
    stack = ", ".join(f"{k}, `{c}`" for k, c in zip(LABELS, COUNT_COLUMNS))
    return counts.selectExpr(*[f"`{k}`" for k in key_cols], f"stack(4, {stack}) as (sentiment, count)")


def with_shares(long_counts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add ``share`` = round(100 * count / key total, 2), NULL when the total is 0."""
    w = Window.partitionBy(*key_cols)
    total = F.sum("count").over(w)
    return long_counts.withColumn(
        "share", F.when(total > 0, F.round(F.lit(100.0) * F.col("count") / total, 2))
    ).withColumn("_total", total)


def entity_sentiment_shares(comments: DataFrame, car_models: DataFrame) -> DataFrame:
    """Per car and sentiment: count and pie-chart share (200 rows for 50 cars)."""
    long = to_long_counts(sentiment_counts(comments, car_models), ["entity_id", "car_name"])
    return with_shares(long, ["entity_id"]).select(
        "entity_id", "car_name", F.col("sentiment").cast("int").alias("sentiment"),
        F.col("count").cast("bigint").alias("count"), "share",
    )


def category_sentiment(comments: DataFrame, car_models: DataFrame) -> DataFrame:
    """Per category (全部, body types, power types) and sentiment: count, share, found.

    A category with no cars, or only unscored ones, has zero counts, NULL
    shares and ``found`` false.
    """
    return category_totals(sentiment_counts(comments, car_models), car_models)


def category_totals(per_car: DataFrame, car_models: DataFrame) -> DataFrame:
    """``category_sentiment`` from the counts that ``sentiment_counts`` made."""
    bridge = category_bridge(car_models, include_all=True)
    summed = per_car.join(bridge, "entity_id").groupBy("category").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS]
    )
    spark = per_car.sparkSession
    names = spark.createDataFrame([(i, n) for i, n in enumerate(category_names(include_all=True))],
                                  "category_order int, category string")
    full = names.join(summed, "category", "left").select(
        "category", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COUNT_COLUMNS]
    )
    out = with_shares(to_long_counts(full, ["category"]), ["category"])
    return out.select(
        "category", F.col("sentiment").cast("int").alias("sentiment"),
        F.col("count").cast("bigint").alias("count"), "share", (F.col("_total") > 0).alias("found"),
    )


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Count, unrounded percentage and display name per label that occurs."""
    spark = labelled.sparkSession
    names = spark.createDataFrame(list(LABEL_NAMES.items()), "label int, name string")
    counts = labelled.filter(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.join(F.broadcast(names), "label").select(
        "label", "name", "count", (F.lit(100.0) * F.col("count") / total).alias("percentage")
    )


def engagement_summary(comments: DataFrame, car_models: DataFrame) -> DataFrame:
    """Per car: label counts, total evaluations, positive rate, likes and replies."""
    stats = entity_stats(comments)
    cars = car_models.select(F.col("car_id").cast("int").alias("entity_id"), "car_name")
    j = cars.join(stats, "entity_id", "left")
    neg, pos, neu, irr = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in COUNT_COLUMNS)
    total = pos + neg + neu + irr
    return j.select(
        "entity_id", "car_name",
        pos.alias("positive_count"), neg.alias("negative_count"), neu.alias("neutral_count"),
        total.alias("total_evaluation_count"),
        F.when(total > 0, F.round(F.lit(100.0) * pos / total, 2)).alias("evaluation_rate"),
        F.coalesce(F.col("total_likes"), F.lit(0.0)).alias("total_likes"),
        F.coalesce(F.col("total_replies"), F.lit(0.0)).alias("total_replies"),
    )


def entity_leaderboard(comments: DataFrame, car_models: DataFrame, top_n: int = 10) -> DataFrame:
    """Top cars of each category (including 全部) by likes, replies and total, with shares."""
    stats = entity_stats(comments)
    cars = car_models.select(F.col("car_id").cast("int").alias("entity_id"), "car_name")
    per_car = cars.join(stats, "entity_id")
    n0, n1, n2, n3 = (F.col(c) for c in COUNT_COLUMNS)
    four = n0 + n1 + n2 + n3

    def share(n):
        return F.when(four > 0, F.round(F.lit(100.0) * n / four, 2))

    per_car = per_car.select(
        "entity_id", "car_name", "total_likes", "total_replies", "total_engagement",
        share(n1).alias("positive_share"), share(n0).alias("negative_share"), share(n2).alias("neutral_share"),
    )
    bridge = category_bridge(car_models, include_all=True)
    metrics = per_car.join(bridge, "entity_id").select(
        "category", "entity_id", "car_name", "positive_share", "negative_share", "neutral_share",
        F.explode(F.array(
            F.struct(F.lit(0).alias("t"), F.col("total_likes").alias("v")),
            F.struct(F.lit(1).alias("t"), F.col("total_replies").alias("v")),
            F.struct(F.lit(2).alias("t"), F.col("total_engagement").alias("v")),
        )).alias("m"),
    ).select("*", F.col("m.t").alias("interaction_type"), F.col("m.v").alias("value")).drop("m")
    w = Window.partitionBy("category", "interaction_type").orderBy(F.desc("value"), "entity_id")
    return metrics.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n).select(
        "category", F.col("interaction_type").cast("int").alias("interaction_type"), F.col("rank").cast("int"),
        "entity_id", "car_name", "value", "positive_share", "negative_share", "neutral_share",
    )


def category_engagement_share(comments: DataFrame, car_models: DataFrame) -> DataFrame:
    """Each category's share of likes, replies and total within its axis, plus a 全部 row per axis."""
    stats = entity_stats(comments)
    bridge = category_bridge(car_models)
    per_cat = stats.join(bridge, "entity_id").groupBy("axis", "category").agg(
        F.sum("total_likes").alias("likes"), F.sum("total_replies").alias("replies"),
        F.sum("total_engagement").alias("total"),
    )
    all_rows = per_cat.groupBy("axis").agg(
        F.lit(ALL_CATEGORY).alias("category"), F.sum("likes").alias("likes"),
        F.sum("replies").alias("replies"), F.sum("total").alias("total"),
    )
    rows = per_cat.unionByName(all_rows)
    w = Window.partitionBy("axis")

    def share(c):
        axis_sum = F.sum(F.when(F.col("category") != ALL_CATEGORY, F.col(c))).over(w)
        return F.when(axis_sum != 0, F.round(F.lit(100.0) * F.col(c) / axis_sum, 2))

    return rows.select(
        "axis", "category", "likes", "replies", "total",
        share("likes").alias("likes_share"), share("replies").alias("replies_share"),
        share("total").alias("total_share"),
    )


def scoring_backlog(canonical_raw: DataFrame, car_models: DataFrame) -> DataFrame:
    """Per car: pending rows with text, unscorable blank rows and invalid codes."""
    raw_label = F.col("raw_label")
    per_car = canonical_raw.groupBy("entity_id").agg(
        F.count_if(raw_label.isNull() & F.col("has_text")).alias("pending_count"),
        F.count_if(raw_label.isNull() & ~F.col("has_text")).alias("blank_count"),
        F.count_if(raw_label.isNotNull() & ~raw_label.between(0, 3)).alias("invalid_count"),
    )
    cars = car_models.select(F.col("car_id").cast("int").alias("entity_id"))
    j = cars.join(per_car, "entity_id", "left")
    return j.select("entity_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("pending_count", "blank_count", "invalid_count")])


def aspect_sentiment(comments: DataFrame, car_models: DataFrame, aspect_terms: DataFrame) -> DataFrame:
    """Per car and aspect: label counts of the comments that mention any of the aspect's terms, and the positive rate.

    ``aspect_terms`` holds ``term`` (ASCII letters in lower case) and ``aspect``.  A comment
    counts once per aspect; cars and aspects without a match get zeros and a NULL rate.
    """
    texts = known_entities(comments.filter(F.col("has_text") & F.col("label").isNotNull()), car_models).select(
        "entity_id", "label", ascii_lower("text").alias("text"))
    mentions = with_matched_terms(texts, "text", aspect_terms, give="aspect").select(
        "entity_id", "label", F.explode("matched_terms").alias("aspect"))
    counts = mentions.groupBy("entity_id", "aspect").agg(*_label_counts())
    # Two dimensions: the result itself has one row per car and aspect.
    grid = car_models.select(F.col("car_id").cast("int").alias("entity_id")).crossJoin(aspect_terms.select("aspect").distinct())
    filled = grid.join(counts, ["entity_id", "aspect"], "left").na.fill(0, list(COUNT_COLUMNS))
    return filled.withColumn("evaluation_rate", F.expr(
        f"round(100.0D * positive_count / nullif({' + '.join(COUNT_COLUMNS)}, 0), 2)"))


def rival_mentions(comments: DataFrame, car_models: DataFrame) -> DataFrame:
    """Per car and rival: how many of the car's comments name the rival, by label, and the share among those that name any.

    Texts are read left to right for the longest car name at each place, ASCII case aside.  A comment counts once per rival; a
    name that several cars bear counts for each, but never for a car of the comment's own name.
    """
    cars = car_models.select(F.col("car_id").cast("int").alias("rival_id"), ascii_lower("car_name").alias("name")).where("name != ''")
    rows = known_entities(comments.where("has_text"), car_models).select("comment_id", "entity_id", "label", ascii_lower("text").alias("text"))
    named = cut_words(rows, "comment_id", "text", cars, "name").select("comment_id", F.explode(F.array_distinct("cuts.word")).alias("name"))
    own = car_models.select(F.col("car_id").cast("int").alias("entity_id"), ascii_lower("car_name").alias("own_name"))
    mentions = (named.join(rows.drop("text"), "comment_id").join(broadcast_checked(own), "entity_id")
                .where(~F.col("name").eqNullSafe(F.col("own_name"))))
    any_rival = mentions.groupBy("entity_id").agg(F.count_distinct("comment_id").alias("with_rival"))
    counts = mentions.groupBy("entity_id", "name").agg(F.count("*").alias("comment_count"), *_label_counts())
    return counts.join(broadcast_checked(cars), "name").join(any_rival, "entity_id").select(
        "entity_id", "rival_id", "comment_count", *COUNT_COLUMNS, (F.lit(100.0) * F.col("comment_count") / F.col("with_rival")).alias("share"))
