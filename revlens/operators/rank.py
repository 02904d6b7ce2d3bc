"""Top-k lists, paging, lookups, and exact ranking without a single-task window.

Top-k per key uses ``row_number`` over a keyed window followed by a rank
filter.  Spark plans that as a partial ``WindowGroupLimit`` before the shuffle
and a final one after it, so each map task forwards at most k rows per key and
a car holding a third of all comments still costs one small task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.joins import broadcast_checked
from revlens.operators.comments import category_bridge, known_entities

TOP_COMMENTS = 50
PAGE_SIZE = 10
# Ranked rows of ids and numbers, about 40 bytes each, that may be broadcast.
BROADCAST_WINNERS = 500_000


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each key by ``order`` (which must end in a unique column)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def exact_rank(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    n_buckets: int = 16384,
    rank_col: str = "rank",
    max_rank: Column | None = None,
) -> DataFrame:
    """Gap-free 1..n rank within each key, without sending a whole key to one task.

    ``bucket`` must be a value in [0, 1) that never decreases along ``order``
    (for a random order it is the draw itself).  Rows are counted per
    ``(key, bucket)``; running offsets over that small table plus a
    ``row_number`` inside each bucket give the exact rank.  With ``max_rank``
    (a column of the input, e.g. a per-key quota), buckets that start past it
    are dropped before the window.
    """
    b = F.least(F.floor(bucket * n_buckets), F.lit(n_buckets - 1)).cast("int")
    tagged = df.withColumn("_bucket", b)
    counts = tagged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = tagged.join(broadcast_checked(offsets), [*keys, "_bucket"])
    if max_rank is not None:
        joined = joined.filter(F.col("_offset") < max_rank)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return joined.withColumn(rank_col, (F.col("_offset") + F.row_number().over(w)).cast("bigint")).drop(
        "_bucket", "_offset"
    )


def _metric_rows(df: DataFrame) -> DataFrame:
    """One row per comment and interaction type (0 likes, 1 replies, 2 total)."""
    return df.withColumn(
        "_m",
        F.explode(F.array(
            F.struct(F.lit(0).alias("t"), F.col("likes").alias("v")),
            F.struct(F.lit(1).alias("t"), F.col("replies").alias("v")),
            F.struct(F.lit(2).alias("t"), F.col("total").alias("v")),
        )),
    ).select("*", F.col("_m.t").alias("interaction_type"), F.col("_m.v").alias("interaction_count")).drop("_m")


def _top_comments(rows: DataFrame, texts: DataFrame, key: str, k: int, lists: int) -> DataFrame:
    """Each ``key``'s top-k comments by likes, replies and total, with their text.

    Only ids and numbers are ranked; the texts are looked up for the winners.  There are at
    most ``3 * k * lists`` of them, so they are broadcast while that is a small table.
    """
    ranked = top_k(_metric_rows(rows.select(key, "comment_id", "likes", "replies", "total")), [key, "interaction_type"],
                   [F.desc("interaction_count"), F.asc("comment_id")], k)
    winners = ranked.select(key, F.col("interaction_type").cast("int").alias("interaction_type"),
                            F.col("rank").cast("int").alias("rank"), "comment_id", "interaction_count")
    if 3 * k * lists <= BROADCAST_WINNERS:
        winners = F.broadcast(winners)
    text = next(c for c in texts.columns if c != "comment_id")
    return texts.join(winners, "comment_id").select(key, "interaction_type", "rank", "comment_id", text, "interaction_count")


def top_comments_by_entity(canonical_raw: DataFrame, car_models: DataFrame, k: int = TOP_COMMENTS,
                           excerpt: int = 255) -> DataFrame:
    """Each car's top-k comments by likes, replies and total; ``comment`` is a raw-content excerpt."""
    texts = canonical_raw.select("comment_id", F.substring("raw_content", 1, excerpt).alias("comment"))
    return _top_comments(known_entities(canonical_raw, car_models), texts, "entity_id", k, car_models.count())


def top_comments_by_category(canonical_raw: DataFrame, car_models: DataFrame, k: int = TOP_COMMENTS) -> DataFrame:
    """Top-k comments of each body-type and power-type category, with the full raw content."""
    bridge = category_bridge(car_models).select("entity_id", "category")
    texts = canonical_raw.select("comment_id", F.col("raw_content").alias("content"))
    return _top_comments(canonical_raw.join(broadcast_checked(bridge), "entity_id"), texts, "category", k,
                         bridge.select("category").distinct().count())


def paginate(lists: DataFrame, keys: list[str], page_size: int = PAGE_SIZE) -> DataFrame:
    """Page and position of each ranked row, with the list's total row count."""
    total = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    page = F.ceil(F.col("rank") / F.lit(page_size)).cast("int")
    return lists.withColumn("page", page).withColumn(
        "position", (F.col("rank") - F.lit(page_size) * (F.col("page") - 1)).cast("int")
    ).withColumn("total_count", total.cast("bigint"))


def page_of(lists: DataFrame, keys: dict, page: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """One requested page of one list; a page past the end is empty."""
    cond = F.lit(True)
    for k, v in keys.items():
        cond = cond & (F.col(k) == F.lit(v))
    return paginate(lists.filter(cond), list(keys), page_size).filter(F.col("page") == page)


def search_entities(car_models: DataFrame, q: str) -> DataFrame:
    """Cars whose name contains ``q``, ignoring case (``q`` is not trimmed)."""
    return car_models.filter(F.lower("car_name").contains(q.lower())).select(
        F.col("car_id").cast("int").alias("car_id"), "car_name", "car_type", "power_type", "origin_country"
    )
