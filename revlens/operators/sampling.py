"""Exact, seeded sampling and splitting.

Sizes are exact (not the approximate sizes of ``sample`` / ``sampleBy`` /
``randomSplit``): rows are ranked within their class by a seeded hash draw
(``functions.random.uniform``) with the bucketed ``exact_rank``, and quotas
computed in integers decide which ranks are kept.  The same seed selects the
same rows under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.constants import DEFAULT_SEED
from revlens.functions.joins import broadcast_checked
from revlens.functions.random import uniform
from revlens.operators.rank import exact_rank

# Draws with replacement that one row stands for until they are dealt over the tasks.
DRAW_BLOCK = 10_000


def class_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))


def _rank_by_draw(df: DataFrame, keys: list[str], seed: int, purpose: str, id_col: str,
                  quota_col: str | None = None, rank_col: str = "_rank") -> DataFrame:
    u = uniform(seed, purpose, id_col)
    tagged = df.withColumn("_u", u)
    out = exact_rank(tagged, keys, [F.col("_u"), F.col(id_col)], F.col("_u"), rank_col=rank_col,
                     max_rank=F.col(quota_col) if quota_col else None)
    return out.drop("_u")


def balanced_sample(df: DataFrame, size: int, seed: int = DEFAULT_SEED, label_col: str = "label",
                    id_col: str = "id", weight_col: str | None = None, n_classes: int = 4) -> DataFrame:
    """``size // n_classes`` rows per class without replacement; a smaller class is kept whole.

    With ``weight_col`` the draw is weighted (successive draws proportional to
    the weight among the rows left): rows are ordered by the
    Efraimidis-Spirakis key ``-ln(u) / w``, bucketed through the monotone map
    ``1 - exp(-key)``.
    """
    quota = size // n_classes
    rows = df.filter(F.col(label_col).isNotNull()).withColumn("_quota", F.lit(quota))
    if weight_col is None:
        ranked = _rank_by_draw(rows, [label_col], seed, "balanced", id_col, "_quota")
    else:
        u = uniform(seed, "weighted", id_col)
        key = -F.log(u) / F.col(weight_col)
        tagged = rows.withColumn("_k", key)
        ranked = exact_rank(tagged, [label_col], [F.col("_k"), F.col(id_col)], F.lit(1.0) - F.exp(-F.col("_k")),
                            rank_col="_rank", max_rank=F.col("_quota")).drop("_k")
    return ranked.filter(F.col("_rank") <= F.col("_quota")).drop("_rank", "_quota")


def largest_remainder_quotas(counts: DataFrame, total_quota_expr, label_col: str = "label") -> DataFrame:
    """Share ``total_quota_expr`` (an expression of N) among classes by largest remainder.

    Floors of ``V * n_c / N`` first, then one more to the classes with the
    largest fractional parts, lower class first on ties.  All in integers.
    """
    w_all = Window.partitionBy()
    with_n = counts.withColumn("_N", F.sum("n").over(w_all))
    with_v = with_n.withColumn("_V", total_quota_expr(F.col("_N")))
    base = with_v.withColumn("_floor", F.expr("(_V * n) div _N").cast("bigint")).withColumn(
        "_frac", (F.col("_V") * F.col("n")) % F.col("_N"))
    extra = base.withColumn("_left", F.col("_V") - F.sum("_floor").over(w_all)).withColumn(
        "_order", F.row_number().over(Window.orderBy(F.desc("_frac"), F.asc(label_col))))
    return extra.select(label_col, "n", (F.col("_floor") + F.when(F.col("_order") <= F.col("_left"), 1)
                                         .otherwise(0)).cast("bigint").alias("quota"))


def stratified_split(df: DataFrame, seed: int = DEFAULT_SEED, label_col: str = "label", id_col: str = "id",
                     val_tenths: int = 2) -> DataFrame:
    """Add ``split``: ``ceil(val_tenths / 10 * N)`` validation rows shared by largest remainder, rest train."""
    counts = class_counts(df, label_col)
    quotas = largest_remainder_quotas(counts, lambda n: F.floor((n * val_tenths + 9) / 10).cast("bigint"), label_col)
    rows = df.join(broadcast_checked(quotas.select(label_col, "quota")), label_col)
    ranked = _rank_by_draw(rows, [label_col], seed, "split", id_col)
    return ranked.withColumn("split", F.when(F.col("_rank") <= F.col("quota"), "validation").otherwise("train")).drop(
        "_rank", "quota")


def three_way_split(df: DataFrame, seed: int = DEFAULT_SEED, label_col: str = "label", id_col: str = "id") -> DataFrame:
    """Per class of n rows: test ``ceil(0.1 n)``, validation ``ceil(0.22 (n - test))``, train the rest."""
    counts = class_counts(df, label_col)
    test = F.floor((F.col("n") + 9) / 10)
    quotas = counts.select(label_col, test.cast("bigint").alias("_test")).join(counts, label_col).select(
        label_col, "_test", F.floor(((F.col("n") - F.col("_test")) * 22 + 99) / 100).cast("bigint").alias("_val"))
    rows = df.join(broadcast_checked(quotas), label_col)
    ranked = _rank_by_draw(rows, [label_col], seed, "split3", id_col)
    split = (F.when(F.col("_rank") <= F.col("_test"), "test")
             .when(F.col("_rank") <= F.col("_test") + F.col("_val"), "validation").otherwise("train"))
    return ranked.withColumn("split", split).drop("_rank", "_test", "_val")


def number_rows(df: DataFrame, seed: int = DEFAULT_SEED, purpose: str = "number", id_col: str = "id",
                out_col: str = "row_no", keys: list[str] | None = None) -> DataFrame:
    """Gap-free 1..n numbers in a seeded random order (within ``keys`` when given)."""
    return _rank_by_draw(df, keys or [], seed, purpose, id_col, rank_col=out_col)


def draws_with_replacement(sources: DataFrame, quotas: DataFrame, seed: int, purpose: str,
                           key: str = "stratum", id_col: str = "id") -> DataFrame:
    """``quota`` uniform draws with replacement from the sources of each stratum.

    Sources are numbered 1..n per stratum; draw j of a stratum picks number
    ``floor(u * n) + 1``; draws join their source on ``(stratum, number)``.
    Returns the source rows plus ``draw_no`` (1..quota within the stratum).
    """
    numbered = number_rows(sources, seed, purpose + ":number", id_col, "_no", keys=[key])
    sizes = numbered.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # A stratum's draws start as blocks, which are dealt over the tasks before they are written out.
    blocks = quotas.join(sizes, key).filter(F.col("quota") > 0).select(key, "_n", "quota", F.explode(F.expr(
        f"sequence(1L, cast(quota as bigint), {DRAW_BLOCK}L)")).alias("_from")).repartition(key, "_from")
    draws = blocks.select(key, "_n", F.explode(F.expr(
        f"sequence(_from, least(cast(quota as bigint), _from + {DRAW_BLOCK - 1}))")).alias("draw_no"))
    pick = F.floor(uniform(seed, purpose, F.concat_ws(":", F.col(key).cast("string"), F.col("draw_no").cast("string")))
                   * F.col("_n")) + 1
    chosen = draws.withColumn("_no", pick.cast("bigint")).drop("_n")
    return chosen.join(numbered, [key, "_no"]).drop("_no")


def proportional_sample(df: DataFrame, n: int = 1000, seed: int = DEFAULT_SEED, label_col: str = "label",
                        id_col: str = "id") -> DataFrame:
    """``int(n * n_c / N)`` draws with replacement per class; ``draw_id`` numbers all draws 1..total."""
    rows = df.filter(F.col(label_col).isNotNull())
    counts = class_counts(rows, label_col)
    quotas = counts.withColumn("quota", F.floor(F.lit(n) * F.col("n") / F.sum("n").over(Window.partitionBy()))
                               .cast("bigint"))
    offsets = quotas.withColumn("_off", F.coalesce(F.sum("quota").over(
        Window.orderBy(label_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    drawn = draws_with_replacement(rows.withColumn("stratum", F.col(label_col)),
                                   offsets.select(F.col(label_col).alias("stratum"), "quota"),
                                   seed, "proportional", "stratum", id_col)
    return drawn.join(F.broadcast(offsets.select(F.col(label_col).alias("stratum"), "_off")), "stratum").select(
        (F.col("_off") + F.col("draw_no")).cast("bigint").alias("draw_id"), id_col, label_col)


def labelling_batch(eligible: DataFrame, per_table: int = 1000, seed: int = DEFAULT_SEED,
                    table_col: str = "source_table", id_col: str = "comment_id") -> DataFrame:
    """Up to ``per_table`` random rows per source table, numbered 1..n over the whole batch."""
    sizes = eligible.groupBy(table_col).agg(F.least(F.count(F.lit(1)), F.lit(per_table)).alias("_quota"))
    rows = eligible.join(broadcast_checked(sizes), table_col)
    ranked = _rank_by_draw(rows, [table_col], seed, "labelling", id_col, "_quota").filter(
        F.col("_rank") <= F.col("_quota"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_quota").over(
        Window.orderBy(table_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return ranked.join(broadcast_checked(offsets.select(table_col, "_off")), table_col).withColumn(
        "batch_id", (F.col("_off") + F.col("_rank")).cast("bigint")).drop("_off", "_rank", "_quota")


def split_profile(df: DataFrame) -> DataFrame:
    """``split, class, row_count, share, mean_likes, mean_replies`` per split and class; class 'all' is the whole split.

    ``share`` is the class's percentage of its split.
    """
    grouped = df.groupingSets([["split", "label"], ["split"]], "split", "label").agg(
        F.count("*").alias("row_count"), F.avg("likes").alias("mean_likes"), F.avg("replies").alias("mean_replies"),
        F.grouping("label").alias("whole"))
    size = F.max(F.when(F.col("whole") == 1, F.col("row_count"))).over(Window.partitionBy("split"))
    return grouped.select("split", F.when(F.col("whole") == 1, "all").otherwise(F.col("label").cast("string")).alias("class"),
                          "row_count", (F.lit(100.0) * F.col("row_count") / size).alias("share"), "mean_likes", "mean_replies")
