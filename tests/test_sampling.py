"""Exact quotas, disjoint and complete splits, and seed determinism under repartitioning."""

from pyspark.sql import functions as F

from revlens.operators import sampling as smp


def _rows(spark, sizes):
    data = []
    next_id = 1
    for label, n in enumerate(sizes):
        for _ in range(n):
            data.append((next_id, label, float(next_id % 7), float(next_id % 3)))
            next_id += 1
    return spark.createDataFrame(data, "id bigint, label int, likes double, replies double")


def _count(df, *cols):
    return {tuple(r[c] for c in cols): r["count"] for r in df.groupBy(*cols).count().collect()}


def test_stratified_split_published_sizes(spark):
    df = _rows(spark, [2047, 1433, 1373, 1162])
    split = smp.stratified_split(df, 42)
    sizes = _count(split, "split")
    assert sizes[("validation",)] == 1203 and sizes[("train",)] == 4812
    assert split.select("id").distinct().count() == 6015


def test_three_way_split_published_sizes(spark):
    df = _rows(spark, [5831, 7235, 10122, 6887])
    split = smp.three_way_split(df, 42)
    counts = _count(split, "split", "label")
    assert [counts[("train", k)] for k in range(4)] == [4092, 5078, 7105, 4834]
    assert sum(counts[("validation", k)] for k in range(4)) == 5956
    assert sum(counts[("test", k)] for k in range(4)) == 3010


def test_balanced_sample_keeps_short_class_whole(spark):
    df = _rows(spark, [400, 300, 100, 260])
    sample = smp.balanced_sample(df, 1000, 42)
    assert _count(sample, "label") == {(0,): 250, (1,): 250, (2,): 100, (3,): 250}
    weighted = smp.balanced_sample(df.withColumn("weight", F.lit(1.0) + F.col("likes")), 1000, 42,
                                   weight_col="weight")
    assert _count(weighted, "label") == {(0,): 250, (1,): 250, (2,): 100, (3,): 250}


def test_same_seed_same_rows_under_any_partitioning(spark):
    df = _rows(spark, [300, 200, 100, 50])
    a = {r.id for r in smp.balanced_sample(df.repartition(1), 400, 7).collect()}
    b = {r.id for r in smp.balanced_sample(df.repartition(13, "id"), 400, 7).collect()}
    c = {r.id for r in smp.balanced_sample(df, 400, 8).collect()}
    assert a == b and a != c


def test_proportional_draws_with_replacement(spark):
    df = _rows(spark, [2047, 1433, 1373, 1162])
    drawn = smp.proportional_sample(df, 1000, 42)
    assert _count(drawn, "label") == {(0,): 340, (1,): 238, (2,): 228, (3,): 193}
    ids = sorted(r.draw_id for r in drawn.collect())
    assert ids == list(range(1, len(ids) + 1))
    small = smp.proportional_sample(_rows(spark, [3, 1]), 20, 42)
    assert small.count() == 20


def test_exact_rank_is_gap_free_with_many_buckets(spark):
    df = _rows(spark, [5000])
    numbered = smp.number_rows(df, 42, "t", "id", "n")
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 5001))


def test_draws_of_several_blocks_are_numbered_without_gaps(spark):
    sources = spark.range(7).selectExpr("id", "1 as stratum")
    quotas = spark.createDataFrame([(1, 2 * smp.DRAW_BLOCK + 3)], "stratum int, quota bigint")
    drawn = smp.draws_with_replacement(sources, quotas, 5, "blocks")
    row = drawn.selectExpr("count(*)", "count(distinct draw_no)", "min(draw_no)", "max(draw_no)", "count(distinct id)").first()
    assert tuple(row) == (20_003, 20_003, 1, 20_003, 7)
