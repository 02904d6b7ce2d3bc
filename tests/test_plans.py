"""Plan checks: default paths stay in the JVM and no row-level window runs in one task."""

from oracle import data_dir
from revlens.operators import keywords as kw
from revlens.operators import rank
from revlens.plans import dashboard, evaluation, text_jobs
from revlens.plans.common import canonical, car_models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_lists_limit_before_the_shuffle(spark):
    folder = data_dir("sf0.001")
    plan = _plan(rank.top_comments_by_entity(canonical(spark, folder, keep_raw=True), car_models(spark, folder)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_default_jobs_run_no_python(spark):
    folder = data_dir("sf0.001")
    frames = [
        dashboard.category_sentiment_api(spark, folder),
        dashboard.entity_leaderboard(spark, folder),
        kw.keywords_by_entity(kw.keyword_counts(canonical(spark, folder), car_models(spark, folder),
                                                text_jobs.stopwords(spark, folder))),
        evaluation.classification_report(spark, folder),
        evaluation.roc_auc_ovr(spark, folder),
    ]
    for df in frames:
        plan = _plan(df)
        assert "PythonEval" not in plan and "PythonUDF" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    plan = _plan(dashboard.category_sentiment_api(spark, folder))
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema")[1:]]
    assert schemas and all("content" not in s and "user_id" not in s for s in schemas)


def test_heavy_key_keeps_exact_top_list(spark):
    from pyspark.sql import functions as F

    # made-up comments where one product holds a third of all rows
    rows = [(i, 1 if i % 3 == 0 else 2 + i % 40, float(i % 997), float(i % 13)) for i in range(30000)]
    df = spark.createDataFrame(rows, "comment_id bigint, entity_id int, likes double, replies double").withColumn(
        "total", F.col("likes") + F.col("replies")).withColumn("raw_content", F.lit("x"))
    cars = spark.createDataFrame([(i, f"c{i}") for i in range(1, 45)], "car_id int, car_name string")
    top = rank.top_comments_by_entity(df.repartition(16), cars, k=50).filter("entity_id = 1 AND interaction_type = 0")
    got = [r.comment_id for r in top.orderBy("rank").collect()]
    heavy = sorted(((-(i % 997), i) for i in range(0, 30000, 3)))[:50]
    assert got == [i for _, i in heavy]


def test_top_lists_rank_ids_and_numbers_only(spark):
    folder = data_dir("sf0.001")
    comments, cars = canonical(spark, folder, keep_raw=True), car_models(spark, folder)
    for top in (rank.top_comments_by_entity, rank.top_comments_by_category):
        below = _plan(top(comments, cars)).split("WindowGroupLimit", 1)[1]
        assert "raw_content" not in below and "FileScan parquet [id" in below and ",content#" not in below
