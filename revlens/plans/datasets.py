"""Training-set recipes, labelling batches and text exports.

v1: class-balanced sample of 1,000, split 80/20 by class.
v2: 3,000 balanced rows drawn in favour of engaged comments, split 80/20.
v3: every labelled row, split 80/20 with class proportions kept.
v4: augmented rows split per class into train, validation and test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.constants import DEFAULT_SEED, NAME_SEPARATOR, UNKNOWN_CAR_NAME
from revlens.functions.joins import broadcast_checked
from revlens.functions.text import strip_ws
from revlens.operators import sampling as smp
from revlens.operators.comments import labelled_set
from revlens.plans.common import LABELLED_SET_SQL, car_models, raw_comments, run_dir
from revlens.session import run_stamp
from revlens.sources.delimited import (
    LABELLED_EXPORT_SCHEMA, read_delimited, read_labelled_export, write_delimited, write_verified,
)
from revlens.sources.reports import write_json_report
from revlens.sources.tables import read_table

# How the first three training sets are drawn: see ``run_split_dataset_job``.
RECIPES = {"v1": {"sample_size": 1000}, "v2": {"sample_size": 3000, "weighted": True}, "v3": {}}

EXPORT_COLUMNS = ["id", "car_name", "content", "like_count", "sub_comment_count", "sentiment_analysis_results"]


def load_labelled_input(spark: SparkSession, path: str) -> DataFrame:
    """The labelled export from a pipe-separated file, or from a Parquet copy of it."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_labelled_export(spark, path)


def _as_export(df: DataFrame) -> DataFrame:
    """Rows in the export layout: the label written back as text."""
    return df.select("id", "car_name", "content", "like_count", "sub_comment_count",
                     F.col("label").cast("string").alias("sentiment_analysis_results"))


def split_statistics(df: DataFrame) -> dict:
    """Size, class counts and percentages, and mean likes and replies per split (and overall)."""
    per_split = df.groupBy("split").agg(F.count(F.lit(1)).alias("size"), F.avg("likes").alias("mean_likes"),
                                        F.avg("replies").alias("mean_replies")).collect()
    per_class = df.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")).collect()
    overall = df.agg(F.count(F.lit(1)).alias("size"), F.avg("likes").alias("mean_likes"),
                     F.avg("replies").alias("mean_replies")).collect()[0]
    stats = {"all": {"size": overall["size"], "mean_likes": overall["mean_likes"],
                     "mean_replies": overall["mean_replies"], "classes": {}}}
    for r in per_split:
        stats[r["split"]] = {"size": r["size"], "mean_likes": r["mean_likes"], "mean_replies": r["mean_replies"],
                             "classes": {}}
    for r in per_class:
        for key in (r["split"], "all"):
            entry = stats[key]["classes"].setdefault(str(r["label"]), {"count": 0})
            entry["count"] += r["n"]
    for entry in stats.values():
        for c in entry["classes"].values():
            c["percentage"] = 100.0 * c["count"] / entry["size"] if entry["size"] else 0.0
    return stats


def write_splits(spark: SparkSession, df: DataFrame, output: str, splits: tuple[str, ...]) -> dict:
    """Write each split as a pipe-separated file, verify by re-reading, and return per-split counts."""
    counts = {}
    for name in splits:
        counts[name] = write_verified(_as_export(df.filter(F.col("split") == name)), f"{output}/{name}",
                                      LABELLED_EXPORT_SCHEMA)
    return counts


def run_split_dataset_job(spark: SparkSession, input_path: str, output: str, seed: int = DEFAULT_SEED,
                          sample_size: int | None = None, weighted: bool = False) -> DataFrame:
    """Build a two-way (train/validation) training set; write the files and their statistics.

    ``sample_size`` draws a class-balanced sample first (weighted by
    engagement when ``weighted``); without it every labelled row is split.
    """
    rows = labelled_set(load_labelled_input(spark, input_path)).filter(F.col("label").isNotNull())
    rows = rows.withColumn("weight", F.lit(1.0) + F.log1p("likes") + F.log1p("replies"))
    if sample_size is not None:
        rows = smp.balanced_sample(rows, sample_size, seed, weight_col="weight" if weighted else None)
    split = smp.stratified_split(rows, seed)
    staged = f"{output}/assignments"
    split.write.mode("errorifexists").parquet(staged)
    result = spark.read.parquet(staged)
    write_splits(spark, result, output, ("train", "validation"))
    write_json_report(spark, split_statistics(result), f"{output}/split_statistics.json")
    return result.select("id", "label", "split")


def dataset_v1_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_split_dataset_job(spark, f"{folder}/labelled_comments.parquet", run_dir(spark, "dataset_v1_job"),
                                 **RECIPES["v1"])


def dataset_v2_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_split_dataset_job(spark, f"{folder}/labelled_comments.parquet", run_dir(spark, "dataset_v2_job"),
                                 **RECIPES["v2"])


def dataset_v3_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_split_dataset_job(spark, f"{folder}/labelled_comments.parquet", run_dir(spark, "dataset_v3_job"),
                                 **RECIPES["v3"])


def proportional_sample(spark: SparkSession, folder: str, n: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    rows = labelled_set(read_table(spark, folder, "labelled_comments"))
    return smp.proportional_sample(rows, n, seed)


# --- labelling batch and content export ------------------------------------


def labelling_batch(raw: DataFrame, cars: DataFrame, per_table: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random non-empty comments per source table, name-prefixed, with a blank label."""
    text = strip_ws("content")
    eligible = raw.select("id", "source_table", "like_count", "sub_comment_count", text.alias("text")).filter(
        F.col("text").isNotNull() & (F.col("text") != ""))
    names = broadcast_checked(cars.select(F.col("table_name").alias("source_table"), "car_name"))
    picked = smp.labelling_batch(eligible, per_table, seed, id_col="id").join(names, "source_table", "left")
    name = F.coalesce(F.col("car_name"), F.lit(UNKNOWN_CAR_NAME))
    return picked.select(
        F.col("batch_id").alias("id"), name.alias("car_name"),
        F.concat(name, F.lit(NAME_SEPARATOR), F.col("text")).alias("content"),
        F.coalesce(F.col("like_count"), F.lit("0")).alias("like_count"),
        F.coalesce(F.col("sub_comment_count"), F.lit("0")).alias("sub_comment_count"),
        F.lit("").alias("sentiment_analysis_results"),
    )


def run_labelling_batch_export(spark: SparkSession, source: str, output: str, per_table: int = 1000,
                               seed: int = DEFAULT_SEED) -> DataFrame:
    """Write one pipe-separated labelling batch file and return it as read back."""
    batch = labelling_batch(raw_comments(spark, source), car_models(spark, source), per_table, seed)
    path = f"{output}/labelling_batch"
    write_delimited(batch, path, single_file=True)
    return read_delimited(spark, path, LABELLED_EXPORT_SCHEMA).withColumn(
        "sentiment_analysis_results", F.coalesce(F.col("sentiment_analysis_results"), F.lit("")))


def labelling_batch_export(spark: SparkSession, folder: str) -> DataFrame:
    return run_labelling_batch_export(spark, folder, run_dir(spark, "labelling_batch_export"))


def run_content_export(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Export the raw content column into a new run-stamped folder; verify by re-reading."""
    content = raw_comments(spark, source).select("content")
    from pyspark.sql.types import StructField, StructType, StringType
    schema = StructType([StructField("content", StringType())])
    path = f"{output_root}/content_{run_stamp()}"
    write_verified(content, path, schema, sep=",")
    return read_delimited(spark, path, schema, sep=",")


def content_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_content_export(spark, folder, run_dir(spark, "content_export_job"))


# --- reference SQL (DuckDB) --------------------------------------------------

PROPORTIONAL_COUNTS_SQL = f"""WITH lab AS ({LABELLED_SET_SQL}),
c AS (SELECT label, count(*) AS n FROM lab WHERE label IS NOT NULL GROUP BY 1)
SELECT label, CAST(floor(1000 * n / sum(n) OVER ()) AS BIGINT) AS draws FROM c
"""

CONTENT_EXPORT_SQL = "SELECT content FROM review_comments"
