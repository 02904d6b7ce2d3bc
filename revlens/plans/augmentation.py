"""Augmentation jobs: templates, the augmented training set, its quality, and the v4 splits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.constants import (
    CONSISTENCY_PASS, DEFAULT_SEED, RELEVANCE_PASS, SEMANTIC_PASS, SHIPPED_THRESHOLD,
)
from revlens.functions.probs import threshold_label
from revlens.functions.text import parse_count
from revlens.operators import augment as aug
from revlens.operators import neighbours as nb
from revlens.operators import sampling as smp
from revlens.operators.keywords import text_relevance
from revlens.operators.matching import cut_words
from revlens.plans.common import LABELLED_SET_SQL, car_models, labelled, run_dir
from revlens.plans.datasets import EXPORT_COLUMNS, RECIPES, run_split_dataset_job, split_statistics
from revlens.sources.delimited import LABELLED_EXPORT_SCHEMA, write_verified
from revlens.sources.reports import write_json_report
from revlens.sources.tables import read_table
from revlens.sources.vectors import word_vectors
from revlens.sources.wordlists import lexicon

AUGMENTED_SCHEMA = ("id bigint, source_id bigint, car_name string, content string, like_count string, "
                    "sub_comment_count string, label int, aug_method string")


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def augmentation_inputs(spark: SparkSession, source: str, work: str) -> dict:
    """Templates, vectors, neighbours and protected terms, each written once to cut lineage."""
    rows = labelled(spark, source).filter(F.col("label").isNotNull())
    cars = car_models(spark, source)
    vectors = _materialise(word_vectors(read_table(spark, source, "vector_lines")), f"{work}/vectors")
    # Only words that occur in the texts can be replaced, so only their neighbours are searched for.
    used = cut_words(rows.select("content", F.sha2("content", 256).alias("text")).dropDuplicates(["text"]), "text", "content", vectors, "word")
    used = used.select(F.explode("cuts.word").alias("word")).distinct()
    return {
        "sources": rows,
        "templates": _materialise(aug.extract_templates(rows, cars), f"{work}/templates"),
        "vectors": vectors,
        "neighbours": _materialise(nb.nearest_words(vectors, wanted=used), f"{work}/neighbours"),
        "protected": lexicon(read_table(spark, source, "domain_terms")),
    }


def augment_sources(sources: DataFrame, inputs: dict, seed: int = DEFAULT_SEED) -> DataFrame:
    return aug.augment(sources, inputs["templates"], inputs["vectors"], inputs["neighbours"], inputs["protected"],
                       seed)


def consistency_scores(spark: SparkSession, source: str, augmented: DataFrame, work: str,
                       threshold: float = SHIPPED_THRESHOLD) -> DataFrame:
    """Predicted labels of augmented texts from the trained classifier: ``(id, pred)``."""
    from revlens.plans.models import run_classifier_training, trained_classifier

    run_classifier_training(spark, f"{source}/labelled_comments.parquet", f"{work}/classifier")
    score = trained_classifier(spark, f"{work}/classifier")
    rows = augmented.select("id", "content", parse_count("like_count").alias("likes"),
                            parse_count("sub_comment_count").alias("replies"))
    return score(rows).select("id", threshold_label("probs", threshold).alias("pred"))


def label_consistency_of(augmented: DataFrame, preds: DataFrame) -> DataFrame:
    j = augmented.select("id", "label", "aug_method").join(preds, "id")
    return j.groupBy("aug_method").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("pred") == F.col("label")).alias("consistent_rows")
    ).withColumn("consistency", F.col("consistent_rows") / F.col("row_count"))


def quality_report(augmented: DataFrame, sources: DataFrame, preds: DataFrame, lexicon_terms: DataFrame,
                   marks: tuple[float, float, float] = (SEMANTIC_PASS, CONSISTENCY_PASS, RELEVANCE_PASS)
                   ) -> tuple[DataFrame, DataFrame]:
    """(per-row detail, per-method report with an 'all' row and pass flags)."""
    pairs = augmented.join(sources.select(F.col("id").alias("source_id"), F.col("content").alias("source_content")),
                           "source_id")
    cos = aug.token_count_cosine(pairs, "id", "content", "source_content")
    relevance = text_relevance(pairs, "id", "content", lexicon_terms).select("id", "relevance")
    detail = pairs.join(cos, "id").join(preds, "id").join(relevance, "id").select(
        "id", "source_id", "aug_method", "label", "pred", "cosine",
        (F.col("cosine") >= marks[0]).alias("semantic_ok"), (F.col("pred") == F.col("label")).alias("consistent"),
        "relevance")
    aggs = [F.count(F.lit(1)).alias("row_count"), F.avg(F.col("semantic_ok").cast("double")).alias("semantic_rate"),
            F.avg(F.col("consistent").cast("double")).alias("consistency"), F.avg("relevance").alias("relevance")]
    per_method = detail.groupBy("aug_method").agg(*aggs)
    overall = detail.agg(*aggs).withColumn("aug_method", F.lit("all"))
    report = per_method.unionByName(overall).withColumn("semantic_pass", F.col("semantic_rate") >= marks[0]) \
        .withColumn("consistency_pass", F.col("consistency") >= marks[1]) \
        .withColumn("relevance_pass", F.col("relevance") >= marks[2])
    return detail, report


def run_augmentation_job(spark: SparkSession, source: str, output: str, seed: int = DEFAULT_SEED,
                         with_report: bool = True) -> DataFrame:
    """Make five new rows per labelled row; write the full set, one folder per method, and the quality report."""
    inputs = augmentation_inputs(spark, source, f"{output}/inputs")
    out = _materialise(augment_sources(inputs["sources"], inputs, seed), f"{output}/augmented")
    out.write.mode("errorifexists").partitionBy("aug_method").parquet(f"{output}/by_method")
    if with_report:
        preds = _materialise(consistency_scores(spark, source, out, f"{output}/model"), f"{output}/predictions")
        terms = lexicon(read_table(spark, source, "domain_terms"))
        detail, report = quality_report(out, inputs["sources"], preds, terms)
        detail.write.mode("errorifexists").parquet(f"{output}/quality_detail")
        write_json_report(spark, {"methods": [r.asDict() for r in report.collect()]}, f"{output}/quality_report.json")
    return out


def augmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_augmentation_job(spark, folder, run_dir(spark, "augmentation_job"))


def template_extraction(spark: SparkSession, folder: str) -> DataFrame:
    return aug.extract_templates(labelled(spark, folder), car_models(spark, folder))


def label_consistency(spark: SparkSession, folder: str) -> DataFrame:
    output = run_dir(spark, "label_consistency")
    out = run_augmentation_job(spark, folder, output, with_report=False)
    preds = consistency_scores(spark, folder, out, f"{output}/model")
    return label_consistency_of(out, preds)


def augmentation_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    output = run_dir(spark, "augmentation_quality_report")
    inputs = augmentation_inputs(spark, folder, f"{output}/inputs")
    out = _materialise(augment_sources(inputs["sources"], inputs), f"{output}/augmented")
    preds = _materialise(consistency_scores(spark, folder, out, f"{output}/model"), f"{output}/predictions")
    detail, report = quality_report(out, inputs["sources"], preds, lexicon(read_table(spark, folder, "domain_terms")))
    detail.write.mode("errorifexists").parquet(f"{output}/quality_detail")
    rows = report.collect()
    write_json_report(spark, {"methods": [r.asDict() for r in rows]}, f"{output}/quality_report.json")
    return report.select("aug_method", F.col("row_count").cast("bigint"), "semantic_rate", "consistency", "relevance",
                         "semantic_pass", "consistency_pass", "relevance_pass")


def run_meaning_scores(spark: SparkSession, source: str, output: str, mark: float = SEMANTIC_PASS) -> DataFrame:
    """Score every augmented row by how close its meaning stays to its source, and report the share at ``mark`` or above per method."""
    made = run_augmentation_job(spark, source, f"{output}/augmentation", with_report=False)
    rows = labelled(spark, source).where("label is not null")
    vectors = spark.read.parquet(f"{output}/augmentation/inputs/vectors")
    texts = made.select("content").union(rows.select("content"))
    pieces = _materialise(aug.vocabulary_pieces(texts, vectors), f"{output}/pieces")
    pairs = made.select("id", "source_id", "aug_method", "content").join(
        rows.select(F.col("id").alias("source_id"), F.col("content").alias("source_content")), "source_id")
    scored = aug.meaning_similarity(pairs, pieces, aug.piece_weights(pieces, rows), vectors)
    result = _materialise(scored.select("id", "source_id", "aug_method", "source_content", "content", "similarity",
                                        (F.col("similarity") >= mark).alias("preserved")), f"{output}/scores")
    shares = result.groupBy("aug_method").agg(F.avg(F.col("preserved").cast("double")).alias("share")).collect()
    write_json_report(spark, {"preserved_share": {r["aug_method"]: r["share"] for r in shares}}, f"{output}/meaning_report.json")
    return result


def augmentation_meaning_scores(spark: SparkSession, folder: str) -> DataFrame:
    return run_meaning_scores(spark, folder, run_dir(spark, "augmentation_meaning_scores"))


def _write_v4_splits(spark: SparkSession, split: DataFrame, output: str, seed: int) -> None:
    """Each split shuffled, renumbered from 1 and written as a verified pipe-separated file, plus statistics."""
    for name in ("train", "validation", "test"):
        part = split.filter(F.col("split") == name)
        renumbered = smp.number_rows(part, seed, f"v4:{name}", "id", "new_id")
        export = renumbered.select(F.col("new_id").alias("id"), "car_name", "content", "like_count",
                                   "sub_comment_count", F.col("label").cast("string").alias("sentiment_analysis_results"))
        write_verified(export.select(*EXPORT_COLUMNS), f"{output}/{name}", LABELLED_EXPORT_SCHEMA)
    with_counts = split.withColumn("likes", parse_count("like_count")).withColumn(
        "replies", parse_count("sub_comment_count"))
    stats = split_statistics(with_counts)
    nulls = {}
    for name in ("train", "validation", "test"):
        part = split.filter(F.col("split") == name)
        row = part.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in part.columns]).collect()[0]
        nulls[name] = row.asDict()
    write_json_report(spark, {"statistics": stats, "missing_values": nulls}, f"{output}/split_statistics.json")


def run_dataset_v4(spark: SparkSession, source: str, output: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split the augmented rows per class into train, validation and test."""
    out = run_augmentation_job(spark, source, f"{output}/augmentation", seed, with_report=False)
    split = _materialise(smp.three_way_split(out, seed), f"{output}/assignments")
    _write_v4_splits(spark, split, output, seed)
    return split.select("id", "label", "aug_method", "split")


def dataset_v4_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_dataset_v4(spark, folder, run_dir(spark, "dataset_v4_job"))


def run_split_profile(spark: SparkSession, source: str, output: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build the four training sets below ``output`` and profile their splits, and the rows each was made from ('total')."""
    counts = {"likes": parse_count("like_count"), "replies": parse_count("sub_comment_count")}
    rows = labelled(spark, source).where("label is not null")
    sets = {}
    for name, recipe in RECIPES.items():
        run_split_dataset_job(spark, f"{source}/labelled_comments.parquet", f"{output}/{name}", seed, **recipe)
        sets[name] = rows, spark.read.parquet(f"{output}/{name}/assignments")
    run_dataset_v4(spark, source, f"{output}/v4", seed)
    augmented = spark.read.parquet(f"{output}/v4/assignments").withColumns(counts)
    sets["v4"] = augmented, augmented
    wanted = ["split", "label", "likes", "replies"]
    profiles = [smp.split_profile(made_from.withColumn("split", F.lit("total")).select(wanted).union(split.select(wanted)))
                .select(F.lit(name).alias("dataset"), "*") for name, (made_from, split) in sets.items()]
    return reduce(DataFrame.union, profiles)


def split_profile(spark: SparkSession, folder: str) -> DataFrame:
    return run_split_profile(spark, folder, run_dir(spark, "split_profile"))


def run_grouped_v4(spark: SparkSession, source: str, output: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split source rows first, then augment each split from its own sources, so that no text crosses splits."""
    cars = car_models(spark, source)
    inputs = augmentation_inputs(spark, source, f"{output}/inputs")
    split_sources = _materialise(smp.three_way_split(inputs["sources"], seed), f"{output}/source_split")
    parts = []
    offset = 0
    for name in ("train", "validation", "test"):
        sources = split_sources.filter(F.col("split") == name).drop("split")
        # Templates are made of comments too: each split fills only those of its own sources.
        own = _materialise(aug.extract_templates(sources, cars), f"{output}/templates_{name}")
        part = augment_sources(sources, inputs | {"templates": own}, seed)
        part = _materialise(part.withColumn("split", F.lit(name)), f"{output}/variants_{name}")
        parts.append(part.withColumn("id", F.col("id") + F.lit(offset)))
        offset += part.count()
    result = parts[0].unionByName(parts[1]).unionByName(parts[2])
    for name in ("train", "validation", "test"):
        export = result.filter(F.col("split") == name).select(
            "id", "car_name", "content", "like_count", "sub_comment_count",
            F.col("label").cast("string").alias("sentiment_analysis_results"))
        write_verified(export, f"{output}/{name}", LABELLED_EXPORT_SCHEMA)
    return result.select("id", "source_id", "label", "aug_method", "split")


def grouped_v4_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return run_grouped_v4(spark, folder, run_dir(spark, "grouped_v4_dataset"))


# --- reference SQL (DuckDB) --------------------------------------------------

TEMPLATE_EXTRACTION_SQL = f"""WITH lab AS ({LABELLED_SET_SQL}),
pat AS (SELECT '(' || string_agg(regexp_escape(car_name), '|' ORDER BY length(car_name) DESC, car_name) || ')' AS p
        FROM (SELECT DISTINCT car_name FROM car_models)),
t AS (SELECT label, regexp_replace(content, pat.p, '{{car_name}}', 'g') AS template FROM lab, pat
      WHERE label IS NOT NULL)
SELECT DISTINCT label, template FROM t
WHERE contains(template, '{{car_name}}') AND length(template) BETWEEN 10 AND 500
"""
