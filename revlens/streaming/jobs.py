"""Structured Streaming jobs over comment and label-change files as they land.

Every job reads Parquet files with ``readStream`` (a folder or a glob of
files), keeps its source progress and any aggregation state in a checkpoint
under the output folder, and processes what is available before stopping
(``trigger(availableNow=True)``); run it again to pick up newer files.

Each micro-batch writes into ``<root>/batch=<id>/attempt=<stamp>``.  A batch
that is replayed after a failure writes a new attempt and readers take one
committed attempt per batch, so replays never duplicate rows and nothing is
ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.aggregate import COUNT_COLUMNS
from revlens.operators.classify import NaiveBayesModel
from revlens.operators.comments import canonical_comments, split_quarantine, validate_comments
from revlens.session import run_stamp
from revlens.sources.buckets import BUCKETS, BucketTable
from revlens.sources.tables import committed, list_children
from revlens.constants import LABELS


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    path = f"{root}/batch={batch_id:012d}/attempt={run_stamp()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """The latest committed attempt of every batch under ``root``."""
    paths = []
    for batch in sorted(n for n in list_children(spark, root) if n.startswith("batch=")):
        attempts = sorted(a for a in list_children(spark, f"{root}/{batch}") if a.startswith("attempt="))
        done = [a for a in attempts if committed(spark, f"{root}/{batch}/{a}")]
        if done:
            paths.append(f"{root}/{batch}/{done[-1]}")
    return paths


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of one committed attempt per batch, with a ``batch_id`` column."""
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    return spark.read.parquet(*paths).withColumn(
        "batch_id", F.regexp_extract(F.input_file_name(), r"batch=([0-9]+)", 1).cast("bigint"))


def comment_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, output: str, handler, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).trigger(availableNow=True)
             .option("checkpointLocation", f"{output}/_checkpoint").foreachBatch(handler).start())
    query.awaitTermination()


QUARANTINE_SCHEMA = "comment_id bigint, entity_id int, source_table string, reasons array<string>"


def run_stream_quarantine(spark: SparkSession, source: str, schema, car_models: DataFrame, output: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate arriving comments; append unusable ones to ``quarantine``, pass the rest to ``valid``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        bad, good = split_quarantine(validate_comments(batch, car_models))
        write_batch(bad.select("comment_id", "entity_id", "source_table", "reasons"), f"{output}/quarantine", batch_id)
        write_batch(good.drop("reasons"), f"{output}/valid", batch_id)

    _run(comment_stream(spark, source, schema, max_files_per_trigger), output, handle)
    return read_batches(spark, f"{output}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


SCORES_SCHEMA = "comment_id bigint, label int, probs array<double>"


def run_stream_scoring(spark: SparkSession, source: str, schema, car_models: DataFrame, model: NaiveBayesModel,
                       threshold: float, output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score arriving unlabelled comments; blank ones go to quarantine instead."""
    from revlens.plans.models import score_pending

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = canonical_comments(batch, car_models, keep_raw=True).filter(F.col("raw_label").isNull())
        write_batch(rows.filter(~F.col("has_text")).select("source_table", F.lit("blank_text").alias("reason"),
                                                           "comment_id"), f"{output}/quarantine", batch_id)
        write_batch(score_pending(model, rows.filter("has_text"), car_models, threshold), f"{output}/scores", batch_id)

    _run(comment_stream(spark, source, schema, max_files_per_trigger), output, handle)
    return read_batches(spark, f"{output}/scores", SCORES_SCHEMA).drop("batch_id")


ROLLUP_SCHEMA = ("entity_id int, negative_count bigint, positive_count bigint, neutral_count bigint, "
                 "irrelevant_count bigint, total_likes double, total_replies double, updated_at timestamp")


def run_incremental_rollup(spark: SparkSession, source: str, schema, car_models: DataFrame, output: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-car counts and engagement sums current from new comments only.

    The running sums live in the streaming aggregation state (one row per car),
    so a restart continues from the checkpoint without recounting; each batch
    writes only the cars it changed, stamped with its commit time.
    """
    cars = car_models.select(F.col("car_id").cast("int").alias("entity_id"))
    rows = canonical_comments(comment_stream(spark, source, schema, max_files_per_trigger), car_models).join(
        F.broadcast(cars), "entity_id")
    state = rows.groupBy("entity_id").agg(
        *[F.count_if(F.col("label") == k).alias(c) for k, c in zip(LABELS, COUNT_COLUMNS)],
        F.sum("likes").alias("total_likes"), F.sum("replies").alias("total_replies"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("updated_at", F.current_timestamp()), f"{output}/updates", batch_id)

    _run(state, output, handle, mode="update")
    updates = read_batches(spark, f"{output}/updates", ROLLUP_SCHEMA)
    latest = updates.groupBy("entity_id").agg(F.max_by(F.struct(*COUNT_COLUMNS, "total_likes", "total_replies"),
                                                      "batch_id").alias("s"))
    last_commit = updates.agg(F.max("updated_at")).collect()[0][0]
    return latest.select("entity_id", "s.*").select(
        "entity_id", *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS], "total_likes", "total_replies",
        F.lit(last_commit).cast("timestamp").alias("updated_at"))


LABEL_SNAPSHOT_SCHEMA = ("comment_id bigint, stored int, "
                         "winner struct<updated_at:timestamp,update_id:bigint,new_label:int>")


def latest_decisions(updates: DataFrame) -> DataFrame:
    """``(comment_id, decision)``: per comment the usable update that is latest, then has the highest id."""
    usable = updates.where(F.col("comment_id").isNotNull() & F.col("new_label").between(0, 3))
    return usable.groupBy("comment_id").agg(F.max(F.struct("updated_at", "update_id", "new_label")).alias("decision"))


def run_stream_label_merge(spark: SparkSession, source: str, schema, comments_raw: DataFrame, output: str,
                           max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Apply the label change feed to a label snapshot as it arrives, whatever the order or repetition of deliveries.

    The snapshot below ``output`` is kept in hash buckets by comment id, and each batch rewrites only the buckets
    it touches.  Every comment keeps its winning update (latest ``updated_at``, then highest ``update_id``), so an
    older update arriving late never overrides a newer one and a redelivery or replayed batch changes nothing.
    """
    snapshot = BucketTable(spark, f"{output}/snapshot", ["comment_id"], LABEL_SNAPSHOT_SCHEMA, buckets)
    if snapshot.last_batch() is None:
        stored = comments_raw.select(F.col("id").cast("bigint").alias("comment_id"), F.col("sentiment_analysis_results").alias("stored"),
                                     F.lit(None).cast("struct<updated_at:timestamp,update_id:bigint,new_label:int>").alias("winner"))
        snapshot.replace(stored, list(range(buckets)), -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if snapshot.lacks(batch_id):
            decisions = latest_decisions(batch)
            touched = snapshot.touched(decisions)
            merged = snapshot.read(touched).join(decisions, "comment_id", "left").select(
                "comment_id", "stored", F.greatest("winner", "decision").alias("winner"))
            snapshot.replace(merged, touched, batch_id)

    _run(comment_stream(spark, source, schema, max_files_per_trigger), output, handle)
    label = F.col("winner.new_label")
    changed = label.isNotNull() & ~label.eqNullSafe(F.col("stored"))
    return snapshot.read().select("comment_id", F.coalesce(label, "stored").cast("int").alias("label"), changed.alias("changed"))
