"""Dashboard tables kept current from new comments and label changes only.

Both feeds are read as one stream.  Per comment the job stores its car, text, engagement and
winning label in hash buckets.  A batch reads the buckets of its comments, finds which labels really changed, and turns each
change into signed counts: a comment's words leave one sentiment slice and join another.  These are added to stored
counts.  Top lists are merged with the new comments; engagement never changes after the crawl.

Arriving comments are cleaned once, when they are stored, and words and top lists are taken from the stored rows.

Each stored table names the last batch in it, and a comment's row names the batch that brought it and the one that last
changed its label.  So a batch that stopped half way is finished on replay, and one that is done is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.joins import broadcast_checked
from revlens.functions.text import is_all_ascii, tokens
from revlens.operators import aggregate as agg
from revlens.operators import keywords as kw
from revlens.operators import rank
from revlens.operators.comments import canonical_comments, known_entities
from revlens.constants import ANY_LABEL_SLICE
from revlens.sources.buckets import BUCKETS, BucketTable
from revlens.sources.tables import publish
from revlens.streaming.jobs import _run, comment_stream, latest_decisions

_DECISION = "struct<updated_at:timestamp,update_id:bigint,new_label:int>"
COMMENT_STATE = (f"comment_id bigint, entity_id int, stored int, content string, likes double, replies double, arrived_by bigint, "
                 f"decision {_DECISION}, label int, label_before int, changed_by bigint")


class ResultTables:
    """The stored state and published tables below ``output``."""

    def __init__(self, spark: SparkSession, output: str, car_models: DataFrame, stopwords: DataFrame, buckets: int = BUCKETS):
        self.spark, self.output, self.cars, self.stopwords = spark, output, car_models, stopwords

        def table(name: str, keys: list[str], schema: str, size: int = buckets) -> BucketTable:
            return BucketTable(spark, f"{output}/state/{name}", keys, schema, size)

        self.comments = table("comments", ["comment_id"], COMMENT_STATE)
        self.words = table("word_counts", ["entity_id", "word"], "entity_id int, word string, label int, n bigint")
        self.labels = table("label_counts", ["entity_id"], "entity_id int, label int, n bigint", 1)
        self.by_car = table("car_tops", ["entity_id"], "entity_id int, interaction_type int, comment_id bigint, text string, value double", 1)
        self.by_category = table("category_tops", ["category"], "category string, interaction_type int, comment_id bigint, text string, value double", 1)

    def merge_comments(self, raw: DataFrame, updates: DataFrame, batch_id: int) -> None:
        """Store new comments and winning labels; rows whose label changed get ``changed_by = batch_id``."""
        known = known_entities(canonical_comments(raw, self.cars, keep_raw=True), self.cars)
        arrived = known.select("comment_id", "entity_id", F.col("label").alias("stored"), F.col("raw_content").alias("content"), "likes", "replies",
                               F.lit(batch_id).cast("bigint").alias("arrived_by"))
        decided = latest_decisions(updates)
        touched = self.comments.touched(arrived.select("comment_id").union(decided.select("comment_id")))
        # Dealt out first, so that repeats are dropped in the order that the joins need: the rows are sorted once.
        news = arrived.repartition("comment_id").dropDuplicates(["comment_id"]).join(decided, "comment_id", "full")
        old, new = self.comments.read(touched).alias("old"), news.alias("new")
        both = old.join(new, F.col("old.comment_id") == F.col("new.comment_id"), "full")
        # A comment is taken as it came first; a repeated delivery changes nothing.
        here = F.col("old.arrived_by").isNotNull()

        def first_seen(column: str):
            return F.when(here, F.col(f"old.{column}")).otherwise(F.col(f"new.{column}")).alias(column)

        merged = both.select(
            F.coalesce("old.comment_id", "new.comment_id").alias("comment_id"),
            *[first_seen(c) for c in ("entity_id", "stored", "content", "likes", "replies", "arrived_by")],
            F.greatest("old.decision", "new.decision").alias("decision"),
            F.col("old.label").alias("label_before"), F.col("old.changed_by").alias("changed_by"))
        merged = merged.withColumn("label", F.when(F.col("arrived_by").isNotNull(), F.coalesce("decision.new_label", "stored")))
        merged = merged.withColumn("changed_by", F.when(F.col("label").eqNullSafe(F.col("label_before")), F.col("changed_by")).otherwise(batch_id))
        self.comments.replace(merged, touched, batch_id)

    def label_changes(self, batch_id: int) -> DataFrame:
        """``(entity_id, content, label, n)`` of the batch: -1 for a label that was left, 1 for the new one."""
        changed = self.comments.rewritten(batch_id).where(F.col("changed_by") == batch_id)
        sides = F.array(F.struct(F.col("label_before").alias("label"), F.lit(-1).cast("bigint").alias("n")),
                        F.struct("label", F.lit(1).cast("bigint").alias("n")))
        return changed.select("entity_id", "content", F.inline(sides)).where("label is not null")

    def word_changes(self, batch_id: int) -> DataFrame:
        """``(entity_id, word, label, n)``: how often each word joined or left a sentiment slice in the batch."""
        found = self.label_changes(batch_id).select("entity_id", "label", "n", F.explode(tokens("content")).alias("word"))
        counts = found.groupBy("entity_id", "word", "label").agg(F.sum("n").alias("n"))
        # Stop words stay in here and leave when tables are published, so a new list of them needs no recount.
        return counts.where((F.length("word") > 1) & ~is_all_ascii(F.col("word")))

    def merge_tops(self, batch_id: int) -> None:
        """Let the new comments compete with the stored top lists."""
        rows = self.comments.rewritten(batch_id).where(F.col("arrived_by") == batch_id).select(
            "comment_id", "entity_id", "likes", "replies", (F.col("likes") + F.col("replies")).alias("total"), F.col("content").alias("raw_content"))

        def merge(table: BucketTable, key: str, top: DataFrame, text: str) -> None:
            top = top.select(key, "interaction_type", "comment_id", F.col(text).alias("text"), F.col("interaction_count").alias("value"))
            both = table.read().unionByName(top).dropDuplicates([key, "interaction_type", "comment_id"])
            best = rank.top_k(both, [key, "interaction_type"], [F.desc("value"), F.asc("comment_id")], rank.TOP_COMMENTS)
            table.replace(best.drop("rank"), [0], batch_id)

        if self.by_car.lacks(batch_id):
            merge(self.by_car, "entity_id", rank.top_comments_by_entity(rows, self.cars), "comment")
        if self.by_category.lacks(batch_id):
            # A comment in a category's list is in its car's list too, which is as long.
            listed = rows.join(broadcast_checked(self.by_car.read().select("comment_id")), "comment_id", "left_semi")
            merge(self.by_category, "category", rank.top_comments_by_category(listed, self.cars), "content")

    def update(self, raw: DataFrame, updates: DataFrame, batch_id: int) -> None:
        """Take in one batch of both feeds and publish the five tables."""
        if self.comments.lacks(batch_id):
            self.merge_comments(raw, updates, batch_id)
        if self.labels.lacks(batch_id):
            self.labels.add(self.label_changes(batch_id).groupBy("entity_id", "label").agg(F.sum("n").alias("n")), "n", batch_id)
        if self.words.lacks(batch_id):
            self.words.add(self.word_changes(batch_id), "n", batch_id)
        self.merge_tops(batch_id)
        self.publish()

    def publish(self) -> None:
        """Write the tables that ``run_all_results_refresh`` writes, each with the time of this update."""
        stop = broadcast_checked(self.stopwords.select("word").distinct())
        counts = self.words.read().join(stop, "word", "left_anti").select("entity_id", F.col("label").alias("sentiment_type"), "word", F.col("n").alias("count"))
        every = counts.groupBy("entity_id", "word").agg(F.sum("count").alias("count")).withColumn("sentiment_type", F.lit(ANY_LABEL_SLICE))
        slices = counts.unionByName(every)
        per_car = self.labels.read().groupBy("entity_id").agg(
            *[F.coalesce(F.sum(F.when(F.col("label") == k, F.col("n"))), F.lit(0)).alias(c) for k, c in enumerate(agg.COUNT_COLUMNS)])
        cars = self.cars.select(F.col("car_id").cast("int").alias("entity_id"), "car_name")
        stats = cars.join(broadcast_checked(per_car), "entity_id", "left").na.fill(0, list(agg.COUNT_COLUMNS))

        def tops(table: BucketTable, key: str, text: str) -> DataFrame:
            ranked = rank.top_k(table.read(), [key, "interaction_type"], [F.desc("value"), F.asc("comment_id")], rank.TOP_COMMENTS)
            return ranked.select(key, "interaction_type", "rank", "comment_id", F.col("text").alias(text), F.col("value").alias("interaction_count"))

        tables = {"car_evaluation_stats": stats, "car_keywords": kw.keywords_by_entity(slices),
                  "car_type_keywords": kw.keywords_by_category(slices, self.cars),
                  "car_comments": tops(self.by_car, "entity_id", "comment"), "car_type_comments": tops(self.by_category, "category", "content")}
        for name, rows in tables.items():
            publish(rows.withColumn("updated_at", F.current_timestamp()), f"{self.output}/{name}")


def run_incremental_results(spark: SparkSession, comments: str, comment_schema, updates: str, update_schema, car_models: DataFrame,
                            stopwords: DataFrame, output: str, max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> ResultTables:
    """Bring the dashboard tables below ``output`` up to date with the files that arrived since the last run.

    ``comments`` and ``updates`` are folders or globs of Parquet files.  An update may arrive before its comment.
    """
    tables = ResultTables(spark, output, car_models, stopwords, buckets)
    raw = comment_stream(spark, comments, comment_schema, max_files_per_trigger).select(F.struct("*").alias("comment"))
    feed = comment_stream(spark, updates, update_schema, max_files_per_trigger).select(F.struct("*").alias("update"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.update(batch.where("comment is not null").select("comment.*"), batch.where("update is not null").select("update.*"), batch_id)

    _run(raw.unionByName(feed, allowMissingColumns=True), output, handle)
    return tables
