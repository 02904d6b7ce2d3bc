"""Tables kept current in batches must equal a full rebuild after every batch, and replays must change nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from revlens.plans import models, streams
from revlens.plans.text_jobs import stopwords
from revlens.sources.buckets import BucketTable
from revlens.streaming import jobs, results


def _tmp(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=os.environ.get("TMPDIR", "/tmp"))


def test_bucket_table_rewrites_only_touched_buckets(spark):
    table = BucketTable(spark, _tmp("buckets-"), ["k"], "k int, n bigint", 8)
    assert table.last_batch() is None and table.read().count() == 0
    table.add(spark.createDataFrame([(k, 1) for k in range(50)], "k int, n bigint"), "n", 0)
    before = {r["bucket"]: r["path"] for r in table._files()}
    change = spark.createDataFrame([(7, -1), (7, 5), (9, -1)], "k int, n bigint")
    table.add(change, "n", 1)
    after = {r["bucket"]: r["path"] for r in table._files()}
    assert {b for b in after if after[b] != before[b]} == set(table.touched(change))
    assert {r["k"]: r["n"] for r in table.read().collect()} == {k: 5 if k == 7 else 1 for k in range(50) if k != 9}
    table.add(spark.createDataFrame([], "k int, n bigint"), "n", 2)
    assert table.last_batch() == 2 and table.read().count() == 49 and not table.lacks(2)


def test_rows_for_an_empty_bucket_table_are_not_read_twice(spark):
    table = BucketTable(spark, _tmp("empty-"), ["k"], "k int, n bigint", 8)
    assert table.touched(spark.range(3).select(F.raise_error(F.lit("read for its buckets")).cast("int").alias("k"))) == []


def test_label_snapshot_is_current_after_every_batch(spark):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/review_comments.parquet")
    updates = spark.read.parquet(f"{folder}/label_updates.parquet")
    source, output = _tmp("label-feed-"), _tmp("label-out-")
    part = F.pmod(F.xxhash64("update_id", "updated_at"), F.lit(3))
    for k in range(3):
        updates.where(part == k).write.parquet(f"{source}/part{k}")
        merged = jobs.run_stream_label_merge(spark, f"{source}/part*", updates.schema, raw, output, buckets=8)
        want = models.apply_label_winners(raw, models.winning_updates(updates.where(part <= k)))
        assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
    # A redelivered file changes nothing.
    updates.where(part == 0).write.parquet(f"{source}/part3")
    again = jobs.run_stream_label_merge(spark, f"{source}/part*", updates.schema, raw, output, buckets=8)
    assert again.exceptAll(merged).count() == 0


def _want(spark, folder, comments, updates):
    """The full rebuild over what has arrived so far, by the reference query."""
    arrived = _tmp("arrived-")
    for name in ("car_models", "stopword_lines", "labelled_comments", "model_scores", "domain_terms", "vector_lines", "word_pairs", "lookup_requests"):
        os.symlink(f"{folder}/{name}.parquet", f"{arrived}/{name}.parquet")
    comments.toPandas().to_parquet(f"{arrived}/review_comments.parquet")
    updates.toPandas().to_parquet(f"{arrived}/label_updates.parquet")
    return duck(arrived)


@pytest.fixture(scope="module")
def feeds(spark):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/review_comments.parquet")
    updates = spark.read.parquet(f"{folder}/label_updates.parquet")
    return folder, raw, updates, F.pmod(F.xxhash64("id"), F.lit(3)), F.pmod(F.xxhash64("update_id", "updated_at"), F.lit(3))


def _run(spark, feeds, source, output):
    folder, raw, updates, _, _ = feeds
    return results.run_incremental_results(spark, f"{source}/comments*", raw.schema, f"{source}/updates*", updates.schema,
                                           spark.read.parquet(f"{folder}/car_models.parquet"), stopwords(spark, folder), output, buckets=8)


def test_results_equal_a_rebuild_after_every_run(spark, feeds):
    folder, raw, updates, comment_part, update_part = feeds
    source, output = _tmp("results-feed-"), _tmp("results-out-")
    cars = spark.read.parquet(f"{folder}/car_models.parquet")
    for k in range(3):
        # Updates run ahead of the comments: some name comments that arrive later.
        raw.where(comment_part == 2 - k).write.parquet(f"{source}/comments{k}")
        updates.where(update_part == k).write.parquet(f"{source}/updates{k}")
        _run(spark, feeds, source, output)
        con = _want(spark, folder, raw.where(comment_part >= 2 - k), updates.where(update_part <= k))
        assert_same(streams.result_rows(spark, output, cars), con, streams.INCREMENTAL_RESULTS_SQL)


def test_a_relabelled_comment_leaves_other_buckets_unread(spark, feeds):
    _, raw, updates, _, _ = feeds
    source, output = _tmp("relabel-feed-"), _tmp("relabel-out-")
    few = raw.where("sentiment_analysis_results = 0 and car_id is not null").orderBy("id").limit(60)
    few.write.parquet(f"{source}/comments0")
    updates.limit(0).write.parquet(f"{source}/updates0")
    _run(spark, feeds, source, output)
    # An update made up for the test.
    one = few.limit(1).selectExpr("bigint(1) as update_id", "id as comment_id", "1 as new_label", "'review' as origin", "crawled_at as updated_at")
    one.select([F.col(c.name).cast(c.dataType) for c in updates.schema]).write.parquet(f"{source}/updates1")
    changes = _run(spark, feeds, source, output).label_changes(1)
    assert sorted((r["label"], r["n"]) for r in changes.collect()) == [(0, -1), (1, 1)]
    assert len(changes.inputFiles()) == 1 and "/batch=1/" in changes.inputFiles()[0]


def test_results_survive_a_stop_between_tables(spark, feeds, monkeypatch):
    folder, raw, updates, _, _ = feeds
    source, output = _tmp("stopped-feed-"), _tmp("stopped-out-")
    raw.write.parquet(f"{source}/comments")
    updates.write.parquet(f"{source}/updates")

    def stop(self, *args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(results.ResultTables, "merge_tops", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            _run(spark, feeds, source, output)
    _run(spark, feeds, source, output)
    cars = spark.read.parquet(f"{folder}/car_models.parquet")
    assert_same(streams.result_rows(spark, output, cars), duck(folder), streams.INCREMENTAL_RESULTS_SQL)
