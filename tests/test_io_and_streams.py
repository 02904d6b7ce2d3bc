"""Delimited round trips, and streams that must equal the batch jobs whatever the batch split."""

import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from oracle import data_dir
from revlens.operators.comments import split_quarantine, validate_comments
from revlens.plans import models
from revlens.sources.delimited import LABELLED_EXPORT_SCHEMA, read_labelled_export, write_delimited, write_verified
from revlens.sources.vectors import word_vectors
from revlens.streaming import jobs


def _tmp(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir=os.environ.get("TMPDIR", "/tmp"))


def test_pipe_file_round_trip_keeps_text_nulls_and_empties(spark):
    rows = [(1, "甲", "甲：a|b", "1", "0", "1"), (2, "甲", 'q"x\nline', "2", "0", ""), (3, "乙", "", "0", "0", None),
            (4, None, " pad ", "0", "0", " 2")]
    df = spark.createDataFrame(rows, LABELLED_EXPORT_SCHEMA)
    path = os.path.join(_tmp("pipe-"), "out")
    assert write_verified(df, path, LABELLED_EXPORT_SCHEMA) == 4
    back = read_labelled_export(spark, path).orderBy("id").collect()
    assert [r.content for r in back] == ["甲：a|b", 'q"x\nline', "", " pad "]
    assert back[3].car_name is None
    assert [r.sentiment_analysis_results for r in back] == ["1", None, None, " 2"]


def test_a_single_file_is_written_by_one_task_but_computed_by_many(spark):
    task = F.udf(lambda _: str(TaskContext.get().taskAttemptId()))
    path = os.path.join(_tmp("pipe-"), "out")
    write_delimited(spark.range(0, 8, 1, 4).select(task("id").alias("task")), path, single_file=True)
    assert len([n for n in os.listdir(path) if n.endswith(".csv")]) == 1
    assert spark.read.csv(path, header=True).distinct().count() == 4


def test_a_changed_text_fails_the_write(spark, monkeypatch):
    from revlens.sources import delimited

    df = spark.createDataFrame([(1, "甲", "好", "1", "0", "1"), (2, "甲", None, "1", "0", "")], LABELLED_EXPORT_SCHEMA)
    write = delimited.write_delimited
    monkeypatch.setattr(delimited, "write_delimited", lambda rows, *rest: write(rows.replace("好", "坏"), *rest))
    with pytest.raises(IOError, match="not all as they were written"):
        write_verified(df, os.path.join(_tmp("pipe-"), "out"), LABELLED_EXPORT_SCHEMA)


def test_missing_label_column_is_added(spark):
    df = spark.createDataFrame([(1, "甲", "甲：好", "1", "0")],
                               "id bigint, car_name string, content string, like_count string, sub_comment_count string")
    path = os.path.join(_tmp("pipe-"), "out")
    write_delimited(df, path)
    back = read_labelled_export(spark, path).collect()
    assert back[0].sentiment_analysis_results is None and back[0].content == "甲：好"


def test_vector_lines_rules(spark):
    # made-up vector file lines: header, valid, truncated, repeated word, junk value, trailing space, empty
    lines = spark.createDataFrame([(1, "4 3"), (2, "好 0.1 0.2 0.3"), (3, "差 0.1 0.2"), (4, "好 1.0 0.0 0.0 "),
                                   (5, "坏 0.1 x 0.3"), (6, "")], "line_no int, line string")
    got = {r.word: list(r.vector) for r in word_vectors(lines).collect()}
    assert got == {"好": [1.0, 0.0, 0.0]}


def _split_into_files(spark, df, folder, parts):
    for i in range(parts):
        df.filter(F.pmod(F.col(df.columns[0]), F.lit(parts)) == i).write.parquet(os.path.join(folder, f"part{i}"))
    return os.path.join(folder, "part*")


def test_stream_quarantine_equals_batch_and_replay_adds_nothing(spark):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/review_comments.parquet")
    cars = spark.read.parquet(f"{folder}/car_models.parquet")
    src = _split_into_files(spark, raw, _tmp("stream-src-"), 3)
    out = _tmp("stream-out-")
    streamed = jobs.run_stream_quarantine(spark, src, raw.schema, cars, out, max_files_per_trigger=1)
    batch, _ = split_quarantine(validate_comments(raw, cars))
    cols = ["comment_id", "reasons"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))
    again = jobs.run_stream_quarantine(spark, src, raw.schema, cars, out, max_files_per_trigger=1)
    assert again.count() == streamed.count()


def test_stream_label_merge_equals_batch_whatever_order(spark):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/review_comments.parquet")
    updates = spark.read.parquet(f"{folder}/label_updates.parquet")
    src = _split_into_files(spark, updates, _tmp("feed-"), 4)
    streamed = jobs.run_stream_label_merge(spark, src, updates.schema, raw, _tmp("feed-out-"), max_files_per_trigger=1)
    batch = models.apply_label_winners(raw, models.winning_updates(updates))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_incremental_rollup_equals_batch_counts(spark):
    from revlens.operators import aggregate as agg
    from revlens.operators.comments import canonical_comments

    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/review_comments.parquet")
    cars = spark.read.parquet(f"{folder}/car_models.parquet")
    src = _split_into_files(spark, raw, _tmp("rollup-src-"), 3)
    rolled = jobs.run_incremental_rollup(spark, src, raw.schema, cars, _tmp("rollup-out-"), max_files_per_trigger=1)
    stats = agg.entity_stats(canonical_comments(raw, cars)).join(
        cars.select(F.col("car_id").alias("entity_id")), "entity_id")
    cols = ["entity_id", *agg.COUNT_COLUMNS]
    assert sorted(map(tuple, rolled.select(*cols).collect())) == sorted(map(tuple, stats.select(*cols).collect()))
    assert rolled.filter(F.col("updated_at").isNull()).count() == 0


def test_content_export_round_trip_and_header(spark):
    import glob

    from revlens.plans.datasets import run_content_export

    folder = data_dir("sf0.001")
    out = _tmp("export-")
    back = run_content_export(spark, folder, out)
    raw = spark.read.parquet(f"{folder}/review_comments.parquet").select("content")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    files = glob.glob(os.path.join(out, "content_*", "*.csv"))
    with open(files[0], "rb") as fh:
        head = fh.read(16)
    assert head.startswith(b"content") and not head.startswith(b"\xef\xbb\xbf")


def test_labelling_batch_quotas_prefix_and_ids(spark):
    from revlens.functions.text import strip_ws
    from revlens.plans.datasets import labelling_batch

    folder = data_dir("sf0.01")
    raw = spark.read.parquet(f"{folder}/review_comments.parquet")
    cars = spark.read.parquet(f"{folder}/car_models.parquet")
    batch = labelling_batch(raw, cars, per_table=100, seed=42).cache()
    eligible = raw.filter(strip_ws("content") != "").groupBy("source_table").count().collect()
    names = {r.table_name: r.car_name for r in cars.collect()}
    expected = {names.get(r.source_table, "未知车型"): 0 for r in eligible}
    for r in eligible:
        expected[names.get(r.source_table, "未知车型")] += min(100, r["count"])
    got = {r.car_name: r["count"] for r in batch.groupBy("car_name").count().collect()}
    assert got == expected
    assert sorted(r.id for r in batch.select("id").collect()) == list(range(1, batch.count() + 1))
    assert batch.filter(~F.col("content").startswith(F.concat("car_name", F.lit("：")))).count() == 0
    assert batch.filter(F.col("sentiment_analysis_results") != "").count() == 0
    again = labelling_batch(raw.repartition(5), cars, per_table=100, seed=42)
    assert sorted(r.content for r in again.collect()) == sorted(r.content for r in batch.collect())


def test_rollup_restart_counts_only_new_files(spark):
    from revlens.operators import aggregate as agg
    from revlens.operators.comments import canonical_comments

    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/review_comments.parquet")
    cars = spark.read.parquet(f"{folder}/car_models.parquet")
    src = _tmp("rollup-restart-")
    out = _tmp("rollup-restart-out-")
    part = F.pmod(F.col("id"), F.lit(3))
    raw.filter(part != 2).write.parquet(os.path.join(src, "part0"))
    jobs.run_incremental_rollup(spark, os.path.join(src, "part*"), raw.schema, cars, out)
    raw.filter(part == 2).write.parquet(os.path.join(src, "part1"))
    rolled = jobs.run_incremental_rollup(spark, os.path.join(src, "part*"), raw.schema, cars, out)
    stats = agg.entity_stats(canonical_comments(raw, cars)).join(
        cars.select(F.col("car_id").alias("entity_id")), "entity_id")
    cols = ["entity_id", *agg.COUNT_COLUMNS]
    assert sorted(map(tuple, rolled.select(*cols).collect())) == sorted(map(tuple, stats.select(*cols).collect()))


def test_stream_scoring_equals_batch_scoring_and_rerun_adds_nothing(spark):
    from revlens.operators.classify import NaiveBayesModel
    from revlens.plans.models import run_incremental_scoring, train_scoring_model

    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/review_comments.parquet")
    cars = spark.read.parquet(f"{folder}/car_models.parquet")
    out = _tmp("score-stream-")
    train_scoring_model(spark, folder).save(os.path.join(out, "model"))
    model = NaiveBayesModel.load(spark, os.path.join(out, "model"))
    src = _split_into_files(spark, raw, _tmp("score-src-"), 3)
    streamed = jobs.run_stream_scoring(spark, src, raw.schema, cars, model, 0.4, out, max_files_per_trigger=1)
    batch = run_incremental_scoring(spark, folder, _tmp("score-batch-"))
    assert streamed.select("comment_id", "label").exceptAll(batch.select("comment_id", "label")).count() == 0
    assert streamed.count() == batch.count() == streamed.select("comment_id").distinct().count()
    again = jobs.run_stream_scoring(spark, src, raw.schema, cars, model, 0.4, out, max_files_per_trigger=1)
    assert again.count() == streamed.count()
