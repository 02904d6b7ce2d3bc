"""Discovered words against the reference query, and similarity of meaning against plain NumPy sums."""

from collections import Counter

import numpy as np
import pytest

from oracle import assert_same, data_dir, duck
from revlens.operators import augment as aug
from revlens.operators.discovery import string_counts
from revlens.plans import augmentation, text_jobs


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_discovered_words_match_reference_sql(spark, name):
    assert_same(text_jobs.word_discovery_job(spark, data_dir(name)), duck(data_dir(name)), text_jobs.WORD_DISCOVERY_SQL)


def test_discovery_finds_long_words_and_leaves_stop_words_out(spark, tmp_path):
    """A made-up text in which one long word has ever new neighbours."""
    rows = [chr(0x4E00 + i) + "发动机" + chr(0x5E00 + i) for i in range(40)] + [chr(0x6E00 + i) + "轮胎" + chr(0x7E00 + i) for i in range(30)]
    filler = "".join(map(chr, range(0x8100, 0x8E00)))
    texts = spark.createDataFrame([(t,) for t in [*rows, filler, None, "", "abc"]], "text string")
    none = spark.createDataFrame([("轮胎",)], "word string")
    found = text_jobs.discover_words(texts, none.limit(0), f"{tmp_path}/a").collect()
    assert {(r["word"], r["count"]) for r in found} == {("发动机", 40), ("轮胎", 30)}
    assert {r["word"] for r in text_jobs.discover_words(texts, none, f"{tmp_path}/b").collect()} == {"发动机"}
    assert text_jobs.discover_words(texts.limit(0), none, f"{tmp_path}/c").count() == 0


def test_long_runs_are_counted_whole_and_each_place_once(spark):
    """A made-up run of 600 characters."""
    run = "".join(chr(0x4E00 + i % 7 * (i % 5)) for i in range(600))
    counts = string_counts(spark.createDataFrame([(run,), ("的",)], "text string"), 3)
    expected = Counter(run[i:i + n] for i in range(600) for n in (1, 2, 3) if i + n <= 600) + Counter("的")
    assert {r["word"]: r["n"] for r in counts.collect()} == expected
    # Places are counted before their shorter strings are written out.
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2


@pytest.mark.parametrize("held", [2, 4, 100])
def test_meaning_is_the_same_however_many_vectors_a_task_keeps(spark, monkeypatch, held):
    table = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.5, 1.0]), ("c", [0.0, -1.0])], "word string, vector array<float>")
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "word string, weight double")
    pairs = spark.createDataFrame([("ab", "ba"), ("a", "c"), ("ab", "a"), ("c", "cc")], "source_content string, content string")
    pieces = aug.vocabulary_pieces(pairs.select("content").union(pairs.select("source_content")), table)
    monkeypatch.setattr(aug, "HELD_VALUES", held)
    found = aug.meaning_similarity(pairs, pieces, weights, table)
    assert {(r.source_content, r.content): r.similarity for r in found.collect()} == pytest.approx(
        {("ab", "ba"): 1.0, ("a", "c"): 0.0, ("ab", "a"): 0.5**0.5, ("c", "cc"): 1.0})


def test_meaning_weighs_rare_words_and_ignores_order(spark):
    vectors = {"ab": [1.0, 0.0], "a": [0.0, 1.0], "c": [1.0, 1.0], "d": [-1.0, 0.5], "z": [3.0, 3.0]}
    corpus = ["abc", "abc", "c", "acz", "z", "dz", "z"]
    pairs = [("abc", "abc"), ("abc", "cab"), ("acd", "abd"), ("x", "x"), ("d", "ddd"), ("abc", "")]
    table = spark.createDataFrame(list(vectors.items()), "word string, vector array<float>")
    rows = spark.createDataFrame([(c,) for c in corpus], "content string")
    both = spark.createDataFrame(pairs, "source_content string, content string")
    pieces = aug.vocabulary_pieces(rows.union(both.select("content")).union(both.select("source_content")), table)
    got = {(r.source_content, r.content): r.similarity for r in aug.meaning_similarity(both, pieces, aug.piece_weights(pieces, rows), table).collect()}
    cut = {"abc": ["ab", "c"], "cab": ["c", "ab"], "acd": ["a", "c", "d"], "abd": ["ab", "d"], "c": ["c"], "acz": ["a", "c", "z"], "z": ["z"],
           "dz": ["d", "z"], "d": ["d"], "ddd": ["d"] * 3, "x": [], "": []}

    def total(text):
        weight = {w: np.log((len(corpus) + 1) / (sum(w in cut[c] for c in corpus) + 1)) for w in vectors}
        return sum((weight[w] * np.array(vectors[w]) for w in cut[text]), np.zeros(2))

    for a, b in pairs:
        x, y = total(a), total(b)
        size = np.linalg.norm(x) * np.linalg.norm(y)
        assert got[a, b] == pytest.approx(x @ y / size if size else 0.0)
    assert got["abc", "abc"] == pytest.approx(1) and got["abc", "cab"] == pytest.approx(1) and got["x", "x"] == 0


def test_synonyms_keep_more_meaning_than_chance(spark, tmp_path):
    scores = augmentation.run_meaning_scores(spark, data_dir("sf0.001"), str(tmp_path)).toPandas()
    made = spark.read.parquet(f"{tmp_path}/augmentation/augmented")
    assert len(scores) == made.count() and scores.id.is_unique
    same = scores[(scores.source_content == scores.content) & (scores.similarity > 0)]
    assert len(same) and np.allclose(same.similarity, 1)
    means = scores.groupby("aug_method").similarity.mean()
    assert means["word2vec_similar"] > means["template_replace"]
    assert (tmp_path / "meaning_report.json").exists()
