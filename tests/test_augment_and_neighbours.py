"""Templates, augmentation counts and determinism, and nearest words against brute force."""

import numpy as np
from pyspark.sql import functions as F

from oracle import assert_same, data_dir, duck
from revlens.operators import augment as aug
from revlens.operators import neighbours as nb
from revlens.plans import augmentation


def test_template_rules(spark):
    cars = spark.createDataFrame([("src1",), ("src10",)], "car_name string")
    rows = spark.createDataFrame([
        (1, "src10 is {odd} here", 1),     # longest name wins, other braces stay
        (2, "src1", 2),                     # 10 characters after replacement: kept
        (3, "src1" + "x" * 491, 2),         # 501 characters after replacement: dropped
        (4, "no name at all here", 0),      # no slot: dropped
        (5, "src10 is {odd} here", 3),      # same template under another label
    ], "id bigint, content string, label int")
    got = {(r.label, r.template) for r in aug.extract_templates(rows, cars).collect()}
    assert got == {(1, "{car_name} is {odd} here"), (2, "{car_name}"), (3, "{car_name} is {odd} here")}


def test_template_extraction_matches_reference_sql(spark):
    folder = data_dir("odd")
    assert_same(augmentation.template_extraction(spark, folder), duck(folder), augmentation.TEMPLATE_EXTRACTION_SQL)


def _inputs(spark):
    # made-up sources, templates and vectors
    sources = spark.createDataFrame([
        (1, "甲", "甲：座椅舒服", "1", "0", 1), (2, "乙", "乙：空间很大", "2", "1", 2), (3, "甲", "甲：油耗太高", "0", "0", 0),
    ], "id bigint, car_name string, content string, like_count string, sub_comment_count string, label int")
    templates = spark.createDataFrame([(1, "{car_name}：很好"), (2, "{car_name}：一般般"), (1, "{car_name}：很棒")],
                                      "label int, template string")
    vocab = spark.createDataFrame([("座椅",), ("舒服",), ("空间",)], "word string")
    neighbours = spark.createDataFrame([("舒服", 1, "舒适", 0.9), ("空间", 1, "车内", 0.8)],
                                       "word string, rank int, neighbour string, similarity double")
    protected = spark.createDataFrame([("座椅",)], "term string")
    return sources, templates, vocab, neighbours, protected


def test_augmentation_counts_ids_and_determinism(spark):
    sources, templates, vocab, neighbours, protected = _inputs(spark)
    out = aug.augment(sources, templates, vocab, neighbours, protected, seed=42)
    rows = out.collect()
    assert len(rows) == 15
    assert sum(r.aug_method == "template_replace" for r in rows) == 9
    assert sorted(r.id for r in rows) == list(range(1, 16))
    src = {r.id: r for r in sources.collect()}
    for r in rows:
        assert r.label == src[r.source_id].label and r.car_name == src[r.source_id].car_name
        if r.aug_method == "word2vec_similar":
            assert "座椅" in r.content or "座椅" not in src[r.source_id].content
    again = aug.augment(sources.repartition(3), templates, vocab, neighbours, protected, seed=42)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_exact_neighbours_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((6, 8))
    vecs = np.vstack([base + 0.05 * rng.standard_normal((6, 8)) for _ in range(10)])
    words = [f"w{i:03d}" for i in range(len(vecs))]
    df = spark.createDataFrame([(w, [float(x) for x in v]) for w, v in zip(words, vecs)],
                               "word string, vector array<float>")
    got = {(r.word, r.rank): (r.neighbour, round(r.similarity, 6))
           for r in nb.nearest_words(df, block_size=7).collect()}
    v32 = np.array([[float(np.float32(x)) for x in v] for v in vecs])
    unit = v32 / np.linalg.norm(v32, axis=1, keepdims=True)
    sims = unit @ unit.T
    want = {}
    for i, w in enumerate(words):
        cands = sorted(((-sims[i, j], words[j]) for j in range(len(words)) if j != i))[:5]
        kept = [(n, round(-s, 6)) for s, n in cands if -s >= 0.7]
        for rank, item in enumerate(kept, 1):
            want[(w, rank)] = item
    assert got == want


def test_index_recall_and_exact_similarities(spark):
    folder = data_dir("sf0.01")
    from revlens.plans import vector_jobs

    truth = {(r.word, r.neighbour): r.similarity for r in vector_jobs.nearest_words(spark, folder).collect()}
    approx = vector_jobs.approx_nearest_words(spark, folder).collect()
    found = {(r.word, r.neighbour): r.similarity for r in approx}
    assert len(set(truth) & set(found)) >= 0.9 * len(truth)
    assert all(r.similarity >= 0.7 and r.word != r.neighbour for r in approx)


def test_index_search_opens_few_lists_and_takes_wanted_words(spark, tmp_path):
    """Made-up vectors in loose groups: good recall while each word meets a small part of the vocabulary."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((150, 24))
    vecs = np.repeat(centres, 20, axis=0) + 0.45 * rng.standard_normal((3000, 24))
    df = spark.createDataFrame([(f"w{i:04d}", v.tolist()) for i, v in enumerate(vecs)], "word string, vector array<float>")
    nb.build_index(df, f"{tmp_path}/index")
    truth = {(r.word, r.neighbour): r.similarity for r in nb.nearest_words(df).collect()}
    found = {(r.word, r.neighbour): r.similarity for r in nb.search_index(spark, f"{tmp_path}/index").collect()}
    assert len(truth) > 5000 and len(set(truth) & set(found)) >= 0.9 * len(truth)
    assert all(abs(truth[p] - found[p]) < 1e-9 for p in set(truth) & set(found))
    lists = {r["list"]: r["count"] for r in spark.read.parquet(f"{tmp_path}/index/words").groupBy("list").count().collect()}
    assert sum(lists.values()) == 3000
    assert nb.PROBES * sum(n * n for n in lists.values()) < 0.3 * 3000**2
    wanted = spark.createDataFrame([("w0007",), ("w0007",), ("absent",)], "word string")
    for some in (nb.nearest_words(df, wanted=wanted), nb.search_index(spark, f"{tmp_path}/index", wanted)):
        got = some.collect()
        assert got and all(r.word == "w0007" for r in got)
    assert {(r.word, r.neighbour) for r in nb.nearest_words(df, wanted=wanted).collect()} == {p for p in truth if p[0] == "w0007"}


def test_pair_similarity(spark):
    vecs = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 1.0]), ("z", [0.0, 0.0])],
                                 "word string, vector array<float>")
    pairs = spark.createDataFrame([("a", "b"), ("a", "z"), ("a", "missing")], "word_a string, word_b string")
    got = {(r.word_a, r.word_b): r.similarity for r in nb.pair_similarity(vecs, pairs).collect()}
    assert abs(got[("a", "b")] - 2 ** -0.5) < 1e-12
    assert got[("a", "z")] is None and got[("a", "missing")] is None


def test_grouped_v4_keeps_variants_with_their_source(spark):
    import os
    import tempfile

    from revlens.plans.augmentation import run_grouped_v4

    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="grouped-", dir=os.environ.get("TMPDIR", "/tmp"))
    rows = run_grouped_v4(spark, folder, out).cache()
    per_source = rows.groupBy("source_id").agg(F.countDistinct("split").alias("n")).filter("n > 1")
    assert per_source.count() == 0
    sources = spark.read.parquet(os.path.join(out, "source_split"))
    joined = rows.join(sources.select(F.col("id").alias("source_id"), F.col("split").alias("src_split")), "source_id")
    assert joined.filter(F.col("split") != F.col("src_split")).count() == 0
    per_split = {r.split: r["count"] for r in sources.groupBy("split").count().collect()}
    variants = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    assert all(variants.get(s, 0) == 5 * n for s, n in per_split.items())
    assert sorted(r.id for r in rows.select("id").collect()) == list(range(1, rows.count() + 1))
