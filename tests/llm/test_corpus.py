"""Toxicity, quality, mixing, sharding, packing and archives on small tables."""

import base64
import bisect
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from helpers import documents, odd_documents, words
from pyspark.sql import functions as F

from revlens.llm import mixing, packing, quality, sharding, toxicity, warc
from revlens.session import new_run_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_toxicity_learns_sentences_from_document_labels(spark):
    rng = random.Random(6)
    vocabulary = words(rng, 300)
    rows, labels, places = [], [], {}
    for i in range(700):
        sentences = [" ".join(rng.choices(vocabulary, k=8)) + "." for _ in range(rng.randint(2, 9))]
        toxic = i % 5 == 0
        if toxic:  # made-up insults
            at = rng.randrange(len(sentences))
            sentences[at] = f"You {rng.choice(['grobnik', 'zwelp', 'flarnish'])} of a {rng.choice(vocabulary)}."
            places[i] = at
        rows.append((i, " ".join(sentences), *[None] * 6))
        labels.append((i, int(toxic)))
    labels += [(0, 0), (None, 1), (3, None)]
    docs = documents(spark, rows)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in toxicity.score_documents(docs, model).collect()}
    held = [i for i in got if got[i]["held_out"]]
    assert {i for i in held} == {i for i in range(700) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([got[i]["predicted"] == (i % 5 == 0) for i in held]) > 0.97
    assert np.mean([got[i]["sentence"] == places[i] for i in held if i in places]) > 0.97
    i = next(i for i in held if i in places)
    assert re.search("grobnik|zwelp|flarnish", rows[i][1][got[i]["sentence_start"]:][:got[i]["sentence_length"]])
    assert {r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect()} == {i for i in got if not got[i]["predicted"]}


def test_toxicity_of_odd_rows_and_without_labels(spark):
    docs = documents(spark)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    got = toxicity.score_documents(docs, model).collect()
    assert len(got) == len(odd_documents()) and all(0 <= r["score"] < 0.5 and r["predicted"] == 0 for r in got)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.score_documents(documents(spark, []), model).count() == 0


def test_quality_counts_match_brute_force(spark):
    line = "alpha beta gamma delta epsilon zeta"
    extra = ["a a a a a a a", f"{line}\n{line}\n x # $ & <b>", "a b c d e a b c d e f g", "- x\n* y\n... the of and", f"{line} {line} {line}\n\n"]
    rows = odd_documents() + [(100 + i, t, *[None] * 6) for i, t in enumerate(extra)]
    got = quality.judge(documents(spark, rows)).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows)
    of = {r["doc_id"]: r for r in got}
    for doc_id, text, *_ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = of[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)), text
        assert r["base_failed"] == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
        assert not (r["base_failed"] and r["kept"])
    assert quality.judge(documents(spark, [])).count() == 0


def test_quality_runs_without_user_functions(spark):
    plan = quality.judge(documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def mixed_rows():
    rng = random.Random(7)
    return [(i, " ".join(words(rng, rng.randint(5, 60))), None, source, *[None] * 4)
            for i, source in enumerate(["big"] * 900 + ["mid"] * 300 + ["small"] * 90 + [None] * 40)]


def test_mixing_meets_the_repetition_limit_and_weights(spark):
    docs = documents(spark, mixed_rows())
    got = mixing.mix_schedule(docs, max_epochs=2.0, block_tokens=4000).toPandas()
    assert set(got[got.epoch == 0].doc_id) == set(range(1330)) and not got.duplicated(["doc_id", "epoch"]).any()
    once = got[got.epoch == 0].groupby("source", dropna=False).tokens.sum()
    all_ = got.groupby("source", dropna=False).tokens.sum()
    passes = all_ / once
    exponent = 1 - np.log(2) / np.log(once.max() / once.min())
    assert np.allclose(passes, (once / once.max()) ** (exponent - 1), rtol=0.05) and passes.max() < 2.05
    # Whole blocks hold every source at its weight, to within a document; places have no gaps.
    weights = all_ / all_.sum()
    for block, rows in got[got.block < got.block.max() - 1].groupby("block"):
        assert sorted(rows.place) == list(range(len(rows)))
        assert np.allclose(rows.groupby("source", dropna=False).tokens.sum() / 4000, weights, atol=0.035)
    mixed = mixing.mix_documents(docs, max_epochs=2.0)
    assert mixed.columns == docs.columns
    assert mixed.count() == len(got)


def test_mixing_meets_a_target_entropy(spark):
    sources = spark.createDataFrame([("a", 1000), ("b", 100), ("c", 10)], "key string, source_tokens long")
    exponent = mixing.find_exponent(sources, target_entropy=0.8)
    w = np.array([1000.0, 100, 10]) ** exponent
    w /= w.sum()
    assert abs(-(w * np.log(w)).sum() - 0.8) < 1e-4
    assert mixing.find_exponent(sources, target_entropy=2.0) == 0 and mixing.find_exponent(sources, max_epochs=0.5) == 1


def test_mixing_odd_rows(spark):
    got = mixing.mix_schedule(documents(spark)).where("epoch = 0").collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in odd_documents())
    assert mixing.mix_schedule(documents(spark, [])).count() == 0
    assert mixing.mix_documents(documents(spark, [])).count() == 0


def test_shards_are_even_gapless_and_stable(spark):
    rng = random.Random(8)
    rows = odd_documents() + [(i, "x" * int(rng.lognormvariate(6, 1)), *[None] * 6) for i in range(100, 2100)]
    folder = new_run_dir(spark, "test_slots")
    got = sharding.shard_documents(documents(spark, rows), 8, folder).toPandas()
    assert Counter(got.doc_id) == Counter(r[0] for r in rows)
    assert {r[0]: (len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows} == {
        r.doc_id: (r.size_, r.text_crc32) for r in got.rename(columns={"size": "size_"}).itertuples()}
    for _, shard in got.groupby("shard"):
        assert sorted(shard.place) == list(range(len(shard)))
    # Two very long documents fill a shard each; the others share the rest evenly.
    loads = sorted(got.groupby("shard")["size"].sum())[:-2]
    assert loads[-1] < 1.01 * loads[0]
    # The stored map is kept when nothing changed, and a ninth shard takes rows from the others.
    again = sharding.shard_documents(documents(spark, rows), 8, folder).toPandas()
    assert again.sort_values(["doc_id", "place"]).shard.tolist() == got.sort_values(["doc_id", "place"]).shard.tolist()
    grown = sharding.shard_documents(documents(spark, rows), 9, folder).toPandas()
    moved = grown.merge(got, on=["doc_id", "virtual_slot", "text_crc32"])
    assert (moved.shard_x == moved.shard_y).mean() > 0.75
    assert sharding.shard_documents(documents(spark, []), 3, new_run_dir(spark, "test_slots")).count() == 0


def test_plan_slots_fits_every_piece_once():
    rng = random.Random(9)
    for capacity in (10, 64, 1024):
        counts = {n: rng.randint(1, 400) for n in rng.sample(range(1, capacity + 1), min(capacity, 60))}
        used, seen = defaultdict(list), Counter()
        for length, rank, pieces, first, per, offset in packing.plan_slots(counts, capacity):
            assert rank == seen[length]
            seen[length] += pieces
            for k in range(pieces):
                used[first + k // per].append((offset + k % per * length, length))
        assert seen == counts
        for slots in used.values():
            end = 0
            for offset, length in sorted(slots):
                assert offset == end
                end += length
            assert end <= capacity
        # One piece at a time, each into the fullest sequence that takes it, opens as many.
        free = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                at = bisect.bisect_left(free, length)
                bisect.insort(free, (free.pop(at) if at < len(free) else capacity) - length)
        assert len(used) == len(free)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer folder")
def test_packed_sequences_decode_to_the_documents(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = odd_documents()
    placed = packing.place_pieces(packing.tokenized_pieces(documents(spark, rows), TOKENIZER))
    pieces = placed.collect()
    texts = {r[0]: r[1] for r in rows}
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    times = Counter(r[0] for r in rows)
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.assemble(placed).collect()}
    assert sum(map(len, sequences.values())) == sum(len(want[i]) * n for i, n in times.items())
    found = defaultdict(Counter)
    for p in pieces:
        here = sequences[p["sequence_id"]][p["offset"]:p["offset"] + p["length"]]
        assert here == want[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        found[p["doc_id"]][p["piece"]] += 1
    assert {i: len(c) for i, c in found.items()} == {i: -(-len(ids) // 1024) for i, ids in want.items()}
    assert all(n == times[i] for i, c in found.items() for n in c.values())
    assert packing.place_pieces(packing.tokenized_pieces(documents(spark, []), TOKENIZER)).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (3, None, "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\n\r\nü"),
             (4, "http://d/", None), (5, "http://e/", ""), (6, "http://f/", "z" * 200_000), (9, "http://g/", "same"), (None, "http://h/", "same"),
             (None, "http://i/", "alone")]
    table = spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id long, url string, html string, digest string, leaf string")
    path = new_run_dir(spark, "test_archives")
    warc.write_archives(table, path)
    got = {(r["page_id"], r["url"]): r for r in warc.read_archives(spark, path, with_payload=True).collect()}
    assert len(got) == len(pages)
    refers = {1: "9", 2: "9", 4: "5"}
    for page_id, url, html in pages:
        r = got[None if page_id is None else str(page_id), url and url.replace("\r", "%0D").replace("\n", "%0A")]
        payload = (html or "").encode()
        original = refers.get(page_id) or ("9" if page_id is None and html == "same" else None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", original) if original else ("response", None))
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["payload"] is None if original else bytes(r["payload"]) == payload


def test_small_payloads_are_stored_every_time(spark):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    assert {r["page_id"]: r["refers_to"] for r in warc.revisits(table, least_bytes=3).select("page_id", "refers_to").collect()} == {3: 4}
    path = new_run_dir(spark, "test_archives")
    warc.write_archives(table.where("page_id < 0"), path)
    assert warc.read_archives(spark, path).count() == 0
    assert table.select(warc.payload_digest(F.col("html").cast("binary"))).count() == 4


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer folder")
def test_endless_white_space_is_packed(spark):
    from tokenizers import Tokenizer

    text = "a" + " " * 2_000_000 + "b"
    pieces = packing.tokenized_pieces(documents(spark, [(1, text, *[None] * 6)]), TOKENIZER).orderBy("piece").collect()
    want = [*Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids, 2]
    assert np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist() == want
