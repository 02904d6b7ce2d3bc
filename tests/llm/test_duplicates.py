"""Exact and near duplicates against brute force over small tables."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from helpers import documents, odd_documents, words

from revlens.llm import common, exact, minhash, passages, simhash
from revlens.llm.components import connected_components
from revlens.llm.lines import LINES, repeated_lines
from revlens.llm.passages import PASSAGES, repeated_passages, repeated_runs, repeated_spans
from revlens.sources.tables import path_exists


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    # A long path, a hub, random links, loops, repeats and nulls.
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 260)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] + [(500, 500), (100, 101), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == union_find({n for link in real for n in link}, real)


def plain_fingerprint(text, n=4):
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    grams = [b" ".join(found[i:i + n]) for i in range(max(1, len(found) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fuzzy_keys_meet_for_every_pair_within_four_bits():
    rng = random.Random(2)
    for distance in range(5):
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a ^ sum(1 << i for i in rng.sample(range(64), distance))
            at, side, key = simhash.fuzzy_keys(np.array([a, b], dtype=np.uint64))
            of = {(i, s): set(key[(at == i) & (side == s)].tolist()) for i in (0, 1) for s in (0, 1)}
            assert of[0, 0] & of[1, 1] and of[1, 0] & of[0, 1]


def test_simhash_components_match_brute_force(spark):
    rng = random.Random(3)
    rows, text = odd_documents(), words(rng, 120)
    for i in range(100, 160):
        changed = list(text)
        changed[rng.randrange(120)] = "other"
        rows.append((i, " ".join(changed), *rows[0][2:]))
    got = simhash.simhash_components(documents(spark, rows)).collect()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = union_find(prints, links)
    assert len(links) > 60
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got) == Counter(
        (r[0], prints[r[0]], want[r[0]]) for r in rows)
    kept = simhash.drop_near_copies(documents(spark, rows))
    assert kept.columns == documents(spark, []).columns
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_groups_match_brute_force(spark, keep):
    rows = odd_documents() + [(None, "only", *[None] * 6), (None, "one", *[None] * 6)]
    got = exact.exact_groups(documents(spark, rows), keep).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    best = max if keep == "largest" else min
    stays = {t: best((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == Counter(
        (r[0], stays[r[1] or ""], len(groups[r[1] or ""]), sha(r[1] or "")) for r in rows)
    # Exactly one row of each text is kept, repeated rows included.
    assert Counter(r["text_sha256"] for r in got if r["kept"]) == Counter(sha(t) for t in groups)
    assert all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])


def test_drop_copies_keeps_one_row_of_each_text(spark):
    rows = odd_documents()
    left = exact.drop_copies(documents(spark, rows))
    assert left.columns == documents(spark, []).columns
    assert sorted(r["text"] or "" for r in left.collect()) == sorted({r[1] or "" for r in rows})


def brute_force_copies(rows, how):
    """The places that leave when one piece of each component stays."""
    places = sorted({(r[0], n, p) for r in rows for n, p in minhash.pieces_of(r[1], how)})
    sets = {p: how.shingles(p) for _, _, p in places}
    links = [(a, b) for a, b in combinations(range(len(places)), 2)
             if len(sets[places[a][2]] & sets[places[b][2]]) >= how.similarity * len(sets[places[a][2]] | sets[places[b][2]])]
    first = union_find(range(len(places)), links)
    return {(*places[i][:2], *places[k][:2]) for i, k in first.items() if i != k}


@pytest.mark.parametrize("find, how", [(repeated_lines, LINES), (repeated_passages, PASSAGES)])
def test_repeated_pieces_match_brute_force(spark, find, how):
    rng = random.Random(4)
    rest = [None] * 6
    passage = words(rng, 60)
    rows = [r for r in odd_documents() if not r[1] or len(r[1]) < 10_000]
    for i in range(100, 130):  # variants of one passage among lines of their own
        changed = list(passage)
        changed[rng.randrange(5, 55)] = "altered"
        rows.append((i, "\n".join([" ".join(words(rng, 50)), " ".join(changed if i % 4 else passage).upper(), "- 1 -"]), *rest))
    got = find(documents(spark, rows))
    want = brute_force_copies(rows, how)
    assert len(want) > 25
    assert {(r["doc_id"], r["line"], r["kept_doc_id"], r["kept_line"]) for r in got.collect()} == want
    left = {r["doc_id"]: r["text"] for r in minhash.without_lines(documents(spark, rows[-3:]), got).collect()}
    gone = {(d, n) for d, n, *_ in want}
    assert left == {r[0]: "\n".join(x for n, x in enumerate(r[1].split("\n")) if (r[0], n) not in gone) for r in rows[-3:]}


def test_runs_are_found_inside_and_across_lines(spark):
    rng = random.Random(11)
    rest = [None] * 6
    fresh = lambda n: " ".join(words(rng, n))
    run = words(rng, 70)
    lines = "\n".join(" ".join(run[i:i + 18]) for i in range(0, 70, 18))
    round_ = " ".join(words(rng, 10) * 12)
    texts = [f"{fresh(30)} {' '.join(run)} {fresh(40)}", f"{fresh(5)}\n{lines}\n{fresh(9)}", f"{fresh(20)}  {' '.join(run[11:61]).upper()} {fresh(80)}",
             f"{fresh(20)} {' '.join(run[11:60])} {fresh(80)}", round_, None, fresh(49)]
    rows = [(i, t, *rest) for i, t in enumerate(texts)] + [(1, texts[1], *rest)]
    got = {r["doc_id"]: r for r in repeated_runs(documents(spark, rows)).collect() if r["doc_id"] != 4}
    piece = lambda r, kept="": texts[r[f"{kept}doc_id"]][r[f"{kept}start"]:r[f"{kept}end"]].lower().split()
    assert {i: (r["kept_doc_id"], piece(r), piece(r, "kept_")) for i, r in got.items()} == {1: (0, run, run), 2: (0, run[11:61], run[11:61])}
    # Of text that goes round, the first whole run stays.
    left = {r["start"] for r in repeated_runs(documents(spark, [rows[4]])).collect()}
    assert len(round_[:min(left)].split()) == 50
    assert {1, 2} <= {r["doc_id"] for r in repeated_spans(documents(spark, rows)).collect()}


def test_runs_match_brute_force(spark):
    rng = random.Random(12)
    pool = words(rng, 2000)
    texts = []
    for _ in range(60):
        cuts = [(a, a + rng.randint(20, 120)) for a in rng.choices(range(1800), k=4)]
        texts.append("\n".join(" ".join(pool[a:b]) for a, b in cuts))
    first, want = {}, set()
    for i, t in enumerate(texts):
        w = t.split()
        for k in range(len(w) - 49):
            at = first.setdefault(tuple(w[k:k + 50]), (i, k))
            if at[0] != i or k >= at[1] + 50:
                want |= {(i, j) for j in range(k, k + 50)}
    got = set()
    for r in repeated_runs(documents(spark, [(i, t, *[None] * 6) for i, t in enumerate(texts)])).collect():
        before = len(texts[r["doc_id"]][:r["start"]].split())
        got |= {(r["doc_id"], before + j) for j in range(len(texts[r["doc_id"]][r["start"]:r["end"]].split()))}
    assert len(want) > 1000 and got == want


def test_copies_of_a_text_are_not_compared_run_by_run(spark, monkeypatch):
    """Thirty copies of a made-up text of 300 words and one with a changed word."""
    words = [f"w{i * i % 977}" for i in range(300)]
    texts = [" ".join(words)] * 30 + [" ".join([*words[:150], "changed", *words[151:]])]
    write, rows, folders = common.written, {}, set()

    def counted(df, name, folder=None):
        table = write(df, name, folder)
        rows[name] = table.count()
        folders.add(folder)
        return table

    monkeypatch.setattr(common, "written", counted)
    monkeypatch.setattr(passages, "written", counted)
    found = {(r["doc_id"], r["start"], r["end"]) for r in repeated_runs(documents(spark, [(i, t, *[None] * 6) for i, t in enumerate(texts)])).collect()}
    size, before, after = len(texts[0]), len(" ".join(words[:150])), len(" ".join(words[151:]))
    assert found == {(i, 0, size) for i in range(1, 30)} | {(30, 0, before), (30, len(texts[30]) - after, len(texts[30]))}
    assert rows["runs"] < 2 * len(words)
    # Tables on the way are removed.
    assert not any(path_exists(spark, f) for f in folders if f)


def short_pairs():
    """Made-up short lines, each with one that differs in its last characters or first ones and is just alike."""
    rng = random.Random(13)
    letters = "abcdefghijklmnopqrstuvwxyz      "
    found = []
    while len(found) < 4000:
        line = LINES.normalise("".join(rng.choices(letters, k=rng.randint(12, 34))))
        changed = line[:-1] + rng.choice("0123456789") if rng.random() < 0.5 else rng.choice("0123456789") + line[1:]
        one, other = LINES.shingles(line), LINES.shingles(changed)
        if line != changed and len(one & other) >= LINES.similarity * len(one | other):
            found.append((line, changed))
    return found


def test_short_alike_lines_share_a_band():
    one, other = (minhash.signatures(list(lines), LINES)[0] for lines in zip(*short_pairs()))
    assert (one == other).any(axis=1).mean() > 0.995


def test_alike_short_lines_are_all_compared(spark):
    pairs = [(a, b) for a, b in short_pairs() if len(a) < 20]
    one, other = (minhash.signatures(list(lines), LINES)[0] for lines in zip(*pairs))
    pairs = [pair for pair, met in zip(pairs, (one == other).any(axis=1)) if met][:600]
    rows = [(2 * i + k, line, *[None] * 6) for i, pair in enumerate(pairs) for k, line in enumerate(pair)]
    got = {(r["doc_id"], r["kept_doc_id"]) for r in repeated_lines(documents(spark, rows)).collect()}
    assert got == {(2 * i + 1, 2 * i) for i in range(len(pairs))}


def test_large_family_of_unlike_variants_is_hardly_compared(spark, monkeypatch):
    rng = random.Random(14)
    line = words(rng, 60)
    # Made-up variants of one line: each differs from any other in about eight words, too many to be alike.
    changed = [[w if rng.random() > 0.07 else words(rng, 1)[0] for w in line] for _ in range(80)]
    rows = [(i, " ".join(c), *[None] * 6) for i, c in enumerate(changed)]
    compared = []
    alike = minhash._alike
    monkeypatch.setattr(minhash, "_alike", lambda pairs, *rest: compared.append(pairs.count()) or alike(pairs, *rest))
    got = {(r["doc_id"], r["line"], r["kept_doc_id"], r["kept_line"]) for r in repeated_lines(documents(spark, rows)).collect()}
    links = sum(len(a & b) >= 0.8 * len(a | b) for a, b in combinations([LINES.shingles(LINES.normalise(r[1])) for r in rows], 2))
    assert got == brute_force_copies(rows, LINES)
    assert sum(compared) <= 1.2 * links + 20


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    for found in (simhash.simhash_components(none), exact.exact_groups(none), exact.drop_copies(none), repeated_lines(none), repeated_passages(none), repeated_spans(none)):
        assert found.count() == 0
