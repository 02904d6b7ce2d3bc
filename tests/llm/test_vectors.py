"""Near-equal embeddings and vector codes against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from revlens.llm import codebooks, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node long, leaf string"
ODD = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]


def family(rng, centre, n, noise):
    return [(centre + noise * rng.normal(size=len(centre))).astype(np.float32).tolist() for _ in range(n)]


@pytest.fixture(scope="module")
def made_up():
    """Unrelated vectors, a tight and a loose family, exact copies, another length, and vectors that can't be compared."""
    rng = np.random.default_rng(3)
    some = [rng.normal(size=16).astype(np.float32).tolist() for _ in range(150)]
    some += family(rng, rng.normal(size=16), 60, 0.02) + family(rng, rng.normal(size=16), 60, 0.2)
    some += [some[0]] * 5 + [some[160]] * 3 + [[1.0, 2.0], [1.0, 2.1], [3.0], [-3.0]] + [[1e30 * x for x in some[1]]]
    rows = [(i, v, i % 3 if i % 7 else None, None, "x") for i, v in enumerate(some + ODD)]
    random.Random(1).shuffle(rows)
    return rows


def brute_force(rows, similarity):
    n = len(rows)
    ids = [r[0] for r in rows]
    able = [r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    unit = [vectors.unit(np.array([r[1]], dtype=np.float32).astype(float))[0] if ok else None for r, ok in zip(rows, able)]
    links = [[j for j in range(n) if i != j and able[i] and able[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= similarity]
             for i in range(n)]
    lowest = ids[:]
    for _ in range(n):
        new = [min([lowest[i], *(lowest[j] for j in links[i])]) for i in range(n)]
        if new == lowest:
            break
        lowest = new
    return {i: (len(found), low, low == i) for i, found, low in zip(ids, links, lowest)}


@pytest.mark.parametrize("small_bucket, block", [(vectors.SMALL_BUCKET, vectors.BLOCK), (4, 16)])
def test_links_equal_brute_force(spark, made_up, monkeypatch, small_bucket, block):
    """Also when families fill buckets and blocks, as large ones do."""
    monkeypatch.setattr(vectors, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(vectors, "BLOCK", block)
    found = vectors.near_vectors(spark.createDataFrame(made_up, SCHEMA).repartition(5)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == brute_force(made_up, vectors.SIMILARITY)
    assert len(found) == len(made_up)


def test_vectors_without_ids_and_empty_table(spark):
    rows = [(None, [1.0, 0.0], 1, None, None), (None, [1.0, 0.0], 1, None, None), (4, [0.0, 1.0], None, None, None), (4, [0.0, 1.0], None, None, None)]
    found = vectors.near_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == [(4, 1, 4, True)] * 2 + [(None, 1, None, False)] * 2
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_never_rule_out_a_link():
    rng = np.random.default_rng(8)
    one = vectors.unit(rng.normal(size=(2000, 64)))
    other = vectors.unit(rng.normal(size=(2000, 64)))
    other = vectors.unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    near = vectors.unit(0.9501 * one + np.sqrt(1 - 0.9501**2) * other)
    words, factors = vectors.binary_codes(near)
    possible = vectors.possible_links(one, words, factors, 0.95)
    assert possible.diagonal().all()
    assert possible.mean() < 0.01


def plain_codebooks(rows):
    """The same codes by plain loops over Python integers."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = max(1, math.ceil(max(len(r[1]) for r in kept) / 8))

    def parts(vector):
        whole = [math.floor(4096 * float(np.float32(x))) for x in vector] + [0] * (8 * width - len(vector))
        return [whole[p * width:(p + 1) * width] for p in range(8)]

    cut = [parts(r[1]) for r in kept]
    books = [[v[p] for v in cut[:16]] for p in range(8)]

    def nearest(part, entries):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), i) for i, e in enumerate(entries))

    for _ in range(6):
        for p in range(8):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e for i, e in enumerate(books[p])]
    found = {}
    for r, v in zip(kept, cut):
        best = [nearest(v[p], books[p]) for p in range(8)]
        found[r[0]] = ("".join(f"{i:02x}" for _, i in best), min(sum(d for d, _ in best), 2**63 - 1), r[2])
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    total = {}
    for _, error, label in found.values():
        total[label] = total.get(label, 0) + error
    return {(i, code, error, min(total[label], 2**63 - 1), digest) for i, (code, error, label) in found.items()}


@pytest.mark.parametrize("huge", [False, True])
def test_codes_equal_plain_loops(spark, made_up, huge):
    rows = [r for r in made_up if huge or r[1] is None or not any(x and abs(x) > 1e20 for x in r[1] if x is not None and math.isfinite(x))]
    found = codebooks.compress(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert set(map(tuple, found)) == plain_codebooks(rows)


def test_codes_of_few_and_no_vectors(spark):
    rows = [(1, [1.0] * 8, None, None, None), (2, [2.0] * 8, None, None, None), (2, [2.0] * 8, None, None, None), (3, None, 1, None, None)]
    found = sorted(map(tuple, codebooks.compress(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert [r[:4] for r in found] == [(1, "00" * 8, 0, 0), (2, "01" * 8, 0, 0), (2, "01" * 8, 0, 0)]
    assert codebooks.compress(spark.createDataFrame([], SCHEMA)).count() == 0


def test_early_elimination_keeps_the_lowest_of_equal_entries():
    rng = np.random.default_rng(0)
    parts, entries = rng.integers(-3, 4, (500, 5)), rng.integers(-3, 4, (16, 5))
    far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    best, distance = codebooks.nearest_entries(parts, entries)
    assert (best == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_whole_numbers_round_down():
    found = codebooks.whole_numbers(pa.array([[-0.0001, 0.0001, 1.5]], pa.list_(pa.float32())), 1)
    assert found[0, :4, 0].tolist() == [-1, 0, 6144, 0]
