"""Spelling variants against a plain search over all words of small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from helpers import DOCS, documents, odd_documents

from revlens.llm import spelling

LOWER = str.maketrans(spelling.UPPER, spelling.LOWER)


def edits(word, other):
    """Whether exactly one inserted, deleted or replaced letter lies between the words."""
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    short, long = sorted((word, other), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(rows, drop_one_in):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if drop_one_in and h % drop_one_in == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += len(word) >= 5
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: sorted((o for o in counts if edits(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def texts(seed=11):
    """Words with their misspellings, anagrams, accents and repeated letters, in made-up texts."""
    rng = random.Random(seed)
    stems = ["garden", "gardens", "wonder", "wander", "danger", "gander", "Straße", "ÉCOLE", "école", "aaaaa", "aaaaaa", "aaaab", "stream", "master"]
    words = []
    for stem in stems:
        words += [stem] * rng.randint(3, 60)
        for _ in range(6):
            at, letter = rng.randrange(len(stem)), rng.choice("abcdeé")
            words += [rng.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]])] * rng.randint(1, 9)
    words += ["".join(rng.sample("reading", 7)) for _ in range(40) for _ in range(3)] + ["tiny", "a"] * 5
    rng.shuffle(words)
    return [(i if i % 9 else None, " ,".join(words[i::40]), None, None, None, None, None, None) for i in range(40)]


def test_variants_equal_plain_search(spark):
    rows = texts() + odd_documents()
    for drop_one_in in (None, 7):
        found = spelling.spelling_variants(spark.createDataFrame(rows, DOCS).repartition(6), drop_one_in)
        want = plain_variants(rows, drop_one_in)
        assert set(map(tuple, found.collect())) == want
        assert found.count() == len(want)
        assert any(form and root != form for _, form, root, *_ in want)


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
    assert spelling.spelling_variants(documents(spark, odd_documents()[:4])).count() == 0
