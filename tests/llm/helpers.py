"""Small tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _use string, id long, leaf string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def odd_documents() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, ties, repeated rows, and clashing extra columns."""
    rng = random.Random(5)
    base = [" ".join(words(rng, 60)) for _ in range(6)]
    near = base[0].split()
    near[30] = "changed"
    long = "\n".join(" ".join(words(rng, 50)) for _ in range(800))
    texts = [None, "", " \t\n", "one", "Two words", base[0], base[0], " ".join(near), base[1] + "\n" + base[2],
             base[3] + "\n" + base[2], long, long + " end", "ünïcode  ßtraße 漢字 😀 <|endoftext|> it's", base[4], base[5], "\x1c\x85 a\x00b"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, None, "x", 7, None) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[13], rows[13]]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, DOCS)
