"""Word lists: the stop-word file and the curated domain lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import ascii_lower, strip_ws


def stopword_list(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Clean stop words from a one-word-per-line file read as rows.

    Lines are stripped of Unicode whitespace; empty lines and lines starting
    with ``#`` are dropped; each remaining word appears once, as written.
    """
    word = strip_ws(value_col)
    return (lines.select(word.alias("word"))
            .filter((F.col("word") != "") & ~F.col("word").startswith("#"))
            .distinct())


def read_stopword_file(spark, path: str) -> DataFrame:
    """Read a stop-word text file (one word per line) with ``read.text``."""
    return stopword_list(spark.read.text(path), "value")


def write_wordlist(words: DataFrame, path: str, word_col: str = "word", order_col: str | None = None) -> None:
    """Write one word per line as a single text file, in ``order_col`` order when given."""
    out = words.orderBy(order_col) if order_col else words
    out.select(F.col(word_col).alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def lexicon(terms: DataFrame, fold_ascii: bool = False, term_col: str = "term", keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct domain terms, stripped, empty ones dropped; ASCII letters lower-cased on request.

    ``keep`` names columns that stay beside the term.
    """
    t = strip_ws(term_col)
    if fold_ascii:
        t = ascii_lower(t)
    return terms.select(t.alias("term"), *keep).filter(F.col("term") != "").distinct()
