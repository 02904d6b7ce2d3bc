"""Finding the words of a list inside texts by joining substrings to the list.

Each text gives the substrings that may be listed: those whose first two
characters begin a listed word, in the lengths that the list has.  An ordinary
join keeps those that are listed.  The list may have any size: a small
one is broadcast, a large one is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.joins import broadcast_checked


# Word beginnings that a task keeps in memory; a list with more is left to the join alone.
MOST_STARTS = 200_000
# Words that a task keeps in memory, so that texts are cut where they lie; with more, substrings are joined to the list.
MOST_WORDS = 200_000


def _places(words: DataFrame, word: str) -> Callable[[str], Column]:
    """A function of a text column: ``start`` (from 0) and ``word`` for every place and length at which a listed word may stand.

    It looks up the two characters at each place in an index of the list: the beginnings of its words with their lengths.
    That runs in Python on Arrow batches, since a built-in lambda takes about ten times as long per character.
    """
    starts = words.select(F.substring(word, 1, 2).alias("start"), F.length(word).alias("length")).where("length > 0").distinct()
    found = starts.limit(MOST_STARTS + 1).collect()
    # At most as many lengths as the longest word has characters.
    every = [] if len(found) <= MOST_STARTS else sorted(r[0] for r in starts.select("length").distinct().collect())
    index: dict[str, list[int]] = {}
    for start, length in found if not every else []:
        index.setdefault(start, []).append(length)

    def places(text: str | None) -> list[dict]:
        cut = []
        for at in range(len(text or "")):
            # Words of one character begin with that one alone.
            for n in every or index.get(text[at:at + 2], ()):
                if at + n <= len(text):
                    cut.append({"start": at, "word": text[at:at + n]})
            if not every and text[at] in index and at + 1 < len(text):
                cut.append({"start": at, "word": text[at]})
        return cut

    return F.pandas_udf(lambda texts: texts.map(places), "array<struct<start:int,word:string>>")


def with_matched_terms(rows: DataFrame, text: str, terms: DataFrame, give: str = "term") -> DataFrame:
    """``rows`` with ``text`` replaced by ``matched_terms``: the terms it contains, once each, sorted.

    ``give`` names another column of ``terms`` to return in place of the terms themselves.  Rows without a match, or
    whose text is null, get an empty array.  The other columns travel with every possible match, so they should be few and narrow.
    """
    others = [c for c in rows.columns if c != text]
    # A leading null keeps rows without a match.
    pieces = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(_places(terms, "term")(text)["word"]))
    cells = rows.withColumn("_row", F.monotonically_increasing_id()).select("_row", *others, F.explode(pieces).alias("_piece"))
    listed = broadcast_checked(terms.select("term", F.col(give).alias("_given")).distinct())
    found = cells.join(listed, cells["_piece"] == listed["term"], "left").where("_piece is null or term is not null")
    return found.groupBy("_row", *others).agg(F.array_sort(F.collect_set("_given")).alias("matched_terms")).drop("_row")


def _cutter(words: list[str]) -> Callable[[str], Column]:
    """A function of a text column: its cuts into ``words``, as ``cut_words`` gives them."""
    listed = set(words)
    lengths: dict[str, set[int]] = {}
    for word in words:
        lengths.setdefault(word[0], set()).add(len(word))
    longest_first = {first: sorted(found, reverse=True) for first, found in lengths.items()}

    def cut(text: str | None) -> list[dict]:
        at, cuts = 0, []
        while at < len(text or ""):
            word = next((text[at:at + n] for n in longest_first.get(text[at], ()) if text[at:at + n] in listed), None)
            if word:
                cuts.append({"start": at, "word": word})
            at += len(word or " ")
        return cuts

    return F.pandas_udf(lambda texts: texts.map(cut), "array<struct<start:int,word:string>>")


def cut_words(texts: DataFrame, key: str, text: str, words: DataFrame, word: str) -> DataFrame:
    """``key, cuts`` for texts that contain a listed word.

    Read left to right, each cut is the longest listed word at its place that does not overlap the one
    before; ``cuts`` holds their ``start`` (from 0) and ``word``.  ``key`` names one text.
    """
    distinct = words.select(F.col(word).alias("word")).where("word != ''").distinct()
    held = distinct.limit(MOST_WORDS + 1).collect()
    if len(held) <= MOST_WORDS:
        return texts.select(key, _cutter([r["word"] for r in held])(text).alias("cuts")).where(F.size("cuts") > 0)
    found = texts.select(key, F.inline(_places(words, word)(text)))
    listed = broadcast_checked(distinct)
    matches = found.join(listed, "word").groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("start", (-F.length("word")).alias("longest_first"), "word"))).alias("matches"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,word:string>>").alias("cuts"))

    def take(done: Column, m: Column) -> Column:
        taken = F.struct((m["start"] + F.length(m["word"])).alias("end"),
                         F.concat(done["cuts"], F.array(F.struct(m["start"].alias("start"), m["word"].alias("word")))).alias("cuts"))
        return F.when(m["start"] >= done["end"], taken).otherwise(done)

    return matches.select(key, F.aggregate("matches", start, take, lambda done: done["cuts"]).alias("cuts"))


def replaced(text: Column, edits: Column) -> Column:
    """``text`` with each of the sorted ``edits`` (``start, length, new``) put in; unchanged where ``edits`` is null."""
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))

    def put(done: Column, e: Column) -> Column:
        between = F.substring(text, done["end"] + 1, e["start"] - done["end"])
        return F.struct((e["start"] + e["length"]).alias("end"), F.concat(done["text"], between, e["new"]).alias("text"))

    rest = F.aggregate(edits, start, put, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))
    return F.coalesce(rest, text)
