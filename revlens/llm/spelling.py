"""Spelling variants: words one letter apart, found through PartEnum signatures, and the form each one stands for.

A word is seen as its letter multiset, a binary vector with one place for the first, second,
third ... occurrence of each letter.  One replaced letter changes two places, one inserted or deleted letter changes
one.  The alphabet is cut into parts, and a signature holds the counts of the letters of some parts only:

* words of equal length: three parts, every choice of one of them.  Two changed places leave one part unchanged.
* words whose lengths differ by one: two parts, either of them.  One changed place leaves one part unchanged.

The one edit also leaves either the first or the second half of the word as it is, so each signature comes
with that half.  Anagrams, which have equal multisets, then rarely meet.  Words are joined on equal signatures and
each pair that meets is checked letter by letter, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import written

# Letters of the Latin alphabet and its accented forms in one block; A to Z are lower-cased, others stay.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 5
FEWEST = 3
# Signatures that one task sorts and joins.
TASK_ROWS = 250_000


def word_counts(docs: DataFrame, drop_one_in: int | None = None, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs in the texts, for words of at least ``shortest`` letters.

    With ``drop_one_in`` about one in that many occurrences loses a letter first, as in hasty typing: with h the crc32 of
    ``<doc_id>:<word>``, those where ``drop_one_in`` divides h lose letter ``h % length``.
    Words seen fewer than ``fewest`` times are left out.  Null texts hold no words; a null doc_id counts as empty text.
    """
    # Losing a letter never lengthens a word, so shorter runs can be left where they are.
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(runs).alias("run"))
    words = words.select("doc", F.translate("run", UPPER, LOWER).alias("word"))
    if drop_one_in:
        h = F.crc32(F.concat("doc", F.lit(":"), "word").cast("binary"))
        at = (F.col("h") % F.char_length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
        words = (words.withColumn("h", h).select(F.when(F.col("h") % drop_one_in == 0, shorter).otherwise(F.col("word")).alias("word"))
                 .where(F.char_length("word") >= shortest))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def letter_parts(words: DataFrame, parts: int) -> list[str]:
    """The alphabet of the words in ``parts`` strings that hold frequent and rare letters alike (at most 90 letters in all)."""
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''")
    order = [r["letter"] for r in letters.groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()]
    # Dealt there and back, so that no part gets the more frequent letter every time.
    deal = [*range(parts), *reversed(range(parts))]
    return ["".join(c for i, c in enumerate(order) if deal[i % len(deal)] == part) for part in range(parts)]


def _signatures(words: DataFrame, parts: list[str], shorter: Column, kind: str) -> DataFrame:
    """``(key, word, n)``: the letters of each part with each half; ``shorter`` is the length of the shorter word of a pair."""
    half = F.floor(shorter / 2).cast("int")
    length = F.char_length("word")
    halves = [F.concat(F.lit("<"), F.substring("word", F.lit(1), half)),
              F.concat(F.lit(">"), F.substring("word", length - shorter + half + 1, length))]
    letters = F.array_sort(F.split("word", ""))
    keys = []
    for i, part in enumerate(parts):
        others = "".join(p for j, p in enumerate(parts) if j != i)
        # The letters of this part in order, repeats included; all others are deleted.
        kept = F.translate(F.array_join(letters, ""), others, "")
        keys += [F.xxhash64(F.lit(kind), F.lit(i), shorter, kept, side) for side in halves]
    return words.select(F.explode(F.array(*keys)).alias("key"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: for each of the distinct ``words (word, n)`` all others one letter away, in both directions."""
    length = F.char_length("word")
    three, two = letter_parts(words, 3), letter_parts(words, 2)
    one_apart = F.levenshtein("a.word", "b.word", 1) == 1
    tasks = 1 + words.count() * 2 * len(three) // TASK_ROWS

    def signatures(parts: list[str], shorter: Column, kind: str) -> DataFrame:
        return _signatures(words, parts, shorter, kind).repartition(tasks, "key")

    def met(left: DataFrame, right: DataFrame, once: Column) -> DataFrame:
        return (left.alias("a").join(right.alias("b"), (F.col("a.key") == F.col("b.key")) & once & one_apart)
                .select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")))

    equal = signatures(three, length, "equal")
    longer = signatures(two, length, "longer"), signatures(two, length - 1, "longer")
    # Written one after the other, so that the two joins don't share the memory of an executor.
    same_length = written(met(equal, equal, F.col("a.word") < F.col("b.word")), "words_of_equal_length")
    one_longer = written(met(*longer, F.char_length("a.word") < F.char_length("b.word")), "words_one_letter_longer")
    pairs = same_length.unionByName(one_longer).distinct()
    ends = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ends))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word reached from each word over ``forms (word, form)``; chains must end.

    Every round doubles the steps taken.  Where each form is at least twice as frequent as
    its word, a chain has fewer steps than the largest count has bits, so a few rounds do.
    """
    now = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        now = written(now, "roots")
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next")).where("root != next")
        if now.join(further, "root", "left_semi").isEmpty():
            return now
        now = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, drop_one_in: int | None = None, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``: every frequent word, the commoner spelling it stands for, and where that leads.

    ``form`` is the most frequent word one letter away (the first in code-point order on ties) if it occurs at least
    twice as often, else null.  ``root`` follows forms to the last one.  ``n_near`` counts all words one letter
    away.  Null and empty texts add nothing; repeated rows count again; other columns are ignored.
    """
    words = written(word_counts(docs, drop_one_in, shortest, fewest), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    commoner = -F.col("best.minus") >= 2 * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(commoner, F.col("best.near")).alias("form"), F.when(commoner, -F.col("best.minus")).alias("form_n")), "forms")
    return found.join(roots(found), "word").select("word", "form", "root", "n", "n_near", "form_n")
