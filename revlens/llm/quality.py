"""Rule-based quality filter: a threshold table compiled into column expressions.

All measures are built-in expressions over a text's words and lines, evaluated in
one pass over the table without user functions or shuffles.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAKS = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Frequent function words of English, German, French and Spanish; running prose has some.
STOP_WORDS = ("the of and to in is that it for was with as by at on or an "
              "der die das und ist ein mit den von zu "
              "le la les de des et est un une dans que "
              "el los las y es en con por para del").split()

# Rule, measure, lowest and highest value that passes (None: no limit), words from which on it applies.
THRESHOLDS = (
    ("length", "n_words", 10, None, 0),
    ("word_length", "word_chars / n_words", 2, 15, 1),
    ("symbols", "n_symbols / n_words", None, 0.1, 1),
    ("stop_words", "n_stop_words", 2, None, 50),
    ("repeated_lines", "n_dup_lines / n_lines", None, 0.5, 1),
    ("bullet_lines", "n_bullet_lines / n_lines", None, 0.9, 1),
    ("ellipsis_lines", "n_ellipsis_lines / n_lines", None, 0.3, 1),
)


def _covered(hashes: Column) -> Column:
    """Words inside the windows whose hash occurs at least twice.

    Equal windows stand next to each other once sorted by hash; their places,
    sorted again, each add the words up to the next place, WINDOW at most.
    """
    placed = F.array_sort(F.zip_with(hashes, F.sequence(F.lit(0), F.size(hashes) - 1), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # A one-element array binds the sorted list once for the expressions that use it.
    repeated = F.flatten(F.transform(F.array(placed), lambda p: F.transform(
        F.filter(F.sequence(F.lit(1), F.size(p)), lambda k: (F.get(p, k - 2)["h"].eqNullSafe(F.get(p, k - 1)["h"]))
                 | (F.get(p, k)["h"].eqNullSafe(F.get(p, k - 1)["h"]))), lambda k: F.get(p, k - 1)["i"])))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(F.array_sort(repeated), start, lambda acc, i: F.struct(
        (acc["words"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("words"), i.alias("last")), lambda acc: acc["words"])


def measures(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and the counts that rules may use; a null text has no words and no lines."""
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(*keep, whole.alias("t"), F.array_remove(F.split(whole, WORD_BREAKS), "").alias("w"),
                        F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("l"))
    window = F.transform(F.sequence(F.lit(0), F.size("w") - WINDOW),
                         lambda i: F.xxhash64(*[F.get(F.col("w"), i + k) for k in range(WINDOW)]))
    hashed = split.withColumn("h", F.when(F.size("w") >= WINDOW, window).otherwise(F.array().cast("array<bigint>")))
    count = lambda pattern: F.size(F.filter("l", lambda line: line.rlike(pattern))).cast("long")
    return hashed.select(
        *keep,
        F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.char_length("t") - F.char_length(F.translate("t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("h") == F.size(F.array_distinct("h")), F.lit(0).cast("long")).otherwise(_covered(F.col("h"))).alias("n_repeat_words"),
        F.size("l").cast("long").alias("n_lines"),
        F.size(F.array_intersect("w", F.array(*[F.lit(x) for w in STOP_WORDS for x in (w, w.capitalize())]))).cast("long").alias("n_stop_words"),
        count(r"^\s*[-*•]").alias("n_bullet_lines"),
        count(r"(\.\.\.|…)\s*$").alias("n_ellipsis_lines"),
    )


def compile_rules(thresholds: tuple = THRESHOLDS) -> dict[str, Column]:
    """One boolean column per rule of the table, true where a text passes or has too few words for the rule."""
    rules = {}
    for name, measure, low, high, least_words in thresholds:
        value = F.expr(measure)
        tests = ([value >= low] if low is not None else []) + ([value <= high] if high is not None else [])
        rules[name] = F.when(F.col("n_words") >= least_words, reduce(and_, tests, F.lit(True))).otherwise(F.lit(True))
    return rules


def judge(docs: DataFrame, thresholds: tuple = THRESHOLDS) -> DataFrame:
    """Per document the counts, ``base_failed`` (under ten words, or over a fifth of them in repeated
    five-word windows), the rules it fails and ``kept``.  Null, empty and blank texts fail.
    Repeated rows are judged alike; other columns are ignored."""
    rules = compile_rules(thresholds)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    failed = F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules.items()]), lambda x: x.isNotNull())
    return (measures(docs).withColumn("base_failed", base).withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
