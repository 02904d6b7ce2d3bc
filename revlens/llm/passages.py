"""Repeated passages: runs of words that occur again anywhere, and paragraphs that occur again slightly changed.

Runs are found whatever lines they lie on.  Each document names some of its short
runs as anchors: of any that start close together, the one with the smallest hash.
Two equal runs of full length choose equal anchors, so only those of anchors that occur more than
once can be repeated.  The runs that chose one anchor lie side by side, in a stretch of text.  Copies of a stretch are
told by one 64-bit hash; single runs are compared only between different stretches with the same anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import held_leaves, join_by_leaf, leaf, leaves_in, scratch, written
from revlens.llm.minhash import Resemblance, near_copies

# Five-word shingles.  At a similarity of 0.8 a pair shares a band with probability 1 - (1 - 0.8^4)^14 = 0.999.
PASSAGES = Resemblance(by="words", shingle=5, bands=14, rows=4, least=40)
# Words of the shortest run that counts as a repeated passage, and of an anchor.
RUN = 50
ANCHOR = 25
# Three above a multiple of eight, so that runs of the same words in another order differ in most bits.
BASE = 0x9E3779B97F4A7C13
# Whether a character is white space; beyond the last such character none is.
BLANK = np.array([chr(c).isspace() for c in range(0x3002)])
# What is told of the occurrence that stays.
KEPT = {"kept_doc_id": "long", "kept_start": "int", "kept_end": "int", "group_size": "long"}


def repeated_passages(docs: DataFrame, how: Resemblance = PASSAGES, spans: bool = False) -> DataFrame:
    """The paragraphs to remove so that one of each group of near-equal ones stays; see ``near_copies``.

    A paragraph is a line of text of at least ``how.least`` words: short lines, which
    unrelated documents often have in common, are left alone.
    """
    return near_copies(docs, how, spans)


def _characters(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def word_bounds(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and the first character after it."""
    blank = BLANK[np.minimum(characters, len(BLANK) - 1)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
    return edges[::2], edges[1::2]


def word_numbers(text: str | None) -> np.ndarray:
    """A hash of each word; case is ignored."""
    characters = _characters((text or "").lower())
    # One is added so that a null character counts.
    return stretch_hashes(characters.astype(np.uint64) + np.uint64(1), *word_bounds(characters))


def run_hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive numbers."""
    starts = np.arange(max(0, len(numbers) - length + 1))
    return stretch_hashes(numbers, starts, starts + length)


def stretch_hashes(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the numbers from each start up to its end, from differences of one running sum."""
    powers = np.cumprod(np.full(len(numbers), BASE, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(numbers * powers)])
    found = sums[ends] - sums[starts]
    found *= np.cumprod(np.full(len(numbers), pow(BASE, -1, 2**64), dtype=np.uint64))[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xC4CEB9FE1A85EC53)
    return found ^ (found >> np.uint64(29))


def _stretches(text: str | None) -> tuple[np.ndarray, ...] | None:
    """For each anchor: the place of the first run that chose it, how many runs did, its hash, and that of all their words."""
    numbers = word_numbers(text)
    if len(numbers) < RUN:
        return None
    hashes = run_hashes(numbers, ANCHOR)
    near = np.lib.stride_tricks.sliding_window_view(hashes, RUN - ANCHOR + 1)
    anchors, at = np.unique(near.argmin(axis=1) + np.arange(len(near)), return_index=True)
    runs = np.diff(at, append=len(near))
    return at.astype(np.int32), runs.astype(np.int32), hashes[anchors].view(np.int64), stretch_hashes(numbers, at, at + runs + RUN - 1).view(np.int64)


def _columns(rows: list[dict], names: str) -> list[np.ndarray]:
    return [np.array([r[name] for r in rows]) for name in names.split()]


def _runs(text: str | None, stretches: list[dict]) -> tuple[np.ndarray, ...] | None:
    """The runs of each stretch, or the whole stretch where it is the only one with its anchor.

    Gives the stretch and its copies, the place of its first run, first and last run of the row, where these start and end, and their hash.
    """
    numbers, (starts, ends) = word_numbers(text), word_bounds(_characters(text))
    # A doc_id may be repeated with another text.
    stretches = [s for s in stretches if s["at"] + s["runs"] + RUN - 1 <= len(numbers)]
    if not stretches:
        return None
    at, runs, mixed, stretch, copies = _columns(stretches, "at runs mixed stretch copies")
    here = stretch_hashes(numbers, at, at + runs + RUN - 1).view(np.int64) == stretch
    rows = np.where(mixed, runs, 1) * here
    of = np.repeat(np.arange(len(rows)), rows)
    first = at[of] + np.arange(len(of)) - np.repeat(np.cumsum(rows) - rows, rows)
    last = np.where(mixed[of], first, first + runs[of] - 1)
    run = np.where(mixed[of], run_hashes(numbers, RUN).view(np.int64)[first], stretch[of])
    return (stretch[of], copies[of], *[c.astype(np.int32) for c in (at[of], first, last, starts[first], ends[last + RUN - 1])], run)


def _located(text: str | None, found: list[dict]) -> tuple[np.ndarray, ...] | None:
    """Where the found runs start and end in the text, and what is told of their first occurrences."""
    starts, ends = word_bounds(_characters(text))
    found = [f for f in found if f["last"] + RUN <= len(ends)]
    if not found:
        return None
    first, last = _columns(found, "first last")
    return (starts[first].astype(np.int32), ends[last + RUN - 1].astype(np.int32),
            *[np.array([f[c] for f in found], dtype=np.int32 if kind == "int" else None) for c, kind in KEPT.items()])


def _of_each(docs: DataFrame, find: Callable[..., tuple[np.ndarray, ...] | None], columns: dict[str, str]) -> DataFrame:
    """``doc_id`` and the ``columns`` that ``find`` gives for the other columns of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                found = [(i, f) for i, values in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))) if (f := find(*values))]
                if found:
                    rows = np.repeat([i for i, _ in found], [len(f[0]) for _, f in found])
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *[pa.array(np.concatenate(c)) for c in zip(*(f for _, f in found))]],
                                                     ["doc_id", *columns])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, ", ".join([f"doc_id {kind}", *[f"{c} {t}" for c, t in columns.items()]]))


def _repeated(rows: DataFrame, key: str, *found) -> DataFrame:
    """Each ``key`` that occurs more than once, with its ``copies``, its ``leaves`` and the aggregates ``found``."""
    return (rows.groupBy(key).agg(F.sum("copies").alias("copies"), held_leaves(), *found).where("copies > 1")
            .withColumn("leaves", leaves_in("held")).drop("held"))


def _joined(rows: DataFrame, key: list[str], first: str, last: str, *found) -> DataFrame:
    """Rows with equal ``key`` whose runs, from ``first`` to ``last``, follow one another or overlap, as one row."""
    before = Window.partitionBy(*key).orderBy(first, last).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*key).orderBy(first, last).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("gap", (F.col(first) > F.max(last).over(before) + 1).cast("int")).withColumn("part", F.coalesce(F.sum("gap").over(upto), F.lit(0)))
            .groupBy(*key, "part").agg(F.min(first).alias(first), F.max(last).alias(last), *found).drop("part"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Every run of ``RUN`` words or more that occurs earlier too, in this document or another, on whatever lines.

    Returns ``doc_id, start, end, kept_doc_id, kept_start, kept_end, group_size``: where the run to remove
    and its first occurrence by doc_id and place lie, in characters of their texts (``end`` is the first one after), and how often
    the most frequent part of ``RUN`` words occurs.  Case and white space are ignored.  A run whose parts
    occur first in several places has a row for each, and these may overlap.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    with scratch(docs.sparkSession) as keep:
        return written(_repeated_runs(docs, keep), "repeated_runs")


def _repeated_runs(docs: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``repeated_runs``; ``keep`` writes the tables on the way."""
    rows = keep(_of_each(docs, _stretches, {"at": "int", "runs": "int", "anchor": "long", "stretch": "long"}), "stretches")
    rows = rows.withColumn("leaf", leaf("doc_id", "at")).withColumn("copies", F.lit(1))
    anchors = _repeated(rows, "anchor", (F.min("stretch") != F.max("stretch")).alias("mixed")).drop("copies")
    rows = keep(join_by_leaf(rows, anchors, ["anchor"]).drop("anchor"), "repeated_stretches").withColumn("leaf", leaf("doc_id", "at"))
    # Equal stretches hold equal runs, so one of each is enough to compare them.
    distinct = keep(rows.groupBy("stretch").agg(F.sum("copies").alias("copies"), held_leaves(), F.min(F.struct("doc_id", "at", "runs", "mixed")).alias("one")), "distinct_stretches")
    wanted = distinct.groupBy("one.doc_id").agg(F.collect_list(F.struct("stretch", "copies", "one.at", "one.runs", "one.mixed")).alias("stretches"))
    runs = keep(_of_each(docs.join(wanted, "doc_id"), _runs, {"stretch": "long", "copies": "long", "at": "int", "first": "int", "last": "int",
                                                                   "start": "int", "end": "int", "run": "long"}).distinct(), "runs").withColumn("leaf", leaf("stretch", "first"))
    kept = _repeated(runs, "run", F.min(F.struct("doc_id", "first", "start", "end")).alias("kept"))
    runs = join_by_leaf(runs.drop("copies"), kept, ["run"]).select(
        "stretch", "copies", (F.col("first") - F.col("at")).alias("first"), (F.col("last") - F.col("at")).alias("last"),
        (F.col("kept.first") - F.col("first") + F.col("at")).alias("kept_at"), *[F.col(f"kept.{c}").alias(f"kept_{c}") for c in ("doc_id", "start", "end")])
    same = [F.min("kept_start").alias("kept_start"), F.max("kept_end").alias("kept_end")]
    parts = _joined(runs, ["stretch", "kept_doc_id", "kept_at"], "first", "last", F.max("copies").alias("group_size"), *same)
    parts = parts.groupBy("stretch").agg(F.collect_list(F.struct("kept_doc_id", "kept_at", "first", "last", "group_size", "kept_start", "kept_end")).alias("parts"))
    parts = parts.join(distinct.select("stretch", leaves_in("held").alias("leaves")), "stretch")
    again = (join_by_leaf(rows.select("doc_id", "at", "stretch", "leaf"), parts, ["stretch"]).select("doc_id", "at", F.inline("parts"))
             # A run that overlaps its own first occurrence stays, so that one whole run is left of text that goes round.
             .where((F.col("doc_id") != F.col("kept_doc_id")) | (F.col("at") >= F.col("kept_at") + RUN))
             .select("doc_id", "kept_doc_id", (F.col("kept_at") - F.col("at")).alias("shift"), (F.col("at") + F.col("first")).alias("first"),
                     (F.col("at") + F.col("last")).alias("last"), "group_size", "kept_start", "kept_end"))
    found = _joined(again, ["doc_id", "kept_doc_id", "shift"], "first", "last", F.max("group_size").alias("group_size"), *same)
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", *KEPT)).alias("found"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    located = _of_each(docs.join(found, "doc_id"), _located, {"start": "int", "end": "int", **KEPT, "kept_doc_id": kind})
    # Repeated rows of a document tell the same.
    return located.distinct()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """All repeated text to remove, as in ``repeated_runs``: those runs, and the near-equal paragraphs of ``repeated_passages``.

    A paragraph that is also part of a run is in both rows.
    """
    runs = repeated_runs(docs)
    return runs.unionByName(repeated_passages(docs, spans=True).select(*runs.columns))
