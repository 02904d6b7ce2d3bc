"""Short codes for vectors: every part of a vector is replaced by the nearest entry of that part's codebook.

All arithmetic is on whole numbers, so the result is the same on any machine and under any partitioning.
Distances are taken after an integer Walsh-Hadamard transform of the zero-padded parts and entries: it multiplies
every squared distance by the same factor and gathers most of it in the first coefficients, in order of
sequency (number of sign changes).  An entry whose sum over the first coefficients already exceeds
the distance to another entry can't be the nearest and is dropped there.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import join_by_leaf, leaf, written

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Vectors coded at once.
BLOCK = 8192
LARGEST = 2**63 - 1


def sequency_transform(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, its rows ordered by their number of sign changes."""
    matrix = np.ones((1, 1), dtype=np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def whole_numbers(vectors: pa.ListArray, width: int) -> np.ndarray:
    """``floor(4096 * x)`` of every component as (vector, part, place), zeros behind the end.

    Python's unlimited integers take over where 64 bits might not hold the squared distances.
    """
    size = 1 << (width - 1).bit_length()
    flat = np.zeros((len(vectors), PARTS * width))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    flat[np.repeat(np.arange(len(vectors)), lengths), place] = vectors.flatten().to_numpy(zero_copy_only=False)
    if np.abs(flat).max(initial=0) * SCALE * size < 2**30:
        found = np.floor(flat * SCALE).astype(np.int64)
    else:
        found = np.array([[math.floor(x * SCALE) if abs(x) < 2**52 else int(x) * SCALE for x in row] for row in flat.tolist()], dtype=object)
    return found.reshape(len(vectors), PARTS, width)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (the lowest on ties) and its squared distance, exactly."""
    width = parts.shape[1]
    size = 1 << (width - 1).bit_length()
    transform = sequency_transform(size)[:, :width].T
    mine, theirs = parts @ transform, entries @ transform
    first = max(1, size // 4)
    total = ((mine[:, None, :first] - theirs[None, :, :first]) ** 2).sum(axis=2)
    likely = theirs[total.argmin(axis=1)]
    bound = ((mine - likely) ** 2).sum(axis=1)
    row, entry = np.nonzero(total <= bound[:, None])
    left = total[row, entry]
    for at in range(first, size):
        left = left + (mine[row, at] - theirs[entry, at]) ** 2
        near = left <= bound[row]
        row, entry, left = row[near], entry[near], left[near]
    total = np.repeat((bound + 1)[:, None], len(entries), axis=1)
    total[row, entry] = left
    best = total.argmin(axis=1)
    return best, total[np.arange(len(parts)), best] // size


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(at, BLOCK)
            yield batch, whole_numbers(batch.column("embedding"), width)


def _means(rows: DataFrame, codebooks: list[np.ndarray], width: int) -> list[np.ndarray]:
    """The codebooks with every used entry replaced by the rounded-down mean of its parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, len(codebooks[0]), width + 1), dtype=object)
        for _, numbers in _blocks(batches, width):
            for part, entries in enumerate(codebooks):
                best, _ = nearest_entries(numbers[:, part], entries)
                for entry in np.unique(best).tolist():
                    mine = numbers[best == entry, part]
                    sums[part, entry] += np.append(mine.sum(axis=0), len(mine)).astype(object)
        # Sums travel as digits of 32 bits, the last one signed, so that adding them up never overflows.
        found = []
        for place in np.argwhere(sums != 0).tolist():
            rest, digit = int(sums[tuple(place)]), 0
            while not -2**31 <= rest < 2**31:
                found.append((*place, digit, rest & 0xFFFFFFFF))
                rest, digit = rest >> 32, digit + 1
            found.append((*place, digit, rest))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)],
                                         ["part", "entry", "place", "digit", "value"])

    columns = ["part", "entry", "place", "digit"]
    totals = (rows.select("embedding").mapInArrow(run, ", ".join(f"{c} long" for c in [*columns, "value"]))
              .groupBy(*columns).agg(F.sum("value").alias("value")))
    # One number per component of the codebooks and digit, whatever the number of vectors.
    sums = np.zeros((PARTS, len(codebooks[0]), width + 1), dtype=object)
    for part, entry, place, digit, value in totals.collect():
        sums[part, entry, place] += value << (32 * digit)
    renewed = []
    for part, entries in enumerate(codebooks):
        new = [[s // n for s in sum_] if n else old for old, (*sum_, n) in zip(entries.tolist(), sums[part].tolist())]
        renewed.append(_compact(new))
    return renewed


def _compact(numbers: list[list[int]]) -> np.ndarray:
    """The numbers in 64 bits where their squared distances fit, else as Python integers."""
    size = 1 << (len(numbers[0]) - 1).bit_length()
    small = all(abs(x) * size < 2**30 for row in numbers for x in row)
    return np.array(numbers, dtype=np.int64 if small else object)


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for entries in codebooks for row in entries.tolist() for x in row).encode()).hexdigest()


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors`` without those that are null or hold null or non-finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad)


def train(rows: DataFrame, rounds: int = ROUNDS) -> tuple[list[np.ndarray], int]:
    """Codebooks of the usable vectors ``rows`` and the components in each part.

    They start as the parts of the vectors with the 16 smallest vec_ids; each round assigns all parts and takes means.
    """
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, math.ceil(longest / PARTS))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).select("embedding").collect()
    if not first:
        return [], width
    start = whole_numbers(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), width)
    codebooks = [_compact(start[:, part].tolist()) for part in range(PARTS)]
    for _ in range(rounds):
        codebooks = _means(rows, codebooks, width)
    return codebooks, width


def encode(rows: DataFrame, codebooks: list[np.ndarray], width: int) -> DataFrame:
    """``(vec_id, label, code, error)`` of usable vectors: two hex digits per part, and the summed squared distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, numbers in _blocks(batches, width):
            found = [nearest_entries(numbers[:, part], entries) for part, entries in enumerate(codebooks)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            errors = sum(error.astype(object) for _, error in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                 pa.array([min(int(e), LARGEST) for e in errors], pa.int64())], ["vec_id", "label", "code", "error"])

    kind, label = (rows.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    return rows.select("vec_id", "label", "embedding").mapInArrow(run, f"vec_id {kind}, label {label}, code string, error long")


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)``, one row per usable vector of ``vectors``.

    Vectors that are null or hold null or non-finite components are dropped.  Shorter vectors are
    filled with zeros to the length of the longest one, rounded up to a multiple of eight.  ``label_error`` sums the errors of
    all vectors with the same label, null labels together.  With fewer than 16 vectors the codebooks have fewer
    entries.  Errors beyond 64 bits are given as the largest long.  Repeated rows stay repeated; other columns are ignored.
    """
    rows = written(usable(vectors.select("vec_id", "label", "embedding")), "vectors")
    codebooks, width = train(rows, rounds)
    coded = encode(rows, codebooks, width).withColumn("leaf", leaf("vec_id", "code"))
    # A null label has no value to join on, so it gets a key of its own.
    coded = written(coded.withColumn("key", F.xxhash64(F.col("label").isNull(), "label")), "codes")
    totals = coded.groupBy("key").agg(F.sum(F.col("error").cast("decimal(38,0)")).alias("total"), F.collect_set("leaf").alias("leaves"))
    labels = totals.select("key", "leaves", F.least("total", F.lit(LARGEST).cast("decimal(38,0)")).cast("long").alias("label_error"))
    return join_by_leaf(coded, labels, ["key"]).select("vec_id", "code", "error", "label_error",
                                                       F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
