"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

A fingerprint is cut into three segments of 22, 21 and 21 bits.  The binary
Golay code of length 23 is perfect: every word lies within three bits of
exactly one codeword.  If two segments differ in one bit at most, the nearest
codeword of one lies within four bits of the other, so it is among that one's
nearby codewords (one or six of them).

Four differing bits spread over three segments in one of two ways:

* two segments differ in one bit at most each: both codeword rules hold there;
* one segment is equal and the two others differ in exactly two bits each, which
  leaves their parities equal.

Either way both fingerprints produce a common key of about 24 bits.  Keys are
joined, every meeting pair is checked bit by bit, and linked fingerprints form
components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import join_by_leaf, leaf, written
from revlens.llm.components import connected_components

# The key rules above cover this many differing bits.
MAX_DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_POLYNOMIAL = 0b101011100011
SHINGLE_SEED = 42
# Shingles whose bits are counted at once: 4 MB.
COUNT_BLOCK = 65_536


def _remainder(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator polynomial: zero for codewords."""
    word = np.array(word, dtype=np.int64)
    for bit in range(22, 10, -1):
        word ^= ((word >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return word


def _error_table() -> np.ndarray:
    """Per remainder the error patterns of up to four bits that cause it: the lightest first, -1 where there are fewer than six."""
    table = np.full((2048, 6), -1, dtype=np.int64)
    used = np.zeros(2048, dtype=np.int64)
    for weight in range(MAX_DISTANCE + 1):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for pattern, rest in zip(patterns.tolist(), _remainder(patterns).tolist()):
            table[rest, used[rest]] = pattern
            used[rest] += 1
    return table


def codewords(segment: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index (12 bits) of each segment's nearest codeword, and of all codewords within four bits (-1: none)."""
    errors = table[_remainder(segment)]
    near = np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)
    return near[:, 0], near


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (position, side, key).  Fingerprints within four bits share a key between side 0 of either and side 1 of the other."""
    table = _error_table()
    prints = prints.astype(np.uint64)
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    words = [codewords(part, table) for part in parts]
    at = np.arange(len(prints))
    rows = []
    for rule, (i, j) in enumerate(combinations(range(3), 2)):
        for side, key in ((0, np.where(words[i][1] < 0, -1, words[i][1] << 12 | words[j][0][:, None])),
                          (1, np.where(words[j][1] < 0, -1, words[i][0][:, None] << 12 | words[j][1]))):
            row, column = np.nonzero(key >= 0)
            rows.append((at[row], np.full(len(row), side), key[row, column] | rule << 28))
    parity = [np.bitwise_count(part).astype(np.int64) & 1 for part in parts]
    for i in range(3):
        j, k = (x for x in range(3) if x != i)
        key = parts[i] << 2 | parity[j] << 1 | parity[k] | (3 + i) << 28
        rows += [(at, np.full(len(at), side), key) for side in (0, 1)]
    return tuple(np.concatenate(x) for x in zip(*rows))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a whole text: a bit is set if over half of the shingle hashes have it; 0 without words.

    Words are runs of anything but ASCII white space, in lower case for A to Z.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    count = max(1, len(words) - shingle_words + 1)
    ends = starts[min(shingle_words, len(words)):] - 1
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, count, COUNT_BLOCK):
        block = slice(at, at + COUNT_BLOCK)
        hashes = np.array([digest(joined[s:e], SHINGLE_SEED) for s, e in zip(starts[block].tolist(), ends[block].tolist())],
                          dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed long; one row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        at, side, key = fuzzy_keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(side.astype(np.int8)), pa.array(key), pa.array(prints[at])],
                                         ["side", "key", "fingerprint"])


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints that differ in at most ``max_distance`` (up to 4) bits."""
    if max_distance > MAX_DISTANCE:
        raise ValueError(f"the fuzzy keys find pairs of up to {MAX_DISTANCE} differing bits")
    keys = written(prints.mapInArrow(_keys, "side tinyint, key long, fingerprint long"), "fuzzy_keys")
    left = keys.where("side = 0").select("key", F.col("fingerprint").alias("a"))
    right = keys.where("side = 1").select("key", F.col("fingerprint").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return left.join(right, (left["key"] == right["key"]) & close).select("a", "b").distinct()


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per document.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_distance`` differing bits.  Null, empty and blank texts have fingerprint 0
    and are linked like any other; repeated rows stay repeated.  Rows without a
    doc_id are kept and take their group's component (null if it has no doc_id).
    Columns other than doc_id and text are ignored.  An empty table gives an empty result.
    """
    rows = written(fingerprints(docs, shingle_words).withColumn("leaf", leaf("doc_id")), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.collect_set("leaf").alias("leaves")),
                     "distinct_fingerprints")
    links = near_fingerprints(prints.select("fingerprint"), max_distance)
    groups = connected_components(links, "a", "b")
    labelled = prints.join(groups, prints["fingerprint"] == groups["node"], "left").drop("node")
    reach = F.coalesce("component", "fingerprint")
    smallest = labelled.groupBy(reach.alias("component")).agg(F.min("first").alias("component_id"))
    labelled = (labelled.withColumn("component", reach).join(smallest, "component")
                .select("fingerprint", "leaves", "component_id"))
    return join_by_leaf(rows, labelled, ["fingerprint"]).select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest doc_id, and all its columns.

    Documents without a doc_id stay.  Rows that share a doc_id stay or go together.
    """
    gone = (simhash_components(docs, shingle_words, max_distance).where("doc_id != component_id")
            .select(F.col("doc_id").alias("_id")).distinct())
    return docs.join(gone, docs["doc_id"] == gone["_id"], "left_anti")
