"""Near-equal pieces of text (lines, paragraphs) by banded MinHash, exact Jaccard and components.

A signature is a one-permutation MinHash: each shingle is hashed once, into one
of 64 bins that keep their smallest value; an empty bin borrows from the next
filled one.  Pieces that agree on all rows of a band share a bucket.  Those that do get a
map of their shingles: each shingle flips one of 1,024 bits.  Two maps differ in no more bits than the
pieces do in shingles, so pairs whose maps are too far apart for the wanted similarity are
passed over, and no alike pair is among them.

Equal pieces are collapsed first.  In each bucket the most frequent piece is the
hub, and every other one is compared with it.  Two pieces that hubs connect, in this
bucket or through others, are in one component already; only those outside the hub's
component are compared with the rest of the bucket.  A large family of variants thus
costs one comparison per variant, not one per pair, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import held_leaves, join_by_leaf, leaf, leaves_in, unused, written
from revlens.llm.components import connected_components

BINS = 64
EMPTY = np.uint32(0xFFFFFFFF)
# 64-bit words of a shingle map.
MAP_WORDS = 16
# Shingles hashed at once, and pieces at most.
BLOCK = 1_000_000
PIECES = 2_000


@dataclass(frozen=True)
class Resemblance:
    """What a piece is, and when two are alike.

    ``by`` is "characters" or "words"; pieces with fewer than ``least`` words are left alone.
    """

    by: str
    shingle: int
    bands: int
    rows: int
    similarity: float = 0.8
    least: int = 1

    @property
    def most_different(self) -> float:
        """The share of both pieces' shingles that only one of them has, at most, in an alike pair."""
        return (1 - self.similarity) / (1 + self.similarity)

    def normalise(self, piece: str) -> str:
        return " ".join(piece.lower().split())

    def shingles(self, piece: str) -> frozenset:
        """The shingles of a normalised piece; a shorter one is a single shingle."""
        parts = piece.split() if self.by == "words" else piece
        whole = range(max(1, len(parts) - self.shingle + 1))
        return frozenset(parts[i:i + self.shingle] if self.by == "characters" else tuple(parts[i:i + self.shingle]) for i in whole)

    def elements(self, piece: str) -> np.ndarray:
        """One number per character or word, padded to the length of a shingle."""
        if self.by == "words":
            found = np.array([xxhash.xxh3_64_intdigest(w) for w in piece.split()], dtype=np.uint64).astype(np.uint32)
        else:
            found = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        return found if len(found) >= self.shingle else np.pad(found, (0, self.shingle - len(found)))


def pieces_of(text: str | None, how: Resemblance) -> list[tuple[int, str]]:
    """Number and normalised text of each line that has enough words."""
    lines = ((i, how.normalise(line)) for i, line in enumerate((text or "").split("\n")))
    return [(i, line) for i, line in lines if line and line.count(" ") + 1 >= how.least]


def line_bounds(text: str | None) -> list[tuple[int, int]]:
    """Where each line starts and ends, in characters."""
    ends = list(accumulate((len(line) + 1 for line in (text or "").split("\n")), initial=0))
    return [(start, end - 1) for start, end in pairwise(ends)]


def _mix(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _mix32(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint32(16)
    h *= np.uint32(0x85EBCA6B)
    h ^= h >> np.uint32(13)
    h *= np.uint32(0xC2B2AE35)
    h ^= h >> np.uint32(16)
    return h


def _hashed(pieces: list[str], how: Resemblance, factor: int, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The number of a piece and a hash for each of its shingles, in order, a block of whole pieces at a time."""
    elements = [how.elements(p) for p in pieces]
    sizes = np.array([len(e) for e in elements])
    ends = np.cumsum(sizes)
    at = 0
    while at < len(pieces):
        # At least one piece, up to a block of elements.
        upto = min(max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + BLOCK, side="right"))), at + PIECES)
        stream = np.concatenate(elements[at:upto]).astype(kind)
        # Hashes of longer stretches come from two of half the length.
        hashes, length = stream, 1
        for bit in f"{how.shingle:b}"[1:]:
            hashes = hashes[:-length] * kind(pow(factor, length, 2**(8 * stream.itemsize))) + hashes[length:]
            length *= 2
            if bit == "1":
                hashes = hashes[:-1] * kind(factor) + stream[length:]
                length += 1
        owner = np.repeat(np.arange(at, upto), sizes[at:upto])
        # Shingles that would run into the next piece are left out.
        inside = owner[:len(hashes)] == owner[how.shingle - 1:]
        yield owner[:len(inside)][inside], hashes[inside]
        at = upto


def _minima(pieces: list[str], how: Resemblance) -> np.ndarray:
    """The smallest shingle hash of each piece in each bin."""
    found = np.full(len(pieces) * BINS, EMPTY, dtype=np.uint32)
    for owner, hashes in _hashed(pieces, how, 0x9E3779B1, np.uint32):
        hashes = _mix32(hashes)
        np.minimum.at(found, owner * BINS + (hashes >> np.uint32(26)), hashes & np.uint32(0x03FFFFFF))
    return found.reshape(len(pieces), BINS)


def signatures(pieces: list[str], how: Resemblance) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of each normalised piece, and the smallest shingle hash in each of its bins."""
    minima = _minima(pieces, how)
    # Empty bins borrow from the next filled bin, going round.
    place = np.where(minima == EMPTY, 2 * BINS, np.arange(BINS))
    place = np.concatenate([place, np.where(place < BINS, place + BINS, place)], axis=1)
    source = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    values = _mix32(np.take_along_axis(minima, source % BINS, axis=1) + ((source - np.arange(BINS)).astype(np.uint32) << np.uint32(26)) + np.uint32(1))
    keys = np.zeros((len(pieces), how.bands), dtype=np.uint64) + np.arange(how.bands, dtype=np.uint64)
    # Each band takes adjacent bins: in short pieces these mostly borrow the same value, so one changed shingle breaks few bands.
    for row in range(how.rows):
        keys = _mix(keys * np.uint64(31) + values[:, row:how.bands * how.rows:how.rows])
    return keys.view(np.int64), minima


def shingle_maps(pieces: list[str], how: Resemblance) -> tuple[np.ndarray, np.ndarray]:
    """How many different shingles each normalised piece has, and their map: every shingle flips one bit."""
    sizes, maps, bits = [np.empty(0, np.int64)], [np.empty((0, MAP_WORDS), np.int64)], 64 * MAP_WORDS
    for owner, hashes in _hashed(pieces, how, 0x9E3779B97F4A7C15, np.uint64):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        for start, end in pairwise([*starts, len(owner)]):
            hashes[start:end].sort()
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        new[starts] = True
        owner = owner[new] - owner[0]
        flips = np.bincount(owner * bits + (_mix(hashes[new]) >> np.uint64(32)).astype(np.int64) % bits, minlength=len(starts) * bits)
        sizes.append(np.bincount(owner))
        maps.append(np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(-1, MAP_WORDS))
    return np.concatenate(sizes), np.concatenate(maps)


def _signed(docs: DataFrame, how: Resemblance, spans: bool) -> DataFrame:
    """``doc_id, line, digest, bands`` of every piece, and with ``spans`` its line's ``start`` and ``end``."""
    places = ["start", "end"] if spans else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                whole_texts = batch.column("text").to_pylist()
                found = [(i, n, p) for i, t in enumerate(whole_texts) for n, p in pieces_of(t, how)]
                if not found:
                    continue
                row, line, texts = zip(*found)
                keys, _ = signatures(list(texts), how)
                bounds = [line_bounds(t) for t in whole_texts] if spans else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(line, pa.int32()),
                     pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, how.bands), pa.int32()), pa.array(keys.ravel())),
                     *[pa.array([bounds[i][n][side] for i, n in zip(row, line)], pa.int32()) for side in range(len(places))]],
                    ["doc_id", "line", "digest", "bands", *places])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(run, ", ".join([f"doc_id {kind}, line int, digest binary, bands array<long>",
                                        *[f"{c} int" for c in places]])))


def _texts(docs: DataFrame, wanted: DataFrame, how: Resemblance) -> DataFrame:
    """``(id, piece, size, map_0, map_1, ...)`` of the wanted pieces, read from the documents that hold them."""
    columns = [f"map_{k}" for k in range(MAP_WORDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                here = dict(pieces_of(text.as_py(), how))
                for place in places.as_py():
                    piece = here.get(place["line"])
                    # A doc_id may be repeated with another text.
                    if piece is not None and xxhash.xxh3_128_digest(piece) == place["digest"]:
                        ids.append(place["id"]), texts.append(piece)
            sizes, maps = shingle_maps(texts, how)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(sizes), *[pa.array(c) for c in maps.T]],
                                             ["id", "piece", "size", *columns])

    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("line", "digest", "id")).alias("places"))
    return docs.select("doc_id", "text").join(places, "doc_id").select("text", "places").mapInArrow(
        run, ", ".join(["id long, piece string, size long", *[f"{c} long" for c in columns]]))


def _alike(pairs: DataFrame, texts: DataFrame, how: Resemblance) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles: Callable[[str], frozenset] = lru_cache(256)(how.shingles)
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                one, other = shingles(x.as_py()), shingles(y.as_py())
                both = len(one & other)
                keep.append(both >= how.similarity * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (texts.select(F.col("id").alias(i), F.col("piece").alias(t)) for i, t in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, how: Resemblance, spans: bool = False) -> DataFrame:
    """Every piece that repeats an earlier one, exactly or nearly, within or across documents.

    Returns ``doc_id, line, kept_doc_id, kept_line, group_size``: the piece to remove and the one that
    stays, the first by doc_id and line of its component.  ``group_size`` counts the component's pieces.
    With ``spans`` also ``start, end, kept_start, kept_end``: where the two lines lie in their texts, in characters.
    Null, empty and blank texts have no pieces; rows without a doc_id are ignored, since
    their pieces could not be named; repeated rows count as one.  Other columns are ignored.
    """
    place = ["doc_id", "line", *(["start", "end"] if spans else [])]
    rows = written(_signed(docs, how, spans).withColumn("leaf", leaf("doc_id", "line")), "pieces")
    distinct = written(rows.groupBy("digest").agg(F.count("*").alias("copies"), F.min(F.struct(*place)).alias("first"),
                                                  F.first("bands").alias("bands"), held_leaves())
                       .withColumn("leaves", leaves_in("held")).drop("held")
                       .withColumn("id", F.monotonically_increasing_id()), "distinct_pieces")
    bucket = Window.partitionBy("band").orderBy(F.desc("copies"), "id")
    met = (distinct.select("id", F.col("copies").cast("int").alias("copies"), F.explode("bands").alias("band"))
           .withColumn("hub", F.first("id").over(bucket)).where("id != hub").select("band", "hub", "id"))
    met = written(met, "buckets")
    named = met.select("id").union(met.select("hub")).distinct()
    texts = written(_texts(docs, distinct.join(named, "id").select("id", "digest", "first.*"), how), "piece_texts")
    words = [f"map_{k}" for k in range(MAP_WORDS)]

    def mapped(rows: DataFrame, role: str) -> DataFrame:
        return rows.join(texts.select(F.col("id").alias(role), F.struct("size", *words).alias(f"{role}_map")), role)

    def may_match(one: str, other: str):
        apart = sum(F.bit_count(F.col(f"{one}.{w}").bitwiseXOR(F.col(f"{other}.{w}"))) for w in words)
        # The small addition is for rounding.
        return apart <= how.most_different * (F.col(f"{one}.size") + F.col(f"{other}.size")) + 1e-6

    hubs = mapped(mapped(met.select("hub", "id").distinct(), "hub"), "id").where(may_match("hub_map", "id_map"))
    with_hub = written(_alike(hubs.select(F.col("hub").alias("a"), F.col("id").alias("b")), texts, how), "hub_links")

    # Pieces that the hubs of any buckets connect need no comparison with one another, so in each
    # bucket only those outside the hub's group still meet the rest.
    near_hub = connected_components(with_hub, "a", "b")

    def grouped(pairs: DataFrame, role: str) -> DataFrame:
        group = near_hub.select(F.col("node").alias(role), F.col("component").alias(f"{role}_group"))
        return pairs.join(group, role, "left").withColumn(f"{role}_group", F.coalesce(f"{role}_group", role))

    members = written(grouped(grouped(met, "hub"), "id"), "bucket_groups")
    outside = members.where("id_group != hub_group").select("band", "id", "id_group")
    other = (members.join(outside.select("band").distinct(), "band", "left_semi")
             .select("band", F.col("id").alias("other"), F.col("id_group").alias("other_group")))
    near = mapped(outside, "id").join(mapped(other, "other"), "band").where((F.col("id_group") != F.col("other_group")) & may_match("id_map", "other_map"))
    rest = near.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    links = with_hub.unionByName(_alike(rest, texts, how))

    groups = connected_components(links, "a", "b")
    labelled = (distinct.select("id", "digest", "copies", "first", "leaves").join(groups, distinct["id"] == groups["node"], "left")
                .withColumn("component", F.coalesce("component", "id")).select("digest", "copies", "first", "leaves", "component"))
    totals = (labelled.groupBy("component").agg(F.sum("copies").alias("group_size"), F.min("first").alias("kept"))
              .where("group_size > 1"))
    verdicts = labelled.join(totals, "component").select("digest", "leaves", "kept", "group_size")
    return (join_by_leaf(rows.select(*place, "digest", "leaf"), verdicts, ["digest"])
            .where(F.struct(*place) != F.col("kept"))
            .select(*place, *[F.col(f"kept.{c}").alias(f"kept_{c}") for c in place], "group_size"))


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the lines named by ``removed`` (doc_id, line) taken out of ``text``; all else is unchanged."""
    key, gone = unused("of_doc", docs), unused("gone_lines", docs)
    lines = removed.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("line").alias(gone))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(lines, docs["doc_id"] == lines[key], "left").withColumn("text", text).select(*docs.columns)
