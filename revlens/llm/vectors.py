"""Near-equal embeddings by randomised-rotation binary codes.

Every vector is rotated at random and keeps one bit per coordinate, with a correction factor: how much of the vector its
code holds.  From the codes of one side and the rotated vectors of the other, inner products are estimated without
bias and with a known error.  Only pairs that the error leaves open are recomputed in double precision.

Which vectors are worth comparing is found in steps that stay in proportion to the table:

1. Equal vectors are collapsed.
2. Buckets: in each of several rotations a vector's largest coordinates (places and signs) are its key.
   There are as many rotations as a pair at the wanted similarity needs to share a bucket almost surely.
3. In small buckets pairs with close codes are joined; in larger ones, which only large families of near copies fill,
   every member is tied to the first.  The connected groups that result hold all links.
4. In each group, vectors within half the allowed angle of the group's first are all linked to one another and only
   counted.  The others are compared with the whole group in blocks; counts leave a task, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import join_by_leaf, leaf, written
from revlens.llm.components import connected_components

SIMILARITY = 0.95
# Share of pairs just at the similarity that meet in a bucket; closer pairs meet more surely.
RECALL = 0.995
# Bits in a code at least: short vectors are rotated several times.
CODE_BITS = 128
# Standard errors allowed for an estimate.
ERRORS = 5.0
# Members of a bucket that are compared pair by pair.
SMALL_BUCKET = 32
# Vectors of each side compared in one task.
BLOCK = 2048
# Vectors encoded at once.
ENCODE = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; very large and very small components are scaled first, so squares stay finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def rotations(size: int, count: int, purpose: int) -> np.ndarray:
    """``count`` random rotations side by side: (size, count * size)."""
    rng = np.random.default_rng([size, purpose])
    return np.concatenate([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(count)], axis=1)


def largest_places(rotated: np.ndarray, places: int) -> np.ndarray:
    """The places of each row's largest coordinates with their signs, in order, as one number."""
    size = rotated.shape[1]
    top = np.sort(np.argpartition(-np.abs(rotated), places - 1, axis=1)[:, :places], axis=1)
    signs = np.take_along_axis(rotated, top, axis=1) > 0
    key = np.zeros(len(rotated), dtype=np.int64)
    for digit in (2 * top + signs).T:
        key = key * (2 * size + 1) + digit
    return key


@lru_cache(maxsize=64)
def bucket_plan(size: int, rows: int, similarity: float) -> tuple[int, int]:
    """How many largest coordinates make a key, and how many rotations have one.

    Keys grow with the table, so that unrelated vectors rarely share one.  The chance that a pair at
    the wanted similarity shares a key is measured on random pairs.
    """
    places = next((k for k in range(1, min(size, 8)) if comb(size, k) * 2**k >= 4 * rows), min(size, 8))
    if size == 1:
        return 1, 1
    rng = np.random.default_rng(size)
    one, other = unit(rng.normal(size=(20_000, size))), rng.normal(size=(20_000, size))
    other = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    near = similarity * one + np.sqrt(1 - similarity**2) * other
    met = max(float((largest_places(one, places) == largest_places(near, places)).mean()), 0.005)
    return places, (1 if met >= RECALL else int(np.ceil(np.log(1 - RECALL) / np.log(1 - met))))


def rotate(units: np.ndarray) -> np.ndarray:
    """The vectors under all rotations of the code, at length one as a whole."""
    count = -(-CODE_BITS // units.shape[1])
    return units @ rotations(units.shape[1], count, 0) / np.sqrt(count)


def binary_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits of every vector, packed into 64-bit words, and its correction factor."""
    rotated = rotate(units)
    bits = np.packbits(rotated > 0, axis=1)
    words = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.int64)
    return words, np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])


def possible_links(queries: np.ndarray, words: np.ndarray, factors: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of a query (unit vector) and a code may reach the similarity, by the estimates and their error."""
    rotated = rotate(queries).astype(np.float32)
    size = rotated.shape[1]
    signs = np.unpackbits(words.view(np.uint8), axis=1)[:, :size].astype(np.float32) * 2 - 1
    estimate = rotated @ signs.T / (np.sqrt(size) * factors).astype(np.float32)
    error = np.sqrt((1 - factors**2).clip(0) / factors**2 * (1 - similarity**2) / max(size - 1, 1))
    return estimate >= (similarity - ERRORS * error - 1e-5).astype(np.float32)


def _by_length(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and values of the vectors of each length."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == size)
        yield at, column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def comparable() -> Column:
    """Whether a vector can be compared at all: finite components, not all of them zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _encode(vectors: DataFrame, rows: int, similarity: float) -> DataFrame:
    """``vectors (vec_id, first_hash, second_hash, embedding)`` with codes, factors and bucket keys in place of the embedding."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ENCODE):
                batch = whole.slice(start, ENCODE)
                for at, values in _by_length(batch.column("embedding")):
                    size = values.shape[1]
                    units = unit(values)
                    words, factors = binary_codes(units)
                    places, tables = bucket_plan(size, rows, similarity)
                    spun = units @ rotations(size, tables, 1)
                    keys = np.stack([largest_places(spun[:, t * size:(t + 1) * size], places) for t in range(tables)], axis=1)
                    lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1]), pa.int32()), pa.array(x.ravel()))
                             for x in (words, keys)]
                    kept = batch.select(["vec_id", "first_hash", "second_hash"]).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [*kept.columns, pa.array(np.full(len(at), size), pa.int32()), lists[0], pa.array(factors), lists[1]],
                        ["vec_id", "first_hash", "second_hash", "size", "bits", "factor", "keys"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, first_hash long, second_hash long, size int, bits array<long>, factor double, keys array<long>")


def _candidate_groups(distinct: DataFrame, similarity: float) -> DataFrame:
    """``(node, component)``: groups of vectors that hold every pair worth comparing."""
    keys = distinct.select("node", F.posexplode("keys").alias("rotation", "place"), "size").select(
        "node", F.xxhash64("size", "rotation", "place").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members"), F.min("node").alias("first")).where("members > 1")
    met = written(keys.join(shared, "key"), "buckets")
    large = met.where((F.col("members") > SMALL_BUCKET) & (F.col("node") != F.col("first"))).select(F.col("first").alias("a"), F.col("node").alias("b"))
    small = met.where(F.col("members") <= SMALL_BUCKET).join(distinct.select("node", "size", "bits"), "node").select("key", "node", "size", "bits")
    # Bits differ in proportion to the angle; the limit lies several standard errors above the mean of the wanted one.
    apart = F.aggregate(F.zip_with("a.bits", "b.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    share = float(np.arccos(similarity) / np.pi)
    length = F.ceil(F.lit(float(CODE_BITS)) / F.col("a.size")) * F.col("a.size")
    close = apart <= share * length + ERRORS * F.sqrt(share * (1 - share) * length)
    pairs = (small.alias("a").join(small.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & close)
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    return connected_components(pairs.unionByName(large), "a", "b")


def _tight(members: DataFrame, similarity: float) -> DataFrame:
    """``members`` with ``tight``: within half the allowed angle of the group's first vector, so linked to all others that are."""
    limit = np.sqrt((1 + similarity) / 2) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tight = np.zeros(batch.num_rows, dtype=bool)
            lengths = batch.column("embedding").value_lengths().to_numpy(), batch.column("centre").value_lengths().to_numpy()
            for at, values in _by_length(batch.column("embedding")):
                at, values = at[lengths[1][at] == values.shape[1]], values[lengths[1][at] == values.shape[1]]
                if len(at):
                    centre = batch.column("centre").take(pa.array(at)).flatten().to_numpy().astype(np.float64).reshape(values.shape)
                    tight[at] = (unit(values) * unit(centre)).sum(axis=1) >= limit
            rest = batch.drop_columns(["centre"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(tight)], [*rest.schema.names, "tight"])

    kept = [f for f in members.schema if f.name != "centre"]
    return members.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", tight boolean")


def _compare(similarity: float):
    """A function that links the loose vectors of one block to all vectors of another, for ``applyInArrow``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = table.column("embedding").chunk(0)
        node, copies, loose, role = (table.column(c).to_numpy() for c in ("node", "copies", "loose", "role"))
        links = np.zeros(len(node), dtype=np.int64)
        label = node.copy()
        for at, values in _by_length(column):
            units = unit(values)
            words = table.column("bits").chunk(0).take(pa.array(at)).flatten().to_numpy().reshape(len(at), -1)
            factors = table.column("factor").to_numpy()[at]
            left, right = np.flatnonzero(role[at] == 0), np.flatnonzero(role[at] == 1)
            row, col = np.nonzero(possible_links(units[left], words[right], factors[right], similarity))
            row, col = left[row], right[col]
            exact = np.concatenate([(units[row[i:i + 65_536]] * units[col[i:i + 65_536]]).sum(axis=1) for i in range(0, len(row), 65_536)] or [np.zeros(0)])
            good = (exact >= similarity) & (node[at][row] != node[at][col])
            row, col = at[row[good]], at[col[good]]
            np.add.at(links, row, copies[col])
            # Two loose vectors meet twice, once from either side; a tight one is only ever on this side.
            back = ~loose[col]
            np.add.at(links, col[back], copies[row[back]])
            while True:
                before = label.copy()
                np.minimum.at(label, row, before[col])
                np.minimum.at(label, col, label[row])
                if (label == before).all():
                    break
        used = (links > 0) | (label < node)
        return pa.table({"node": node[used], "links": links[used], "label": label[used]})

    return run


def _links(members: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """``(node, links)`` and edges ``(a, b)`` that connect what is linked, from ``members`` of all groups."""
    groups = members.groupBy("component").agg(
        F.count("*").alias("size"), F.count_if(~F.col("tight")).alias("loose_ones"),
        F.sum(F.when(F.col("tight"), F.col("copies"))).alias("tight_copies"), F.collect_set(leaf("node")).alias("leaves"))
    rows = join_by_leaf(members.withColumn("leaf", leaf("node")), groups, ["component"])
    tight = rows.where("tight")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    loose_blocks = F.ceil(F.col("loose_ones") / BLOCK).cast("int")

    def dealt(count: Column) -> Column:
        return F.pmod(F.xxhash64("node"), count).cast("int")

    def side(table: DataFrame, role: int, x: Column, y: Column) -> DataFrame:
        return table.select("component", "node", "copies", "bits", "factor", "embedding", (~F.col("tight")).alias("loose"), F.lit(role).alias("role"),
                            x.alias("x"), y.alias("y"))

    open_groups = rows.where("loose_ones > 0")
    loose = open_groups.where(~F.col("tight")).withColumn("y", F.explode(F.sequence(F.lit(0), blocks - 1)))
    every = open_groups.withColumn("x", F.explode(F.sequence(F.lit(0), loose_blocks - 1)))
    cells = side(loose, 0, dealt(loose_blocks), F.col("y")).unionByName(side(every, 1, F.col("x"), dealt(blocks)))
    compared = written(cells.groupBy("component", "x", "y").applyInArrow(_compare(similarity), "node long, links long, label long"), "links")
    counts = compared.select("node", "links").unionByName(tight.select("node", (F.col("tight_copies") - F.col("copies")).alias("links")))
    edges = compared.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(
        tight.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return counts.groupBy("node").agg(F.sum("links").alias("links")), edges


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors (vec_id, embedding)``.

    ``n_links`` counts the other vectors with a cosine of at least ``similarity``, ``component_id`` is the
    smallest vec_id reachable over such links, and ``kept`` marks it.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, and vectors of different lengths not with each other.  Repeated
    rows are vectors of their own, linked to each other.  Rows without a vec_id take part; if no vector
    of a component has one, component_id is null and none is kept.  Other columns are ignored.
    """
    hashed = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("first_hash"), F.xxhash64(F.lit(1), "embedding").alias("second_hash"))
    able = hashed.where(comparable())
    codes = written(_encode(able, vectors.count(), similarity).withColumn("leaf", leaf("vec_id")), "codes")
    vector = ["first_hash", "second_hash"]
    distinct = written(codes.groupBy(*vector).agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.collect_set("leaf").alias("leaves"),
        *[F.first(c).alias(c) for c in ("size", "bits", "factor", "keys")]).withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")

    groups = _candidate_groups(distinct, similarity)
    wanted = distinct.join(groups, "node").select("node", "component", "copies", "bits", "factor", *vector)
    # Copies of a vector are equal, so any one of them will do.
    found = written(able.drop("vec_id").join(wanted, vector).drop(*vector).dropDuplicates(["node"]), "members")
    centres = found.where("node = component").select("component", F.col("embedding").alias("centre"))
    members = written(_tight(found.join(centres, "component"), similarity), "tight_members")
    counts, edges = _links(members, similarity)

    linked = connected_components(edges, "a", "b")
    labelled = (distinct.select("node", "copies", "first", "leaves", *vector).join(linked, "node", "left").join(counts, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    verdicts = labelled.join(smallest, "component").select(
        *vector, "leaves", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = hashed.where(~comparable()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = join_by_leaf(codes.select("vec_id", *vector, "leaf"), verdicts, vector).select("vec_id", "n_links", "component_id")
    return found.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
