"""Even shards through fixed virtual slots.

Records are hashed into a fixed number of slots that never changes.  A small
map, kept in versions, says which shard holds each slot.  Rebalancing reads the
bytes per slot, moves some slots and writes the next version; a record changes
its shard only if its slot moved.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import written
from revlens.sources.tables import latest_version, publish, read_published

SLOTS = 8192
# Bytes that a record takes in a shard beside its text.
RECORD_OVERHEAD = 16
# Share by which an edit of the map must lower the sum of squared loads.
LEAST_GAIN = 1e-6


def virtual_slot(*key: Column | str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def _unevenness(slots: dict[int, int], load: dict[int, int]) -> int:
    totals = defaultdict(int)
    for slot, shard in slots.items():
        totals[shard] += load.get(slot, 0)
    return sum(n * n for n in totals.values())


def rebalance(current: dict[int, int], load: dict[int, int], shards: int) -> dict[int, int]:
    """The slot map edited so that shards 0 to ``shards - 1`` carry near equal loads.

    Shards above the mean release their largest slots that still leave them above it;
    slots of shards that no longer exist are released too.  Released slots go,
    largest first, to the least loaded shard.  The map stays as it is unless the edit
    evens the loads noticeably (their sum of squares).
    """
    edited, held = dict(current), {s: [] for s in range(shards)}
    released = []
    for slot in sorted(current, key=lambda s: (-load.get(s, 0), s)):
        held[current[slot]].append(slot) if current[slot] in held else released.append(slot)
    mean = sum(load.get(s, 0) for s in current) / shards
    heap = []
    for shard, slots in held.items():
        total = sum(load.get(s, 0) for s in slots)
        for slot in slots:
            if 0 < load.get(slot, 0) <= total - mean:
                released.append(slot)
                total -= load[slot]
        heap.append((total, shard))
    heapq.heapify(heap)
    for slot in sorted(released, key=lambda s: (-load.get(s, 0), s)):
        total, shard = heap[0]
        edited[slot] = shard
        heapq.heapreplace(heap, (total + load.get(slot, 0), shard))
    valid = all(shard in held for shard in current.values())
    return edited if not valid or _unevenness(edited, load) < (1 - LEAST_GAIN) * _unevenness(current, load) else current


def current_map(spark: SparkSession, folder: str, shards: int, slots: int = SLOTS) -> dict[int, int]:
    """The newest stored map, or slots dealt round the shards if there is none yet."""
    if latest_version(spark, folder) is None:
        return {slot: slot % shards for slot in range(slots)}
    return {r["virtual_slot"]: r["shard"] for r in read_published(spark, folder).collect()}


def shard_documents(docs: DataFrame, shards: int, map_folder: str, slots: int = SLOTS) -> DataFrame:
    """Put each document into a shard and store the map that says where its slot lies.

    Returns ``doc_id, size, text_crc32, virtual_slot, shard, place``: places count from 0
    without gaps in every shard.  Sizes are UTF-8 bytes of the text plus 16; a null text has
    none.  Documents with equal texts are dealt by their own ids, so no group outgrows a shard;
    rows without an id are dealt by text.  Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    crc = F.crc32(text)
    rows = written(docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"), crc.alias("text_crc32"))
                   .withColumn("virtual_slot", virtual_slot(F.coalesce("doc_id", "text_crc32"), slots=slots))
                   .withColumn("row", F.monotonically_increasing_id()), "sized")
    # One row per slot, whatever the size of the table.
    loads = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    size, count = ({r["virtual_slot"]: r[c] for r in loads} for c in ("bytes", "rows"))
    edited = rebalance(current_map(spark, map_folder, shards, slots), size, shards)
    filled, entries = dict.fromkeys(range(shards), 0), []
    for slot, shard in sorted(edited.items()):
        entries.append((slot, shard, size.get(slot, 0), filled[shard]))
        filled[shard] += count.get(slot, 0)
    layout = spark.createDataFrame(entries, "virtual_slot int, shard int, bytes long, first_place long").coalesce(1)
    publish(layout, map_folder)
    # Ranks are taken within a slot, a small and even share of the table, and shifted by the slots before it.
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "row")) - 1
    return rows.withColumn("rank", rank).join(F.broadcast(layout.drop("bytes")), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first_place") + F.col("rank")).alias("place"))

