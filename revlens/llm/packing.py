"""Packing documents into fixed-length training sequences by best fit over a length histogram.

Documents are tokenised and cut into pieces of at most one sequence.  How many
pieces there are of each length (at most ``capacity`` numbers, whatever the size
of the corpus) is all the planner sees: it packs counts, not documents, by best
fit, longest first.  The plan gives runs of equal slots, and a piece takes the slot
that its rank among the pieces of its length points to.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import written

CAPACITY = 1024
END_OF_DOCUMENT = 2
# Pieces of one length are ranked in this many parts, so that a frequent length is spread over tasks.
RANK_PARTS = 256
# Texts encoded before their pieces are handed on.
ENCODE_DOCUMENTS = 256

# How byte-level BPE splits text into words before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of texts under a tokenizer file.

    Plain byte-level BPE vocabularies are run by tiktoken, which gives the same ids
    several times faster; other tokenizers, texts that spell a special token, and texts that it
    refuses (a million blanks in a row) go through the tokenizers library.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        self.fast = self._byte_level(spec)

    def _byte_level(self, spec: dict):
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        plain = (model.get("type") == "BPE" and not model.get("dropout") and not model.get("ignore_merges") and not spec.get("normalizer")
                 and split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space"))
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
        order = [model["vocab"].get(m, -1) for m in merged]
        if not plain or order != list(range(256, 256 + len(order))):
            return None
        import tiktoken

        of = _byte_characters()
        ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if self.fast is not None and not any(s in text for s in self.special):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4")
            except ValueError:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all are full but the first."""
    first = length % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's tokens, an end token last, cut to the capacity.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A null text counts as empty and
    gives the end token alone.  ``tokenizer_file`` is read on the executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).ids
        for whole in batches:
            for at in range(0, whole.num_rows, ENCODE_DOCUMENTS):
                batch = whole.slice(at, ENCODE_DOCUMENTS)
                row, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(batch.column("text").to_pylist()):
                    tokens = np.append(encode(text or ""), np.array([end_id], dtype="<u4"))
                    for k, (s, n) in enumerate(cut(len(tokens), capacity)):
                        row.append(i), piece.append(k), start.append(s), length.append(n)
                        ids.append(tokens[s:s + n].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over counts, longest pieces first.

    Returns runs ``(length, first_rank, pieces, first_sequence, per_sequence, offset)``: the
    pieces of a length from ``first_rank`` on fill consecutive sequences, ``per_sequence``
    in each, starting at ``offset``.
    """
    room = defaultdict(list)  # free tokens -> runs (first sequence, sequences)
    plan, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = next((r for r in range(length, capacity) if room.get(r)), capacity)
            per = free // length
            if free == capacity:
                first, sequences = opened, -(-left // per)
                opened += sequences
            else:
                first, sequences = room[free].pop()
            used = min(sequences, -(-left // per))
            if used < sequences:
                room[free].append((first + used, sequences - used))
            pieces = min(left, used * per)
            plan.append((length, rank, pieces, first, per, capacity - free))
            whole, rest = divmod(pieces, per)
            if whole:
                room[free - per * length].append((first, whole))
            if rest:
                room[free - rest * length].append((first + whole, 1))
            rank, left = rank + pieces, left - pieces
    return plan


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies, without gaps or overlaps.

    Needs the columns doc_id, piece and length (1 to ``capacity``) and keeps all others.
    Repeated rows take a slot each.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int")
    rows = written(pieces.withColumn("_part", part), "pieces")
    counts = written(rows.groupBy("length", "_part").agg(F.count("*").alias("n")), "lengths")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_slots(histogram, capacity), "length long, _first long, _pieces long, _sequence long, _per long, _at long")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    ranked = (rows.withColumn("_rank", rank)
              .join(counts.select("length", "_part", before.alias("_before")), ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # The plan has a few thousand rows at most: its size depends on the capacity alone.
    slot = F.broadcast(plan)
    here = (ranked["length"] == slot["length"]) & F.col("_rank").between(F.col("_first"), F.col("_first") + F.col("_pieces") - 1)
    nth = F.col("_rank") - F.col("_first")
    return ranked.join(slot, here).select(
        *[ranked[c] for c in pieces.columns],
        (F.col("_sequence") + F.floor(nth / F.col("_per"))).cast("long").alias("sequence_id"),
        (F.col("_at") + nth % F.col("_per") * ranked["length"]).cast("long").alias("offset"))


def assemble(placed: DataFrame) -> DataFrame:
    """``(sequence_id, ids, doc_ids)``: the token ids of each sequence and the documents in it, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = F.aggregate("parts", F.lit(b""), lambda acc, p: F.concat(acc, p["ids"]))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids")))
