"""Exact deduplication by a tree-merge of sorted digest runs.

Every document becomes one entry of a digest run on one of 64 leaves.  In each
round eight neighbouring runs are merged into one, entries of equal texts
becoming one entry that retains the surviving row, so a text that a third of
the corpus repeats meets at most eight entries per merge.  The survivor is
carried as a struct, which Spark merges by sorting: each task sorts its entries
into a run and each exchange merges runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import LEAVES, leaf, unused, written

FAN_IN = 8
# What must agree before two entries count as one text: SHA-256, verified by length and a second hash.
PROOF = ["text_sha256", "n_bytes", "check"]


def exact_groups(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical; a null text counts as empty.  Of equal
    texts the row with the largest (or ``keep="smallest"``) doc_id stays, a null
    doc_id only if there is no other.  Of repeated rows with one doc_id exactly one is
    kept.  Columns other than doc_id and text are ignored.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"),
                               F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("check"))
                   .withColumn("row", F.monotonically_increasing_id())
                   .withColumn("leaf", leaf("doc_id", "row")), "digests")
    best = F.max if keep == "largest" else F.min
    # In ascending order null comes first; the flag keeps it last for either choice.
    known = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    runs = rows.select(*PROOF, F.col("leaf").alias("run"), F.struct(known.alias("known"), "doc_id", "row").alias("stays"),
                       F.lit(1).cast("long").alias("size"), F.expr("shiftleft(1L, leaf)").alias("seen"))
    width = LEAVES
    while width > 1:
        width //= FAN_IN
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")).groupBy("run", *PROOF)
                .agg(best("stays").alias("stays"), F.sum("size").alias("size"), F.bit_or("seen").alias("seen")))
    # Only texts that occur more than once have a verdict to carry back, to the leaves that hold them.
    copies = runs.where("size > 1").select(*PROOF, "stays", "size", F.explode(F.expr(
        f"filter(sequence(0, {LEAVES - 1}), i -> getbit(seen, i) = 1)")).alias("leaf"))
    joined = rows.join(copies, [*PROOF, "leaf"], "left")
    alone = F.col("size").isNull()
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("stays.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the largest doc_id, and all its columns.

    A null text counts as empty.
    """
    key, text = unused("copy_id", docs), unused("copy_text", docs)
    # Rows repeated under the surviving doc_id cannot be told apart by it: of those, any one stays.
    gone = (exact_groups(docs).where("not kept and not doc_id <=> keep_id")
            .select(F.col("doc_id").alias(key), F.col("text_sha256").alias("sha")).distinct())
    rows = docs.withColumn(text, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    left = rows.join(gone, rows["doc_id"].eqNullSafe(gone[key]) & (rows[text] == gone["sha"]), "left_anti")
    return left.dropDuplicates(["doc_id", text]).select(*docs.columns)
