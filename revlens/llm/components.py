"""Connected components of a large graph by alternating star contractions.

Every round hangs each node's larger neighbours under the smallest node it
knows (large star), then does the same with its smaller neighbours (small
star).  The number of edges never grows and the graph ends as one star per
component, centred on its smallest node, after a number of rounds logarithmic
in the longest path.  Every round is an aggregation with partial sums and an
ordinary join, so hubs are combined map-side or split by adaptive execution,
and its result is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import written


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
                   F.struct(F.col("low").alias("node"), F.col("high").alias("other")))
    both = edges.select(F.inline(ends))
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    return (both.where("other > node").join(lowest, "node")
            .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = edges.join(lowest, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another one; the component is its smallest node.

    Edges may repeat, come in either direction, loop or hold nulls (the last two are ignored).
    """
    edges = written(edges.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    before, now = None, _signature(edges)
    while now != before and now[0]:
        edges = written(_small_star(_large_star(edges)), "edges")
        before, now = now, _signature(edges)
    centres = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(centres)
