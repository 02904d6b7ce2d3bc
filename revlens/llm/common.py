"""Helpers shared by the corpus operators: written intermediate tables and joins that survive hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import new_run_dir
from revlens.sources.tables import remove_folder

# A group's rows are spread over this many leaves by row, so that one group holding
# a third of a table still meets its group-level result in many tasks.
LEAVES = 64
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written once as Parquet in the shared folder, or in ``folder``, and read back.

    This cuts lineage: a lost executor costs a re-read, not a recomputation.  The shuffle files
    of the write are of no more use then, and Spark is told to remove them at its end.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else new_run_dir(spark, f"scratch/{name}")
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``written`` for tables that are needed only inside the ``with`` block; their new folder is removed at its end."""
    folder = new_run_dir(spark, "scratch/steps")
    try:
        yield lambda df, name: written(df, name, folder)
    finally:
        remove_folder(spark, folder)


def leaf(*ids: Column | str) -> Column:
    """The leaf (0 to LEAVES - 1) of a row, from its own identifiers only."""
    return F.pmod(F.xxhash64(*ids), F.lit(LEAVES)).cast("int")


def held_leaves() -> Column:
    """Aggregate ``held``: the leaves of a group's rows as the bits of one number."""
    return F.bit_or(F.expr("shiftleft(1L, leaf)")).alias("held")


def leaves_in(held: str) -> Column:
    """The array of leaves that the bits of ``held`` stand for."""
    return F.filter(F.sequence(F.lit(0), F.lit(LEAVES - 1)), lambda i: F.getbit(held, i) == 1)


def join_by_leaf(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join group results to member rows on ``keys`` without a hot key.

    ``rows`` has a column ``leaf``; ``groups`` has one row per key and an array
    ``leaves`` of the leaves in which the key occurs.  Each group is repeated
    once per leaf (LEAVES times at most, and never more often than it has rows),
    and its members meet it there.
    """
    spread = groups.withColumn("leaf", F.explode("leaves")).drop("leaves")
    return rows.join(spread, [*keys, "leaf"], how).drop("leaf")


def unused(name: str, *tables: DataFrame) -> str:
    """``name``, with underscores in front until no column of the tables has it."""
    taken = {c.lower() for t in tables for c in t.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
