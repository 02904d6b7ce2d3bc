"""Relational databases over JDBC: partitioned reads and whole-table writes.

A read is split into ``num_partitions`` range scans on a numeric column so
every executor pulls its own slice; without bounds the read is one task.
Writes replace or extend a table in one job and raise if it fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict, column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
              fetch_size: int = 10_000) -> DataFrame:
    """Read ``table``; with ``column``/``lower``/``upper`` it is read as parallel range scans."""
    props = {"fetchsize": str(fetch_size), **properties}
    if column is not None and lower is not None and upper is not None and num_partitions > 1:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def union_tables(spark: SparkSession, url: str, tables: list[str], properties: dict) -> DataFrame:
    """UNION ALL of same-shaped tables with a ``source_table`` column; a table that can't be read fails the job."""
    frames = [jdbc_scan(spark, url, name, properties).withColumn("source_table", F.lit(name)) for name in tables]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict, mode: str = "overwrite",
               batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table`` (overwrite by default, so a rerun adds no duplicates)."""
    df.write.jdbc(url, table, mode=mode, properties={"batchsize": str(batch_size), **properties})
