"""Tables kept current in hash buckets: an update rewrites only the buckets it touches.

A row belongs to the bucket of its key.  Every update writes new files for the
touched buckets and then publishes a list of the current files, so readers see
either the old state or the new one.  The list names the last batch that is in
the table; a replayed batch is recognised by it and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.session import run_stamp
from revlens.sources.tables import latest_version, list_children, publish

# Buckets of a new table.  Each is one file; choose more for tables beyond some ten million rows.
BUCKETS = 64
_FILES = "bucket int, path string, batch bigint"


class BucketTable:
    """A table under ``root`` with the columns ``schema``, bucketed by ``keys``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, buckets: int = BUCKETS):
        self.spark, self.root, self.keys, self.schema, self.buckets = spark, root, keys, schema, buckets
        self._read_from, self._list = None, []

    def _files(self) -> list:
        path = latest_version(self.spark, f"{self.root}/files")
        if path != self._read_from:
            self._list = self.spark.read.schema(_FILES).parquet(path).collect()
            self._read_from = path
        return self._list

    def last_batch(self) -> int | None:
        """The last batch in the table, None before the first."""
        return max((r["batch"] for r in self._files()), default=None)

    def lacks(self, batch: int) -> bool:
        """Whether the table still has to take in ``batch``."""
        last = self.last_batch()
        return last is None or last < batch

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``, at most as many as the table has; none, without a look at ``rows``, while it is empty."""
        if not any(r["path"] for r in self._files()):
            return []
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets only; no other file is opened."""
        return self._rows([r["path"] for r in self._files() if r["path"] and (buckets is None or r["bucket"] in buckets)])

    def rewritten(self, batch: int) -> DataFrame:
        """The current rows of the buckets that ``batch`` was the last to write."""
        return self._rows([r["path"] for r in self._files() if r["path"] and r["batch"] == batch])

    def _rows(self, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        # Known to be empty when a query is planned, so that joins with it cost nothing.
        columns = [F.lit(None).cast(c.dataType).alias(c.name) for c in StructType.fromDDL(self.schema)]
        return self.spark.range(1).where(F.lit(False)).select(*columns)

    def replace(self, rows: DataFrame, buckets: list[int], batch: int) -> None:
        """Make ``rows`` the whole content of ``buckets``, as the result of ``batch``."""
        folder = f"{self.root}/data/batch={batch}/attempt={run_stamp()}"
        # One task and one file per bucket.
        rows.withColumn("bucket", self.bucket()).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = {int(n.split("=")[1]) for n in list_children(self.spark, folder) if n.startswith("bucket=")}
        files = [(r["bucket"], r["path"], r["batch"]) for r in self._files() if r["path"] and r["bucket"] not in buckets]
        files += [(b, f"{folder}/bucket={b}", batch) for b in sorted(written)]
        # The first row names the batch even while the table is empty.
        publish(self.spark.createDataFrame([(-1, None, batch), *files], _FILES).coalesce(1), f"{self.root}/files")

    def add(self, changes: DataFrame, value: str, batch: int) -> None:
        """Add the signed ``value`` of each change to the row that agrees in all other columns; rows at zero are dropped."""
        buckets = self.touched(changes)
        others = [c for c in changes.columns if c != value]
        totals = self.read(buckets).unionByName(changes).groupBy(*others).agg(F.sum(value).alias(value)).where(F.col(value) != 0)
        self.replace(totals, buckets, batch)
