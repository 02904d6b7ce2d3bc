"""Reading the input tables and publishing result tables.

Result tables are versioned folders: every publish writes a new
``version=<run stamp>`` folder under the table's location and readers take the
newest committed one.  Re-running a job therefore replaces what readers see
(overwrite semantics, no duplicated rows) without deleting earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import join_path, run_stamp

VERSION_PREFIX = "version="


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, join_path(path, "_SUCCESS"))


def publish(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``target``."""
    path = join_path(target, VERSION_PREFIX + run_stamp())
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_version(spark: SparkSession, target: str) -> str | None:
    versions = sorted(n for n in list_children(spark, target) if n.startswith(VERSION_PREFIX))
    for name in reversed(versions):
        path = join_path(target, name)
        if committed(spark, path):
            return path
    return None


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a published table."""
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.format(fmt).load(path)
