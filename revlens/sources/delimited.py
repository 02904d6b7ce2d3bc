"""Delimited text files (pipe or comma separated, UTF-8, with a header).

Fields holding the separator, quotes or newlines are quoted and quotes are
doubled, so text round-trips exactly.  An empty string is written as ``""``
and NULL as a lone NUL character, so the two stay apart and a NULL in a
one-column file never becomes a blank (skipped) line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The NULL marker: a field holding a lone NUL character.  Unquoted empty
# fields also read as NULL; quoted empty fields read as ''.
_NULL_MARKER = "\u0000"

LABELLED_EXPORT_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("car_name", StringType()),
    StructField("content", StringType()),
    StructField("like_count", StringType()),
    StructField("sub_comment_count", StringType()),
    StructField("sentiment_analysis_results", StringType()),
])


def _options(sep: str) -> dict:
    return {"header": True, "sep": sep, "quote": '"', "escape": '"', "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_delimited(df: DataFrame, path: str, sep: str = "|", single_file: bool = False) -> str:
    """Write ``df`` as delimited text with a header into the new folder ``path``.

    For a single file only the finished rows meet in one task; the work before that stays spread.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").options(nullValue=_NULL_MARKER, **_options(sep)).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> DataFrame:
    """Read delimited text with an explicit schema; quoted fields may span lines."""
    return spark.read.schema(schema).options(multiLine=True, nullValue=_NULL_MARKER, **_options(sep)).csv(path)


def header_columns(spark: SparkSession, path: str, sep: str = "|") -> list[str]:
    """Column names from the header line (the first line of the first file)."""
    first = spark.read.text(path).limit(1).collect()
    return [c.strip().strip('"') for c in first[0]["value"].split(sep)] if first else []


def read_labelled_export(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read a hand-labelled export with the explicit export schema.

    Columns may come in any order, and unknown ones are left out.  A file
    without the label column gets one filled with NULL; an empty label field
    reads as NULL.
    """
    present = header_columns(spark, path, sep)
    known = {f.name: f for f in LABELLED_EXPORT_SCHEMA.fields}
    schema = StructType([known.get(name, StructField(name, StringType())) for name in present])
    df = read_delimited(spark, path, schema, sep)
    for f in LABELLED_EXPORT_SCHEMA.fields:
        if f.name not in present:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    df = df.withColumn("sentiment_analysis_results",
                       F.when(F.col("sentiment_analysis_results") != "", F.col("sentiment_analysis_results")))
    return df.select(*LABELLED_EXPORT_SCHEMA.fieldNames())


def table_checksum(df: DataFrame) -> tuple[int, int]:
    """Row count and a sum of row hashes, the same for any order of the rows.  A null hashes unlike an empty text."""
    parts = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    rows, total = df.agg(F.count("*"), F.sum(F.xxhash64(*parts).cast("decimal(38,0)"))).first()
    return rows, int(total or 0)


def write_verified(df: DataFrame, path: str, schema: StructType | None = None, sep: str = "|") -> int:
    """Write delimited text, read it back and fail unless all rows are the same; returns their number."""
    expected = table_checksum(df)
    write_delimited(df, path, sep)
    back = read_delimited(df.sparkSession, path, schema or df.schema, sep)
    got = table_checksum(back.select(*[F.col(f.name).cast(f.dataType) for f in df.schema]))
    if got[0] != expected[0]:
        raise IOError(f"{path}: wrote {expected[0]} rows but read back {got[0]}")
    if got != expected:
        raise IOError(f"{path}: {got[0]} rows were read back, but not all as they were written")
    return got[0]
