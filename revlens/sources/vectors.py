"""Word vectors in the word2vec text format, read as lines.

Line 1 is the header ``<words> <dims>``; every later line is a word followed by
its values, separated by single spaces.  Malformed lines (a wrong number of
values, values that are not decimal numbers) are dropped, and when a word
repeats the line with the highest line number wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import WHITESPACE_CLASS

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def declared_dimension(lines: DataFrame, line_no_col: str = "line_no", line_col: str = "line") -> int:
    """The vector size declared by the header line (line 1)."""
    header = lines.filter(F.col(line_no_col) == 1).select(line_col).limit(1).collect()
    if not header:
        raise ValueError("word-vector file has no header line")
    return int(header[0][0].split()[1])


def word_vectors(lines: DataFrame, dims: int | None = None, line_no_col: str = "line_no",
                 line_col: str = "line") -> DataFrame:
    """``(word, vector array<float>)``, one row per word, from numbered lines of the file."""
    d = dims if dims is not None else declared_dimension(lines, line_no_col, line_col)
    trimmed = F.regexp_replace(F.col(line_col), f"{WHITESPACE_CLASS}+\\z", "")
    parts = lines.filter(F.col(line_no_col) > 1).select(
        F.col(line_no_col).alias("line_no"), F.split(trimmed, " ").alias("_f"))
    values = F.slice("_f", 2, d + 1)
    parsed = parts.filter(
        (F.size("_f") == d + 1) & F.forall(values, lambda v: v.rlike(DECIMAL_PATTERN))
    ).select(F.col("_f")[0].alias("word"), "line_no", F.transform(values, lambda v: v.cast("float")).alias("vector"))
    return parsed.groupBy("word").agg(F.max_by("vector", "line_no").alias("vector"))


def read_vector_file(spark, path: str, dims: int | None = None) -> DataFrame:
    """Read a word2vec text file with ``read.text``, numbering lines in file order."""
    lines = spark.read.text(path).select(F.col("value").alias("line")).rdd.zipWithIndex().map(
        lambda r: (r[1] + 1, r[0][0])).toDF("line_no long, line string")
    return word_vectors(lines, dims)
