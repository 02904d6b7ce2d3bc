"""Small JSON reports and configs (metrics, statistics, the threshold config).

Reports are a handful of numbers, so they are written as one JSON document
through the cluster file system (any Hadoop path), never through a local file.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from revlens.constants import DEFAULT_THRESHOLD
from revlens.sources.tables import _fs, path_exists


def write_json_report(spark: SparkSession, report: dict, path: str) -> str:
    """Write ``report`` as a pretty-printed UTF-8 JSON file at ``path`` (must not exist)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        data = json.dumps(report, ensure_ascii=False, indent=2, default=str).encode("utf-8")
        out.write(bytearray(data))
    finally:
        out.close()
    return path


def read_json_report(spark: SparkSession, path: str) -> dict:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def load_threshold(spark: SparkSession, path: str | None, default: float = DEFAULT_THRESHOLD) -> float:
    """``best_threshold`` from a threshold config, or ``default`` when the file or key is missing."""
    if not path or not path_exists(spark, path):
        return default
    value = read_json_report(spark, path).get("best_threshold")
    return float(value) if value is not None else default
