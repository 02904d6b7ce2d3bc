"""Session helpers and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Optional setting naming the shared folder for job outputs.  When unset, jobs
# write under the session's checkpoint folder (spark.checkpoint.dir).
OUTPUT_DIR_CONF = "spark.revlens.output.dir"


def local_session(app_name: str = "revlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must be configured (``spark.checkpoint.dir``), since a
    machine-local folder is not visible to other executors.
    """
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="revlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return ensure_checkpoint_dir(spark).rstrip("/") + "/revlens-output"


def run_stamp() -> str:
    """A sortable, unique name for one run: UTC time plus a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared output root."""
    return f"{output_root(spark)}/{job}/run={run_stamp()}"


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts if p)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_exists(path: str) -> bool:
    return os.path.exists(path.replace("file://", "", 1))
