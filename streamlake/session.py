"""Session settings the jobs depend on, and where jobs keep their working files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL options every job here relies on: UTC for all instants, last duplicate
# JSON member wins, and adaptive execution for runtime skew and broadcast choices.
REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Set the SQL options the jobs depend on; a supplied session may lack them."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage; it is never replaced.
    Only a local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job working files")
        root = tempfile.mkdtemp(prefix="streamlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """The path of a new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/streamlake/{job}/{uuid.uuid4().hex}"
