"""Session settings the jobs rely on, and the shared folder for their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All order times are UTC; pin the session time zone so dates and text forms agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs (``spark.checkpoint.dir``).

    On a cluster this setting names storage every executor can reach, and it must be set. Only
    a local session without it gets a fresh local folder. The folder is also registered with
    the Spark context when the context has none, so ``DataFrame.checkpoint`` can use it.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage every executor can reach")
        configured = tempfile.mkdtemp(prefix="orderlake-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
