"""Status-partitioned Parquet snapshot runs: ``<root>/run=<run_id>/order_status=<value>/``.

Each run is a full copy of the order table. Writing a run overwrites that run's folder only,
so runs under one root never affect each other. Files are few and of even size, also when one status
holds a third of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.contract import ORDER_COLUMNS, ORDER_SCHEMA

RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"


def default_run_id(now: datetime | None = None) -> str:
    """The UTC start time as ``yyyyMMdd'T'HHmmss'Z'``."""
    return (now or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime(RUN_ID_FORMAT)


def run_path(root: str, run_id: str) -> str:
    """``<root>/run=<run_id>``, with trailing slashes of the root removed."""
    return f"{root.rstrip('/')}/run={run_id}"


def write_snapshot(
    df: DataFrame,
    root: str,
    run_id: str | None = None,
    partition_by: str = "order_status",
    observation: Observation | None = None,
    metrics: Sequence[Column] = (),
) -> str:
    """Writes ``df`` as Snappy Parquet to one run, one folder per value of ``partition_by``.

    NULL and empty-string values go to the default NULL folder. Returns the run's path.

    Rows are first spread by ``partition_by`` with Spark's REBALANCE hint: adaptive execution splits a
    large status over several tasks and merges small ones, so the number of files follows the data's
    size. ``observation`` collects ``metrics`` from the rows as the writing tasks receive them. Only
    tasks that succeed count there, so a repeated stage before them changes nothing.
    """
    path = run_path(root, run_id or default_run_id())
    rows = df.hint("rebalance", partition_by)
    if observation is not None:
        rows = rows.observe(observation, *metrics)
    rows.write.mode("overwrite").option("compression", "snappy").partitionBy(partition_by).parquet(path)
    return path


def read_snapshot(
    spark: SparkSession,
    path: str,
    schema: T.StructType = ORDER_SCHEMA,
    columns: tuple[str, ...] = ORDER_COLUMNS,
) -> DataFrame:
    """Reads one run back with the declared schema, the partition column restored in place.

    With the schema given, partition values keep their declared type (``'01'`` stays text) and
    a run written from no rows reads as zero rows. Only the given run is read.
    """
    return spark.read.schema(schema).parquet(path).select(*columns)


def snapshot_row_count(spark: SparkSession, path: str) -> int:
    """Number of rows in one run, read back from storage."""
    return read_snapshot(spark, path).select(F.lit(1)).count()
