"""Streaming upserts of the change feed into the order table, and live status counts.

Both jobs read the feed as a file stream and keep a log of changes: every micro-batch appends the latest
change of each order it holds. Which change of an order counts is settled when the log is read (the one
with the largest ``lsn``), so late and redelivered changes need no special care, no state sits in memory,
and a batch costs what its own changes cost, however large the order table is.

A batch writes to a folder named by its id. Replayed after a failure, it overwrites its own output.
``compact_log`` folds the log into one change per order; readers then skip the batches it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.contract import CHANGE_SCHEMA, IMAGE_COLUMNS, OP_DELETE
from orderlake.operators.changes import apply_changes, latest_changes
from orderlake.sources.tables import read_if_present

# Batches between automatic compactions of a log.
COMPACT_EVERY = 100

# For reading a feed that has gathered: a batch costs several jobs however small it is, so it should not be.
GATHERED_BYTES = 256 << 20

_LOG_COLUMNS = ("order_id", "lsn", "change_id", "op", *IMAGE_COLUMNS)
_LOG_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHANGE_SCHEMA.fields if f.name in _LOG_COLUMNS)


def read_change_stream(spark: SparkSession, feed: str, files_per_trigger: int = 1, bytes_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``feed``, a folder of Parquet files or a single one, as a stream.

    A batch takes ``files_per_trigger`` files or, if given, as many as have ``bytes_per_trigger`` together.

    File streams only take a folder or a pattern. The last letter, put in brackets, makes the path a
    pattern that fits both.
    """
    path = feed.rstrip("/")
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(CHANGE_SCHEMA).option(*limit)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def log_changes(
    changes: DataFrame,
    root: str,
    carry: tuple[str, ...] = IMAGE_COLUMNS,
    available_now: bool = True,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Starts the stream that appends each batch's latest change per order to the log under ``root``.

    ``carry`` names the columns of the row image to keep. Every ``compact_every`` batches the log is
    compacted (None turns that off). The checkpoint lies beside the log.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_changes(batch, carry).write.mode("overwrite").parquet(f"{root}/log/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_log(batch.sparkSession, root, carry)

    writer = changes.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def last_compaction(spark: SparkSession, root: str) -> int | None:
    """The last batch id that a committed compaction covers, if there is any."""
    commits = read_if_present(spark, f"{root}/compacted/commits", "through bigint")
    return None if commits is None else commits.agg(F.max("through")).first()[0]


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The latest compaction and all batches after it; columns not carried are null."""
    through = last_compaction(spark, root)
    batches = read_if_present(spark, f"{root}/log", f"{_LOG_SCHEMA}, batch_id bigint")
    if batches is None:
        return spark.createDataFrame([], _LOG_SCHEMA)
    if through is None:
        return batches.drop("batch_id")
    compacted = spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/compacted/through={through}")
    return compacted.unionByName(batches.where(F.col("batch_id") > through).drop("batch_id"))


def compact_log(spark: SparkSession, root: str, carry: tuple[str, ...] = IMAGE_COLUMNS) -> int | None:
    """Folds all batches written so far into one change per order; the last batch id, None if none.

    A commit record written after the result makes it visible, so a compaction stopped half way is
    never read. Batches that a running stream adds meanwhile are left alone.
    """
    batches = read_if_present(spark, f"{root}/log", f"{_LOG_SCHEMA}, batch_id bigint")
    newest = None if batches is None else batches.agg(F.max("batch_id")).first()[0]
    done = last_compaction(spark, root)
    if newest is None or (done is not None and done >= newest):
        return done
    since = batches.where((F.col("batch_id") <= newest) & (F.col("batch_id") > (-1 if done is None else done))).drop("batch_id")
    if done is not None:
        since = since.unionByName(spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/compacted/through={done}"))
    latest_changes(since, carry).write.mode("overwrite").parquet(f"{root}/compacted/through={newest}")
    commit = spark.createDataFrame([(newest,)], "through bigint").coalesce(1)
    commit.write.mode("overwrite").parquet(f"{root}/compacted/commits/commit={newest}")
    return newest


def current_orders(base: DataFrame, root: str) -> DataFrame:
    """The order table with the logged changes merged in."""
    return apply_changes(base, read_log(base.sparkSession, root))


def live_status_counts(base: DataFrame, root: str) -> DataFrame:
    """Current orders per status, largest first; needs only ``order_status`` in the log.

    Orders the log names count with their latest status, all others with that of the order table.
    """
    latest = latest_changes(read_log(base.sparkSession, root), ["order_status"])
    untouched = base.select("order_id", "order_status").join(latest.select("order_id"), "order_id", "left_anti")
    live = untouched.unionByName(latest.where(F.col("op") != OP_DELETE).select("order_id", "order_status"))
    counts = live.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_last("order_status"))
