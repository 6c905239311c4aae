"""A current order table on storage that a stream of changes keeps up to date.

The table is cut into buckets of neighbouring order ids. A batch adds its changes to the buckets they belong
to, without reading what lies there. Only when a bucket's added changes have grown to a good part of it is it
rewritten with them merged in. So a change costs the same however large the table is and however many buckets a
batch touches. Readers merge what is not merged yet. Each stored row carries the ``lsn`` of the change it comes
from, and deleted orders leave a marker, so a late or redelivered change never overwrites a newer one.

A batch writes to a folder of its own and then a commit, which names for each bucket it touched all batches
that hold its rows. Readers take the last commit of each bucket, so they never see half a batch. A batch that is
replayed after a failure starts again from the commits before it and overwrites its own output. Replaced rows
stay on storage, for readers that still use them, until its retention rules remove them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.contract import OP_DELETE, OP_INSERT, ORDER_COLUMNS, order_schema_ddl
from orderlake.operators.changes import latest_changes
from orderlake.session import fresh_path
from orderlake.sources.tables import read_if_present

# Ids per bucket: with an order in every id, a bucket is a few hundred megabytes.
IDS_PER_BUCKET = 1_000_000

# A bucket is rewritten when it has one added change for so many of its rows, or changes from so many batches.
ROWS_PER_CHANGE = 4
MOST_BATCHES = 50

# The batch that holds the table as it was before any change.
START = -1

_STORED = f"{order_schema_ddl()}, lsn bigint, change_id bigint, op string"
_COMMIT = "bucket bigint, ids_per_bucket bigint, batch_id bigint, batches array<bigint>, merged bigint, added bigint"


def _bucket(ids_per_bucket: int) -> Column:
    return F.floor(F.coalesce("order_id", F.lit(0)) / F.lit(ids_per_bucket)).cast("bigint")


def _commits(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    commits = read_if_present(spark, f"{root}/commits", _COMMIT)
    return commits if commits is None or before is None else commits.where(F.col("batch_id") < before)


def _contents(commits: DataFrame) -> DataFrame:
    """``bucket, batches, merged, added``: the batches that hold a bucket's rows, the number of rows when it was
    last rewritten, and that of changes added since."""
    # A commit without these columns is of a batch that rewrote the bucket.
    batches = F.coalesce("batches", F.array("batch_id")).alias("batches")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("merged", "added")]
    return commits.groupBy("bucket").agg(F.max_by(F.struct(batches, *counts), "batch_id").alias("last")).select("bucket", "last.*")


def _write_buckets(rows: DataFrame, root: str, batch_id: int, ids_per_bucket: int, added_to: Sequence[Row] = ()) -> None:
    """Write the output of one batch, and commit it: whole buckets, and changes for those in ``added_to``."""
    spark, path = rows.sparkSession, f"{root}/buckets/batch_id={batch_id}"
    placed = rows.withColumn("bucket", _bucket(ids_per_bucket)).hint("rebalance", "bucket")
    placed.write.mode("overwrite").partitionBy("bucket").parquet(path)
    written = spark.read.schema(f"{_STORED}, bucket bigint").parquet(path).groupBy("bucket").count().collect()
    before = {b["bucket"]: b for b in added_to}
    commit = []
    for bucket, count in written:
        if old := before.get(bucket):
            commit.append((bucket, ids_per_bucket, [*old["batches"], batch_id], old["merged"], old["added"] + count))
        else:
            commit.append((bucket, ids_per_bucket, [batch_id], count, 0))
    schema = _COMMIT.replace("batch_id bigint, ", "")
    spark.createDataFrame(commit, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/commits/batch_id={batch_id}")


def _read_buckets(spark: SparkSession, root: str, contents: Sequence[Row]) -> DataFrame:
    """All that is stored for some buckets, merged or not."""
    paths = [f"{root}/buckets/batch_id={batch}/bucket={c['bucket']}" for c in contents for batch in c["batches"]]
    return spark.read.schema(_STORED).parquet(*paths) if paths else spark.createDataFrame([], _STORED)


def _merged(stored: DataFrame) -> DataFrame:
    """``stored`` with one row for each changed order: its latest change replaces all its other rows."""
    changed = stored.where("lsn is not null")
    unchanged = stored.where("lsn is null").join(changed.select("order_id"), "order_id", "left_anti")
    return unchanged.unionByName(latest_changes(changed))


def create_table(orders: DataFrame, root: str, ids_per_bucket: int = IDS_PER_BUCKET) -> None:
    """Store ``orders`` as the table's start. A table that exists is left as it is.

    Without orders there are no buckets yet, and the first batch makes them of the default width.
    """
    if _commits(orders.sparkSession, root) is None:
        unchanged = [F.lit(None).cast("bigint").alias("lsn"), F.lit(None).cast("bigint").alias("change_id")]
        _write_buckets(orders.select(*ORDER_COLUMNS, *unchanged, F.lit(OP_INSERT).alias("op")), root, START, ids_per_bucket)


def merge_batch(changes: DataFrame, root: str, batch_id: int) -> None:
    """Take one batch of changes into the table: add them to their buckets, and rewrite the buckets that are due."""
    spark = changes.sparkSession
    commits = _commits(spark, root, before=batch_id)
    width = commits.agg(F.max("ids_per_bucket")).first()[0] or IDS_PER_BUCKET
    staged = fresh_path(spark, "batch_changes")
    latest_changes(changes).write.parquet(staged)
    latest = spark.read.parquet(staged)
    fresh = latest.groupBy(_bucket(width).alias("bucket")).agg(F.count(F.lit(1)).alias("fresh"))
    touched = fresh.join(_contents(commits), "bucket").collect()
    due = [
        b for b in touched
        if (b["added"] + b["fresh"]) * ROWS_PER_CHANGE >= b["merged"] or len(b["batches"]) >= MOST_BATCHES
    ]
    rewritten = {b["bucket"] for b in due}
    rows = latest
    if due:
        joins = _bucket(width).isin(*rewritten)
        rows = latest.where(~joins).unionByName(_merged(_read_buckets(spark, root, due).unionByName(latest.where(joins))))
    _write_buckets(rows, root, batch_id, width, [b for b in touched if b["bucket"] not in rewritten])


def maintain_table(changes: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that merges ``changes`` into the table under ``root``, batch by batch.

    The checkpoint lies beside the table, so a stopped stream resumes where it was.
    """
    writer = changes.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, root, batch_id))
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The current orders, without the markers of deleted ones."""
    commits = _commits(spark, root)
    contents = [] if commits is None else _contents(commits).collect()
    whole, added_to = ([c for c in contents if (len(c["batches"]) > 1) == more] for more in (False, True))
    rows = _read_buckets(spark, root, whole)
    if added_to:
        rows = rows.unionByName(_merged(_read_buckets(spark, root, added_to)))
    return rows.where(F.col("op") != OP_DELETE).select(*ORDER_COLUMNS)
