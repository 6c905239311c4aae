"""The change feed: dedupe redelivered copies, pick each order's latest change, merge, diff.

A change is identified by ``change_id`` (copies of one change are identical) and ordered within
its order by ``lsn``. Arrival order and ``received_at`` never decide which change wins, so the
same result comes out however late or often changes are delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.contract import CHANGE_COLUMNS, IMAGE_COLUMNS, OP_DELETE, OP_INSERT, ORDER_COLUMNS
from orderlake.functions.rows import row_digest
from orderlake.session import fresh_path


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; changes with different ids are all kept."""
    return changes.dropDuplicates(["change_id"]).select(*CHANGE_COLUMNS)


def latest_changes(changes: DataFrame, carry: Sequence[str] = IMAGE_COLUMNS) -> DataFrame:
    """Each order's latest change: the one with the largest ``lsn`` (ties broken by ``change_id``).

    A single aggregation keyed by order: the maximum of ``struct(lsn, change_id, ...)`` is taken
    partially on each task before the shuffle, so redelivered copies and superseded changes
    are dropped before they travel. Output: ``order_id, lsn, change_id, op`` and the ``carry``
    columns (by default the whole row image).
    """
    latest = F.max(F.struct("lsn", "change_id", "op", *carry)).alias("_latest")
    return changes.groupBy("order_id").agg(latest).select("order_id", "_latest.*")


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The order table after the change feed: upserts applied, deletes removed.

    Rows of orders the feed never touches pass through unchanged (repeats kept). Every order
    the feed touches is replaced by its latest change's image, or removed when that is a
    delete; an update of an order absent from the table inserts it. The latest changes are
    written once to the shared folder: both the keys to leave out and the upserted rows are read
    from there, and their measured size lets Spark choose how to join.
    """
    spark = changes.sparkSession
    path = fresh_path(spark, "latest_changes")
    latest_changes(changes).write.parquet(path)
    latest = spark.read.parquet(path)
    untouched = orders.join(latest.select("order_id"), "order_id", "left_anti").select(*ORDER_COLUMNS)
    upserted = latest.where(F.col("op") != OP_DELETE).select(*ORDER_COLUMNS)
    return untouched.unionByName(upserted)


def run_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Orders whose set of distinct rows differs between two runs: ``order_id, change_kind``.

    ``added`` when the order has no row in the earlier run, ``removed`` when it has none in
    the later one, ``changed`` otherwise. Rows compare over all fifteen columns, NULL equal to
    NULL, through a SHA-256 digest of their canonical JSON; a collision is cryptographically
    negligible. Only ``(order_id, digest)`` pairs travel, a small fraction of the runs' size,
    and both levels aggregate partially before their shuffle: repeated rows collapse on each
    task, and the rows of a very frequent order spread over tasks by digest, so no order's rows
    gather in one task.
    """
    tagged = earlier.select("order_id", row_digest(ORDER_COLUMNS).alias("_digest"), F.lit(1).alias("_side")).unionByName(
        later.select("order_id", row_digest(ORDER_COLUMNS).alias("_digest"), F.lit(2).alias("_side"))
    )
    per_row = tagged.groupBy("order_id", "_digest").agg(F.bit_or("_side").alias("_sides"))
    per_order = per_row.groupBy("order_id").agg(
        F.bit_or("_sides").alias("_present"),
        F.max(F.col("_sides") != 3).alias("_differs"),
    )
    kind = (
        F.when(F.col("_present") == 2, F.lit("added"))
        .when(F.col("_present") == 1, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return per_order.where("_differs").select("order_id", kind.alias("change_kind"))


DELETED_STATE = "(deleted)"


# Changes per lsn bucket that ``status_transitions`` aims for; bounds the rows one window task sees.
TRANSITION_BUCKET_ROWS = 1_000_000


def status_transitions(changes: DataFrame, bucket_rows: int = TRANSITION_BUCKET_ROWS) -> DataFrame:
    """How orders move through their lifecycle in the feed: ``from_status, to_status, transitions``.

    Each distinct change leaves its order in a state (its status, or '(deleted)'); a transition
    is a pair of consecutive states of one order in ``lsn`` order. An order's first change in
    the feed has no predecessor there and is not counted.

    No order's changes need to meet in one task, however many it has. The log is cut into
    ``lsn`` buckets of about ``bucket_rows`` changes (their width comes from one aggregate over
    the feed). Transitions inside a bucket come from a window keyed by ``(order, bucket)``.
    Transitions across buckets come from one summary row per ``(order, bucket)``, holding its
    first and last state, built by a partial aggregation: the window over those summaries sees
    at most one row per bucket of an order.
    """
    state = F.when(F.col("op") == OP_DELETE, F.lit(DELETED_STATE)).otherwise(F.col("order_status"))
    distinct = (
        changes.select("order_id", "change_id", "lsn", "op", "order_status")
        .dropDuplicates(["change_id"])
        .select("order_id", "change_id", "lsn", state.alias("state"))
    )
    bounds = distinct.agg(F.min("lsn").alias("lo"), F.max("lsn").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not bounds["n"]:
        return changes.sparkSession.createDataFrame([], "from_status string, to_status string, transitions bigint")
    width = max(1, ((bounds["hi"] - bounds["lo"] + 1) * bucket_rows) // bounds["n"])
    bucketed = distinct.withColumn("_bucket", F.floor((F.col("lsn") - F.lit(bounds["lo"])) / F.lit(width)))

    within = Window.partitionBy("order_id", "_bucket").orderBy("lsn", "change_id")
    inside = (
        bucketed.select(
            F.lag("state").over(within).alias("from_status"),
            F.col("state").alias("to_status"),
            F.row_number().over(within).alias("_pos"),
        )
        .where(F.col("_pos") > 1)
        .drop("_pos")
    )

    edges = bucketed.groupBy("order_id", "_bucket").agg(
        F.min(F.struct("lsn", "change_id", "state")).alias("_first"),
        F.max(F.struct("lsn", "change_id", "state")).alias("_last"),
    )
    across_buckets = Window.partitionBy("order_id").orderBy("_bucket")
    across = (
        edges.select(
            F.lag(F.col("_last.state")).over(across_buckets).alias("from_status"),
            F.col("_first.state").alias("to_status"),
            F.row_number().over(across_buckets).alias("_pos"),
        )
        .where(F.col("_pos") > 1)
        .drop("_pos")
    )
    return (
        inside.unionByName(across)
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
        .orderBy(F.desc("transitions"), F.asc_nulls_last("from_status"), F.asc_nulls_last("to_status"))
    )


# Delivery delay buckets: upper bound in seconds (inclusive) and label, in order.
DELAY_BUCKETS = ((60, "<=1m"), (3600, "<=1h"), (86400, "<=1d"), (7 * 86400, "<=7d"))


def delivery_delay(changes: DataFrame) -> DataFrame:
    """How long after commit each distinct change arrived, per commit date (UTC):
    ``commit_date, delay_bucket, changes``.

    Buckets: 'negative' (received before its commit time), then '<=1m', '<=1h', '<=1d',
    '<=7d' and '>7d'. This is what a stream's late-data tolerance has to cover. Redelivered
    copies count once; both aggregations combine partially before their shuffle.
    """
    distinct = changes.select("change_id", "commit_ts", "received_at").dropDuplicates(["change_id"])
    delay = F.unix_micros("received_at") - F.unix_micros("commit_ts")
    bucket = F.when(delay < 0, F.lit("negative"))
    for bound, label in DELAY_BUCKETS:
        bucket = bucket.when(delay <= bound * 1_000_000, F.lit(label))
    bucket = bucket.otherwise(F.lit(">7d"))
    order = F.array(*[F.lit(x) for x in ["negative", *(label for _, label in DELAY_BUCKETS), ">7d"]])
    return (
        distinct.groupBy(F.to_date("commit_ts").alias("commit_date"), bucket.alias("delay_bucket"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .orderBy("commit_date", F.array_position(order, F.col("delay_bucket")))
    )


def on_time_delivery(orders: DataFrame, changes: DataFrame, delivered: str = "delivered") -> DataFrame:
    """Deliveries per month against the promised window: ``month, delivered, on_time, late, unknown``.

    An order's delivery is its first change (by ``lsn``) to the status ``delivered``. Orders that the table
    or an insert already shows as delivered are left out, as nobody knows when they arrived. Promised is
    the change's ``created_at`` plus its window, ``N days`` or ``N days HH:MM:SS``; without either, or with
    a window of another form, the delivery counts as unknown. Times are compared as doubles, which are exact
    to the microsecond for two centuries and take a window of any length.
    """
    first = F.min(F.struct("lsn", "change_id", "commit_ts", "created_at", "delivery_window")).alias("d")
    arrivals = changes.where(F.col("order_status") == delivered).groupBy("order_id").agg(first, F.max(F.col("op") == OP_INSERT).alias("known"))
    before = orders.where(F.col("order_status") == delivered).select("order_id")
    arrivals = arrivals.where(~F.col("known")).join(before, "order_id", "left_anti").select("d.*")
    part = lambda i: F.nullif(F.regexp_extract("delivery_window", r"^(\d+) days?(?: (\d\d):(\d\d):(\d\d))?$", i), F.lit("")).cast("double")
    seconds = part(1) * 86400 + F.coalesce(part(2) * 3600 + part(3) * 60 + part(4), F.lit(0))
    spare = F.unix_micros("created_at") + seconds * 1_000_000 - F.unix_micros("commit_ts")
    return arrivals.groupBy(F.date_format("commit_ts", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(spare >= 0).alias("on_time"),
        F.count_if(spare < 0).alias("late"),
        F.count_if(spare.isNull()).alias("unknown"),
    )


def contradicting_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that contradict the state before them: ``change_id, order_id, op, lsn, problem``.

    An order exists if the table has it, until a change says otherwise: after an insert or update it does,
    after a delete it doesn't. An insert of an order that exists is ``insert_existing``; an update or delete of
    one that doesn't is ``update_missing`` or ``delete_missing``. Each order's changes are read in order of
    ``lsn``, on four narrow columns.
    """
    feed = dedupe_changes(changes).select("change_id", "order_id", "op", "lsn")
    before = feed.withColumn("before", F.lag("op").over(Window.partitionBy("order_id").orderBy("lsn", "change_id")))
    known = orders.select("order_id").distinct().withColumn("known", F.lit(True))
    exists = F.when(F.col("before").isNull(), F.coalesce("known", F.lit(False))).otherwise(F.col("before") != OP_DELETE)
    inserted = F.col("op") == OP_INSERT
    problem = F.when(inserted & exists, "insert_existing").when(~inserted & ~exists, F.concat("op", F.lit("_missing")))
    found = before.join(known, "order_id", "left").withColumn("problem", problem).where("problem is not null")
    return found.select("change_id", "order_id", "op", "lsn", "problem")


def version_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version an order has had: its fifteen columns, ``lsn``, ``valid_from`` and ``valid_to``.

    Rows of the table are the starting versions. Each change ends the version before it, and starts one
    unless it is a delete. ``valid_to`` is NULL for what holds now. The order of an order's changes is
    worked out on three narrow columns.
    """
    distinct = dedupe_changes(changes)
    following = Window.partitionBy("order_id").orderBy("lsn", "change_id")
    ends = distinct.select("order_id", "change_id", F.lead("commit_ts").over(following).alias("valid_to"))
    first = distinct.groupBy("order_id").agg(F.min(F.struct("lsn", "change_id", "commit_ts")).alias("first"))
    start = orders.join(first, "order_id", "left").select(
        *ORDER_COLUMNS,
        F.lit(None).cast("bigint").alias("lsn"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("first.commit_ts").alias("valid_to"),
    )
    later = distinct.where(F.col("op") != OP_DELETE).join(ends, ["order_id", "change_id"])
    return start.unionByName(later.select(*ORDER_COLUMNS, "lsn", F.col("commit_ts").alias("valid_from"), "valid_to"))
