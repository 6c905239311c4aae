"""Incremental extract: copy only rows created after the last committed high-water mark.

Layout under ``root``: runs as written by the snapshot writer, plus ``root/_marks/seq=<n>/``,
one small Parquet commit per completed run holding the new mark. A run's id is derived from
the mark it starts from, so a job stopped after writing but before committing, then restarted,
rewrites the very same run instead of adding a second copy of its rows. The filter on
``created_at`` reaches the Parquet scan, so row groups wholly at or before the mark are skipped.
Marks are kept as microseconds since the epoch, so they round-trip exactly whatever the time
zone of the process reading them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.snapshot import read_snapshot, write_snapshot
from orderlake.sources.tables import read_if_present

MARK_FOLDER = "_marks"


@dataclass(frozen=True)
class IncrementalResult:
    run_id: str
    path: str
    previous_mark: int | None
    new_mark: int | None
    rows: int


def _marks_path(root: str) -> str:
    return f"{root.rstrip('/')}/{MARK_FOLDER}"


def committed_mark(spark: SparkSession, root: str) -> tuple[int, int | None]:
    """The latest committed ``(sequence, mark in epoch microseconds)``; ``(0, None)`` at first."""
    marks = read_if_present(spark, _marks_path(root), "mark bigint, run_id string, committed_at timestamp, seq int")
    if marks is None:
        return 0, None
    latest = marks.orderBy(F.desc("seq")).select("seq", "mark").first()
    if latest is None:
        return 0, None
    return latest["seq"], latest["mark"]


def run_id_after(mark: int | None) -> str:
    """The run id for rows after ``mark``; the same mark always gives the same id."""
    if mark is None:
        return "incremental-initial"
    when = datetime.fromtimestamp(mark // 1_000_000, tz=timezone.utc)
    return f"incremental-after-{when:%Y%m%dT%H%M%S}{mark % 1_000_000:06d}Z"


def commit_mark(spark: SparkSession, root: str, seq: int, mark: int | None, run_id: str) -> None:
    """Commits ``mark`` as sequence ``seq``; a commit folder is complete or absent."""
    spark.createDataFrame(
        [(mark, run_id, datetime.now(timezone.utc))],
        "mark bigint, run_id string, committed_at timestamp",
    ).coalesce(1).write.mode("overwrite").parquet(f"{_marks_path(root)}/seq={seq}")


def rows_after(source: DataFrame, mark: int | None) -> DataFrame:
    """Rows whose ``created_at`` lies strictly after ``mark`` (every dated row when there is none).

    The mark becomes a timestamp literal, so the comparison is pushed to the scan.
    """
    created = F.col("created_at")
    if mark is None:
        return source.where(created.isNotNull())
    return source.where(created > F.timestamp_micros(F.lit(mark)))


def incremental_extract(source: DataFrame, root: str) -> IncrementalResult:
    """Writes the rows after the committed mark as a new run, then commits the new mark."""
    spark = source.sparkSession
    seq, mark = committed_mark(spark, root)
    run_id = run_id_after(mark)
    path = write_snapshot(rows_after(source, mark), root, run_id)
    written = read_snapshot(spark, path).agg(F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("created_at")).alias("newest")).first()
    new_mark = written["newest"] if written["rows"] > 0 else mark
    commit_mark(spark, root, seq + 1, new_mark, run_id)
    return IncrementalResult(run_id, path, mark, new_mark, written["rows"])


def extracted_rows(source: DataFrame, result: IncrementalResult) -> DataFrame:
    """The source rows an incremental extract took, as the source has them.

    The run itself can't tell an empty status from a missing one, since both name the same folder.
    """
    rows = rows_after(source, result.previous_mark)
    if result.new_mark is None:
        return rows.limit(0)
    return rows.where(F.col("created_at") <= F.timestamp_micros(F.lit(result.new_mark)))
