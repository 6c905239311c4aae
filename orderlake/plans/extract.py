"""The extract job: copy the order table to a status-partitioned snapshot run, check it, verify it.

The source is read exactly once: the snapshot write carries an ``observe`` that counts the
source rows and evaluates every row-level assertion while the rows stream to storage. The one
assertion that needs distinct values (allowed statuses) is answered from the written run's
status column, which is also where the read-back count comes from: one pass over the snapshot.
A failed assertion never stops the write; a count mismatch fails the job.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.contract import MIN_ROWS_DEFAULT, ORDER_STATUSES
from orderlake.operators import quality, reports
from orderlake.sources.jdbc import JdbcSource, read_balanced_ranges, read_key_ranges
from orderlake.sources.snapshot import default_run_id, read_snapshot, write_snapshot

log = logging.getLogger(__name__)


class SnapshotCountMismatch(RuntimeError):
    """The run read back holds a different number of rows than the source gave."""


@dataclass(frozen=True)
class ExtractResult:
    run_id: str
    path: str
    rows_read: int
    rows_written: int
    quality_ok: bool
    failed_rules: tuple[str, ...]
    # The extract job's reports over the written run, as lazy DataFrames (nothing runs until used).
    reports: dict[str, DataFrame] = field(default_factory=dict)


# Reports the extract job makes, read from the written run rather than from the source.
EXTRACT_REPORTS = {
    "order_summary": reports.order_summary,
    "status_counts": reports.status_counts,
    "status_revenue_rating": reports.status_revenue_rating,
    "monthly_delivered_revenue": reports.monthly_delivered_revenue,
    "repeat_flag_spend": reports.repeat_flag_spend,
}


def _observed_rules(min_row_count: int) -> list[quality.Rule]:
    """Every suite assertion that an observation can carry (all but the distinct-value one)."""
    return [quality.min_rows(min_row_count), *quality.not_null(), quality.non_negative(), quality.in_range()]


def extract_snapshot(
    source: DataFrame,
    root: str,
    run_id: str | None = None,
    min_row_count: int = MIN_ROWS_DEFAULT,
) -> ExtractResult:
    """Writes ``source`` as one run under ``root``, evaluates the quality suite, verifies the count."""
    run_id = run_id or default_run_id()
    rules = _observed_rules(min_row_count)
    observation = Observation(f"extract-{run_id}")
    metrics = [r.passes(r.observed).alias(f"rule_{i}") for i, r in enumerate(rules)]
    metrics.append(F.count(F.lit(1)).alias("rows_read"))
    metrics.append(F.count_if(F.col("order_status") == "").alias("empty_status"))
    path = write_snapshot(source, root, run_id, observation=observation, metrics=metrics)
    observed = observation.get

    written = read_snapshot(source.sparkSession, path)
    status = F.col("order_status")
    check = written.agg(
        F.count(F.lit(1)).alias("rows_written"),
        F.count_distinct(F.when(~status.isin(list(ORDER_STATUSES)), status)).alias("bad_statuses"),
    ).first()

    failed = [
        f"{r.rule}:{r.column}" if r.column else r.rule
        for i, r in enumerate(rules)
        if not observed[f"rule_{i}"]
    ]
    # An empty-string status reads back as NULL, so it is counted from the source observation.
    bad_statuses = check["bad_statuses"] + (1 if observed["empty_status"] > 0 else 0)
    if bad_statuses > 0:
        failed.append("allowed_values:order_status")

    rows_read, rows_written = observed["rows_read"], check["rows_written"]
    if rows_read != rows_written:
        raise SnapshotCountMismatch(f"run {run_id}: read {rows_read} rows, wrote {rows_written}")
    if failed:
        log.warning("run %s written with failed quality rules: %s", run_id, ", ".join(failed))
    run_reports = {name: report(written) for name, report in EXTRACT_REPORTS.items()}
    return ExtractResult(run_id, path, rows_read, rows_written, not failed, tuple(failed), run_reports)


def extract_summary(spark: SparkSession, result: ExtractResult) -> DataFrame:
    """The run summary as a one-row DataFrame: ``run_id, rows_read, rows_written, quality_ok``."""
    return spark.createDataFrame(
        [(result.run_id, result.rows_read, result.rows_written, result.quality_ok)],
        "run_id string, rows_read bigint, rows_written bigint, quality_ok boolean",
    )


def reconcile_status_counts(source: DataFrame, written: DataFrame) -> DataFrame:
    """Per status partition: source rows against written rows, with a match flag.

    The source's empty-string status is counted with NULL, since both land in the NULL folder.
    Both sides are aggregated to one row per status before the (tiny) null-safe join.
    """
    status = F.col("order_status")
    src = source.groupBy(F.when(status != "", status).alias("order_status")).agg(
        F.count(F.lit(1)).alias("source_rows")
    )
    dst = written.groupBy("order_status").agg(F.count(F.lit(1)).alias("written_rows"))
    joined = src.alias("s").join(
        dst.alias("w"), F.col("s.order_status").eqNullSafe(F.col("w.order_status")), "full_outer"
    )
    source_rows = F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint")
    written_rows = F.coalesce(F.col("written_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(F.col("w.order_status"), F.col("s.order_status")).alias("order_status"),
        source_rows.alias("source_rows"),
        written_rows.alias("written_rows"),
        (source_rows == written_rows).alias("matched"),
    )


def extract_from_database(
    spark: SparkSession,
    source: JdbcSource,
    root: str,
    run_id: str | None = None,
    min_row_count: int = MIN_ROWS_DEFAULT,
    key: str = "order_id",
    num_partitions: int = 4,
    fetch_size: int = 1000,
    balanced: bool = True,
) -> ExtractResult:
    """The extract job against a source database: read the table once in parallel key ranges, then
    write, check and verify.

    Balanced ranges hold similar numbers of rows, however sparse the keys are. They need a database
    that computes quantiles; without ``balanced`` only the smallest and largest key are asked for.
    """
    read = read_balanced_ranges if balanced else read_key_ranges
    rows = read(spark, source, key=key, num_partitions=num_partitions, fetch_size=fetch_size)
    return extract_snapshot(rows, root, run_id, min_row_count)
