"""Streaming upsert and live status counts: final state, and stop-and-restart from the checkpoint."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.sources.tables import read_order_rows
from orderlake.streaming import duckdb_sql
from orderlake.streaming import order_changes as stream
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_table_equals_batch_merge(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    df = jobs.stream_order_changes(spark, tables)
    columns, expected = duckdb_rows(duckdb_sql.STREAM_ORDER_CHANGES, tables)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_counts_equal_batch_counts(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    df = jobs.stream_status_counts(spark, tables)
    columns, expected = duckdb_rows(duckdb_sql.STREAM_STATUS_COUNTS, tables)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def _write_feed_parts(source: str, target: str, parts: int, first: int, last: int) -> None:
    """Splits the feed file, in arrival order, into ``parts`` files; writes parts first..last-1."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(target, f"part-{i:03d}.parquet"))


def _expect_final_state(base, tables, table_root, counts_root):
    _, expected = duckdb_rows(duckdb_sql.STREAM_ORDER_CHANGES, tables)
    assert_same_rows(stream.current_orders(base, table_root).collect(), expected)
    _, expected_counts = duckdb_rows(duckdb_sql.STREAM_STATUS_COUNTS, tables)
    assert_same_rows(stream.live_status_counts(base, counts_root).collect(), expected_counts)


def test_feed_in_several_files_gives_the_batch_merge(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "odd")
    feed_dir = os.path.join(scratch_dir, "order_changes.parquet")
    os.makedirs(feed_dir)
    _write_feed_parts(os.path.join(tables, "order_changes.parquet"), feed_dir, parts=5, first=0, last=5)
    os.symlink(os.path.join(tables, "order_rows.parquet"), os.path.join(scratch_dir, "order_rows.parquet"))
    merged = jobs.apply_order_changes(spark, scratch_dir).collect()
    assert_same_rows(jobs.stream_order_changes(spark, scratch_dir).collect(), merged)
    _, counts = duckdb_rows(duckdb_sql.STREAM_STATUS_COUNTS, tables)
    assert_same_rows(jobs.stream_status_counts(spark, scratch_dir).collect(), counts)


@pytest.mark.parametrize("compact_every", [None, 2])
def test_restart_from_checkpoint_gives_the_same_result(spark, data_dir, scratch_dir, compact_every):
    tables = os.path.join(data_dir, "odd")
    base = read_order_rows(spark, tables)
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    table_root, counts_root = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "counts")
    source = os.path.join(tables, "order_changes.parquet")

    def run_both():
        feed = stream.read_change_stream(spark, feed_dir, files_per_trigger=2)
        stream.log_changes(feed, table_root, compact_every=compact_every).awaitTermination()
        feed = stream.read_change_stream(spark, feed_dir, files_per_trigger=2)
        stream.log_changes(feed, counts_root, ("order_status",), compact_every=compact_every).awaitTermination()

    _write_feed_parts(source, feed_dir, parts=8, first=0, last=3)
    run_both()
    # The jobs stop here; the rest of the feed arrives, and both restart from their checkpoints.
    _write_feed_parts(source, feed_dir, parts=8, first=3, last=8)
    run_both()
    run_both()
    _expect_final_state(base, tables, table_root, counts_root)
    assert (stream.last_compaction(spark, table_root) is None) == (compact_every is None)


def test_reads_after_a_compaction_use_its_files(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "odd")
    base = read_order_rows(spark, tables)
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    source = os.path.join(tables, "order_changes.parquet")

    def run(first, last):
        _write_feed_parts(source, feed_dir, parts=6, first=first, last=last)
        stream.log_changes(stream.read_change_stream(spark, feed_dir), scratch_dir).awaitTermination()

    assert stream.compact_log(spark, scratch_dir) is None
    run(0, 3)
    assert stream.compact_log(spark, scratch_dir) == stream.last_compaction(spark, scratch_dir) == 2

    def files_read():
        return {os.path.dirname(r[0]).rsplit("/", 1)[1] for r in stream.read_log(spark, scratch_dir).select(F.input_file_name()).distinct().collect()}

    assert files_read() == {"through=2"}
    run(3, 5)
    assert files_read() == {"through=2", "batch_id=3", "batch_id=4"}
    assert stream.compact_log(spark, scratch_dir) == 4
    run(5, 6)
    assert files_read() == {"through=4", "batch_id=5"}
    _expect_final_state(base, tables, scratch_dir, scratch_dir)


def test_batch_failing_after_its_log_write_is_replayed_once(spark, data_dir, scratch_dir, monkeypatch):
    tables = os.path.join(data_dir, "odd")
    base = read_order_rows(spark, tables)
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    _write_feed_parts(os.path.join(tables, "order_changes.parquet"), feed_dir, parts=4, first=0, last=4)
    real_compaction = stream.compact_log

    def run():
        feed = stream.read_change_stream(spark, feed_dir)
        stream.log_changes(feed, scratch_dir, compact_every=2).awaitTermination()

    def fail(*args):
        raise RuntimeError("batch lost after its log was written")

    monkeypatch.setattr(stream, "compact_log", fail)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(stream, "compact_log", real_compaction)
    run()
    _expect_final_state(base, tables, scratch_dir, scratch_dir)
