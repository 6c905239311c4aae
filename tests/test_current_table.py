"""The maintained order table: buckets rewritten, restarts, replays and late changes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.contract import CHANGE_SCHEMA, ORDER_SCHEMA
from orderlake.sources.tables import read_order_rows
from orderlake.streaming import current_table, duckdb_sql
from orderlake.streaming.order_changes import read_change_stream
from tests.helpers import assert_same_rows, duckdb_rows
from tests.test_changes import _change, _order


def _batches(spark, root):
    return {r["bucket"]: r["batch_id"] for r in current_table._commits(spark, root).groupBy("bucket").agg(F.max("batch_id").alias("batch_id")).collect()}


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    orders = [_order(i, "pending") for i in (1, 2, 2, 11, 21)]
    current_table.create_table(spark.createDataFrame(orders, ORDER_SCHEMA), scratch_dir, ids_per_bucket=10)
    assert _batches(spark, scratch_dir) == {0: -1, 1: -1, 2: -1}

    def merge(batch_id, *rows):
        current_table.merge_batch(spark.createDataFrame(rows, CHANGE_SCHEMA), scratch_dir, batch_id)
        return sorted((r["order_id"], r["order_status"]) for r in current_table.read_table(spark, scratch_dir).collect())

    others = [(1, "pending"), (2, "pending"), (2, "pending"), (21, "pending")]
    assert merge(0, _change(5, 11, "update", 5, "shipped")) == sorted([*others, (11, "shipped")])
    assert _batches(spark, scratch_dir) == {0: -1, 1: 0, 2: -1}
    # A late change and a redelivered one alter nothing; a deleted order stays deleted.
    assert merge(1, _change(4, 11, "update", 4, "pending"), _change(5, 11, "update", 5, "shipped")) == sorted([*others, (11, "shipped")])
    assert merge(2, _change(7, 11, "delete", 7)) == others
    assert merge(3, _change(6, 11, "update", 6, "delivered")) == others
    # A new order opens a bucket; an order with several rows is replaced as a whole; a replay changes nothing.
    last = (_change(8, 95, "insert", 8, "pending"), _change(9, 2, "update", 9, "shipped"))
    expected = [(1, "pending"), (2, "shipped"), (21, "pending"), (95, "pending")]
    assert merge(4, *last) == merge(4, *last) == expected
    assert _batches(spark, scratch_dir) == {0: 4, 1: 3, 2: -1, 9: 4}


def test_few_changes_are_added_without_a_rewrite(spark, scratch_dir):
    current_table.create_table(spark.createDataFrame([_order(i, "pending") for i in (*range(20), 19)], ORDER_SCHEMA), scratch_dir)
    expected = {i: ["pending"] for i in range(19)} | {19: ["pending"] * 2}

    def merge(batch_id, *rows):
        current_table.merge_batch(spark.createDataFrame(rows, CHANGE_SCHEMA), scratch_dir, batch_id)
        found = {}
        for r in current_table.read_table(spark, scratch_dir).collect():
            found.setdefault(r["order_id"], []).append(r["order_status"])
        assert found == expected
        return spark.read.parquet(f"{scratch_dir}/buckets/batch_id={batch_id}").count()

    expected |= {19: ["shipped"]}
    assert merge(0, _change(5, 19, "update", 5, "shipped")) == 1
    # Late and redelivered changes are stored too, but alter nothing.
    assert merge(1, _change(5, 19, "update", 5, "shipped"), _change(4, 19, "update", 4, "pending")) == 1
    del expected[3]
    assert merge(2, _change(7, 3, "delete", 7), _change(6, 19, "update", 4, "pending")) == 2
    # Now the changes are a good part of the bucket, which is rewritten: 18 untouched orders, 3 changed ones.
    expected |= {50: ["pending"], 19: ["delivered"]}
    assert merge(3, _change(8, 50, "insert", 8, "pending"), _change(9, 19, "update", 9, "delivered")) == 21
    assert merge(4, _change(6, 3, "update", 6, "pending")) == 1


def test_an_empty_table_takes_its_first_changes(spark, scratch_dir):
    current_table.create_table(spark.createDataFrame([], ORDER_SCHEMA), scratch_dir)
    assert current_table.read_table(spark, scratch_dir).count() == 0
    current_table.merge_batch(spark.createDataFrame([_change(1, 3, "insert", 1, "pending")], CHANGE_SCHEMA), scratch_dir, 0)
    assert [r["order_id"] for r in current_table.read_table(spark, scratch_dir).collect()] == [3]


@pytest.mark.parametrize("lost", [False, True])
def test_a_stopped_stream_resumes_with_the_same_result(spark, data_dir, scratch_dir, monkeypatch, lost):
    tables = os.path.join(data_dir, "odd")
    feed_dir, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "table")
    os.makedirs(feed_dir)
    feed = pq.read_table(os.path.join(tables, "order_changes.parquet"))
    size = -(-feed.num_rows // 4)

    def run(*parts):
        for i in parts:
            pq.write_table(feed.slice(i * size, size), os.path.join(feed_dir, f"part-{i}.parquet"))
        current_table.create_table(read_order_rows(spark, tables), root, ids_per_bucket=2000)
        current_table.maintain_table(read_change_stream(spark, feed_dir), root).awaitTermination()

    run(0, 1)
    if lost:  # the third batch is written and committed, but its stream dies before it can say so
        merge = current_table.merge_batch

        def merge_and_fail(*args):
            merge(*args)
            raise RuntimeError("lost after the commit")

        monkeypatch.setattr(current_table, "merge_batch", merge_and_fail)
        with pytest.raises(Exception):
            run(2)
        monkeypatch.setattr(current_table, "merge_batch", merge)
    run(2, 3)
    _, expected = duckdb_rows(duckdb_sql.STREAM_ORDER_CHANGES, tables)
    assert_same_rows(current_table.read_table(spark, root).collect(), expected)
