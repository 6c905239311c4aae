"""The change feed: dedupe, merge into the order table, and diff of two runs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from orderlake import jobs
from orderlake.contract import CHANGE_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from orderlake.functions.rows import row_digest
from orderlake.operators import changes, customers
from orderlake.operators import duckdb_sql
from tests.helpers import assert_same_rows, duckdb_rows

CASES = {
    "dedupe_change_feed": duckdb_sql.DEDUPE_CHANGE_FEED,
    "apply_order_changes": duckdb_sql.APPLY_ORDER_CHANGES,
    "snapshot_run_diff": duckdb_sql.SNAPSHOT_RUN_DIFF,
    "audit_change_feed": duckdb_sql.AUDIT_CHANGE_FEED,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, tables)
    columns, expected = duckdb_rows(CASES[name], tables)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def _order(order_id, status, amount="10.00"):
    # A made-up order row for the test.
    return (
        order_id, f"uuid-{order_id}", "Test Buyer", "1/1 Test St Town, TS 1000", Decimal(amount), 4, False,
        dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 9), "3 days", None, None, status, 1.0, 2.0,
    )


def _change(change_id, order_id, op, lsn, status=None):
    # A made-up change for the test; deletes carry no row image.
    image = _order(order_id, status)[1:] if op != "delete" else (None,) * 14
    t = dt.datetime(2025, 1, 2) + dt.timedelta(minutes=change_id)
    return (change_id, order_id, op, lsn, t, t, *image)


def test_merge_rules_on_made_up_rows(spark):
    orders = spark.createDataFrame(
        [_order(1, "pending"), _order(1, "pending"), _order(2, "pending"), _order(3, "pending"), _order(3, "shipped")],
        ORDER_SCHEMA,
    )
    feed = spark.createDataFrame(
        [
            _change(10, 2, "update", 5, "shipped"),
            _change(11, 2, "update", 3, "processing"),   # stale: arrives after a larger lsn
            _change(12, 3, "delete", 7),
            _change(13, 4, "update", 2, "delivered"),    # update of an absent order inserts it
            _change(14, 5, "delete", 1),                 # delete of an absent order does nothing
            _change(10, 2, "update", 5, "shipped"),      # redelivered copy
        ],
        CHANGE_SCHEMA,
    )
    merged = sorted((r["order_id"], r["order_status"]) for r in changes.apply_changes(orders, feed).collect())
    assert merged == [(1, "pending"), (1, "pending"), (2, "shipped"), (4, "delivered")]
    assert changes.dedupe_changes(feed).count() == 5
    diff = sorted(tuple(r) for r in changes.run_diff(orders, changes.apply_changes(orders, feed)).collect())
    assert diff == [(2, "changed"), (3, "removed"), (4, "added")]


def test_diff_ignores_repeated_copies(spark):
    a = spark.createDataFrame([_order(1, "pending"), _order(1, "pending"), _order(2, "x")], ORDER_SCHEMA)
    b = spark.createDataFrame([_order(1, "pending"), _order(2, "x"), _order(2, "y")], ORDER_SCHEMA)
    assert [tuple(r) for r in changes.run_diff(a, b).collect()] == [(2, "changed")]


def test_digest_separates_microseconds_and_null_positions(spark):
    a = _order(1, "pending")
    later = a[:8] + (a[8] + dt.timedelta(microseconds=1),) + a[9:]
    moved_null = (1, None, "uuid-1") + a[3:]
    rows = spark.createDataFrame([a, later, (1, "uuid-1", None) + a[3:], moved_null], ORDER_SCHEMA)
    digests = rows.select(row_digest(ORDER_COLUMNS).alias("d")).distinct().count()
    assert digests == 4


@pytest.mark.parametrize("bucket_rows", [1, 7, 1_000_000])
def test_transitions_do_not_depend_on_bucket_size(spark, data_dir, bucket_rows):
    from orderlake.sources.tables import read_order_changes

    feed = read_order_changes(spark, os.path.join(data_dir, "odd"))
    _, expected = duckdb_rows(duckdb_sql.STATUS_TRANSITIONS, os.path.join(data_dir, "odd"))
    assert_same_rows(changes.status_transitions(feed, bucket_rows=bucket_rows).collect(), expected)


def test_transitions_of_one_very_busy_order(spark):
    # A made-up feed where one order carries most changes, spread over many buckets.
    rows = [_change(i, 1, "update", i, ["pending", "shipped", "delivered"][i % 3]) for i in range(1, 61)]
    rows += [_change(100 + i, 2, "update", 60 + i, "pending") for i in range(3)]
    feed = spark.createDataFrame(rows, CHANGE_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in changes.status_transitions(feed, bucket_rows=4).collect()}
    expected: dict = {}
    for order in (1, 2):
        states = [r[-3] for r in sorted((r for r in rows if r[1] == order), key=lambda r: (r[3], r[0]))]
        for pair in zip(states, states[1:]):
            expected[pair] = expected.get(pair, 0) + 1
    assert got == expected
    assert expected[("pending", "pending")] == 2


def test_a_delivery_window_of_any_length_is_judged(spark):
    windows = ["9" * 12 + " days", "9" * 400 + " days", "0 days", "soon", None]
    rows = [[*_change(i, i, "update", 1, "delivered")] for i in range(len(windows))]
    for row, window in zip(rows, windows):
        row[6 + ORDER_COLUMNS.index("delivery_window") - 1] = window
    found = changes.on_time_delivery(spark.createDataFrame([], ORDER_SCHEMA), spark.createDataFrame(rows, CHANGE_SCHEMA)).collect()
    assert [tuple(r)[1:] for r in found] == [(5, 2, 1, 2)]


def test_orders_without_a_date_have_no_cohort(spark):
    rows = [_order(1, "pending"), _order(2, "pending"), _order(3, "pending")]
    rows[1] = (*rows[1][:7], None, *rows[1][8:])
    found = customers.retention_cohorts(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("2025-01", 0, 1, 1)]
