"""Snapshot runs, the extract job and the incremental extract."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.contract import ORDER_COLUMNS, ORDER_SCHEMA
from orderlake.operators import quality
from orderlake.plans import duckdb_sql, extract, incremental
from orderlake.sources import snapshot
from orderlake.sources.tables import read_order_rows
from tests.helpers import assert_same_rows, duckdb_rows


def _order(order_id, status, created=dt.datetime(2025, 1, 1, 12, 0), amount="10.00"):
    # A made-up order row for the test.
    return (
        order_id, f"00000000-0000-0000-0000-{order_id:012d}", "Test Buyer", "1/1 Test St Town, TS 1000",
        Decimal(amount), 3, False, dt.date(2025, 1, 1), created, "3 days", None, None, status, 1.0, 2.0,
    )


@pytest.mark.parametrize("name", ["write_status_snapshot", "read_snapshot_run"])
def test_run_reads_back_every_row(spark, data_dir, name):
    tables = os.path.join(data_dir, "odd")
    df = getattr(jobs, name)(spark, tables)
    columns, expected = duckdb_rows(duckdb_sql.SNAPSHOT_RUN_ROWS, tables)
    assert df.columns == columns
    assert df.schema == ORDER_SCHEMA
    assert_same_rows(df.collect(), expected)


def test_reconcile_matches_every_partition(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    df = jobs.reconcile_snapshot_counts(spark, tables)
    _, expected = duckdb_rows(duckdb_sql.RECONCILE_SNAPSHOT_COUNTS, tables)
    assert_same_rows(df.collect(), expected)


def test_partition_values_keep_their_text(spark, scratch_dir):
    rows = [_order(1, None), _order(2, "01"), _order(3, "02"), _order(4, ""), _order(5, " shipped")]
    path = snapshot.write_snapshot(spark.createDataFrame(rows, ORDER_SCHEMA), scratch_dir, "r1")
    assert path == f"{scratch_dir}/run=r1"
    back = {r["order_id"]: r["order_status"] for r in snapshot.read_snapshot(spark, path).collect()}
    assert back == {1: None, 2: "01", 3: "02", 4: None, 5: " shipped"}


def test_runs_are_independent_and_rewrites_replace(spark, scratch_dir):
    first = spark.createDataFrame([_order(1, "pending"), _order(2, "shipped")], ORDER_SCHEMA)
    second = spark.createDataFrame([_order(3, "delivered")], ORDER_SCHEMA)
    p1 = snapshot.write_snapshot(first, scratch_dir + "///", "a")
    p2 = snapshot.write_snapshot(second, scratch_dir, "b")
    snapshot.write_snapshot(second, scratch_dir, "b")
    assert sorted(r[0] for r in snapshot.read_snapshot(spark, p1).collect()) == [1, 2]
    assert [r[0] for r in snapshot.read_snapshot(spark, p2).collect()] == [3]
    snapshot.write_snapshot(second, scratch_dir, "a")
    assert [r[0] for r in snapshot.read_snapshot(spark, p1).collect()] == [3]


def test_empty_run_reads_as_zero_rows(spark, scratch_dir):
    path = snapshot.write_snapshot(spark.createDataFrame([], ORDER_SCHEMA), scratch_dir, "empty")
    assert snapshot.read_snapshot(spark, path).count() == 0


def test_default_run_id_format():
    assert snapshot.default_run_id(dt.datetime(2025, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)) == "20250304T050607Z"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_counts_and_verdict(spark, data_dir, scratch_dir, folder):
    orders = read_order_rows(spark, os.path.join(data_dir, folder))
    result = extract.extract_snapshot(orders, scratch_dir, "run1")
    assert result.rows_read == result.rows_written == orders.count()
    verdict = quality.extract_suite(orders).where("rule = 'suite'").first()["passed"]
    assert result.quality_ok == verdict
    assert snapshot.read_snapshot(spark, result.path).count() == result.rows_read


def test_extract_on_clean_rows_passes_and_empty_status_fails(spark, scratch_dir):
    clean = [_order(i, "delivered") for i in range(1, 6)]
    ok = extract.extract_snapshot(spark.createDataFrame(clean, ORDER_SCHEMA), scratch_dir, "clean", min_row_count=5)
    assert ok.quality_ok and ok.failed_rules == ()
    dirty = clean + [_order(6, "")]
    bad = extract.extract_snapshot(spark.createDataFrame(dirty, ORDER_SCHEMA), scratch_dir, "dirty", min_row_count=5)
    assert not bad.quality_ok and bad.failed_rules == ("allowed_values:order_status",)
    assert bad.rows_written == 6


def test_incremental_first_run_takes_every_dated_row(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    df = jobs.incremental_extract_orders(spark, tables)
    _, expected = duckdb_rows(duckdb_sql.INCREMENTAL_FIRST_RUN_ROWS, tables)
    assert_same_rows(df.collect(), expected)


def test_incremental_resumes_from_committed_mark(spark, scratch_dir):
    t = dt.datetime(2025, 1, 1, 12, 0)
    first = [_order(1, "pending", t), _order(2, "pending", t + dt.timedelta(hours=1))]
    source = spark.createDataFrame(first, ORDER_SCHEMA)
    r1 = incremental.incremental_extract(source, scratch_dir)
    assert r1.rows == 2 and r1.previous_mark is None

    # A late row dated before the mark, and two new rows after it.
    later = first + [_order(3, "shipped", t - dt.timedelta(days=1)), _order(4, "shipped", t + dt.timedelta(hours=2)),
                     _order(5, "shipped", t + dt.timedelta(hours=3))]
    source = spark.createDataFrame(later, ORDER_SCHEMA)

    # A job that writes its run and stops before committing the mark ...
    seq, mark = incremental.committed_mark(spark, scratch_dir)
    snapshot.write_snapshot(incremental.rows_after(source, mark), scratch_dir, incremental.run_id_after(mark))
    # ... is restarted, and writes the same rows to the same run, once.
    r2 = incremental.incremental_extract(source, scratch_dir)
    assert sorted(r[0] for r in incremental.extracted_rows(source, r2).collect()) == [4, 5]
    assert sorted(r[0] for r in snapshot.read_snapshot(spark, r2.path).collect()) == [4, 5]
    assert r2.previous_mark == r1.new_mark
    runs = spark.read.parquet(scratch_dir).groupBy("order_id").count().where("count > 1")
    assert runs.count() == 0

    r3 = incremental.incremental_extract(source, scratch_dir)
    assert r3.rows == 0 and r3.new_mark == r2.new_mark


def test_replace_and_load_twice_gives_the_same_table(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    first = jobs.replace_and_load_orders(spark, tables)
    n = first.count()
    again = jobs.replace_and_load_orders(spark, tables)
    assert again.count() == n
    _, expected = duckdb_rows(duckdb_sql.ORDER_ROWS_AS_TABLE, tables)
    assert_same_rows(again.collect(), expected)
    info = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED orderlake_shop.orders").collect()}
    assert info.get("Comment") == "E-commerce orders copied from the source order table"


def test_quarantine_and_metadata_match_sql(spark, data_dir):
    from orderlake.operators import duckdb_sql as op_sql

    for folder in ["sf0.01", "odd"]:
        tables = os.path.join(data_dir, folder)
        for name, sql in [("quarantine_bad_orders", op_sql.QUARANTINE_BAD_ORDERS),
                          ("parse_product_metadata", op_sql.PARSE_PRODUCT_METADATA)]:
            df = getattr(jobs, name)(spark, tables)
            columns, expected = duckdb_rows(sql, tables)
            assert df.columns == columns
            assert_same_rows(df.collect(), expected)


def test_quarantine_rule_order_on_made_up_rows(spark):
    rows = [_order(1, "lost", amount="-1.00"), _order(1, "delivered"), _order(2, "delivered")]
    df = spark.createDataFrame(rows, ORDER_SCHEMA).withColumn("customer_name", F.lit(None).cast("string"))
    got = sorted((r["order_id"], tuple(r["failed_rules"])) for r in quality.quarantine_rows(df).collect())
    assert got == [
        (1, ("not_null:customer_name", "non_negative:order_amount", "allowed_values:order_status", "unique:order_id")),
        (1, ("not_null:customer_name", "unique:order_id")),
        (2, ("not_null:customer_name",)),
    ]
    assert list(quality.quarantine_rows(df).columns) == [*ORDER_COLUMNS, "failed_rules"]


def test_number_of_files_does_not_follow_the_tasks(spark, data_dir, scratch_dir):
    orders = read_order_rows(spark, os.path.join(data_dir, "odd"))
    run = snapshot.write_snapshot(orders.repartition(16), scratch_dir, "balanced")
    emptied = orders.withColumn("order_status", F.nullif("order_status", F.lit("")))
    assert_same_rows(snapshot.read_snapshot(spark, run).collect(), emptied.collect())
    files = [f for _, _, fs in os.walk(run) for f in fs if f.endswith(".parquet")]
    statuses = spark.read.parquet(run).select("order_status").distinct().count()
    assert len(files) <= 2 * statuses


def test_incremental_extract_returns_source_rows_unchanged(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    dated = read_order_rows(spark, tables).where("created_at is not null").collect()
    assert any(r["order_status"] == "" for r in dated)
    assert_same_rows(jobs.incremental_extract_orders(spark, tables).collect(), dated)


def test_table_is_replaced_by_rows_of_itself(spark, scratch_dir):
    from orderlake.sources.catalog import replace_order_table

    rows = spark.createDataFrame([_order(i, "delivered") for i in range(10)], ORDER_SCHEMA)
    name, place = "orderlake_swap.orders", f"{scratch_dir}/orderlake_swap.db"
    table = replace_order_table(rows, name, "It's a table", place)
    kept = replace_order_table(table.where("order_id < 4"), name, None, place)
    assert sorted(r["order_id"] for r in kept.collect()) == [0, 1, 2, 3]
    failing = kept.withColumn("customer_name", F.raise_error(F.lit("this write fails")).cast("string"))
    with pytest.raises(Exception, match="this write fails"):
        replace_order_table(failing, name, None, place)
    assert spark.table(name).count() == 4
    assert spark.sql("SHOW TABLES IN orderlake_swap").where("not isTemporary").count() == 1


def test_runs_that_differ_in_the_sign_of_zero_are_equal(spark):
    from orderlake.operators.changes import run_diff

    rows = spark.createDataFrame([_order(1, "delivered")], ORDER_SCHEMA)
    zero = lambda sign: rows.withColumn("delivery_lat", F.lit(sign * 0.0).cast("float")).withColumn("delivery_lon", F.lit(sign * 0.0))
    assert run_diff(zero(1), zero(-1)).count() == 0


def test_extract_fails_when_the_written_count_differs(spark, scratch_dir, monkeypatch):
    rows = [_order(i, "delivered") for i in range(1, 6)]
    real_read = extract.read_snapshot
    monkeypatch.setattr(extract, "read_snapshot", lambda s, path: real_read(s, path).limit(4))
    with pytest.raises(extract.SnapshotCountMismatch):
        extract.extract_snapshot(spark.createDataFrame(rows, ORDER_SCHEMA), scratch_dir, "short", min_row_count=1)


def test_extract_reports_read_the_written_run(spark, data_dir, scratch_dir):
    from orderlake.operators import reports

    orders = read_order_rows(spark, os.path.join(data_dir, "odd"))
    result = extract.extract_snapshot(orders, scratch_dir, "with-reports")
    assert set(result.reports) == {"order_summary", "status_counts", "status_revenue_rating",
                                   "monthly_delivered_revenue", "repeat_flag_spend"}
    assert result.reports["order_summary"].first() == reports.order_summary(orders).first()
    plan = result.reports["monthly_delivered_revenue"]._jdf.queryExecution().executedPlan().toString()
    assert "run=with-reports" in plan and "PartitionFilters: [isnotnull(order_status" in plan
