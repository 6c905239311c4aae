"""Reports and quality rules against DuckDB SQL over the same tables, on clean and odd data."""

from __future__ import annotations

import hmac
import os
from collections import Counter

import pytest

from orderlake import jobs
from orderlake.operators import duckdb_sql
from tests.helpers import assert_same_rows, duckdb_rows

# Job name -> (DuckDB SQL, whether the row order is part of the result).
CASES = {
    "row_count": (duckdb_sql.ROW_COUNT, False),
    "order_summary": (duckdb_sql.ORDER_SUMMARY, False),
    "load_profile": (duckdb_sql.LOAD_PROFILE, False),
    "status_counts": (duckdb_sql.STATUS_COUNTS, False),
    "status_revenue_rating": (duckdb_sql.STATUS_REVENUE_RATING, False),
    "status_revenue_range": (duckdb_sql.STATUS_REVENUE_RANGE, False),
    "monthly_delivered_revenue": (duckdb_sql.MONTHLY_DELIVERED_REVENUE, True),
    "recent_monthly_trend": (duckdb_sql.RECENT_MONTHLY_TREND, True),
    "repeat_flag_spend": (duckdb_sql.REPEAT_FLAG_SPEND, False),
    "customer_type_behaviour": (duckdb_sql.CUSTOMER_TYPE_BEHAVIOUR, False),
    "category_breakdown": (duckdb_sql.CATEGORY_BREAKDOWN, False),
    "daily_revenue": (duckdb_sql.DAILY_REVENUE, False),
    "running_revenue": (duckdb_sql.RUNNING_REVENUE, True),
    "describe_orders": (duckdb_sql.DESCRIBE_ORDERS, True),
    "sql_over_view": (duckdb_sql.SQL_OVER_VIEW, False),
    "dq_min_rows": (duckdb_sql.DQ_MIN_ROWS, False),
    "dq_not_null": (duckdb_sql.DQ_NOT_NULL, False),
    "dq_non_negative_amount": (duckdb_sql.DQ_NON_NEGATIVE_AMOUNT, False),
    "dq_allowed_status": (duckdb_sql.DQ_ALLOWED_STATUS, False),
    "dq_rating_range": (duckdb_sql.DQ_RATING_RANGE, False),
    "dq_unique_order_id": (duckdb_sql.DQ_UNIQUE_ORDER_ID, False),
    "dq_suite": (duckdb_sql.DQ_SUITE, False),
    "duplicate_order_versions": (duckdb_sql.DUPLICATE_ORDER_VERSIONS, False),
    "status_transitions": (duckdb_sql.STATUS_TRANSITIONS, False),
    "top_customers": (duckdb_sql.TOP_CUSTOMERS, True),
    "change_delivery_delay": (duckdb_sql.CHANGE_DELIVERY_DELAY, False),
    "created_lag_profile": (duckdb_sql.CREATED_LAG_PROFILE, False),
    "customer_master": (duckdb_sql.CUSTOMER_MASTER, False),
    "customer_retention_cohorts": (duckdb_sql.CUSTOMER_RETENTION_COHORTS, False),
    "promo_code_performance": (duckdb_sql.PROMO_CODE_PERFORMANCE, False),
    "on_time_delivery": (duckdb_sql.ON_TIME_DELIVERY, False),
    "order_version_history": (duckdb_sql.ORDER_VERSION_HISTORY, False),
    "daily_order_backlog": (duckdb_sql.DAILY_ORDER_BACKLOG, False),
    "build_sales_cube": (duckdb_sql.SALES_CUBE, False),
    "score_customers": (duckdb_sql.CUSTOMER_SCORES, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    sql, ordered = CASES[name]
    df = getattr(jobs, name)(spark, tables)
    columns, expected = duckdb_rows(sql, tables)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, ordered=ordered)


def test_sorted_reports_keep_their_order(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    counts = [r["count"] for r in jobs.status_counts(spark, tables).collect()]
    assert counts == sorted(counts, reverse=True)
    revenue = [r["total_revenue"] for r in jobs.status_revenue_rating(spark, tables).collect()]
    non_null = [v for v in revenue if v is not None]
    assert non_null == sorted(non_null, reverse=True)
    cats = [r["revenue"] for r in jobs.category_breakdown(spark, tables).collect() if r["revenue"] is not None]
    assert cats == sorted(cats, reverse=True)


def test_status_counts_add_up_to_row_count(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    total = jobs.row_count(spark, tables).first()["total_rows"]
    assert sum(r["count"] for r in jobs.status_counts(spark, tables).collect()) == total


def test_last_running_total_is_the_sum_of_daily_revenue(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    newest = jobs.running_revenue(spark, tables).first()
    daily = jobs.daily_revenue(spark, tables).collect()
    assert newest["running_total"] == sum(r["daily_revenue"] for r in daily if r["daily_revenue"] is not None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_unique_customers_within_five_percent(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    estimate = jobs.approx_unique_customers(spark, tables).first()[0]
    exact = jobs.order_summary(spark, tables).first()["unique_customers"]
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_report_job_agrees_with_dataframe_reports(spark, data_dir, folder):
    from pyspark.sql import functions as F

    tables = os.path.join(data_dir, folder)
    job = jobs.orders_sql_reports(spark, tables)
    names = {r["report"] for r in job.select("report").distinct().collect()}
    assert names == {"row_count", "schema", "status_revenue_range", "status_revenue_rating", "recent_monthly_trend",
                     "category_breakdown", "customer_type_behaviour", "running_revenue"}
    for name in names - {"schema"}:
        frame = getattr(jobs, name)(spark, tables)
        as_json = frame.select(F.to_json(F.struct(*frame.columns), {"ignoreNullFields": "false"})).collect()
        got = job.where(F.col("report") == name).orderBy("seq").select("row").collect()
        if name in ("recent_monthly_trend", "running_revenue"):
            assert [r[0] for r in got] == [r[0] for r in as_json]
        else:
            assert sorted(r[0] for r in got) == sorted(r[0] for r in as_json)
    assert job.where("report = 'schema'").count() == 15


def test_pseudonyms_are_keyed_hashes_and_nothing_personal_is_left(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    rows = jobs.export_pseudonymised_orders(spark, tables, secret="s" * 70).collect()
    orders = jobs.read_order_rows(spark, tables).collect()
    expected = Counter(
        (o.order_id, o.customer_name and hmac.new(b"s" * 70, o.customer_name.encode(), "sha256").hexdigest(), o.order_status)
        for o in orders
    )
    assert Counter((r.order_id, r.customer_pseudonym, r.order_status) for r in rows) == expected
    personal = {"order_uuid", "customer_name", "shipping_address", "product_metadata", "delivery_lat", "delivery_lon"}
    assert not personal & set(rows[0].asDict())
    first = jobs.export_pseudonymised_orders(spark, tables).orderBy("order_id", "customer_pseudonym").first()
    assert first == jobs.export_pseudonymised_orders(spark, tables).orderBy("order_id", "customer_pseudonym").first()


def test_current_versions_are_the_merged_table(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    current = jobs.order_version_history(spark, tables).where("valid_to is null").drop("lsn", "valid_from", "valid_to")
    history = jobs.apply_order_changes(spark, tables)
    orders_deleted = history.select("order_id").distinct()
    assert_same_rows(current.join(orders_deleted, "order_id", "left_semi").select(*history.columns).collect(), history.collect())
    assert current.count() == history.count()
