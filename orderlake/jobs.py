"""Named jobs over a folder of the shop's Parquet tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from that folder, and
returns a DataFrame. Jobs that write (snapshots, merged tables, quarantine tables) write under
the session's shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import backlog, changes, conform, customer_scores, customers, demand, hubs, metadata, quality, reports, resubmissions
from orderlake.operators import sales_cube as cube
from orderlake.plans import erasure, extract, incremental, report_job
from orderlake.plans import intake as intake_plan
from orderlake.session import fresh_path, use_utc
from orderlake.sources import catalog, snapshot, tables
from orderlake.sources.tables import read_order_changes, read_order_intake, read_order_rows, table_path
from orderlake.streaming import current_table
from orderlake.streaming import order_changes as order_stream

log = logging.getLogger(__name__)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_order_rows(spark, tables_dir)


# ---------------------------------------------------------------- reports


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows in the order table."""
    return reports.row_count(_orders(spark, tables_dir))


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct customers, mean amount, first and last order date."""
    return reports.order_summary(_orders(spark, tables_dir))


def load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-load profile: the summary plus unrated, repeat and promo-less order counts."""
    return reports.load_profile(_orders(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per status value, largest first."""
    return reports.status_counts(_orders(spark, tables_dir))


def status_revenue_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: orders, revenue, mean order value and mean rating."""
    return reports.status_revenue_rating(_orders(spark, tables_dir))


def status_revenue_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: orders and total, mean, smallest and largest amount."""
    return reports.status_revenue_range(_orders(spark, tables_dir))


def monthly_delivered_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders and revenue per year and month, over all history."""
    return reports.monthly_delivered_revenue(_orders(spark, tables_dir))


def recent_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered, rated orders per month for the latest twelve months with data."""
    return reports.recent_monthly_trend(_orders(spark, tables_dir))


def repeat_flag_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and mean spend of repeat against first-time buyers."""
    return reports.repeat_flag_spend(_orders(spark, tables_dir))


def customer_type_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat against new buyers: orders, spend, rating and promo use."""
    return reports.customer_type_behaviour(_orders(spark, tables_dir))


def category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and mean quantity per product category from the JSON metadata."""
    return reports.category_breakdown(_orders(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and shipped revenue per order date."""
    return reports.daily_revenue(_orders(spark, tables_dir))


def running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running delivered and shipped revenue, latest twenty dates."""
    return reports.running_revenue(_orders(spark, tables_dir))


def approx_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of the number of distinct customers."""
    return reports.approx_unique_customers(_orders(spark, tables_dir))


def describe_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table's schema as rows, read from metadata only."""
    return reports.describe(_orders(spark, tables_dir))


# Statement run by ``sql_over_view``: how the promised delivery windows are used.
SQL_OVER_VIEW_STATEMENT = """
SELECT delivery_window, count(*) AS orders, count(promo_codes) AS with_promo_codes, max(order_amount) AS largest
FROM shop_orders
GROUP BY delivery_window
ORDER BY orders DESC, delivery_window
"""


def sql_over_view(spark: SparkSession, tables_dir: str, statement: str = SQL_OVER_VIEW_STATEMENT) -> DataFrame:
    """Registers the order table as the view ``shop_orders`` and runs a SQL statement against it."""
    return reports.run_sql(_orders(spark, tables_dir), "shop_orders", statement)


def orders_sql_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole report job: the order table as a view, then count, schema and six reports."""
    return report_job.run_reports(_orders(spark, tables_dir), "shop_orders")


def source_key_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest order key of the order table, to split a parallel read."""
    return tables.key_bounds(_orders(spark, tables_dir))


# ---------------------------------------------------------------- quality rules


def dq_min_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table holds at least 1000 rows."""
    return quality.evaluate(_orders(spark, tables_dir), [quality.min_rows()])


def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten required columns hold no NULLs."""
    return quality.evaluate(_orders(spark, tables_dir), quality.not_null())


def dq_non_negative_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No negative order amounts."""
    return quality.evaluate(_orders(spark, tables_dir), [quality.non_negative()])


def dq_allowed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses are among the six lifecycle values."""
    return quality.evaluate(_orders(spark, tables_dir), [quality.allowed_values()])


def dq_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings lie between 1 and 5 when present."""
    return quality.evaluate(_orders(spark, tables_dir), [quality.in_range()])


def dq_unique_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_id identifies one row."""
    return quality.evaluate(_orders(spark, tables_dir), [quality.unique()])


def dq_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fourteen extract assertions in one pass, with the overall verdict."""
    return quality.extract_suite(_orders(spark, tables_dir))


# ---------------------------------------------------------------- row-level checks and parsing


def parse_product_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of each order's JSON product metadata."""
    return metadata.parse_product_metadata(_orders(spark, tables_dir))


def quarantine_bad_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking a table constraint, with the rules they break, written to a quarantine table."""
    bad = quality.quarantine_rows(_orders(spark, tables_dir))
    path = fresh_path(spark, "quarantine_orders")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- snapshots and extracts


def write_status_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the order rows as one status-partitioned run and returns the run as read back."""
    path = snapshot.write_snapshot(_orders(spark, tables_dir), fresh_path(spark, "order_snapshots"))
    return snapshot.read_snapshot(spark, path)


def read_snapshot_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads back one run written from the order rows, with the declared schema, and logs its count."""
    path = snapshot.write_snapshot(_orders(spark, tables_dir), fresh_path(spark, "order_snapshots"))
    run = snapshot.read_snapshot(spark, path)
    log.info("run %s holds %d rows", path, snapshot.snapshot_row_count(spark, path))
    return run


def reconcile_snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: source rows against the rows of a run written from them."""
    orders = _orders(spark, tables_dir)
    path = snapshot.write_snapshot(orders, fresh_path(spark, "order_snapshots"))
    return extract.reconcile_status_counts(orders, snapshot.read_snapshot(spark, path))


def extract_orders_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole extract job: one source read, quality suite, snapshot run, verified count."""
    result = extract.extract_snapshot(_orders(spark, tables_dir), fresh_path(spark, "order_snapshots"))
    return extract.extract_summary(spark, result)


def incremental_extract_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows created after the committed mark (none yet: all of them), written as a new run."""
    orders = _orders(spark, tables_dir)
    return incremental.extracted_rows(orders, incremental.incremental_extract(orders, fresh_path(spark, "order_increments")))


def replace_and_load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the catalog table ``orderlake_shop.orders`` with the order rows and reads it back."""
    return catalog.replace_order_table(
        _orders(spark, tables_dir),
        "orderlake_shop.orders",
        comment="E-commerce orders copied from the source order table",
        namespace_location=fresh_path(spark, "warehouse") + "/orderlake_shop.db",
    )


# ---------------------------------------------------------------- change feed


def dedupe_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of the feed once, written for downstream merges and read back."""
    use_utc(spark)
    distinct = changes.dedupe_changes(read_order_changes(spark, tables_dir))
    path = fresh_path(spark, "order_changes_distinct")
    distinct.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.apply_changes(_orders(spark, tables_dir), read_order_changes(spark, tables_dir))


def apply_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table with the change feed merged in, written as the new current table."""
    path = fresh_path(spark, "orders_current")
    _current_orders(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def snapshot_run_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders added, removed or changed between the order table and its merged successor."""
    return changes.run_diff(_orders(spark, tables_dir), _current_orders(spark, tables_dir))


# ---------------------------------------------------------------- streams


def stream_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumes the change feed as a stream into a fresh current order table; returns that table."""
    root = fresh_path(spark, "orders_streamed")
    current_table.create_table(_orders(spark, tables_dir), root)
    feed = order_stream.read_change_stream(spark, table_path(tables_dir, "order_changes"), bytes_per_trigger=order_stream.GATHERED_BYTES)
    current_table.maintain_table(feed, root).awaitTermination()
    return current_table.read_table(spark, root)


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumes the change feed as a stream, keeping live order counts per status."""
    root = fresh_path(spark, "status_counts_streamed")
    feed = order_stream.read_change_stream(spark, table_path(tables_dir, "order_changes"), bytes_per_trigger=order_stream.GATHERED_BYTES)
    order_stream.log_changes(feed, root, carry=("order_status",)).awaitTermination()
    return order_stream.live_status_counts(_orders(spark, tables_dir), root)


# ---------------------------------------------------------------- intake


def _conformed_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    intake = read_order_intake(spark, tables_dir)
    staging = fresh_path(spark, "intake_checked")
    return conform.conform_intake(intake, staging=staging)


def conform_intake_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake records that satisfy the order table's contract, typed and with defaults filled."""
    return conform.accepted_rows(_conformed_intake(spark, tables_dir))


def conform_intake_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake records that fail the contract, with reasons, written to a quarantine table."""
    path = fresh_path(spark, "intake_quarantine")
    conform.rejected_rows(_conformed_intake(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_intake_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the intake into a fresh order table folder; returns records read, accepted, rejected."""
    use_utc(spark)
    root = fresh_path(spark, "intake_load")
    result = intake_plan.load_intake(read_order_intake(spark, tables_dir), f"{root}/orders", f"{root}/quarantine")
    return intake_plan.load_summary(spark, result)


# ---------------------------------------------------------------- further reports


def duplicate_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated order keys, with whether their rows are exact copies or conflict."""
    return quality.duplicate_versions(_orders(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of lifecycle moves between consecutive changes of an order in the change feed."""
    use_utc(spark)
    return changes.status_transitions(read_order_changes(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the highest delivered revenue."""
    return reports.top_customers(_orders(spark, tables_dir))


def change_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit date, how many changes arrived within a minute, hour, day, week, or later."""
    use_utc(spark)
    return changes.delivery_delay(read_order_changes(spark, tables_dir))


def intake_rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected intake records per channel and failed rule, to show which sources send bad data."""
    return conform.rejection_reasons(_conformed_intake(spark, tables_dir))


def created_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders by days between order date and row creation, to size an extract's lookback."""
    return reports.created_lag_profile(_orders(spark, tables_dir))


def promo_code_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and average spend per promo code, next to orders without one."""
    return reports.promo_code_performance(_orders(spark, tables_dir))


# ---------------------------------------------------------------- customers


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table, one row per customer, written and read back."""
    return _written(customers.customer_master(_orders(spark, tables_dir)), "customers")


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first order, how many customers order again in each later month."""
    return customers.retention_cohorts(_orders(spark, tables_dir))


def export_pseudonymised_orders(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Orders without personal details, written and read back.

    The secret behind the pseudonyms comes from the session's ``spark.orderlake.pseudonymSecret`` unless
    given. If that is unset, it gets a random one, and pseudonyms only agree within the session.
    """
    setting = "spark.orderlake.pseudonymSecret"
    if secret is None and not spark.conf.get(setting, None):
        spark.conf.set(setting, secrets.token_hex(32))
    return _written(customers.pseudonymised_orders(_orders(spark, tables_dir), secret or spark.conf.get(setting)), "orders_pseudonymised")


def on_time_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how many orders were delivered within their promised window."""
    return changes.on_time_delivery(_orders(spark, tables_dir), read_order_changes(spark, tables_dir))


def audit_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that contradict the state of their order, to look at before a merge."""
    return changes.contradicting_changes(_orders(spark, tables_dir), read_order_changes(spark, tables_dir))


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order with the time it was valid, written and read back."""
    return _written(changes.version_history(_orders(spark, tables_dir), read_order_changes(spark, tables_dir)), "order_versions")


def daily_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders standing in each status at the end of every day, to show a growing backlog."""
    return backlog.daily_backlog(_orders(spark, tables_dir), read_order_changes(spark, tables_dir))


def build_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by month, region, category and status with all subtotals, written and read back."""
    return _written(cube.sales_cube(_orders(spark, tables_dir)), "sales_cube")


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they buy."""
    return customer_scores.score_customers(customer_master(spark, tables_dir))


def find_resubmitted_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake records that repeat an earlier record under a new id, so that retries don't become orders."""
    return resubmissions.resubmitted_records(read_order_intake(spark, tables_dir))


def forecast_category_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units each category sells in the next four weeks, and how the last four would have been forecast."""
    return demand.forecast_demand(_orders(spark, tables_dir))


def plan_delivery_hubs(spark: SparkSession, tables_dir: str, count: int = 8) -> DataFrame:
    """Locations for ``count`` delivery hubs, near the places that orders go to."""
    return hubs.plan_hubs(_orders(spark, tables_dir), count)


def erase_customer_data(
    spark: SparkSession, tables_dir: str, names: Sequence[str] = ("Ana María Anwyn", "Ana María Dunven"), target: str | None = None
) -> DataFrame:
    """What the order tables hold about the named customers, after writing the tables without it to ``target``
    (by default a new folder)."""
    orders = {"order_rows": _orders(spark, tables_dir)}
    feeds = {"order_changes": read_order_changes(spark, tables_dir), "order_intake": read_order_intake(spark, tables_dir)}
    return erasure.erase_customers(orders | feeds, names, target or fresh_path(spark, "tables_after_erasure"))
