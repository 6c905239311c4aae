"""Reports over the order table.

Each report is a function from the order table to a small DataFrame. Money stays decimal from
input to output (sums and averages of ``decimal(12,2)`` are exact before rounding), averages
skip NULLs, and counts include repeated rows. Grouped reports aggregate partially before their
shuffle, so a very frequent key (one status, one customer) never reaches a single task as raw
rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderlake.contract import REVENUE_STATUSES
from orderlake.functions.json_fields import field_node, keep_last_repeated_key, kind_of, number_as_int, parse_json_object
from orderlake.functions.money import r2



def _amount():
    return F.col("order_amount")


def _rating():
    return F.col("customer_rating")


def _status():
    return F.col("order_status")


def row_count(orders: DataFrame) -> DataFrame:
    """``total_rows``: every row, repeated rows included."""
    return orders.agg(F.count(F.lit(1)).alias("total_rows"))


def _summary_columns() -> list:
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_name").alias("unique_customers"),
        r2(F.avg(_amount())).alias("avg_order_amount"),
        F.min("order_date").alias("earliest_order"),
        F.max("order_date").alias("latest_order"),
    ]


def order_summary(orders: DataFrame) -> DataFrame:
    """Rows, exact distinct customer names, rounded mean amount, first and last order date."""
    return orders.agg(*_summary_columns())


def load_profile(orders: DataFrame) -> DataFrame:
    """The order summary plus unrated orders, repeat orders and orders without promo codes."""
    return orders.agg(
        *_summary_columns(),
        F.count_if(_rating().isNull()).alias("null_ratings"),
        F.count_if(F.col("is_repeat_customer")).alias("repeat_customers"),
        F.count_if(F.col("promo_codes").isNull()).alias("no_promo"),
    )


def status_counts(orders: DataFrame) -> DataFrame:
    """Rows per status value as stored (NULL its own row), largest first."""
    return (
        orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("order_status"))
    )


def status_revenue_rating(orders: DataFrame) -> DataFrame:
    """Per status: orders, total and mean amount, mean rating; highest revenue first."""
    return (
        orders.groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            r2(F.sum(_amount())).alias("total_revenue"),
            r2(F.avg(_amount())).alias("avg_order_value"),
            r2(F.avg(_rating())).alias("avg_rating"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("order_status"))
    )


def status_revenue_range(orders: DataFrame) -> DataFrame:
    """Per status: orders and the total, mean, smallest and largest amount; highest revenue first."""
    return (
        orders.groupBy("order_status")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            r2(F.sum(_amount())).alias("total_revenue"),
            r2(F.avg(_amount())).alias("avg_order_value"),
            r2(F.min(_amount())).alias("min_order"),
            r2(F.max(_amount())).alias("max_order"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("order_status"))
    )


def monthly_delivered_revenue(orders: DataFrame, delivered: str = "delivered") -> DataFrame:
    """Delivered orders per calendar year and month of the order date, oldest first, no limit."""
    return (
        orders.where(_status() == delivered)
        .groupBy(F.year("order_date").alias("yr"), F.month("order_date").alias("mo"))
        .agg(F.count(F.lit(1)).alias("orders"), r2(F.sum(_amount())).alias("revenue"))
        .orderBy("yr", "mo")
    )


def recent_monthly_trend(orders: DataFrame, months: int = 12, delivered: str = "delivered") -> DataFrame:
    """Delivered and rated orders per ``yyyy-MM`` month, for the latest ``months`` months with data.

    Unrated orders are left out of the revenue as well. The limit is a top-k over at most one
    row per month, planned without a global sort.
    """
    return (
        orders.where((_status() == delivered) & _rating().isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            r2(F.sum(_amount())).alias("revenue"),
            r2(F.avg(_rating())).alias("avg_rating"),
        )
        .orderBy(F.desc("month"))
        .limit(months)
    )


def repeat_flag_spend(orders: DataFrame) -> DataFrame:
    """Orders and rounded mean spend per repeat flag, shown as the text 'true' or 'false'."""
    return orders.groupBy(F.col("is_repeat_customer").cast("string").alias("repeat_customer")).agg(
        F.count(F.lit(1)).alias("cnt"), r2(F.avg(_amount())).alias("avg_spend")
    )


def customer_type_behaviour(orders: DataFrame) -> DataFrame:
    """Repeat against new buyers: orders, mean spend, mean rating, orders carrying promo codes.

    Rows group by the flag itself, so a NULL flag gives a second 'New' row; an empty promo
    list counts as used.
    """
    flag = F.col("is_repeat_customer")
    return (
        orders.groupBy(flag)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            r2(F.avg(_amount())).alias("avg_spend"),
            r2(F.avg(_rating())).alias("avg_rating"),
            F.count_if(F.col("promo_codes").isNotNull()).alias("used_promo"),
        )
        .select(
            F.when(flag, F.lit("Repeat")).otherwise(F.lit("New")).alias("customer_type"),
            "orders",
            "avg_spend",
            "avg_rating",
            "used_promo",
        )
    )


def category_breakdown(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean quantity per JSON ``category`` of the product metadata.

    Rows without metadata are dropped. The category is the value as written (a number is
    grouped by its text); a missing or null category, or text that is not a JSON object, forms
    one NULL group. The metadata is parsed once per row and each key looked up once.
    """
    keep_last_repeated_key(orders.sparkSession)
    meta = F.col("_meta")
    docs = orders.where(F.col("product_metadata").isNotNull()).select(
        "order_amount", parse_json_object(F.col("product_metadata")).alias("_meta")
    )
    nodes = docs.select(
        "order_amount",
        F.try_variant_get(meta, "$.category", "string").alias("category"),
        field_node(meta, "quantity").alias("_qty"),
    )
    typed = nodes.select("order_amount", "category", "_qty", kind_of(F.col("_qty")).alias("_qty_kind"))
    return (
        typed.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            r2(F.sum(_amount())).alias("revenue"),
            r2(F.avg(number_as_int(F.col("_qty"), F.col("_qty_kind")))).alias("avg_qty"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category"))
    )


def daily_revenue(orders: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Rounded revenue per order date over orders in ``statuses`` (exact text)."""
    return (
        orders.where(_status().isin(list(statuses)))
        .groupBy("order_date")
        .agg(r2(F.sum(_amount())).alias("daily_revenue"))
    )


def running_revenue(
    orders: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES, last: int = 20
) -> DataFrame:
    """Cumulative daily revenue by date, shown for the latest ``last`` dates, newest first.

    The window runs after the per-date aggregation, so it sees one row per distinct order date
    (a few thousand rows at most, whatever the table size); the limit comes after the window,
    so the totals cover all history. Missing dates are not filled.
    """
    daily = daily_revenue(orders, statuses)
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.select(
            "order_date",
            "daily_revenue",
            r2(F.sum("daily_revenue").over(upto)).cast("decimal(33,2)").alias("running_total"),
        )
        .orderBy(F.desc("order_date"))
        .limit(last)
    )


def approx_unique_customers(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer names, for tables too large to count exactly.

    Each task keeps one fixed-size sketch, so neither repeated rows nor a very frequent
    customer add memory or bias; a relative standard deviation of 1% keeps the estimate well
    inside 5% of the exact count.
    """
    return orders.agg(
        F.approx_count_distinct("customer_name", rsd=relative_sd).cast("double").alias("approx_unique_customers")
    )


def describe(orders: DataFrame) -> DataFrame:
    """The table's schema as rows ``col_name, data_type, comment``, without reading any data.

    ``DESCRIBE`` runs on the driver against the plan's schema; its result is already a small
    local relation, so the temporary view can be dropped at once.
    """
    spark = orders.sparkSession
    view = f"describe_{uuid.uuid4().hex}"
    orders.createOrReplaceTempView(view)
    try:
        return spark.sql(f"DESCRIBE `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def run_sql(df: DataFrame, name: str, statement: str) -> DataFrame:
    """Registers ``df`` as the temporary view ``name`` and runs ``statement`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(statement)


def top_customers(orders: DataFrame, k: int = 20, delivered: str = "delivered") -> DataFrame:
    """The ``k`` customers with the highest delivered revenue: ``customer_name, orders, revenue``.

    Ties are broken by name. One customer may hold a large share of all rows; the per-name
    partial aggregation turns those rows into one row per task before the shuffle, and the
    top-k needs no global sort.
    """
    return (
        orders.where((_status() == delivered) & F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("orders"), r2(F.sum(_amount())).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc("customer_name"))
        .limit(k)
    )


# Lag buckets of ``created_lag_profile``: upper bound in days (inclusive) and label, in order.
CREATED_LAG_BUCKETS = ((0, "same day"), (1, "1 day"), (7, "2-7 days"), (30, "8-30 days"))


def created_lag_profile(orders: DataFrame) -> DataFrame:
    """Orders by how many days after its order date a row was created (UTC): ``lag_bucket, orders``.

    Buckets: 'before order date', 'same day', '1 day', '2-7 days', '8-30 days', 'over 30 days',
    and 'unknown' when either date is NULL. An extract keyed on ``created_at`` and a report keyed
    on ``order_date`` disagree about late rows; this shows how many there are and how late.
    """
    lag = F.datediff(F.to_date("created_at"), F.col("order_date"))
    bucket = F.when(lag.isNull(), F.lit("unknown")).when(lag < 0, F.lit("before order date"))
    for bound, label in CREATED_LAG_BUCKETS:
        bucket = bucket.when(lag <= bound, F.lit(label))
    bucket = bucket.otherwise(F.lit("over 30 days"))
    order = F.array(*[F.lit(x) for x in ["before order date", *(l for _, l in CREATED_LAG_BUCKETS), "over 30 days", "unknown"]])
    return (
        orders.groupBy(bucket.alias("lag_bucket"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.array_position(order, F.col("lag_bucket")))
    )


def promo_code_performance(orders: DataFrame) -> DataFrame:
    """Orders, revenue and average spend per promo code, and for orders without one (NULL).

    Codes that differ in case or outer spaces only are one code, which counts once per order row. A row
    with two codes counts fully under both.
    """
    written = F.transform("promo_codes", lambda code: F.upper(F.trim(code)))
    codes = F.array_distinct(F.filter(written, lambda code: code != ""))
    return (
        orders.select("order_amount", F.explode_outer(codes).alias("promo_code"))
        .groupBy("promo_code")
        .agg(F.count(F.lit(1)).alias("orders"), r2(F.sum(_amount())).alias("revenue"), r2(F.avg(_amount())).alias("avg_spend"))
    )
