"""Customers behind the orders: who they are, who comes back, and their names' pseudonyms."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import r2
from orderlake.operators.metadata import parse_metadata_columns


def customer_key(name: Column) -> Column:
    """The name in lower case without outer spaces; NULL when nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def customer_master(orders: DataFrame, delivered: str = "delivered") -> DataFrame:
    """One row per customer: ``customer_key, name_forms, orders, first_order, last_order, delivered_revenue``.

    Names that differ in case or outer spaces only are one customer. Orders are first reduced to one row
    per customer, stored name and order, so repeated rows and a customer with a large share of all orders
    are combined on each task.
    """
    keyed = orders.select("*", customer_key(F.col("customer_name")).alias("customer_key")).where("customer_key is not null")
    revenue = F.sum(F.when(F.col("order_status") == delivered, F.col("order_amount")))
    per_order = keyed.groupBy("customer_key", "customer_name", "order_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), revenue.alias("revenue")
    )
    return per_order.groupBy("customer_key").agg(
        F.count_distinct("customer_name").alias("name_forms"),
        F.count_distinct("order_id").alias("orders"),
        F.min("first").alias("first_order"),
        F.max("last").alias("last_order"),
        F.coalesce(r2(F.sum("revenue")), F.lit(0)).cast("decimal(23,2)").alias("delivered_revenue"),
    )


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers who order again: ``cohort_month, months_since, active_customers, cohort_size``.

    A cohort is the customers whose first order falls into a month. The table is reduced to the months in
    which each customer ordered before anything is joined. Orders without a date belong to no month and are
    left out.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    active = orders.select(customer_key(F.col("customer_name")).alias("customer"), month.alias("month"))
    active = active.where("customer is not null and month is not null").distinct()
    first = active.groupBy("customer").agg(F.min("month").alias("cohort"))
    moved = active.join(first, "customer").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
    counts = moved.agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return counts.join(sizes, "cohort").select(label.alias("cohort_month"), "months_since", "active_customers", "cohort_size")


def pseudonym(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in hexadecimal: 64 characters whatever the text."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def pseudonymised_orders(orders: DataFrame, secret: str) -> DataFrame:
    """Orders for analysts: no personal details, and a pseudonym in place of the customer's name."""
    return parse_metadata_columns(orders, ("category", "quantity")).select(
        "order_id",
        pseudonym(F.col("customer_name"), secret).alias("customer_pseudonym"),
        *["order_amount", "customer_rating", "is_repeat_customer", "order_date", "created_at", "delivery_window"],
        *["category", "quantity", "promo_codes", "order_status"],
    )
