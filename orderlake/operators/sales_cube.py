"""One summary table of sales with all subtotals, for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.customers import customer_key
from orderlake.operators.metadata import parse_metadata_columns

DIMENSIONS = ("month", "region", "category", "order_status")


def region_of(address: Column) -> Column:
    """The region in an address's first line, which ends like ``Tessaly, WR 7809``; NULL if it doesn't."""
    first_line = F.trim(F.substring_index(address, "\n", 1))
    return F.upper(F.nullif(F.regexp_extract(first_line, r", +(\p{L}+) +[0-9]+$", 1), F.lit("")))


def sales_cube(orders: DataFrame) -> DataFrame:
    """Orders, customers and revenue for each subset of the dimensions and each combination of their values.

    ``grouped_by`` names the subset's dimensions; the others are NULL. Before rows are multiplied for the
    sixteen subsets, they are reduced to one per combination and customer.
    """
    described = parse_metadata_columns(orders, ("category",)).select(
        F.date_format("order_date", "yyyy-MM").alias("month"),
        region_of(F.col("shipping_address")).alias("region"),
        "category",
        "order_status",
        customer_key(F.col("customer_name")).alias("customer"),
        "order_amount",
    )
    reduced = described.groupBy(*DIMENSIONS, "customer").agg(F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("revenue"))
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    cube = reduced.cube(*DIMENSIONS).agg(
        named.alias("grouped_by"),
        F.sum("orders").alias("orders"),
        F.count_distinct("customer").alias("customers"),
        F.sum("revenue").cast("decimal(23,2)").alias("revenue"),
    )
    return cube.select("grouped_by", *DIMENSIONS, "orders", "customers", "revenue")
