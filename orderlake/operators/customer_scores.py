"""Scores from 1 to 5 for how recently, how often and for how much a customer buys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import fresh_path

SCORES = {"recency_score": "last_order", "frequency_score": "orders", "value_score": "delivered_revenue"}
LEVELS = 5


def values_at_ranks(rows: DataFrame, column: str, ranks: list[int]) -> list:
    """The exact values of ``column`` at ``ranks`` (from 1) in ascending order, NULL values left out.

    Values are counted and written in order, part by part. The rows before a part follow from the parts'
    totals, so no task sorts more than its part. A rank beyond the last value gives None.
    """
    counted = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    path = fresh_path(rows.sparkSession, "values_in_order")
    counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ordered = rows.sparkSession.read.parquet(path)
    totals = ordered.groupBy("part").agg(F.sum("n").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ranked = ordered.join(before, "part").select("value", reached.alias("reached"))
    return list(ranked.agg(*[F.min(F.when(F.col("reached") >= r, F.col("value"))).alias(f"at_{r}") for r in ranks]).first())


def _score(column: str, borders: list) -> Column:
    score = F.lit(1)
    for border in borders:
        if border is not None:
            score += F.coalesce(F.col(column) > F.lit(border), F.lit(False)).cast("int")
    return score


def score_customers(customers: DataFrame) -> DataFrame:
    """``customer_key`` and its three scores, from the columns of the customer table.

    A score is 1 plus the whole part of ``5 * smaller / all``, where ``smaller`` counts the customers with a
    strictly smaller value. So it only depends on which of four borders a value exceeds: those at each fifth
    of the order. A missing value scores 1.
    """
    total = customers.count()
    ranks = sorted({-(-total * k // LEVELS) for k in range(1, LEVELS)}) if total else []
    steps = [-(-total * k // LEVELS) for k in range(1, LEVELS)] if total else []
    scores = []
    for name, column in SCORES.items():
        at = dict(zip(ranks, values_at_ranks(customers, column, ranks))) if ranks else {}
        scores.append(_score(column, [at[r] for r in steps]).alias(name))
    return customers.select("customer_key", *scores)
