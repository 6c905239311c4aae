"""How many orders stand in each status at the end of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.changes import version_history


def daily_backlog(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions that hold at each day's end, by status: ``day, order_status, orders``.

    A version holds from its ``valid_from`` (for rows of the table, their ``created_at``) to its
    ``valid_to``. Each adds one to its status on the day it starts and takes it away on the day it ends, so
    what is shuffled is one number per day and status. Running totals of those give the backlog, and each
    total is repeated for the days on which nothing changed, up to the last day on which any version starts
    or ends.
    """
    day = lambda name: F.to_date(name)
    history = version_history(orders, changes).select(
        "order_status", day(F.coalesce("valid_from", "created_at")).alias("start"), day("valid_to").alias("end")
    )
    # One that ends on the day it starts, or before, never sees a day's end; its days still count.
    holds = F.when(F.col("end") <= F.col("start"), 0).otherwise(1)
    steps = F.array(F.struct(F.col("start").alias("day"), holds.alias("step")), F.struct(F.col("end").alias("day"), (-holds).alias("step")))
    moves = history.select("order_status", F.inline(steps)).where("day is not null")
    net = moves.groupBy("order_status", "day").agg(F.sum("step").alias("step"))

    by_day = Window.partitionBy("order_status").orderBy("day")
    last_day = F.max("day").over(Window.partitionBy())
    totals = net.withColumn("last_day", last_day).select(
        "order_status",
        "day",
        F.sum("step").over(by_day).alias("orders"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "last_day").alias("until"),
    )
    days = F.explode(F.sequence("day", "until"))
    return totals.where("orders > 0").select(days.alias("day"), "order_status", "orders")
