"""Weekly demand per product category, and a forecast of it."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.metadata import parse_metadata_columns

YEAR = 52
#: Weeks that make up the present level of demand.
RECENT = 12


def _peaks(total: np.ndarray) -> np.ndarray:
    """How far each week's demand over all categories stands out from the weeks around it, as a factor."""
    usual = np.array([np.median(total[max(0, i - 4) : i + 5]) for i in range(len(total))])
    return np.divide(total, usual, out=np.ones(len(total)), where=(usual > 0) & (total > 0))


def forecast_factors(total: np.ndarray, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """What to multiply a category's weekly units by so that their sum is its present level, and that level by
    for each of the ``ahead`` weeks that follow.

    The level of recent weeks goes on. Weeks that stood out a year before, such as those before a holiday,
    stand out again; that is judged by the ``total`` of all categories, where chance matters less.
    """
    if not len(total):
        return np.zeros(0), np.zeros(ahead)
    peaks = _peaks(total)
    year_before = len(total) - YEAR + np.arange(ahead)
    again = np.where(year_before >= 0, peaks[np.clip(year_before, 0, len(peaks) - 1)], 1.0)
    shares = 1 / (peaks * min(RECENT, len(peaks)))
    shares[:-RECENT] = 0
    return shares, again


def forecast_weeks(units: np.ndarray, total: np.ndarray, ahead: int) -> np.ndarray:
    """Units of one category in the ``ahead`` weeks that follow its weekly ``units``."""
    shares, again = forecast_factors(total, ahead)
    return (units * shares).sum() * again


def forecast_demand(orders: DataFrame, weeks: int = 4, history: int = 2 * YEAR + 4) -> DataFrame:
    """``category, week_end, actual_units, forecast_units``: the latest ``weeks`` weeks, forecast from those before
    them, and as many weeks to come.

    Weeks are counted back from the latest order date. Only sums by category and week are gathered: at most
    ``history`` of them for a category, which is as far back as a forecast looks.
    """
    schema = "category string, week_end date, actual_units bigint, forecast_units double"
    first, latest = orders.agg(F.min("order_date"), F.max("order_date")).first()
    if latest is None:
        return orders.sparkSession.createDataFrame([], schema)
    whole, rest = divmod((latest - first).days + 1, 7)
    known = min(history, whole + (rest > 0))
    # The oldest week may hold a few days only. Nothing is learnt from it if there are others.
    start = int(whole < known and whole > weeks)
    week = F.least(F.floor(F.date_diff(F.lit(latest), "order_date") / 7), F.lit(known)).cast("int")
    goods = parse_metadata_columns(orders.select("order_date", "product_metadata"), ("category", "quantity"))
    goods = goods.where("category is not null").select(F.lower(F.trim("category")).alias("category"), week.alias("week"), "quantity")
    weekly = goods.groupBy("category", "week").agg(F.coalesce(F.sum(F.greatest("quantity", F.lit(0))), F.lit(0)).alias("units"))
    total = np.zeros(known)
    for row in weekly.where(F.col("week") < known).groupBy("week").agg(F.sum("units").alias("units")).collect():
        total[known - 1 - row.week] = row.units

    forecasts = []
    for end in (max(0, known - weeks), known):
        shares, again = forecast_factors(total[start:end], weeks)
        # By weeks before the latest; those that lie too far back have no share.
        back = np.zeros(known + 1)
        back[known - end : known - end + len(shares)] = shares[::-1]
        level = F.aggregate("weekly", F.lit(0.0), lambda sum, w: sum + w["units"] * F.get(F.lit(back.tolist()), w["week"]))
        forecasts += [level * float(factor) for factor in again]
    # In order of weeks, so that sums of fractions always come out the same.
    categories = weekly.groupBy("category").agg(F.array_sort(F.collect_list(F.struct("week", "units"))).alias("weekly"))
    rows = []
    for ahead, forecast in zip(range(1 - weeks, weeks + 1), forecasts):
        sold = F.filter("weekly", lambda w: (w["week"] == -ahead) & (w["week"] < known))
        actual = F.coalesce(F.get(sold, F.lit(0))["units"], F.lit(0)) if ahead <= 0 else F.lit(None)
        week_end = F.lit(latest + dt.timedelta(weeks=ahead))
        rows.append(F.struct(week_end.alias("week_end"), actual.cast("bigint").alias("actual_units"), forecast.alias("forecast_units")))
    return categories.select("category", F.inline(F.array(*rows)))
