"""Rounding of money and averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(col: Column | str) -> Column:
    """Round half up to two decimals (Spark's ``round``, not banker's ``bround``)."""
    return F.round(F.col(col) if isinstance(col, str) else col, 2)
