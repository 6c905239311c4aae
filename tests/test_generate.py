"""The order generator: repeatable, independent of partitioning, valid, and with the stated shares."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderlake.contract import ORDER_SCHEMA
from orderlake.operators import quality
from orderlake.sources.generate import STATUS_WEIGHTS, generate_orders

AS_OF = dt.date(2025, 6, 30)
N = 100_000


@pytest.fixture(scope="module")
def generated(spark):
    return generate_orders(spark, N, seed=7, as_of=AS_OF).cache()


def _share(df, cond) -> float:
    return df.where(cond).count() / N


def _within(observed: float, p: float) -> bool:
    return abs(observed - p) <= 5 * math.sqrt(p * (1 - p) / N)


def test_schema_and_repeatability(spark, generated):
    assert [(f.name, f.dataType) for f in generated.schema] == [(f.name, f.dataType) for f in ORDER_SCHEMA]
    small_a = generate_orders(spark, 500, seed=3, as_of=AS_OF, num_partitions=1).collect()
    small_b = generate_orders(spark, 500, seed=3, as_of=AS_OF, num_partitions=7).collect()
    assert small_a == small_b
    assert small_a != generate_orders(spark, 500, seed=4, as_of=AS_OF).collect()


def test_generated_rows_pass_every_quality_rule(generated):
    rules = quality.extract_suite_rules() + [quality.unique(), quality.max_length()]
    assert all(r["passed"] for r in quality.evaluate(generated, rules).collect())


def test_shares_and_ranges(generated):
    for status, weight in STATUS_WEIGHTS.items():
        assert _within(_share(generated, F.col("order_status") == status), weight / 100), status
    assert _within(_share(generated, F.col("customer_rating").isNull()), 0.125)
    assert _within(_share(generated, F.col("promo_codes").isNull()), 0.5)
    assert _share(generated, F.col("order_amount").between(5, 5000)) == 1
    assert _share(generated, F.datediff(F.lit(AS_OF), "order_date").between(1, 730)) == 1
