"""Quality rules against a plain-Python evaluation on generated rows, and the guarded join's paths."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.contract import ORDER_SCHEMA, ORDER_STATUSES, REQUIRED_COLUMNS
from orderlake.operators import quality
from orderlake.sources.tables import read_order_rows
from tests.helpers import assert_same_rows

_statuses = st.sampled_from(list(ORDER_STATUSES) + ["Delivered", " shipped", "", "lost"]) | st.none()
_rows = st.lists(
    st.tuples(
        st.integers(1, 12) | st.none(),
        st.sampled_from(["a", "", "x" * 101]) | st.none(),
        st.sampled_from([Decimal("-1.00"), Decimal("0.00"), Decimal("12.50")]) | st.none(),
        st.integers(-1, 7) | st.none(),
        _statuses,
    ),
    max_size=30,
)


def _frame(spark, rows):
    full = []
    for order_id, name, amount, rating, status in rows:
        full.append((order_id, "u", name, "addr", amount, rating, False, dt.date(2025, 1, 1),
                     dt.datetime(2025, 1, 1), "3 days", None, None, status, 1.0, 2.0))
    return spark.createDataFrame(full, ORDER_SCHEMA)


def _expected_suite(rows, minimum):
    cols = {"order_id": 0, "customer_name": 1, "order_amount": 2, "order_status": 4}
    observed = [("min_rows", None, len(rows), len(rows) >= minimum)]
    for c in REQUIRED_COLUMNS:
        nulls = sum(1 for r in rows if r[cols[c]] is None) if c in cols else 0
        observed.append(("not_null", c, nulls, nulls == 0))
    negative = sum(1 for r in rows if r[2] is not None and r[2] < 0)
    bad_values = len({r[4] for r in rows if r[4] is not None and r[4] not in ORDER_STATUSES})
    bad_ratings = sum(1 for r in rows if r[3] is not None and not 1 <= r[3] <= 5)
    observed += [("non_negative", "order_amount", negative, negative == 0),
                 ("allowed_values", "order_status", bad_values, bad_values == 0),
                 ("range", "customer_rating", bad_ratings, bad_ratings == 0)]
    failed = sum(1 for o in observed if not o[3])
    return observed + [("suite", None, failed, failed == 0)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_rows)
def test_suite_and_quarantine_match_python(spark, rows):
    df = _frame(spark, rows)
    assert_same_rows(quality.extract_suite(df, 5).collect(), _expected_suite(rows, 5))
    repeats = {k for k in (r[0] for r in rows) if k is not None and sum(1 for r in rows if r[0] == k) > 1}
    flagged = 0
    for order_id, name, amount, rating, status in rows:
        broken = (
            order_id is None or name is None or amount is None or status is None
            or (amount is not None and amount < 0)
            or (status is not None and status not in ORDER_STATUSES)
            or (rating is not None and not 1 <= rating <= 5)
            or (name is not None and len(name) > 100)
            or order_id in repeats
        )
        flagged += broken
    assert quality.quarantine_rows(df).count() == flagged
