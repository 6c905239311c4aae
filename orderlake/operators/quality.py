"""Data-quality rules over the order table.

A rule is an aggregate (its *observed* value) and a pass condition on that value. Any list of
rules is evaluated in a single aggregation over the input, so a suite of fourteen assertions
costs one scan and one small shuffle, and every assertion is evaluated even when another fails.
The result has one row per rule: ``rule, column_name, observed, passed``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.rows import row_digest
from orderlake.contract import (
    MAX_NAME_LENGTH,
    ORDER_COLUMNS,
    MIN_ROWS_DEFAULT,
    ORDER_STATUSES,
    RATING_MAX,
    RATING_MIN,
    REQUIRED_COLUMNS,
)

RESULT_COLUMNS = ("rule", "column_name", "observed", "passed")


@dataclass(frozen=True)
class Rule:
    """One assertion: an aggregate giving ``observed`` and a predicate on it giving ``passed``."""

    rule: str
    column: str | None
    observed: Column
    passes: Callable[[Column], Column]


def _zero_passes(observed: Column) -> Column:
    return observed == 0


def min_rows(n: int = MIN_ROWS_DEFAULT) -> Rule:
    """The input holds at least ``n`` rows, repeated rows counted."""
    return Rule("min_rows", None, F.count(F.lit(1)), lambda observed: observed >= n)


def not_null(*columns: str) -> list[Rule]:
    """One rule per column: the number of rows where it is NULL must be zero."""
    cols = columns or REQUIRED_COLUMNS
    return [Rule("not_null", c, F.count_if(F.col(c).isNull()), _zero_passes) for c in cols]


def non_negative(column: str = "order_amount") -> Rule:
    """No value below zero; zero and NULL pass."""
    return Rule("non_negative", column, F.count_if(F.col(column) < 0), _zero_passes)


def allowed_values(column: str = "order_status", values: Sequence[str] = ORDER_STATUSES) -> Rule:
    """Counts distinct non-NULL values (not rows) outside the allowed set, compared exactly."""
    c = F.col(column)
    return Rule("allowed_values", column, F.count_distinct(F.when(~c.isin(list(values)), c)), _zero_passes)


def in_range(column: str = "customer_rating", lo: int = RATING_MIN, hi: int = RATING_MAX) -> Rule:
    """Counts non-NULL values outside ``[lo, hi]``; NULL is valid."""
    c = F.col(column)
    return Rule("range", column, F.count_if(c.isNotNull() & ~c.between(lo, hi)), _zero_passes)


def max_length(column: str = "customer_name", limit: int = MAX_NAME_LENGTH) -> Rule:
    """Counts values longer than ``limit`` characters."""
    return Rule("max_length", column, F.count_if(F.length(column) > limit), _zero_passes)


def unique(column: str = "order_id") -> Rule:
    """Surplus rows per key: non-NULL values minus distinct values (exact copies included)."""
    return Rule("unique", column, F.count(column) - F.count_distinct(column), _zero_passes)


def extract_suite_rules(min_row_count: int = MIN_ROWS_DEFAULT) -> list[Rule]:
    """The fourteen assertions the extract job makes: row count, ten NOT NULLs, amount, status, rating."""
    return [min_rows(min_row_count), *not_null(), non_negative(), allowed_values(), in_range()]


def _rule_row(rule: Rule, observed: Column) -> Column:
    return F.struct(
        F.lit(rule.rule).alias("rule"),
        F.lit(rule.column).cast("string").alias("column_name"),
        observed.alias("observed"),
        rule.passes(observed).alias("passed"),
    )


def evaluate(df: DataFrame, rules: Sequence[Rule], with_verdict: bool = False) -> DataFrame:
    """Evaluates all ``rules`` in one aggregation over ``df``; one output row per rule.

    With ``with_verdict`` a last row ``rule='suite'`` counts the failed rules and passes only
    when every rule passes.
    """
    if not rules:
        raise ValueError("no rules to evaluate")
    names = [f"_observed_{i}" for i in range(len(rules))]
    totals = df.agg(*[r.observed.cast("bigint").alias(n) for r, n in zip(rules, names)])
    rows = [_rule_row(r, F.col(n)) for r, n in zip(rules, names)]
    if with_verdict:
        failed = sum((F.when(r.passes(F.col(n)), 0).otherwise(1) for r, n in zip(rules, names)), F.lit(0))
        rows.append(
            F.struct(
                F.lit("suite").alias("rule"),
                F.lit(None).cast("string").alias("column_name"),
                failed.cast("bigint").alias("observed"),
                (failed == 0).alias("passed"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def extract_suite(df: DataFrame, min_row_count: int = MIN_ROWS_DEFAULT) -> DataFrame:
    """The extract job's fourteen assertions plus the overall verdict row."""
    return evaluate(df, extract_suite_rules(min_row_count), with_verdict=True)


def row_failures(df: DataFrame) -> Column:
    """Names of the row-level rules a row breaks, in rule order (an empty array when none)."""
    c = F.col
    checks: list[tuple[Column, str]] = [(c(col).isNull(), f"not_null:{col}") for col in REQUIRED_COLUMNS]
    checks += [
        (c("order_amount") < 0, "non_negative:order_amount"),
        (c("order_status").isNotNull() & ~c("order_status").isin(list(ORDER_STATUSES)), "allowed_values:order_status"),
        (c("customer_rating").isNotNull() & ~c("customer_rating").between(RATING_MIN, RATING_MAX), "range:customer_rating"),
        (F.length("customer_name") > MAX_NAME_LENGTH, "max_length:customer_name"),
        (F.coalesce(c("_key_repeats"), F.lit(False)), "unique:order_id"),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def repeated_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys that occur in more than one row; one row each, ``key, _key_repeats=true``.

    A partial (map-side) count runs before the shuffle, so only keys and counts move.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key, F.lit(True).alias("_key_repeats"))
    )


def quarantine_rows(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Every row that breaks at least one table constraint, with ``failed_rules`` in rule order.

    Keys occurring more than once are found with a partial count over the key column alone;
    that (usually small) set is then joined back. Adaptive execution broadcasts it if its measured
    size allows, and then the full rows are not shuffled.
    """
    repeats = repeated_keys(orders, key)
    flagged = orders.join(repeats, key, "left")
    return (
        flagged.select(*ORDER_COLUMNS, row_failures(flagged).alias("failed_rules"))
        .where(F.size("failed_rules") > 0)
    )


def duplicate_versions(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """For each key held by more than one row: ``row_count``, ``versions`` (distinct rows over all
    fifteen columns, NULL equal to NULL) and ``kind``: 'exact_copies' when all rows are equal,
    else 'conflicting'. Exact copies can be dropped safely; conflicting ones need a rule.

    Only rows of repeated keys take part, each reduced to ``(key, digest of the row)``. Both
    levels aggregate partially before their shuffle, so exact copies collapse on each task and
    a key holding a large share of all rows never gathers in one task.
    """
    repeats = repeated_keys(orders, key).select(key)
    rows = orders.select(*ORDER_COLUMNS).join(repeats, key, "left_semi")
    per_version = rows.groupBy(key, row_digest(ORDER_COLUMNS).alias("_digest")).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_version.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("versions")
    )
    kind = F.when(F.col("versions") == 1, F.lit("exact_copies")).otherwise(F.lit("conflicting"))
    return per_key.select(key, "row_count", "versions", kind.alias("kind"))
