"""Parallel reads of the order table from a relational database over JDBC.

The read is split on an integer key into ranges, one task each. By default the bounds are
probed first: the database computes MIN and MAX of the key itself (one small query, one row
back), and an empty table falls back to a single unpartitioned read. Bounds only decide how the
key range is split; they never filter, so rows outside them still arrive (in the first or last
range). ``quantile_bounds`` splits on the key's distribution instead, for keys that are sparse
or unevenly spread, where equal-width ranges would leave most rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.contract import ORDER_FIELDS

DEFAULT_PARTITIONS = 4
DEFAULT_FETCH_SIZE = 1000


@dataclass(frozen=True)
class JdbcSource:
    """Where a table lives: JDBC URL, table name and connection properties (user, driver, ...)."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


def key_bounds(spark: SparkSession, source: JdbcSource, key: str = "order_id") -> DataFrame:
    """``min_id, max_id`` of the key, computed by the database; both NULL for an empty table."""
    query = f"(SELECT MIN({key}) AS min_id, MAX({key}) AS max_id FROM {source.table}) key_bounds"
    bounds = spark.read.jdbc(source.url, query, properties=dict(source.properties))
    return bounds.select(
        F.col(bounds.columns[0]).cast("bigint").alias("min_id"),
        F.col(bounds.columns[1]).cast("bigint").alias("max_id"),
    )


def conform_order_types(rows: DataFrame) -> DataFrame:
    """Casts columns read from the database to the order table's Spark types, in table order.

    Column names are matched case-insensitively (some databases return upper-case names).
    """
    by_lower = {c.lower(): c for c in rows.columns}
    return rows.select(*[F.col(by_lower[name]).cast(dtype).alias(name) for name, dtype in ORDER_FIELDS])


def read_key_ranges(
    spark: SparkSession,
    source: JdbcSource,
    key: str = "order_id",
    num_partitions: int = DEFAULT_PARTITIONS,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The whole table, read in ``num_partitions`` parallel key ranges.

    Without ``bounds`` the key's MIN and MAX are probed first; an empty table is read in one
    task. Given ``bounds`` are used as they are, with no probe.
    """
    props = dict(source.properties)
    props["fetchsize"] = str(fetch_size)
    if bounds is None:
        row = key_bounds(spark, source, key).first()
        if row is None or row["min_id"] is None:
            return conform_order_types(spark.read.jdbc(source.url, source.table, properties=props))
        bounds = (row["min_id"], row["max_id"])
    lower, upper = bounds
    rows = spark.read.jdbc(
        source.url,
        source.table,
        column=key,
        lowerBound=lower,
        upperBound=max(upper, lower + 1),
        numPartitions=num_partitions,
        properties=props,
    )
    return conform_order_types(rows)


def range_predicates(key: str, cut_points: Sequence[int]) -> list[str]:
    """WHERE clauses splitting ``key`` at ascending ``cut_points``; together they cover every row
    exactly once, NULL keys going to the first range."""
    if not cut_points:
        return ["1 = 1"]
    preds = [f"{key} < {cut_points[0]} OR {key} IS NULL"]
    preds += [f"{key} >= {lo} AND {key} < {hi}" for lo, hi in zip(cut_points, cut_points[1:])]
    preds.append(f"{key} >= {cut_points[-1]}")
    return preds


def quantile_bounds(spark: SparkSession, source: JdbcSource, key: str, num_partitions: int) -> list[int]:
    """Cut points at the key's quantiles, computed by the database (PostgreSQL ``percentile_disc``);
    none for a single partition."""
    if num_partitions < 2:
        return []
    fractions = ", ".join(f"{i / num_partitions:.6f}" for i in range(1, num_partitions))
    query = (
        f"(SELECT percentile_disc(ARRAY[{fractions}]) WITHIN GROUP (ORDER BY {key}) AS cuts "
        f"FROM {source.table}) key_quantiles"
    )
    row = spark.read.jdbc(source.url, query, properties=dict(source.properties)).first()
    cuts = row[0] if row is not None and row[0] is not None else []
    return sorted({int(c) for c in cuts})


def read_balanced_ranges(
    spark: SparkSession,
    source: JdbcSource,
    key: str = "order_id",
    num_partitions: int = DEFAULT_PARTITIONS,
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """The whole table in ranges of about equal row counts, for sparse or skewed keys."""
    props = dict(source.properties)
    props["fetchsize"] = str(fetch_size)
    predicates = range_predicates(key, quantile_bounds(spark, source, key, num_partitions))
    return conform_order_types(spark.read.jdbc(source.url, source.table, predicates=predicates, properties=props))
