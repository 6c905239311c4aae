"""Comparison helpers: run DuckDB SQL over the same Parquet tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def normalise_rows(rows) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a, e = normalise_rows(actual), normalise_rows(expected)
    if ordered:
        assert a == e
    else:
        missing = Counter(e) - Counter(a)
        extra = Counter(a) - Counter(e)
        assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
