"""Key bounds and key-range splitting of a parallel source read."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake import jobs
from orderlake.contract import ORDER_SCHEMA
from orderlake.operators import duckdb_sql
from orderlake.sources import jdbc
from orderlake.sources.tables import key_bounds, read_order_rows
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_key_bounds_match_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    _, expected = duckdb_rows(duckdb_sql.SOURCE_KEY_BOUNDS, tables)
    assert_same_rows(jobs.source_key_bounds(spark, tables).collect(), expected)


def test_bounds_of_an_empty_table_are_null(spark):
    assert tuple(key_bounds(spark.createDataFrame([], ORDER_SCHEMA)).first()) == (None, None)


@settings(max_examples=60, deadline=None)
@given(
    keys=st.lists(st.one_of(st.none(), st.integers(-50, 500)), max_size=40),
    cuts=st.lists(st.integers(-100, 600), max_size=6, unique=True),
)
def test_range_predicates_cover_every_key_once(keys, cuts):
    preds = jdbc.range_predicates("k", sorted(cuts))

    def matches(pred: str, k):
        parts = pred.replace("k IS NULL", "NULL_CHECK").split(" OR ")
        ok = False
        for part in parts:
            if part == "NULL_CHECK":
                ok = ok or k is None
                continue
            if part == "1 = 1":
                return True
            if k is None:
                continue
            conds = part.split(" AND ")
            good = True
            for c in conds:
                _, op, v = c.split(" ")
                v = int(v)
                good = good and (k < v if op == "<" else k >= v)
            ok = ok or good
        return ok

    for k in keys:
        assert sum(matches(p, k) for p in preds) == 1


def test_range_predicates_split_a_table_exactly(spark, data_dir):
    orders = read_order_rows(spark, os.path.join(data_dir, "odd"))
    total = orders.count()
    parts = [orders.where(p).count() for p in jdbc.range_predicates("order_id", [100, 1000, 5000])]
    assert sum(parts) == total


class _RecordingReader:
    """Stands in for DataFrameReader.jdbc: records each call and answers from prepared frames."""

    def __init__(self, spark, bounds_row, table_rows):
        self.spark, self.bounds_row, self.table_rows, self.calls = spark, bounds_row, table_rows, []

    def __call__(self, url, table, column=None, lowerBound=None, upperBound=None,
                 numPartitions=None, predicates=None, properties=None):
        self.calls.append({"table": table, "column": column, "lower": lowerBound, "upper": upperBound,
                           "partitions": numPartitions, "predicates": predicates, "properties": dict(properties or {})})
        if "key_bounds" in table:
            return self.spark.createDataFrame([self.bounds_row], "MIN_ID long, MAX_ID long")
        if "key_quantiles" in table:
            return self.spark.createDataFrame([([100, 200, 300],)], "cuts array<long>")
        return self.table_rows


def _source():
    return jdbc.JdbcSource("jdbc:test://nowhere/shop", "ecommerce.orders", {"user": "etl"})


def test_probed_read_uses_bounds_and_fetch_size(spark, data_dir, monkeypatch):
    from pyspark.sql import DataFrameReader

    rows = read_order_rows(spark, os.path.join(data_dir, "sf0.001"))
    recorder = _RecordingReader(spark, (5, 9000), rows)
    monkeypatch.setattr(DataFrameReader, "jdbc", recorder)
    out = jdbc.read_key_ranges(spark, _source(), num_partitions=8, fetch_size=500)
    assert [f.name for f in out.schema] == [f.name for f in ORDER_SCHEMA]
    probe, scan = recorder.calls
    assert "MIN(order_id)" in probe["table"] and "MAX(order_id)" in probe["table"]
    assert (scan["column"], scan["lower"], scan["upper"], scan["partitions"]) == ("order_id", 5, 9000, 8)
    assert scan["properties"]["fetchsize"] == "500" and scan["properties"]["user"] == "etl"


def test_empty_table_falls_back_to_one_read(spark, monkeypatch):
    from pyspark.sql import DataFrameReader

    recorder = _RecordingReader(spark, (None, None), spark.createDataFrame([], ORDER_SCHEMA))
    monkeypatch.setattr(DataFrameReader, "jdbc", recorder)
    assert jdbc.read_key_ranges(spark, _source()).count() == 0
    assert recorder.calls[1]["column"] is None and recorder.calls[1]["partitions"] is None


def test_fixed_bounds_skip_the_probe(spark, data_dir, monkeypatch):
    from pyspark.sql import DataFrameReader

    rows = read_order_rows(spark, os.path.join(data_dir, "sf0.001"))
    recorder = _RecordingReader(spark, (0, 0), rows)
    monkeypatch.setattr(DataFrameReader, "jdbc", recorder)
    out = jdbc.read_key_ranges(spark, _source(), bounds=(1, 1000), num_partitions=4)
    assert len(recorder.calls) == 1 and (recorder.calls[0]["lower"], recorder.calls[0]["upper"]) == (1, 1000)
    assert out.count() == rows.count()


def test_balanced_read_splits_at_quantiles(spark, data_dir, monkeypatch):
    from pyspark.sql import DataFrameReader

    rows = read_order_rows(spark, os.path.join(data_dir, "sf0.001"))
    recorder = _RecordingReader(spark, (0, 0), rows)
    monkeypatch.setattr(DataFrameReader, "jdbc", recorder)
    jdbc.read_balanced_ranges(spark, _source(), num_partitions=4)
    quantiles, scan = recorder.calls
    assert "percentile_disc" in quantiles["table"]
    assert scan["predicates"] == jdbc.range_predicates("order_id", [100, 200, 300])


def test_extract_from_database_reads_once_and_verifies(spark, data_dir, scratch_dir, monkeypatch):
    from pyspark.sql import DataFrameReader

    from orderlake.plans import extract

    rows = read_order_rows(spark, os.path.join(data_dir, "odd"))
    recorder = _RecordingReader(spark, (1, 10_000), rows)
    monkeypatch.setattr(DataFrameReader, "jdbc", recorder)
    result = extract.extract_from_database(spark, _source(), scratch_dir, run_id="db", num_partitions=16)
    assert result.rows_read == result.rows_written == rows.count()
    quantiles, scan = recorder.calls
    assert "percentile_disc" in quantiles["table"] and len(scan["predicates"]) == 4
    recorder.calls.clear()
    extract.extract_from_database(spark, _source(), scratch_dir, run_id="even", num_partitions=16, balanced=False)
    assert [c["partitions"] for c in recorder.calls] == [None, 16]
    recorder.calls.clear()
    assert jdbc.read_balanced_ranges(spark, _source(), num_partitions=1).count() == rows.count()
    assert [c["predicates"] for c in recorder.calls] == [["1 = 1"]]
