"""Resubmitted intake records: which payloads are equal, and which record is the first."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderlake import jobs
from orderlake.contract import INTAKE_SCHEMA
from orderlake.operators.resubmissions import content_digest, resubmitted_records

# Made-up payloads: each group holds spellings of one object, and no two groups are equal.
GROUPS = [
    ['{"a": 1, "b": {"x": [1, 2], "y": "é"}}', '{ "b":{"y":"\\u00e9","x":[1.0,20e-1]},\n"a":1e0}', '{"a": 7, "a": 1, "b": {"x": [1, 2], "y": "é"}}'],
    ['{"a": 1, "b": {"x": [2, 1], "y": "é"}}'],
    ['{"a": 1}', '{"a": 1.00}'],
    ['{"a": "1"}'],
    ['{"a": true}'],
    ['{"a": [1]}'],
    ['{"a": null}'],
    ["{}", " { } "],
    ['{"a": 0}', '{"a": -0.0}'],
    ['{"a": "e\\u0301"}'],
    ['{"a": "é"}'],
    ['{"a": 12345678901234567890123456789012345678901}', '{"a": 12345678901234567890123456789012345678901.0}'],
    ['{"a": 12345678901234567890123456789012345678902}'],
]
NO_OBJECT = [None, "", "  ", "[1]", "1", "null", '{"a": 1', '{"a": 1} x', '{"a": NaN}', '{"a":' * 100_000]


def test_equal_objects_share_a_digest():
    digests = [{content_digest(text) for text in group} for group in GROUPS]
    assert all(len(d) == 1 and None not in d for d in digests)
    assert len(set().union(*digests)) == len(GROUPS)
    assert {content_digest(text) for text in NO_OBJECT} == {None}


def test_the_first_record_is_the_earliest_then_the_smallest(spark):
    at = lambda minute: dt.datetime(2025, 1, 1, 9, minute)
    rows = [(5, at(1), "web", '{"a": 1}'), (3, at(2), "app", '{"a": 1.0}'), (4, at(1), "web", '{ "a":1}'), (6, at(3), "web", '{"a": 2}')]
    rows += [(10 + i, at(0), "web", text) for i, text in enumerate(NO_OBJECT[:9] * 2)]
    found = resubmitted_records(spark.createDataFrame(rows, INTAKE_SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [(3, 4), (5, 4)]
    assert resubmitted_records(spark.createDataFrame([], INTAKE_SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_records_match_a_plain_grouping(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    groups = {}
    for row in spark.read.parquet(os.path.join(tables, "order_intake.parquet")).collect():
        digest = content_digest(row["payload"])
        if digest:
            groups.setdefault(digest, []).append((row["received_at"], row["intake_id"]))
    expected = {(i, min(g)[1]) for g in groups.values() for _, i in g if i != min(g)[1]}
    found = [tuple(r) for r in jobs.find_resubmitted_intake(spark, tables).collect()]
    assert expected and set(found) == expected and len(found) == len(expected)
