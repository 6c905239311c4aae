"""Erasing customers from the order tables. All names and payloads are made up for the tests."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans.erasure import PERSONAL_COLUMNS, erase_customers, without_member
from orderlake.sources.tables import read_order_changes, read_order_intake, read_order_rows

NAMES = ("ana maría anwyn", "ana maría dunven")


def named(text) -> bool:
    return isinstance(text, str) and text.strip(" ").lower() in NAMES


def payload_named(payload: str | None) -> bool:
    try:
        found = json.loads(payload or "")
        if isinstance(found, dict):
            return named(found.get("customer_name"))
    except ValueError:
        pass
    return any(n in (payload or "").lower() or json.dumps(n)[1:-1] in (payload or "").lower() for n in NAMES)


def read_all(spark, folder: str) -> dict:
    readers = {"order_rows": read_order_rows, "order_changes": read_order_changes, "order_intake": read_order_intake}
    return {name: read(spark, folder) for name, read in readers.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_named_customers_are_erased(spark, data_dir, scratch_dir, folder):
    target = f"{scratch_dir}/erased"
    report = {(r.source_table, r.row_id): r.stored_rows for r in jobs.erase_customer_data(spark, f"{data_dir}/{folder}", target=target).collect()}
    before = {t: rows.collect() for t, rows in read_all(spark, f"{data_dir}/{folder}").items()}
    after = {t: rows.collect() for t, rows in read_all(spark, target).items()}
    orders = {r.order_id for t in ("order_rows", "order_changes") for r in before[t] if named(r.customer_name)}
    ids = [("order_rows", r.order_id) for r in before["order_rows"] if r.order_id in orders]
    ids += [("order_changes", r.change_id) for r in before["order_changes"] if r.order_id in orders]
    ids += [("order_intake", r.intake_id) for r in before["order_intake"] if payload_named(r.payload)]
    assert report == Counter(ids) and len({t for t, _ in report}) == 3

    def expected(table, row):
        row = row.asDict()
        if table == "order_intake":
            return row | ({"payload": None} if payload_named(row["payload"]) else {})
        if row["order_id"] in orders:
            row |= dict.fromkeys(PERSONAL_COLUMNS)
            row["product_metadata"] = row["product_metadata"] and without_member(row["product_metadata"], "gift_note")
        return row

    for table, rows in before.items():
        assert Counter(repr(expected(table, r)) for r in rows) == Counter(repr(r.asDict()) for r in after[table])
    assert jobs.erase_customer_data(spark, target).count() == 0


def test_names_in_payloads(spark, data_dir, scratch_dir):
    payloads = {
        1: '{"customer_name": "  ANA MARÍA anwyn "}',
        2: '{"customer_name": "Ana Mar\\u00eda Anwyn", "x": 1',
        3: '["ANA MAR\\u00CDA ANWYN"]',
        4: '{"customer_name": "Other", "gift_note": "Ana María Anwyn"}',
        5: '{"customer_name": ["Ana María Anwyn"]}',
        6: "Ana MarXa Anwyn",
        7: '{"customer_name": "Ana María Anwyn", "customer_name": "Other"}',
        8: None,
        9: "",
    }
    tables = {name: rows.limit(0) for name, rows in read_all(spark, f"{data_dir}/sf0.001").items()}
    rows = spark.createDataFrame(list(payloads.items()), "intake_id long, payload string")
    tables["order_intake"] = rows.select("intake_id", F.lit(None).cast("timestamp").alias("received_at"), F.lit("web").alias("channel"), "payload")
    assert sorted(r.row_id for r in erase_customers(tables, ["Ana María Anwyn"], f"{scratch_dir}/erased").collect()) == [1, 2, 3]
    with pytest.raises(ValueError):
        erase_customers(tables, [" "], f"{scratch_dir}/none")


@pytest.mark.parametrize(
    ("text", "left"),
    [
        ('{"a": 1.50, "note": "x, \\"}", "b": [1, 2]}', '{"a": 1.50, "b": [1, 2]}'),
        ('{"note": {"note": 1}, "a": 1}', '{"a": 1}'),
        ('{"a":1,"n\\u006fte":2}', '{"a":1}'),
        ('{"note": 1}', "{}"),
        (' { "note" : 1 , "note" : 2 } ', " {} "),
        ('{"a": "note"}', '{"a": "note"}'),
        ("{ }", "{ }"),
        ("{}", "{}"),
        ("", ""),
        ("[1]", "[1]"),
        ('{"a": 1, "note": "cut', None),
        ('{"a": 1', '{"a": 1'),
    ],
)
def test_a_member_is_removed_and_the_rest_stays(text, left):
    assert without_member(text, "note") == left
