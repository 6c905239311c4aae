"""Intake conforming against a brute-force Python reading of the same contract, plus edge cases."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.contract import INTAKE_SCHEMA, ORDER_STATUSES
from orderlake.operators import conform
from orderlake.plans import intake as intake_plan
from orderlake.sources.tables import read_order_intake

REQUIRED = ["order_id", "order_uuid", "customer_name", "shipping_address", "order_amount",
            "is_repeat_customer", "order_date", "created_at", "delivery_window", "order_status"]
COLUMNS = ["order_id", "order_uuid", "customer_name", "shipping_address", "order_amount", "customer_rating",
           "is_repeat_customer", "order_date", "created_at", "delivery_window", "product_metadata",
           "promo_codes", "order_status", "delivery_lat", "delivery_lon"]
DEFAULTED = {"order_id", "order_uuid", "is_repeat_customer", "created_at", "delivery_window"}
FAIL = object()


def _number(v):
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def _integer(v, lo, hi):
    if _number(v) and Decimal(v) == Decimal(v).to_integral_value():
        n = int(v)
    elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        n = int(v)
    else:
        return FAIL
    return n if lo <= n <= hi else FAIL


def _decimal_of(v):
    if _number(v):
        return Decimal(v)
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return Decimal(v)
    return FAIL


def _convert(name, v):
    if name == "order_id":
        return _integer(v, -(2**63), 2**63 - 1)
    if name == "customer_rating":
        return _integer(v, -(2**15), 2**15 - 1)
    if name in ("order_uuid", "customer_name", "shipping_address", "order_status", "delivery_window"):
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v) if _number(v) else FAIL
    if name == "order_amount":
        d = _decimal_of(v)
        return FAIL if d is FAIL else d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if name == "is_repeat_customer":
        if isinstance(v, bool):
            return v
        return {"true": True, "false": False}.get(v, FAIL) if isinstance(v, str) else FAIL
    if name == "order_date":
        if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            try:
                return dt.date.fromisoformat(v)
            except ValueError:
                return FAIL
        return FAIL
    if name == "created_at":
        if isinstance(v, str) and re.fullmatch(conform.ISO_TIMESTAMP, v):
            return v
        return FAIL
    if name == "product_metadata":
        return v
    if name == "promo_codes":
        return v if isinstance(v, list) else FAIL
    if name in ("delivery_lat", "delivery_lon"):
        return _decimal_of(v)
    raise AssertionError(name)


def _reject_payload(payload):
    if payload is None:
        return "payload:missing", None
    if payload.strip() == "":
        return "payload:empty", None
    try:
        doc = json.loads(payload, parse_float=Decimal, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "payload:not_json", None
    if not isinstance(doc, dict):
        return "payload:not_an_object", None
    return None, doc


def brute_force(rows):
    """intake_id -> (reasons, order_id), in rule order; keys are resolved afterwards."""
    out = {}
    for intake_id, received_at, payload in rows:
        bad, doc = _reject_payload(payload)
        if bad:
            out[intake_id] = ([bad], None, received_at)
            continue
        reasons, values, failed = [], {}, set()
        for name in COLUMNS:
            if name not in doc:
                values[name] = "default" if name in DEFAULTED else None
                continue
            if doc[name] is None:
                values[name] = None
                continue
            value = _convert(name, doc[name])
            if value is FAIL:
                reasons.append(f"cast:{name}")
                failed.add(name)
                value = None
            values[name] = value
        for name in REQUIRED:
            if values[name] is None and name not in failed:
                reasons.append(f"not_null:{name}")
        amount, rating = values["order_amount"], values["customer_rating"]
        if amount is not None and amount < 0:
            reasons.append("non_negative:order_amount")
        if amount is not None and amount >= Decimal(10) ** 10:
            reasons.append("max_value:order_amount")
        if rating is not None and not 1 <= rating <= 5:
            reasons.append("range:customer_rating")
        if isinstance(values["customer_name"], str) and len(values["customer_name"]) > 100:
            reasons.append("max_length:customer_name")
        if isinstance(values["order_status"], str) and values["order_status"] not in ORDER_STATUSES:
            reasons.append("allowed_values:order_status")
        key = values["order_id"] if values["order_id"] != "default" else ("new", intake_id)
        out[intake_id] = (reasons, key, received_at)
    first_valid = {}
    for intake_id, (reasons, key, received_at) in sorted(out.items(), key=lambda kv: (kv[1][2], kv[0])):
        if key is not None and not reasons and key not in first_valid:
            first_valid[key] = (received_at, intake_id)
    result = {}
    for intake_id, (reasons, key, received_at) in out.items():
        if key is not None and key in first_valid and (received_at, intake_id) > first_valid[key]:
            reasons = reasons + ["unique:order_id"]
        result[intake_id] = reasons
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_matches_brute_force(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    intake = read_order_intake(spark, tables)
    expected = brute_force([tuple(r) for r in intake.select("intake_id", "received_at", "payload").collect()])
    accepted = jobs.conform_intake_accepted(spark, tables)
    rejected = jobs.conform_intake_rejected(spark, tables)
    got = {r["intake_id"]: list(r["reasons"]) for r in rejected.collect()}
    got.update({r["intake_id"]: [] for r in accepted.select("intake_id").collect()})
    assert len(got) == len(expected) == intake.count()
    assert got == expected
    assert all(r["reasons"] for r in rejected.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejection_reasons_match_brute_force(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    intake = read_order_intake(spark, tables)
    rows = [tuple(r) for r in intake.select("intake_id", "received_at", "payload", "channel").collect()]
    reasons = brute_force([r[:3] for r in rows])
    expected: dict = {}
    for intake_id, _, _, channel in rows:
        for reason in reasons[intake_id]:
            expected[(channel, reason)] = expected.get((channel, reason), 0) + 1
    got = {(r["channel"], r["reason"]): r["records"] for r in jobs.intake_rejection_reasons(spark, tables).collect()}
    assert got == expected


# The payloads below are made up for the test.
def _intake(spark, payloads):
    t0 = dt.datetime(2025, 1, 1, 12, 0)
    rows = [(i + 1, t0 + dt.timedelta(minutes=i), "web", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, INTAKE_SCHEMA)


GOOD = {
    "order_id": 7, "order_uuid": "6a0b7f5e-1c2d-4e3f-8a9b-0c1d2e3f4a5b", "customer_name": "Test Buyer",
    "shipping_address": "1/2 Test Street Town, TS 1000", "order_amount": "12.345", "customer_rating": 5,
    "is_repeat_customer": True, "order_date": "2025-02-28", "created_at": "2025-02-28T10:00:00+10:00",
    "delivery_window": "2 days 12:00:00", "product_metadata": {"sku": "SKU-00001", "category": "toys"},
    "promo_codes": ["SAVE5"], "order_status": "shipped", "delivery_lat": -30.5, "delivery_lon": 150.25,
}


def _with(**changes):
    doc = {k: v for k, v in GOOD.items() if k not in changes or changes[k] is not ...}
    doc.update({k: v for k, v in changes.items() if v is not ...})
    return json.dumps(doc)


def test_values_defaults_and_checks(spark):
    payloads = [
        json.dumps(GOOD),
        _with(order_id=..., order_uuid=..., is_repeat_customer=..., created_at=..., delivery_window=...),
        _with(order_id=9, delivery_window=None),
        _with(order_id=10, order_amount=1e10),
        _with(order_id=11, order_amount="9999999999.99"),
        _with(order_id=12, customer_name="x" * 101),
        _with(order_id=13, order_date="2025-02-30"),
        _with(order_id=14, order_date="28/02/2025"),
        _with(order_id=15, customer_rating="five", is_repeat_customer="yes"),
        json.dumps([1, 2]),
        '{"order_id": 16, "customer_na',
        _with(order_id=7, customer_name="Retry"),
    ]
    conformed = conform.conform_intake(_intake(spark, payloads), spark.range(999, 1000).toDF("order_id"))
    rows = {r["intake_id"]: r for r in conformed.collect()}
    first = rows[1]
    assert first["reasons"] == []
    assert first["order_amount"] == Decimal("12.35")
    assert first["created_at"] == dt.datetime(2025, 2, 28, 0, 0)
    assert json.loads(first["product_metadata"]) == GOOD["product_metadata"]
    assert first["promo_codes"] == ["SAVE5"]
    defaulted = rows[2]
    assert defaulted["reasons"] == []
    assert defaulted["order_id"] == 1001 and defaulted["is_repeat_customer"] is False
    assert defaulted["delivery_window"] == "3 days" and defaulted["created_at"] is not None
    assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-8[0-9a-f]{3}-[0-9a-f]{12}", defaulted["order_uuid"])
    assert rows[3]["reasons"] == ["not_null:delivery_window"]
    assert rows[4]["reasons"] == ["max_value:order_amount"]
    assert rows[5]["reasons"] == [] and rows[5]["order_amount"] == Decimal("9999999999.99")
    assert rows[6]["reasons"] == ["max_length:customer_name"]
    assert rows[7]["reasons"] == ["cast:order_date"]
    assert rows[8]["reasons"] == ["cast:order_date"]
    assert rows[9]["reasons"] == ["cast:customer_rating", "cast:is_repeat_customer"]
    assert rows[10]["reasons"] == ["payload:not_an_object"]
    assert rows[11]["reasons"] == ["payload:not_json"]
    assert rows[12]["reasons"] == ["unique:order_id"]


def test_load_appends_each_record_once(spark, data_dir, scratch_dir):
    intake = read_order_intake(spark, os.path.join(data_dir, "odd"))
    table, quarantine = f"{scratch_dir}/orders", f"{scratch_dir}/quarantine"
    first = intake_plan.load_intake(intake, table, quarantine)
    assert first.records_read == intake.count() == first.accepted + first.rejected
    assert first.appended == first.accepted
    again = intake_plan.load_intake(intake, table, quarantine)
    assert again.appended == 0 and (again.accepted, again.rejected) == (first.accepted, first.rejected)
    loaded = intake_plan.read_loaded_orders(spark, table)
    assert loaded.count() == first.accepted
    assert loaded.groupBy("order_id").count().where("count > 1").count() == 0
    assert spark.read.parquet(quarantine).count() == first.rejected


def test_second_load_takes_keys_above_the_first(spark, scratch_dir):
    # Made-up payloads without order ids, loaded in two batches.
    doc = {k: v for k, v in GOOD.items() if k != "order_id"}
    first = _intake(spark, [json.dumps(doc)] * 3)
    table, quarantine = f"{scratch_dir}/orders", f"{scratch_dir}/quarantine"
    intake_plan.load_intake(first, table, quarantine)
    second = first.withColumn("intake_id", F.col("intake_id") + 100)
    result = intake_plan.load_intake(first.unionByName(second), table, quarantine)
    assert result.appended == 3 and result.records_read == 6 and result.accepted == 6
    keys = [r[0] for r in intake_plan.read_loaded_orders(spark, table).select("order_id").collect()]
    assert len(keys) == len(set(keys)) == 6


def test_text_columns_take_any_scalar_as_text(spark):
    payloads = [
        _with(order_id=21, customer_name=123, delivery_window="1 week", order_uuid="not-a-uuid"),
        _with(order_id=22, shipping_address={"street": "x"}),
    ]
    rows = {r["intake_id"]: r for r in conform.conform_intake(_intake(spark, payloads), spark.range(999, 1000).toDF("order_id")).collect()}
    assert rows[1]["reasons"] == []
    assert (rows[1]["customer_name"], rows[1]["delivery_window"], rows[1]["order_uuid"]) == ("123", "1 week", "not-a-uuid")
    assert rows[2]["reasons"] == ["cast:shipping_address"]


def test_load_stopped_before_its_ledger_appends_once_on_rerun(spark, data_dir, scratch_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter

    intake = read_order_intake(spark, os.path.join(data_dir, "odd"))
    table, quarantine = f"{scratch_dir}/orders", f"{scratch_dir}/quarantine"
    real_parquet = DataFrameWriter.parquet

    def stop_at_ledger(self, path, *args, **kwargs):
        if "/_ledger/" in path:
            raise RuntimeError("stopped before the ledger was written")
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_at_ledger)
    with pytest.raises(RuntimeError):
        intake_plan.load_intake(intake, table, quarantine)
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)

    result = intake_plan.load_intake(intake, table, quarantine)
    loaded = intake_plan.read_loaded_orders(spark, table)
    assert loaded.count() == result.accepted == result.appended
    assert loaded.groupBy("order_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize(
    ("payload", "reasons"),
    [
        (_with() + " trailing", ["payload:not_json"]),
        (_with() + ", {}", ["payload:not_json"]),
        ("1], [2", ["payload:not_json"]),
        (" \r\n\t" + _with() + "\n", []),
        (_with()[:-1] + ', "customer_name": "Second"}', []),
        ("\n[1]", ["payload:not_an_object"]),
        ("null", ["payload:not_an_object"]),
    ],
)
def test_payload_must_be_one_whole_json_object(spark, payload, reasons):
    row = conform.conform_intake(_intake(spark, [payload])).first()
    assert row["reasons"] == reasons
    if "Second" in payload:
        assert row["customer_name"] == "Second"


def test_metadata_reports_judge_json_alike(spark):
    from orderlake.operators.metadata import parse_product_metadata
    from orderlake.operators.reports import category_breakdown

    texts = ['\n{"category": "a"}', '{"category": "a"} x', '{"category": "b", "category": "a"}', '{"category": "a"}, {}']
    rows = spark.createDataFrame([(i, t, Decimal("1.00")) for i, t in enumerate(texts)], "order_id long, product_metadata string, order_amount decimal(12,2)")
    assert [r["category"] for r in parse_product_metadata(rows).orderBy("order_id").collect()] == ["a", None, "a", None]
    assert {r["category"]: r["orders"] for r in category_breakdown(rows).collect()} == {"a": 2, None: 2}


def test_largest_possible_key_stops_nothing(spark):
    top = 2**63 - 1
    payloads = [_with(order_id=top), _with(order_id=top, order_amount=-1), _with(order_id=...), _with(order_id=30)]
    rows = {r["intake_id"]: r for r in conform.conform_intake(_intake(spark, payloads)).collect()}
    assert rows[1]["reasons"] == [] and "non_negative:order_amount" in rows[2]["reasons"]
    assert rows[3]["reasons"] == [] and rows[3]["order_id"] > 30 and rows[4]["reasons"] == []


def test_retry_in_a_later_load_is_rejected(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/orders", f"{scratch_dir}/quarantine"
    both = _intake(spark, [_with(), _with(customer_name="Retry"), _with(order_id=8), _with(order_id=...)])
    first = intake_plan.load_intake(both.where("intake_id = 1"), table, quarantine)
    held = both.limit(0).select(F.lit(8).cast("long").alias("order_id")).union(spark.range(8, 9).toDF("order_id"))
    second = intake_plan.load_intake(both, table, quarantine, held)
    assert (first.accepted, first.rejected) == (1, 0)
    assert (second.records_read, second.accepted, second.rejected, second.appended) == (4, 2, 2, 1)
    loaded = [r["order_id"] for r in intake_plan.read_loaded_orders(spark, table).collect()]
    assert len(loaded) == len(set(loaded)) == 2 and 8 not in loaded
    assert {r["intake_id"]: r["reasons"] for r in spark.read.parquet(quarantine).collect()} == {
        2: ["unique:order_id"], 3: ["unique:order_id"]}


def test_records_that_arrive_after_a_stopped_load_are_loaded_once(spark, scratch_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter

    table, quarantine = f"{scratch_dir}/orders", f"{scratch_dir}/quarantine"
    records = _intake(spark, [_with(order_id=i) for i in (7, 8, 20)])
    real_parquet = DataFrameWriter.parquet

    def stop_at_ledger(self, path, *args, **kwargs):
        if "/_ledger/" in path:
            raise RuntimeError("stopped before the ledger was written")
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_at_ledger)
    with pytest.raises(RuntimeError):
        intake_plan.load_intake(records.where("intake_id < 3"), table, quarantine)
    assert intake_plan.read_loaded_orders(spark, table).count() == 0
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)
    result = intake_plan.load_intake(records, table, quarantine)
    assert (result.records_read, result.accepted, result.rejected) == (3, 3, 0)
    assert sorted(r["order_id"] for r in intake_plan.read_loaded_orders(spark, table).collect()) == [7, 8, 20]
