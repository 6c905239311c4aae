"""Conform raw intake records to the order table's contract.

Each payload is parsed once into a VARIANT. For every column the conformer tells apart a key
that is absent (the column's default applies), a key holding JSON null (the value stays NULL
and is never defaulted) and a value, which must cast to the column's type. It then applies the
table's NOT NULL and CHECK constraints, the name width, and primary-key uniqueness across the
intake (the earliest valid record by ``received_at``, then ``intake_id``, keeps a key). Every
record ends up in exactly one of two outputs: conformed rows, or the raw payload with the list
of rules it fails. All of it runs as JVM expressions: one pass over the payloads, then a keyed
aggregation and join for the uniqueness check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.contract import (
    AMOUNT_LIMIT,
    DEFAULT_DELIVERY_WINDOW,
    DEFAULT_IS_REPEAT_CUSTOMER,
    MAX_NAME_LENGTH,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    ORDER_STATUSES,
    RATING_MAX,
    RATING_MIN,
    REQUIRED_COLUMNS,
)
from orderlake.functions.json_fields import is_number, is_object_text, keep_last_repeated_key, parse_json_text

# Accepted text forms.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
PLAIN_INTEGER = r"^-?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"

# Keys given out by the conformer stay below this one.
KEY_CEILING = 1 << 62


@dataclass(frozen=True)
class FieldParts:
    """One payload key, looked up once: its node, JSON type name and text form (as columns)."""

    node: Column
    kind: Column
    text: Column


def _string(f: FieldParts) -> Column:
    """Text as written; a JSON number or boolean casts to its text, an object or array does not."""
    scalar = (f.kind == "STRING") | (f.kind == "BOOLEAN") | is_number(f.kind)
    return F.when(scalar, f.text)


def _integer(target: str):
    def convert(f: FieldParts) -> Column:
        as_decimal = F.try_variant_get(f.node, "$", "decimal(38,10)")
        whole = F.when(is_number(f.kind) & (as_decimal == F.floor(as_decimal)), as_decimal)
        from_text = F.when((f.kind == "STRING") & f.text.rlike(PLAIN_INTEGER), f.text.try_cast("decimal(38,0)"))
        return F.coalesce(whole, from_text).try_cast(target)

    return convert


def _amount(f: FieldParts) -> Column:
    raw = F.coalesce(
        F.when(is_number(f.kind), F.try_variant_get(f.node, "$", "decimal(38,10)")),
        F.when((f.kind == "STRING") & f.text.rlike(PLAIN_DECIMAL), f.text.try_cast("decimal(38,10)")),
    )
    return F.round(raw, 2)


def _boolean(f: FieldParts) -> Column:
    return F.coalesce(
        F.when(f.kind == "BOOLEAN", F.try_variant_get(f.node, "$", "boolean")),
        F.when((f.kind == "STRING") & f.text.isin("true", "false"), f.text == "true"),
    )


def _date(f: FieldParts) -> Column:
    return F.when((f.kind == "STRING") & f.text.rlike(ISO_DATE), F.try_to_date(f.text, "yyyy-MM-dd"))


def _timestamp(f: FieldParts) -> Column:
    return F.when((f.kind == "STRING") & f.text.rlike(ISO_TIMESTAMP), f.text.try_cast("timestamp"))


def _json_text(f: FieldParts) -> Column:
    # The object's own text, keys in their written order; a JSON string is kept as its text.
    return F.when(f.kind == "STRING", f.text).otherwise(F.get_json_object("payload", "$.product_metadata"))


def _string_array(f: FieldParts) -> Column:
    return F.when(f.kind.startswith("ARRAY"), F.try_variant_get(f.node, "$", "array<string>"))


def _fractional(target: str):
    def convert(f: FieldParts) -> Column:
        return F.coalesce(
            F.when(is_number(f.kind), F.try_variant_get(f.node, "$", target)),
            F.when((f.kind == "STRING") & f.text.rlike(PLAIN_DECIMAL), f.text.try_cast(target)),
        )

    return convert


_CONVERTERS = {
    "order_id": _integer("bigint"),
    "order_uuid": _string,
    "customer_name": _string,
    "shipping_address": _string,
    "order_amount": _amount,
    "customer_rating": _integer("smallint"),
    "is_repeat_customer": _boolean,
    "order_date": _date,
    "created_at": _timestamp,
    "delivery_window": _string,
    "product_metadata": _json_text,
    "promo_codes": _string_array,
    "order_status": _string,
    "delivery_lat": _fractional("float"),
    "delivery_lon": _fractional("double"),
}


def default_order_uuid(intake_id: Column) -> Column:
    """A random-looking version-4 UUID derived from the intake id, so reruns repeat it."""
    h = F.sha2(F.concat(F.lit("order-intake:"), intake_id.cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def conform_rows(intake: DataFrame) -> DataFrame:
    """Every intake record, typed and checked against everything but key uniqueness:
    ``intake_id, received_at, channel, payload``, the fifteen order columns, ``_key_omitted`` (the
    record leaves ``order_id`` to its default, still unassigned here) and ``_reasons``.

    The work is staged as successive projections (parse; look up each key once; cast; check)
    so no lookup is repeated inside the wide expressions that follow.
    """
    keep_last_repeated_key(intake.sparkSession)
    keep = ["intake_id", "received_at", "channel", "payload"]
    parsed = intake.select(*keep, parse_json_text(F.col("payload")).alias("_raw")).select(
        *keep,
        F.col("_raw").isNotNull().alias("_is_json"),
        F.when(is_object_text(F.col("payload")), F.col("_raw")).alias("_doc"),
    )
    nodes = parsed.select(
        *keep,
        "_is_json",
        "_doc",
        *[F.try_variant_get(F.col("_doc"), f"$.{n}", "variant").alias(f"_node_{n}") for n in ORDER_COLUMNS],
    )
    parts_cols = []
    for n in ORDER_COLUMNS:
        node = F.col(f"_node_{n}")
        parts_cols += [
            node,
            F.schema_of_variant(node).alias(f"_kind_{n}"),
            F.try_variant_get(node, "$", "string").alias(f"_text_{n}"),
        ]
    described = nodes.select(*keep, "_is_json", "_doc", *parts_cols)

    defaults = {
        "order_uuid": default_order_uuid(F.col("intake_id")),
        "is_repeat_customer": F.lit(DEFAULT_IS_REPEAT_CUSTOMER),
        "created_at": F.current_timestamp(),
        "delivery_window": F.lit(DEFAULT_DELIVERY_WINDOW),
    }
    cast_cols = []
    for n in ORDER_COLUMNS:
        f = FieldParts(F.col(f"_node_{n}"), F.col(f"_kind_{n}"), F.col(f"_text_{n}"))
        present = f.node.isNotNull()
        given = present & ~F.is_variant_null(f.node)
        cast_cols += [
            present.alias(f"_present_{n}"),
            F.when(given, _CONVERTERS[n](f)).alias(f"_value_{n}"),
            given.alias(f"_given_{n}"),
        ]
    cast = described.select(*keep, "_is_json", "_doc", *cast_cols)

    values = []
    for name, dtype in ORDER_FIELDS:
        value = F.col(f"_value_{name}")
        if name in defaults:
            value = F.when(F.col(f"_present_{name}"), value).otherwise(defaults[name])
        if name == "order_amount":
            # Out-of-range amounts fail their own check; they are never cast to decimal(12,2).
            value = F.when((value > -AMOUNT_LIMIT) & (value < AMOUNT_LIMIT), value)
        values.append(F.when(F.col("_doc").isNotNull(), value.cast(dtype)).alias(name))
    failed = {n: F.col(f"_given_{n}") & F.col(f"_value_{n}").isNull() for n in ORDER_COLUMNS}
    typed = cast.select(
        *keep,
        "_is_json",
        "_doc",
        *values,
        (F.col("_doc").isNotNull() & ~F.col("_present_order_id")).alias("_key_omitted"),
        F.col("_value_order_amount").alias("_amount"),
        *[failed[n].alias(f"_failed_{n}") for n in ORDER_COLUMNS],
    )

    c = F.col
    amount = c("_amount")
    payload_reason = (
        F.when(c("payload").isNull(), F.lit("payload:missing"))
        .when(F.trim(c("payload")) == "", F.lit("payload:empty"))
        .when(~c("_is_json"), F.lit("payload:not_json"))
        .when(c("_doc").isNull(), F.lit("payload:not_an_object"))
    )
    checks: list[Column] = [F.when(c(f"_failed_{n}"), F.lit(f"cast:{n}")) for n in ORDER_COLUMNS]
    missing = {n: c(n).isNull() for n in REQUIRED_COLUMNS}
    missing["order_id"] = c("order_id").isNull() & ~c("_key_omitted")
    missing["order_amount"] = amount.isNull()
    checks += [F.when(missing[n] & ~c(f"_failed_{n}"), F.lit(f"not_null:{n}")) for n in REQUIRED_COLUMNS]
    checks += [
        F.when(amount < 0, F.lit("non_negative:order_amount")),
        F.when(amount >= AMOUNT_LIMIT, F.lit("max_value:order_amount")),
        F.when(~c("customer_rating").between(RATING_MIN, RATING_MAX), F.lit("range:customer_rating")),
        F.when(F.length(c("customer_name")) > MAX_NAME_LENGTH, F.lit("max_length:customer_name")),
        F.when(~c("order_status").isin(list(ORDER_STATUSES)), F.lit("allowed_values:order_status")),
    ]
    with_reasons = typed.select(
        *keep,
        *ORDER_COLUMNS,
        "_key_omitted",
        F.when(payload_reason.isNotNull(), F.array(payload_reason))
        .otherwise(F.array_compact(F.array(*checks)))
        .alias("_reasons"),
    )
    return with_reasons


def assign_new_keys(rows: DataFrame, first_new_key: int, first_intake_id: int) -> DataFrame:
    """Gives each record that omitted ``order_id`` the key
    ``first_new_key + (intake_id - first_intake_id)``: unique, above every key in use when
    ``first_new_key`` is, and the same on every rerun."""
    new_key = F.lit(first_new_key) + (F.col("intake_id") - F.lit(first_intake_id))
    order_id = F.when(F.col("_key_omitted"), new_key).otherwise(F.col("order_id")).cast("bigint")
    columns = [order_id.alias(c) if c == "order_id" else F.col(c) for c in rows.columns if c != "_key_omitted"]
    return rows.select(*columns)


def conform_intake(intake: DataFrame, taken: DataFrame | None = None, staging: str | None = None) -> DataFrame:
    """Every intake record, typed: ``intake_id, received_at, channel, payload``, the fifteen
    order columns, and ``reasons`` (empty for a record that passes).

    ``taken`` holds the keys (``order_id``) in use elsewhere: a record that gives one of them is
    rejected. New keys start above those and the keys that valid records give. Keys of
    ``KEY_CEILING`` or more don't count for that, so a single one near the end of the range leaves
    room. ``staging``, a path on shared storage, stores the checked rows once; without it they are
    computed again for each use.
    """
    rows = conform_rows(intake)
    if staging is not None:
        rows.write.mode("overwrite").parquet(staging)
        rows = intake.sparkSession.read.parquet(staging)
    given = F.when((F.size("_reasons") == 0) & (F.col("order_id") < KEY_CEILING), F.col("order_id"))
    seen = rows.agg(F.max(given).alias("max_key"), F.min("intake_id").alias("min_intake")).first()
    held = None if taken is None else taken.where(F.col("order_id") < KEY_CEILING).agg(F.max("order_id")).first()[0]
    largest = max(seen["max_key"] or 0, held or 0, 0)
    rows = assign_new_keys(rows, largest + 1, seen["min_intake"] or 0)
    return flag_taken_keys(rows, taken)


def flag_taken_keys(rows: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Adds ``unique:order_id`` to records whose key an earlier valid record, or ``taken``, holds.

    The earliest valid record of each key comes from a partial aggregation (one small row per
    key and task before the shuffle) and is joined back on the key. A key held by a large share
    of the records therefore never gathers raw rows in one task: the aggregation combines them
    on each task, and adaptive execution splits a skewed join partition. Records without a key
    skip the join.
    """
    order = F.struct("received_at", "intake_id")
    valid = F.size("_reasons") == 0
    keyed = rows.where(F.col("order_id").isNotNull())
    holders = keyed.where(valid).select("order_id", order.alias("_holder"))
    if taken is not None:  # before any record
        holders = holders.unionByName(taken.select("order_id", F.lit(None).cast(holders.schema["_holder"].dataType).alias("_holder")))
    first = F.when(F.count("_holder") == F.count(F.lit(1)), F.min("_holder")).alias("_first_valid")
    first_valid = holders.groupBy("order_id").agg(first, F.lit(True).alias("_held"))
    joined = keyed.join(first_valid, "order_id", "left")
    earlier = F.coalesce(order > F.col("_first_valid"), F.lit(True))
    reasons = F.when(F.col("_held") & earlier, F.concat("_reasons", F.array(F.lit("unique:order_id")))).otherwise(F.col("_reasons"))
    columns = ["intake_id", "received_at", "channel", "payload", *ORDER_COLUMNS]
    flagged = joined.select(*columns, reasons.alias("reasons"))
    unkeyed = rows.where(F.col("order_id").isNull()).select(*columns, F.col("_reasons").alias("reasons"))
    return flagged.unionByName(unkeyed)


def accepted_rows(conformed: DataFrame) -> DataFrame:
    """Records that pass every rule: ``intake_id`` and the fifteen order columns."""
    return conformed.where(F.size("reasons") == 0).select("intake_id", *ORDER_COLUMNS)


def rejected_rows(conformed: DataFrame) -> DataFrame:
    """Records failing a rule: ``intake_id``, the payload unchanged, and every failed rule."""
    return conformed.where(F.size("reasons") > 0).select("intake_id", "payload", "reasons")


def rejection_reasons(conformed: DataFrame) -> DataFrame:
    """Rejected records per intake channel and failed rule: ``channel, reason, records``.

    A record failing several rules counts once under each. The counts aggregate partially
    before their shuffle, so a channel sending most records never gathers them in one task.
    """
    rejected = conformed.where(F.size("reasons") > 0)
    return (
        rejected.select("channel", F.explode("reasons").alias("reason"))
        .groupBy("channel", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.asc_nulls_last("channel"), F.desc("records"), "reason")
    )
