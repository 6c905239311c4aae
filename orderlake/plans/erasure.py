"""Erasure requests: find and remove what the order tables hold about named customers."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.functions.json_fields import field_node, keep_last_repeated_key, kind_of, parse_json_object, typed_value
from orderlake.operators.customers import customer_key
from orderlake.sources.tables import table_path

PERSONAL_COLUMNS = ("customer_name", "shipping_address", "delivery_lat", "delivery_lon")
PERSONAL_NOTE = "gift_note"
ID_COLUMNS = {"order_rows": "order_id", "order_changes": "change_id", "order_intake": "intake_id"}

_SPACE = re.compile(r"[ \t\r\n]*")


def without_member(text: str, name: str) -> str | None:
    """JSON text of an object without its member ``name``; all other characters stay as they are.

    Text that holds no readable object stays too, unless it mentions the name: then it gives None, since
    what belongs to the member can't be told.
    """
    read = json.JSONDecoder(strict=False).raw_decode
    skip = lambda at: _SPACE.match(text, at).end()
    kept, end = [], skip(0)
    try:
        if text[end] != "{":
            raise ValueError("no object")
        start = end + 1
        if text[skip(start)] == "}":
            return text
        while text[end] != "}":
            begin = end + 1
            key, end = read(text, skip(begin))
            if not isinstance(key, str) or text[skip(end)] != ":":
                raise ValueError("no member")
            end = skip(read(text, skip(skip(end) + 1))[1])
            if text[end] not in ",}":
                raise ValueError("no end of a member")
            kept += [(key, text[begin:end])]
        left = [member for key, member in kept if key != name]
        return text if len(left) == len(kept) else text[:start] + ",".join(left).lstrip() + text[end:]
    except (ValueError, IndexError, RecursionError):
        return None if name in text else text


@F.pandas_udf(StringType())
def _without_note(metadata: pd.Series) -> pd.Series:
    return metadata.map(lambda text: without_member(text, PERSONAL_NOTE), na_action="ignore")


def _mentions(text: Column, name: str) -> Column:
    """Whether text holds ``name`` in any case, each character as itself or as a JSON escape."""

    def escaped(character: str) -> str:
        units = character.encode("utf-16-be").hex()
        return "".join(rf"\\+u{units[i : i + 4]}" for i in range(0, len(units), 4))

    def either(character: str) -> str:
        forms = {escaped(c) for form in (character, character.lower(), character.upper()) for c in form if len(form) == 1}
        return "(?:" + "|".join([rf"\x{{{ord(character):x}}}", *sorted(forms)]) + ")"

    return text.rlike("(?iu)" + "".join(map(either, name.strip(" "))))


def _is_named(name: Column, names: Sequence[str]) -> Column:
    same = reduce(or_, (customer_key(name) == customer_key(F.lit(n)) for n in names))
    return F.coalesce(same, F.lit(False))


def mark_orders(rows: DataFrame, named_orders: DataFrame, names: Sequence[str]) -> DataFrame:
    """``rows`` with ``affected``: whether their order ever bore one of the names."""
    marked = rows.join(named_orders.withColumn("_named", F.lit(True)), "order_id", "left")
    affected = F.coalesce("_named", F.lit(False)) | _is_named(F.col("customer_name"), names)
    return marked.select(*rows.columns, affected.alias("affected"))


def mark_intake(intake: DataFrame, names: Sequence[str]) -> DataFrame:
    """``intake`` with ``affected``: whether the payload names such a customer.

    An object does by its ``customer_name``; any other text by holding the name anywhere.
    """
    keep_last_repeated_key(intake.sparkSession)
    parsed = intake.select("*", parse_json_object(F.col("payload")).alias("_object"))
    found = parsed.select("*", field_node(F.col("_object"), "customer_name").alias("_name"))
    name = typed_value(F.col("_name"), kind_of(F.col("_name")), "string", "string")
    mentioned = F.coalesce(reduce(or_, (_mentions(F.col("payload"), n) for n in names)), F.lit(False))
    affected = F.when(F.col("_object").isNull(), mentioned).otherwise(_is_named(name, names))
    return found.select(*intake.columns, affected.alias("affected"))


def mark_tables(tables: dict[str, DataFrame], names: Sequence[str]) -> dict[str, DataFrame]:
    """The order tables, by name, each with a column ``affected``."""
    orders, changes = tables["order_rows"], tables["order_changes"]
    bearing = [t.where(_is_named(F.col("customer_name"), names)).select("order_id") for t in (orders, changes)]
    named_orders = bearing[0].union(bearing[1]).distinct()
    return {
        "order_rows": mark_orders(orders, named_orders, names),
        "order_changes": mark_orders(changes, named_orders, names),
        "order_intake": mark_intake(tables["order_intake"], names),
    }


def affected_rows(marked: dict[str, DataFrame]) -> DataFrame:
    """``source_table, row_id, stored_rows`` of each id with an affected row."""
    found = []
    for table, rows in marked.items():
        counts = rows.groupBy(F.col(ID_COLUMNS[table]).alias("row_id")).agg(
            F.count(F.lit(1)).alias("stored_rows"), F.max("affected").alias("affected")
        )
        found.append(counts.where("affected").select(F.lit(table).alias("source_table"), "row_id", "stored_rows"))
    return reduce(DataFrame.union, found)


def _erased(rows: DataFrame) -> DataFrame:
    """``rows`` without the personal details of those that are affected."""
    emptied = {c: F.when(~F.col("affected"), F.col(c)) for c in (*PERSONAL_COLUMNS, "payload") if c in rows.columns}
    if "product_metadata" in rows.columns:
        cleaned = _without_note(F.when(F.col("affected"), F.col("product_metadata")))
        emptied["product_metadata"] = F.when(F.col("affected"), cleaned).otherwise(F.col("product_metadata"))
    return rows.withColumns(emptied).drop("affected")


def erase_customers(tables: dict[str, DataFrame], names: Sequence[str], target: str) -> DataFrame:
    """Write the order tables to the folder ``target`` without the named customers' personal details.

    ``tables`` holds ``order_rows``, ``order_changes`` and ``order_intake``. Returns the affected rows of the
    tables given. The written tables are searched again, and a name that remains is an error.
    """
    if not names or not all(n.strip(" ") for n in names):
        raise ValueError("name the customers to erase")
    spark = tables["order_rows"].sparkSession
    marked = mark_tables(tables, names)
    written = {}
    for table, rows in marked.items():
        _erased(rows).write.parquet(table_path(target, table))
        written[table] = spark.read.schema(tables[table].schema).parquet(table_path(target, table))
    if not affected_rows(mark_tables(written, names)).isEmpty():
        raise RuntimeError(f"a name to erase remains in {target}")
    return affected_rows(marked)
