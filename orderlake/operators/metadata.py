"""Typed fields of the JSON product metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.json_fields import (
    field_node,
    keep_last_repeated_key,
    kind_of,
    number_as_int,
    parse_json_object,
    typed_value,
)

METADATA_KEYS = ("category", "sku", "quantity", "weight_kg", "is_fragile")


def parse_metadata_columns(orders: DataFrame, keys: Sequence[str] = METADATA_KEYS) -> DataFrame:
    """``orders`` with a typed column for each of the metadata's ``keys``.

    Text is parsed once per row and each key looked up once. Missing keys, JSON null, values of
    another JSON type, and text that is not a JSON object all give NULL; a quantity given as a
    number or numeric text is truncated toward zero. Case and spaces in text values are kept.
    """
    keep_last_repeated_key(orders.sparkSession)
    docs = orders.select("*", parse_json_object(F.col("product_metadata")).alias("_meta"))
    nodes = docs.select("*", *[field_node(F.col("_meta"), k).alias(f"_n_{k}") for k in keys])
    kinds = nodes.select("*", *[kind_of(F.col(f"_n_{k}")).alias(f"_k_{k}") for k in keys])

    def node(k: str):
        return F.col(f"_n_{k}"), F.col(f"_k_{k}")

    typed = {
        "category": lambda: typed_value(*node("category"), "string", "string"),
        "sku": lambda: typed_value(*node("sku"), "string", "string"),
        "quantity": lambda: number_as_int(*node("quantity")),
        "weight_kg": lambda: typed_value(*node("weight_kg"), "number", "decimal(6,2)"),
        "is_fragile": lambda: typed_value(*node("is_fragile"), "boolean", "boolean"),
    }
    return kinds.select(*orders.columns, *[typed[k]().alias(k) for k in keys])


def parse_product_metadata(orders: DataFrame) -> DataFrame:
    """One row per order row: ``order_id, category, sku, quantity, weight_kg, is_fragile``."""
    return parse_metadata_columns(orders.select("order_id", "product_metadata")).drop("product_metadata")
