"""Replacing a catalog table with the rows of a query."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contract import ORDER_FIELDS, order_schema_ddl


def _quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_order_table(
    rows: DataFrame,
    table: str,
    comment: str | None = None,
    namespace_location: str | None = None,
) -> DataFrame:
    """Creates the namespace if missing and puts a new ``namespace.table``, with its comment and the given
    ``rows`` (cast to the order table's types), in the place of the old one. Returns it as read back.

    The rows are written to a table of another name first. So they may come from the table being
    replaced, and a write that fails leaves it as it was. ``namespace_location`` places a namespace
    created here on shared storage.
    """
    spark = rows.sparkSession
    namespace, _, name = table.rpartition(".")
    if namespace:
        location = f" LOCATION {_quote_text(namespace_location)}" if namespace_location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{location}")
    prefix = f"`{namespace}`." if namespace else ""
    old, new = f"{prefix}`{name}`", f"{prefix}`{name}_{uuid.uuid4().hex}`"
    comment_clause = f" COMMENT {_quote_text(comment)}" if comment is not None else ""
    typed = rows.select(*[F.col(c).cast(t).alias(c) for c, t in ORDER_FIELDS])
    spark.sql(f"CREATE TABLE {new} ({order_schema_ddl()}) USING parquet{comment_clause}")
    try:
        typed.write.insertInto(new.replace("`", ""), overwrite=True)
    except Exception:
        spark.sql(f"DROP TABLE {new}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {old}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {old}")
    return spark.table(old)
