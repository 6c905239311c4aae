"""The order table's contract: column types, required columns, value domains and defaults.

One definition serves the quality rules, the intake conformer, the snapshot reader and the
catalog loader, so the constraints the source database declares are stated only here.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# The fifteen columns of the order table, in table order, with the Spark types they read as.
ORDER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("order_id", T.LongType()),
    ("order_uuid", T.StringType()),
    ("customer_name", T.StringType()),
    ("shipping_address", T.StringType()),
    ("order_amount", T.DecimalType(12, 2)),
    ("customer_rating", T.ShortType()),
    ("is_repeat_customer", T.BooleanType()),
    ("order_date", T.DateType()),
    ("created_at", T.TimestampType()),
    ("delivery_window", T.StringType()),
    ("product_metadata", T.StringType()),
    ("promo_codes", T.ArrayType(T.StringType())),
    ("order_status", T.StringType()),
    ("delivery_lat", T.FloatType()),
    ("delivery_lon", T.DoubleType()),
)

ORDER_COLUMNS: tuple[str, ...] = tuple(name for name, _ in ORDER_FIELDS)
ORDER_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in ORDER_FIELDS])

# The fourteen row-image columns a change carries (every order column but the key).
IMAGE_COLUMNS: tuple[str, ...] = ORDER_COLUMNS[1:]

# Columns the source declares NOT NULL.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "order_id",
    "order_uuid",
    "customer_name",
    "shipping_address",
    "order_amount",
    "is_repeat_customer",
    "order_date",
    "created_at",
    "delivery_window",
    "order_status",
)

# The six lifecycle values order_status may take; comparison is exact (case and spaces matter).
ORDER_STATUSES: tuple[str, ...] = ("pending", "processing", "shipped", "delivered", "cancelled", "refunded")

# Statuses whose amounts count as revenue in the daily and running revenue reports.
REVENUE_STATUSES: tuple[str, ...] = ("delivered", "shipped")

RATING_MIN, RATING_MAX = 1, 5
MAX_NAME_LENGTH = 100
# NUMERIC(12,2): the amount must stay below 10^10.
AMOUNT_LIMIT = Decimal(10) ** 10
MIN_ROWS_DEFAULT = 1000

# Defaults the source applies when an insert omits a column.
DEFAULT_IS_REPEAT_CUSTOMER = False
DEFAULT_DELIVERY_WINDOW = "3 days"

# The change feed: change metadata followed by the order key and the row image after the change.
CHANGE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("change_id", T.LongType()),
    ("order_id", T.LongType()),
    ("op", T.StringType()),
    ("lsn", T.LongType()),
    ("commit_ts", T.TimestampType()),
    ("received_at", T.TimestampType()),
) + ORDER_FIELDS[1:]
CHANGE_COLUMNS: tuple[str, ...] = tuple(name for name, _ in CHANGE_FIELDS)
CHANGE_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in CHANGE_FIELDS])

OP_INSERT, OP_UPDATE, OP_DELETE = "insert", "update", "delete"

# Raw intake records submitted for loading.
INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("intake_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)


def order_schema_ddl() -> str:
    """The order table's columns as a DDL list, for CREATE TABLE statements."""
    return ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in ORDER_FIELDS)
