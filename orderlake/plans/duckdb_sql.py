"""DuckDB SQL stating what the snapshot, extract and load jobs return, used to test them.

Each runs over views named after the tables. A run read back holds the source rows with an
empty-string status turned into NULL, since both land in the same partition folder.
"""

_ORDER_COLUMNS_READ_BACK = (
    "order_id, order_uuid, customer_name, shipping_address, order_amount, customer_rating, "
    "is_repeat_customer, order_date, created_at, delivery_window, product_metadata, promo_codes, "
    "NULLIF(order_status, '') AS order_status, delivery_lat, delivery_lon"
)

ORDER_ROWS_AS_TABLE = "SELECT * FROM order_rows"

SNAPSHOT_RUN_ROWS = f"SELECT {_ORDER_COLUMNS_READ_BACK} FROM order_rows"

INCREMENTAL_FIRST_RUN_ROWS = "SELECT * FROM order_rows WHERE created_at IS NOT NULL"

RECONCILE_SNAPSHOT_COUNTS = """
SELECT NULLIF(order_status, '') AS order_status,
    count(*) AS source_rows, count(*) AS written_rows, true AS matched
FROM order_rows GROUP BY 1
"""
