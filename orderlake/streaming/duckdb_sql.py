"""DuckDB SQL stating what the streaming jobs hold once the whole feed is consumed."""

from orderlake.operators.duckdb_sql import APPLY_ORDER_CHANGES

STREAM_ORDER_CHANGES = APPLY_ORDER_CHANGES

STREAM_STATUS_COUNTS = f"""
SELECT order_status, count(*) AS count
FROM ({APPLY_ORDER_CHANGES}) GROUP BY order_status ORDER BY count DESC
"""
