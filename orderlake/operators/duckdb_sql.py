"""DuckDB SQL stating what the report and quality operators return, used to test them.

Each constant runs in DuckDB over views named after the tables (``order_rows``). Types are cast
to the Spark result types. Spark averages ``decimal(12,2)`` exactly to six places before
rounding, and rounds doubles from their shortest decimal form; the casts through DECIMAL below
reproduce both, since DuckDB averages in doubles.
"""

_AVG_AMOUNT = "CAST(round(CAST(avg(order_amount) AS DECIMAL(18,6)), 2) AS DECIMAL(13,2))"
_AVG_RATING = "CAST(round(CAST(avg(customer_rating) AS DECIMAL(28,12)), 2) AS DOUBLE)"
_SUM_AMOUNT = "CAST(round(sum(order_amount), 2) AS DECIMAL(23,2))"

ROW_COUNT = "SELECT count(*) AS total_rows FROM order_rows"

_SUMMARY = f"""
    count(*) AS total_rows,
    count(DISTINCT customer_name) AS unique_customers,
    {_AVG_AMOUNT} AS avg_order_amount,
    min(order_date) AS earliest_order,
    max(order_date) AS latest_order"""

ORDER_SUMMARY = f"SELECT {_SUMMARY} FROM order_rows"

LOAD_PROFILE = f"""
SELECT {_SUMMARY},
    count(*) FILTER (WHERE customer_rating IS NULL) AS null_ratings,
    count(*) FILTER (WHERE is_repeat_customer) AS repeat_customers,
    count(*) FILTER (WHERE promo_codes IS NULL) AS no_promo
FROM order_rows
"""

STATUS_COUNTS = """
SELECT order_status, count(*) AS count
FROM order_rows GROUP BY order_status ORDER BY count DESC
"""

STATUS_REVENUE_RATING = f"""
SELECT order_status,
    count(*) AS order_count,
    {_SUM_AMOUNT} AS total_revenue,
    {_AVG_AMOUNT} AS avg_order_value,
    {_AVG_RATING} AS avg_rating
FROM order_rows GROUP BY order_status ORDER BY total_revenue DESC NULLS LAST
"""

STATUS_REVENUE_RANGE = f"""
SELECT order_status,
    count(*) AS order_count,
    {_SUM_AMOUNT} AS total_revenue,
    {_AVG_AMOUNT} AS avg_order_value,
    CAST(min(order_amount) AS DECIMAL(13,2)) AS min_order,
    CAST(max(order_amount) AS DECIMAL(13,2)) AS max_order
FROM order_rows GROUP BY order_status ORDER BY total_revenue DESC NULLS LAST
"""

MONTHLY_DELIVERED_REVENUE = f"""
SELECT CAST(year(order_date) AS INTEGER) AS yr,
    CAST(month(order_date) AS INTEGER) AS mo,
    count(*) AS orders,
    {_SUM_AMOUNT} AS revenue
FROM order_rows WHERE order_status = 'delivered'
GROUP BY 1, 2 ORDER BY 1, 2
"""

RECENT_MONTHLY_TREND = f"""
SELECT strftime(order_date, '%Y-%m') AS month,
    count(*) AS orders,
    {_SUM_AMOUNT} AS revenue,
    {_AVG_RATING} AS avg_rating
FROM order_rows
WHERE order_status = 'delivered' AND customer_rating IS NOT NULL
GROUP BY 1 ORDER BY month DESC LIMIT 12
"""

REPEAT_FLAG_SPEND = f"""
SELECT CAST(is_repeat_customer AS VARCHAR) AS repeat_customer,
    count(*) AS cnt,
    {_AVG_AMOUNT} AS avg_spend
FROM order_rows GROUP BY is_repeat_customer
"""

CUSTOMER_TYPE_BEHAVIOUR = f"""
SELECT CASE WHEN is_repeat_customer THEN 'Repeat' ELSE 'New' END AS customer_type,
    count(*) AS orders,
    {_AVG_AMOUNT} AS avg_spend,
    {_AVG_RATING} AS avg_rating,
    count(*) FILTER (WHERE promo_codes IS NOT NULL) AS used_promo
FROM order_rows GROUP BY is_repeat_customer
"""

CATEGORY_BREAKDOWN = f"""
WITH meta AS (
    SELECT order_amount,
        CASE WHEN json_valid(product_metadata) AND json_type(product_metadata) = 'OBJECT'
             THEN product_metadata END AS j
    FROM order_rows WHERE product_metadata IS NOT NULL
), fields AS (
    SELECT order_amount,
        json_extract_string(j, '$.category') AS category,
        CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
             THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '$.quantity') AS DOUBLE)) AS INTEGER) END AS quantity
    FROM meta
)
SELECT category,
    count(*) AS orders,
    {_SUM_AMOUNT} AS revenue,
    CAST(round(CAST(avg(quantity) AS DECIMAL(28,12)), 2) AS DOUBLE) AS avg_qty
FROM fields GROUP BY category ORDER BY revenue DESC NULLS LAST
"""

DAILY_REVENUE = f"""
SELECT order_date, {_SUM_AMOUNT} AS daily_revenue
FROM order_rows WHERE order_status IN ('delivered', 'shipped')
GROUP BY order_date
"""

RUNNING_REVENUE = f"""
WITH daily AS ({DAILY_REVENUE})
SELECT order_date, daily_revenue,
    CAST(round(sum(daily_revenue) OVER (ORDER BY order_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(33,2)) AS running_total
FROM daily ORDER BY order_date DESC LIMIT 20
"""

DESCRIBE_ORDERS = """
SELECT col_name, data_type, CAST(NULL AS VARCHAR) AS comment FROM (VALUES
    (1, 'order_id', 'bigint'), (2, 'order_uuid', 'string'), (3, 'customer_name', 'string'),
    (4, 'shipping_address', 'string'), (5, 'order_amount', 'decimal(12,2)'),
    (6, 'customer_rating', 'smallint'), (7, 'is_repeat_customer', 'boolean'),
    (8, 'order_date', 'date'), (9, 'created_at', 'timestamp'), (10, 'delivery_window', 'string'),
    (11, 'product_metadata', 'string'), (12, 'promo_codes', 'array<string>'),
    (13, 'order_status', 'string'), (14, 'delivery_lat', 'float'), (15, 'delivery_lon', 'double')
) AS t(pos, col_name, data_type) ORDER BY pos
"""

SQL_OVER_VIEW = """
SELECT delivery_window, count(*) AS orders, count(promo_codes) AS with_promo_codes, max(order_amount) AS largest
FROM order_rows GROUP BY delivery_window ORDER BY orders DESC, delivery_window
"""

_REQUIRED = (
    "order_id", "order_uuid", "customer_name", "shipping_address", "order_amount",
    "is_repeat_customer", "order_date", "created_at", "delivery_window", "order_status",
)
_STATUSES = "('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')"

def _rule(rule: str, column: str | None, observed: str, passes: str) -> str:
    col = f"'{column}'" if column else "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{rule}' AS rule, {col} AS column_name, {observed} AS observed, "
        f"{passes.format(o=observed)} AS passed FROM order_rows"
    )


_RULE_MIN_ROWS = _rule("min_rows", None, "count(*)", "{o} >= 1000")
_RULE_NOT_NULL = "\nUNION ALL\n".join(
    _rule("not_null", c, f"count(*) FILTER (WHERE {c} IS NULL)", "{o} = 0") for c in _REQUIRED
)
_RULE_NON_NEGATIVE = _rule("non_negative", "order_amount", "count(*) FILTER (WHERE order_amount < 0)", "{o} = 0")
_RULE_ALLOWED = _rule(
    "allowed_values",
    "order_status",
    f"count(DISTINCT order_status) FILTER (WHERE order_status NOT IN {_STATUSES})",
    "{o} = 0",
)
_RULE_RANGE = _rule(
    "range", "customer_rating", "count(*) FILTER (WHERE customer_rating NOT BETWEEN 1 AND 5)", "{o} = 0"
)

DQ_MIN_ROWS = _RULE_MIN_ROWS
DQ_NOT_NULL = _RULE_NOT_NULL
DQ_NON_NEGATIVE_AMOUNT = _RULE_NON_NEGATIVE
DQ_ALLOWED_STATUS = _RULE_ALLOWED
DQ_RATING_RANGE = _RULE_RANGE
DQ_UNIQUE_ORDER_ID = _rule("unique", "order_id", "count(order_id) - count(DISTINCT order_id)", "{o} = 0")

DQ_SUITE = f"""
WITH rules AS (
    SELECT * FROM ({_RULE_MIN_ROWS})
    UNION ALL SELECT * FROM ({_RULE_NOT_NULL})
    UNION ALL SELECT * FROM ({_RULE_NON_NEGATIVE})
    UNION ALL SELECT * FROM ({_RULE_ALLOWED})
    UNION ALL SELECT * FROM ({_RULE_RANGE})
)
SELECT rule, column_name, observed, passed FROM rules
UNION ALL
SELECT 'suite', CAST(NULL AS VARCHAR), count(*) FILTER (WHERE NOT passed), bool_and(passed) FROM rules
"""

_ORDER_COLUMNS = (
    "order_id, order_uuid, customer_name, shipping_address, order_amount, customer_rating, "
    "is_repeat_customer, order_date, created_at, delivery_window, product_metadata, promo_codes, "
    "order_status, delivery_lat, delivery_lon"
)

PARSE_PRODUCT_METADATA = """
WITH meta AS (
    SELECT order_id,
        CASE WHEN json_valid(product_metadata) AND json_type(product_metadata) = 'OBJECT'
             THEN product_metadata END AS j
    FROM order_rows
)
SELECT order_id,
    CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS category,
    CASE WHEN json_type(j, '$.sku') = 'VARCHAR' THEN json_extract_string(j, '$.sku') END AS sku,
    CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
         THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '$.quantity') AS DOUBLE)) AS INTEGER) END AS quantity,
    CASE WHEN json_type(j, '$.weight_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(j, '$.weight_kg') AS DECIMAL(6,2)) END AS weight_kg,
    CASE WHEN json_type(j, '$.is_fragile') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_fragile') AS BOOLEAN) END AS is_fragile
FROM meta
"""

_FAILED_RULES = ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in _REQUIRED]
    + [
        "CASE WHEN order_amount < 0 THEN 'non_negative:order_amount' END",
        f"CASE WHEN order_status NOT IN {_STATUSES} THEN 'allowed_values:order_status' END",
        "CASE WHEN customer_rating NOT BETWEEN 1 AND 5 THEN 'range:customer_rating' END",
        "CASE WHEN length(customer_name) > 100 THEN 'max_length:customer_name' END",
        "CASE WHEN order_id IS NOT NULL AND key_rows > 1 THEN 'unique:order_id' END",
    ]
)

QUARANTINE_BAD_ORDERS = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS key_rows FROM order_rows
), flagged AS (
    SELECT *, list_filter([{_FAILED_RULES}], lambda x: x IS NOT NULL) AS failed_rules FROM counted
)
SELECT {_ORDER_COLUMNS}, failed_rules FROM flagged WHERE len(failed_rules) > 0
"""

_IMAGE_COLUMNS = _ORDER_COLUMNS.replace("order_id, ", "", 1)

DEDUPE_CHANGE_FEED = """
SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1
"""

_LATEST_CHANGES = """
SELECT * FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC, change_id DESC) = 1
"""

APPLY_ORDER_CHANGES = f"""
WITH latest AS ({_LATEST_CHANGES})
SELECT {_ORDER_COLUMNS} FROM order_rows o
WHERE NOT EXISTS (SELECT 1 FROM order_changes c WHERE c.order_id = o.order_id)
UNION ALL
SELECT order_id, {_IMAGE_COLUMNS} FROM latest WHERE op <> 'delete'
"""

SNAPSHOT_RUN_DIFF = f"""
WITH later AS ({APPLY_ORDER_CHANGES}),
earlier_rows AS (SELECT DISTINCT {_ORDER_COLUMNS} FROM order_rows),
later_rows AS (SELECT DISTINCT {_ORDER_COLUMNS} FROM later),
differing AS (
    SELECT order_id FROM (SELECT * FROM earlier_rows EXCEPT SELECT * FROM later_rows)
    UNION
    SELECT order_id FROM (SELECT * FROM later_rows EXCEPT SELECT * FROM earlier_rows)
)
SELECT d.order_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM earlier_rows e WHERE e.order_id = d.order_id) THEN 'added'
         WHEN NOT EXISTS (SELECT 1 FROM later_rows l WHERE l.order_id = d.order_id) THEN 'removed'
         ELSE 'changed' END AS change_kind
FROM differing d
"""

SOURCE_KEY_BOUNDS = "SELECT min(order_id) AS min_id, max(order_id) AS max_id FROM order_rows"

DUPLICATE_ORDER_VERSIONS = f"""
WITH repeated AS (SELECT order_id FROM order_rows GROUP BY order_id HAVING count(*) > 1),
versions AS (
    SELECT {_ORDER_COLUMNS}, count(*) AS copies
    FROM order_rows o SEMI JOIN repeated USING (order_id)
    GROUP BY ALL
)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS versions,
    CASE WHEN count(*) = 1 THEN 'exact_copies' ELSE 'conflicting' END AS kind
FROM versions GROUP BY order_id
"""

STATUS_TRANSITIONS = f"""
WITH distinct_changes AS ({DEDUPE_CHANGE_FEED}),
states AS (
    SELECT order_id, lsn, change_id,
        CASE WHEN op = 'delete' THEN '(deleted)' ELSE order_status END AS state
    FROM distinct_changes
),
steps AS (
    SELECT lag(state) OVER (PARTITION BY order_id ORDER BY lsn, change_id) AS from_status,
        state AS to_status,
        row_number() OVER (PARTITION BY order_id ORDER BY lsn, change_id) AS pos
    FROM states
)
SELECT from_status, to_status, count(*) AS transitions
FROM steps WHERE pos > 1 GROUP BY ALL ORDER BY transitions DESC
"""

TOP_CUSTOMERS = f"""
SELECT customer_name, count(*) AS orders, {_SUM_AMOUNT} AS revenue
FROM order_rows
WHERE order_status = 'delivered' AND customer_name IS NOT NULL
GROUP BY customer_name
ORDER BY revenue DESC NULLS LAST, customer_name
LIMIT 20
"""

CHANGE_DELIVERY_DELAY = f"""
WITH d AS ({DEDUPE_CHANGE_FEED}),
delays AS (
    SELECT CAST(commit_ts AS DATE) AS commit_date,
        epoch_us(received_at) - epoch_us(commit_ts) AS delay
    FROM d
)
SELECT commit_date,
    CASE WHEN delay < 0 THEN 'negative'
         WHEN delay <= 60000000 THEN '<=1m'
         WHEN delay <= 3600000000 THEN '<=1h'
         WHEN delay <= 86400000000 THEN '<=1d'
         WHEN delay <= 604800000000 THEN '<=7d'
         ELSE '>7d' END AS delay_bucket,
    count(*) AS changes
FROM delays GROUP BY ALL ORDER BY ALL
"""

CREATED_LAG_PROFILE = """
WITH lags AS (SELECT CAST(created_at AS DATE) - order_date AS lag FROM order_rows)
SELECT CASE WHEN lag IS NULL THEN 'unknown'
            WHEN lag < 0 THEN 'before order date'
            WHEN lag <= 0 THEN 'same day'
            WHEN lag <= 1 THEN '1 day'
            WHEN lag <= 7 THEN '2-7 days'
            WHEN lag <= 30 THEN '8-30 days'
            ELSE 'over 30 days' END AS lag_bucket,
    count(*) AS orders
FROM lags GROUP BY 1
"""

_CUSTOMERS = """
SELECT *, lower(trim(customer_name, ' ')) AS customer_key FROM order_rows
WHERE trim(customer_name, ' ') <> ''
"""

CUSTOMER_MASTER = f"""
SELECT customer_key, count(DISTINCT customer_name) AS name_forms, count(DISTINCT order_id) AS orders,
    min(order_date) AS first_order, max(order_date) AS last_order,
    CAST(coalesce(sum(order_amount) FILTER (order_status = 'delivered'), 0) AS DECIMAL(23,2)) AS delivered_revenue
FROM ({_CUSTOMERS}) GROUP BY customer_key
"""

CUSTOMER_RETENTION_COHORTS = f"""
WITH c AS ({_CUSTOMERS}),
f AS (SELECT customer_key, date_trunc('month', min(order_date)) AS cohort FROM c GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    CAST(datediff('month', cohort, order_date) AS INTEGER) AS months_since,
    count(DISTINCT customer_key) AS active_customers, any_value(cohort_size) AS cohort_size
FROM c JOIN f USING (customer_key) JOIN s USING (cohort) GROUP BY 1, 2
"""

PROMO_CODE_PERFORMANCE = """
WITH coded AS (
    SELECT order_amount, list_distinct(list_filter(
        list_transform(promo_codes, lambda c: upper(trim(c, ' '))), lambda c: c <> '')) AS codes
    FROM order_rows),
listed AS (
    SELECT order_amount, unnest(CASE WHEN len(codes) > 0 THEN codes ELSE [NULL] END) AS promo_code FROM coded)
SELECT promo_code, count(*) AS orders, CAST(sum(order_amount) AS DECIMAL(23,2)) AS revenue,
    CAST(round(sum(order_amount) / CAST(count(order_amount) AS DECIMAL(18,0)), 2) AS DECIMAL(13,2)) AS avg_spend
FROM listed GROUP BY promo_code
"""

ON_TIME_DELIVERY = r"""
WITH arrival AS (
    SELECT order_id, arg_min(commit_ts, lsn) AS arrived, arg_min([created_at], lsn)[1] AS created,
        arg_min([delivery_window], lsn)[1] AS window_text, bool_or(op = 'insert') AS known
    FROM order_changes WHERE order_status = 'delivered' GROUP BY order_id),
judged AS (
    SELECT arrived, CASE WHEN regexp_matches(window_text, '^[0-9]+ days?( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
        THEN created + CAST(window_text AS INTERVAL) END AS promised
    FROM arrival WHERE NOT known AND order_id NOT IN (SELECT order_id FROM order_rows WHERE order_status = 'delivered'))
SELECT strftime(arrived, '%Y-%m') AS month, count(*) AS delivered, count(*) FILTER (arrived <= promised) AS on_time,
    count(*) FILTER (arrived > promised) AS late, count(*) FILTER (promised IS NULL) AS unknown
FROM judged GROUP BY 1
"""

ORDER_VERSION_HISTORY = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM order_changes),
n AS (SELECT *, lead(commit_ts) OVER (PARTITION BY order_id ORDER BY lsn, change_id) AS valid_to FROM c),
f AS (SELECT order_id, arg_min(commit_ts, lsn) AS valid_to FROM c GROUP BY 1)
SELECT r.*, CAST(NULL AS BIGINT) AS lsn, CAST(NULL AS TIMESTAMPTZ) AS valid_from, f.valid_to
FROM order_rows r LEFT JOIN f USING (order_id)
UNION ALL
SELECT order_id, order_uuid, customer_name, shipping_address, order_amount, customer_rating, is_repeat_customer,
    order_date, created_at, delivery_window, product_metadata, promo_codes, order_status, delivery_lat, delivery_lon,
    lsn, commit_ts, valid_to
FROM n WHERE op <> 'delete'
"""

AUDIT_CHANGE_FEED = """
WITH c AS (SELECT DISTINCT ON (change_id) change_id, order_id, op, lsn FROM order_changes),
s AS (
    SELECT *, coalesce(lag(op) OVER (PARTITION BY order_id ORDER BY lsn, change_id) <> 'delete',
        order_id IN (SELECT order_id FROM order_rows)) AS present FROM c)
SELECT change_id, order_id, op, lsn,
    CASE op WHEN 'insert' THEN 'insert_existing' ELSE op || '_missing' END AS problem
FROM s WHERE present = (op = 'insert')
"""

DAILY_ORDER_BACKLOG = f"""
WITH v AS (SELECT order_status, coalesce(valid_from, created_at) AS start, valid_to FROM ({ORDER_VERSION_HISTORY})),
d AS (
    SELECT unnest(generate_series(CAST(min(start) AS DATE), CAST(greatest(max(start), max(valid_to)) AS DATE), INTERVAL 1 DAY)) AS day
    FROM v)
SELECT CAST(day AS DATE) AS day, order_status, count(*) AS orders
FROM d JOIN v ON start < day + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to >= day + INTERVAL 1 DAY)
GROUP BY ALL
"""

SALES_CUBE = rf"""
WITH o AS (
    SELECT strftime(order_date, '%Y-%m') AS month,
        upper(nullif(regexp_extract(trim(split_part(shipping_address, chr(10), 1), ' '), ', +(\pL+) +[0-9]+$', 1), '')) AS region,
        CASE WHEN json_valid(product_metadata) AND json_type(product_metadata, '$.category') = 'VARCHAR'
            THEN json_extract_string(product_metadata, '$.category') END AS category,
        order_status, nullif(lower(trim(customer_name, ' ')), '') AS customer, order_amount
    FROM order_rows)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
        CASE WHEN grouping(category) = 0 THEN 'category' END,
        CASE WHEN grouping(order_status) = 0 THEN 'order_status' END) AS grouped_by,
    month, region, category, order_status, count(*) AS orders, count(DISTINCT customer) AS customers,
    CAST(sum(order_amount) AS DECIMAL(23,2)) AS revenue
FROM o GROUP BY CUBE (month, region, category, order_status)
"""

_SCORE = "CAST(1 + 5 * (rank() OVER (ORDER BY {} NULLS FIRST) - 1) // count(*) OVER () AS INTEGER)"

CUSTOMER_SCORES = f"""
SELECT customer_key, {_SCORE.format("last_order")} AS recency_score, {_SCORE.format("orders")} AS frequency_score,
    {_SCORE.format("delivered_revenue")} AS value_score
FROM ({CUSTOMER_MASTER})
"""
