"""Made-up orders for trials at any size.

Every value is drawn from a hash of the seed, the order's id and the column's name, so the same seed gives
the same rows whatever the number of partitions. The shop sells camping gear; nothing here describes a real
one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.contract import ORDER_FIELDS

GOODS = ("boots", "canoe", "compass", "hammock", "lantern", "stove", "tent")
# Orders per hundred in each status.
STATUS_WEIGHTS = {"pending": 8, "processing": 12, "shipped": 20, "delivered": 50, "cancelled": 6, "refunded": 4}


def generate_orders(
    spark: SparkSession, n: int = 1000, seed: int = 0, as_of: dt.date | None = None, num_partitions: int | None = None
) -> DataFrame:
    """``n`` orders with ids 1 to ``n`` from the two years before ``as_of``, valid by the table's rules.

    Amounts run from 5 to 5,000, small ones being the more frequent. One order in eight has no rating,
    half have no promo code.
    """

    def draw(name: str) -> Column:
        """Uniform on [0, 1)."""
        return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(name)), F.lit(1 << 40)) / float(1 << 40)

    def whole(name: str, low: int, high: int) -> Column:
        """A whole number from ``low`` up to, but not including, ``high``."""
        return (low + F.floor(draw(name) * (high - low))).cast("int")

    slots = F.array(*[F.lit(status) for status, weight in STATUS_WEIGHTS.items() for _ in range(weight)])
    date = F.date_sub(F.lit(as_of or dt.date.today()), whole("age", 1, 731))
    goods = F.array(*map(F.lit, GOODS))[whole("goods", 0, len(GOODS))]
    digest = F.md5(F.concat_ws("/", F.lit(seed), "id"))
    values = {
        "order_id": F.col("id"),
        "order_uuid": F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-4$3-9$4-$5"),
        "customer_name": F.format_string("Camper %d", whole("customer", 1, 5000)),
        "shipping_address": F.format_string("%d/%d Pitch Way Site %d, CG %d", *[whole(x, 1, 99) for x in ("unit", "number", "site", "post")]),
        "order_amount": F.round(5 * F.pow(F.lit(1000.0), draw("amount")), 2),
        "customer_rating": F.when(draw("rated") >= 0.125, whole("rating", 1, 6)),
        "is_repeat_customer": draw("repeat") < 0.4,
        "order_date": date,
        "created_at": F.timestamp_seconds(F.unix_date(date).cast("long") * 86400 + whole("second", 0, 86400)),
        "delivery_window": F.format_string("%d days", whole("window", 2, 9)),
        "product_metadata": F.to_json(
            F.struct(goods.alias("category"), F.concat(F.upper(goods), whole("model", 10, 100)).alias("sku"), whole("quantity", 1, 6).alias("quantity"))
        ),
        "promo_codes": F.when(draw("promo") < 0.5, F.array(F.format_string("CAMP%d", whole("discount", 1, 10) * 5))),
        "order_status": slots[whole("status", 0, sum(STATUS_WEIGHTS.values()))],
        "delivery_lat": 45 + 10 * draw("lat"),
        "delivery_lon": 5 + 10 * draw("lon"),
    }
    return spark.range(1, n + 1, numPartitions=num_partitions).select(*[values[c].cast(t).alias(c) for c, t in ORDER_FIELDS])
