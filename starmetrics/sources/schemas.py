"""Declared schemas of the raw landing tables.

Readers always pass one of these, so no job depends on type inference and a
changed upstream type fails at read time instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MOVEMENTS = _schema(
    ("period", S),
    ("region", S),
    ("state", S),
    ("city", S),
    ("sector", S),
    ("subclass", S),
    ("salary", S),
    ("education", S),
    ("movement_type", T.LongType()),
    ("age", T.IntegerType()),
    ("weekly_hours", T.IntegerType()),
    ("declared_period", S),
)

MOVEMENT_FILES = _schema(("file_name", S), ("content", T.BinaryType()))

INDICATOR_OBS = _schema(
    ("entity", S),
    ("code", S),
    ("obs_date", T.DateType()),
    ("value", T.DecimalType(12, 4)),
    ("loaded_at", TS),
)

INDICATOR_CATALOG = _schema(
    ("indicator_key", T.LongType()),
    ("code", S),
    ("name", S),
    ("description", S),
    ("unit", S),
    ("source", S),
    ("periodicity", S),
    ("category", S),
)

SECTORS = _schema(("sector", S), ("sector_name", S), ("macro_sector", S))

SHOPPERS = _schema(("customer_id", S), ("zip_prefix", S), ("city", S), ("state", S), ("region", S))

SHOP_ORDERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("status", S),
    ("purchased_at", TS),
    ("approved_at", TS),
    ("shipped_at", TS),
    ("delivered_at", TS),
    ("estimated_at", TS),
)

ORDER_LINES = _schema(
    ("order_id", S),
    ("item_no", T.LongType()),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_at", TS),
    ("price", T.DecimalType(12, 2)),
    ("freight", T.DecimalType(12, 2)),
)

SHOP_PRODUCTS = _schema(
    ("product_id", S),
    ("category_raw", S),
    ("name_length", T.IntegerType()),
    ("description_length", T.IntegerType()),
    ("photos_qty", T.IntegerType()),
    ("weight_g", T.DoubleType()),
    ("length_cm", T.DoubleType()),
    ("height_cm", T.DoubleType()),
    ("width_cm", T.DoubleType()),
)

CATEGORY_NAMES = _schema(("category_raw", S), ("category_en", S))

SHOP_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("score", T.IntegerType()),
    ("title", S),
    ("comment", S),
    ("created_at", TS),
    ("answered_at", TS),
)

RAW_TABLES: dict[str, T.StructType] = {
    "movements": MOVEMENTS,
    "movement_files": MOVEMENT_FILES,
    "indicator_obs": INDICATOR_OBS,
    "indicator_catalog": INDICATOR_CATALOG,
    "sectors": SECTORS,
    "shoppers": SHOPPERS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "shop_products": SHOP_PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "shop_reviews": SHOP_REVIEWS,
}
