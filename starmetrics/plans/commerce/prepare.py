"""Cleaning raw shop tables into the sales star.

Grains differ: orders are one row per order, lines one per item, reviews one
per review. Line measures are summed per order before they meet order
attributes, and product attributes reach orders only through distinct
bridges, so no join multiplies a measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.dates import whole_days_trunc
from starmetrics.functions.nulls import blank_add
from starmetrics.functions.rules import band_lower_bounds, first_substring_match
from starmetrics.operators.shaping import drop_missing_keys
from starmetrics.sources.tables import read_table

DELIVERED = "delivered"
MONEY = "decimal(19,4)"

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "status",
    "purchased_at",
    "approved_at",
    "shipped_at",
    "delivered_at",
    "estimated_at",
]

# Macro category rules over the lower-cased English category, first match wins.
MACRO_CATEGORY_RULES = [
    (["electronics", "computers", "telephony"], "tech"),
    (["furniture", "bed", "housewares"], "home"),
    (["fashion", "clothing", "shoes"], "fashion"),
    (["sport", "leisure"], "sport"),
    (["beauty", "health"], "beauty"),
    (["book", "cds", "dvds"], "media"),
    (["toys", "baby"], "kids"),
    (["food", "drinks"], "food"),
]

# Order value tiers by inclusive lower bound.
ORDER_TIERS = [(10000, "premium"), (1000, "standard")]


def is_delivered(status: Column | None = None) -> Column:
    """Status exactly 'delivered' (case-sensitive)."""
    return (F.col("status") if status is None else status) == F.lit(DELIVERED)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Typed orders with order date, delivery days, on-time flag and delay.

    Rows without an order id (NULL or empty) are dropped; every status is
    kept. Day counts are complete 24-hour periods truncated toward zero.
    """
    o = drop_missing_keys(raw, ["order_id"])
    on_time = F.col("delivered_at") <= F.col("estimated_at")
    return o.select(
        *ORDER_COLUMNS,
        F.to_date("purchased_at").alias("order_date"),
        whole_days_trunc("purchased_at", "delivered_at").alias("delivery_days"),
        on_time.alias("on_time"),
        F.when(on_time, F.lit(0).cast("long"))
        .when(~on_time, whole_days_trunc("estimated_at", "delivered_at"))
        .alias("delay_days"),
    )


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Lines with price and freight as money and ``item_revenue = price + freight``."""
    price = F.col("price").cast(MONEY)
    freight = F.col("freight").cast(MONEY)
    return raw.select(
        "order_id",
        "item_no",
        "product_id",
        "seller_id",
        "shipping_limit_at",
        price.alias("price"),
        freight.alias("freight"),
        (price + freight).cast(MONEY).alias("item_revenue"),
    )


def line_revenue(lines: DataFrame) -> Column:
    """Price plus freight with a NULL side as 0 (NULL only if both are)."""
    return blank_add(F.col("price").cast(MONEY), F.col("freight").cast(MONEY))


def macro_category(category_en: Column) -> Column:
    """Macro category of an English category name by keyword rules; NULL gives other."""
    return first_substring_match(F.lower(category_en), MACRO_CATEGORY_RULES, "other")


def product_dim(products: DataFrame, names: DataFrame) -> DataFrame:
    """Products with English category and macro category.

    A left join to the translation: a raw category listed twice yields two
    rows per product, as a lookup join does.
    """
    t = names.select("category_raw", "category_en")
    p = products.select("product_id", "category_raw", "weight_g", "length_cm")
    j = p.join(t, p["category_raw"] == t["category_raw"], "left").select(
        p["product_id"], p["category_raw"], t["category_en"], p["weight_g"], p["length_cm"]
    )
    return j.select(
        "product_id",
        "category_raw",
        "category_en",
        macro_category(F.col("category_en")).alias("macro_category"),
        "weight_g",
        "length_cm",
    )


def product_categories(products: DataFrame, names: DataFrame) -> DataFrame:
    """One row per product: its English category (smallest when several) and macro.

    Used where a line must not be repeated by the lookup.
    """
    t = names.groupBy("category_raw").agg(F.min("category_en").alias("category_en"))
    p = products.select("product_id", "category_raw")
    j = p.join(t, p["category_raw"] == t["category_raw"], "left").select(
        p["product_id"], t["category_en"]
    )
    return j.withColumn("macro_category", macro_category(F.col("category_en")))


def seller_dim(lines: DataFrame) -> DataFrame:
    """One row per seller: line count and distinct orders."""
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")
    )


def delivered_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of orders whose status is exactly 'delivered' (a semi join)."""
    d = orders.filter(is_delivered()).select("order_id")
    return lines.join(d, "order_id", "left_semi")


def sales_star(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """Item-grain sales: each clean line with its order, customer and category.

    Lines whose order is unknown are dropped; a missing customer or product
    leaves NULL attributes (macro category 'other').
    """
    cl = clean_order_lines(lines)
    o = orders.select("order_id", "customer_id", "status", F.to_date("purchased_at").alias("order_date"))
    # Customers meet the orders before the orders meet the lines, so the
    # lines (the largest table) are shuffled once for orders and once for
    # products, never for customers.
    o = o.join(customers.select("customer_id", "state", "region"), "customer_id", "left")
    pc = product_categories(products, names)
    j = cl.join(o, "order_id", "inner")
    j = j.join(pc, "product_id", "left")
    return j.select(
        "order_id",
        "item_no",
        "product_id",
        "seller_id",
        "price",
        "freight",
        "item_revenue",
        "customer_id",
        "status",
        "order_date",
        "state",
        "region",
        "category_en",
        F.coalesce(F.col("macro_category"), F.lit("other")).alias("macro_category"),
    )


def order_values(lines: DataFrame) -> DataFrame:
    """Per order: sum of ``price + freight`` over lines, NULL items skipped."""
    rev = (F.col("price").cast(MONEY) + F.col("freight").cast(MONEY))
    return lines.groupBy("order_id").agg(F.sum(rev).cast(MONEY).alias("order_value"))


def order_value_tier(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with its total value and tier (premium, standard, basic)."""
    o = orders.select("order_id")
    j = o.join(order_values(lines), "order_id", "left")
    tier = F.when(F.col("order_value").isNull(), F.lit(None)).otherwise(
        band_lower_bounds(F.col("order_value"), ORDER_TIERS, "basic")
    )
    return j.select("order_id", "order_value", tier.alias("tier"))


# Jobs over a data folder --------------------------------------------------


def clean_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``clean_orders`` over the raw tables of ``data_dir``."""
    return clean_orders(read_table(spark, data_dir, "shop_orders"))


def clean_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``clean_order_lines`` over the raw tables of ``data_dir``."""
    return clean_order_lines(read_table(spark, data_dir, "order_lines"))


def product_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``product_dim`` over the raw tables of ``data_dir``."""
    return product_dim(read_table(spark, data_dir, "shop_products"), read_table(spark, data_dir, "category_names"))


def seller_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``seller_dim`` over the raw tables of ``data_dir``."""
    return seller_dim(read_table(spark, data_dir, "order_lines"))


def delivered_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``delivered_items`` over the raw tables of ``data_dir``."""
    return delivered_items(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "shop_orders"))


def sales_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sales_star`` over the raw tables of ``data_dir``."""
    return sales_star(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "shoppers"),
        read_table(spark, data_dir, "shop_products"),
        read_table(spark, data_dir, "category_names"),
    )


def order_value_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``order_value_tier`` over the raw tables of ``data_dir``."""
    return order_value_tier(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines"))
