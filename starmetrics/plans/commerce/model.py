"""Publishing the whole sales model: three facts and four dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.plans.commerce.prepare import clean_order_lines, clean_orders, product_categories, seller_dim
from starmetrics.plans.indicators.star import calendar_dim
from starmetrics.sources.catalog import publish_table
from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_root

# The links of each fact: its column, and the dimension or fact column it points to.
LINKS = {
    "orders": [("customer_id", "customers", "customer_id"), ("order_date", "calendar", "date")],
    "order_lines": [
        ("order_id", "orders", "order_id"),
        ("product_id", "products", "product_id"),
        ("seller_id", "sellers", "seller_id"),
    ],
    "reviews": [("order_id", "orders", "order_id")],
}


def product_catalog(products: DataFrame, names: DataFrame) -> DataFrame:
    """Every product once, with all its columns, English category and macro category."""
    return products.join(product_categories(products, names), "product_id", "left")


def refresh_sales_model(
    spark: SparkSession,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    names: DataFrame,
    customers: DataFrame,
    reviews: DataFrame,
    schema: str = "sales",
    location: str | None = None,
) -> DataFrame:
    """Publish the tables of the sales model in ``schema``, replacing their contents in full.

    Returns one row per table: its kind, its rows, and for facts the rows for
    which at least one link finds nothing. Such rows stay in the fact.
    """
    location = location or f"{shared_root(spark)}/starmetrics/warehouse/{schema}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    tables = {
        "calendar": calendar_dim(spark),
        "customers": customers,
        "sellers": seller_dim(lines),
        "products": product_catalog(products, names),
        "orders": clean_orders(orders),
        "order_lines": clean_order_lines(lines),
        "reviews": reviews,
    }
    for name, df in tables.items():
        publish_table(spark, df, f"{schema}.{name}", location)

    def report(name: str) -> DataFrame:
        fact = spark.table(f"{schema}.{name}")
        rows = fact.agg(F.count(F.lit(1)).alias("row_count"))
        unmatched = F.lit(None).cast("long")
        if name in LINKS:
            for column, target, key in LINKS[name]:
                keys = spark.table(f"{schema}.{target}").select(F.col(key).alias("_key"))
                fact = fact.join(keys, F.col(column) == F.col("_key"), "left_semi")
            rows = rows.crossJoin(fact.agg(F.count(F.lit(1)).alias("matched")))
            unmatched = F.col("row_count") - F.col("matched")
        kind = "fact" if name in LINKS else "dimension"
        return rows.select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "row_count", unmatched.alias("unmatched_rows"))

    return reduce(DataFrame.unionByName, map(report, tables))


def sales_model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales model from the raw shop tables of ``data_dir``."""
    names = ("shop_orders", "order_lines", "shop_products", "category_names", "shoppers", "shop_reviews")
    return refresh_sales_model(spark, *[read_table(spark, data_dir, name) for name in names])
