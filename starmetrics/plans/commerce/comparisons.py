"""Monthly sales and delivery figures of regions, states, macro categories and sellers.

One result holds the dashboard under each of its slicers. Region and state are
those of the order's customer, so an order lies in one group of each; it can
lie in several macro categories and with several sellers, and counts once in
each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_index, month_start_of_index
from starmetrics.operators.breakdown import long_levels
from starmetrics.operators.timeseries import month_bounds, on_spine
from starmetrics.plans.commerce.delivery import order_times
from starmetrics.plans.commerce.prepare import MONEY, is_delivered, line_revenue, product_categories
from starmetrics.plans.commerce.sales import compare_months, revenue_per_order
from starmetrics.sources.tables import read_table

GROUP = ["level", "group_name"]
CUSTOMER_LEVELS = {"region": "region", "state": "state"}


def _with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(customers.select("customer_id", "region", "state"), "customer_id", "left")


def order_groups(lines: DataFrame, products: DataFrame, names: DataFrame) -> DataFrame:
    """Revenue of each order per macro category and per seller of its lines."""
    money = F.sum("line_revenue").alias("revenue")
    priced = lines.select("order_id", "product_id", "seller_id", line_revenue(lines).alias("line_revenue"))
    categories = product_categories(products, names).select("product_id", "macro_category")
    by_category = (
        priced.join(categories, "product_id", "left")
        .groupBy("order_id", F.coalesce("macro_category", F.lit("other")).alias("group_name"))
        .agg(money)
    )
    by_seller = priced.groupBy("order_id", F.col("seller_id").alias("group_name")).agg(money)
    return by_category.withColumn("level", F.lit("macro_category")).unionByName(
        by_seller.withColumn("level", F.lit("seller"))
    )


def sales_comparisons(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame, names: DataFrame
) -> DataFrame:
    """The monthly sales measures, growth and year to date of every group with delivered sales.

    All groups share the months from the first to the last purchase of any
    status. Macro categories and sellers have the revenue of their own lines.
    """
    dated = orders.select("order_id", "customer_id", "status", month_index("purchased_at").alias("m"))
    delivered = dated.filter(is_delivered()).drop("status")
    sums = [F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")]
    per_order = _with_customer(delivered, customers).join(revenue_per_order(lines), "order_id", "left")
    finest = per_order.groupBy("region", "state", "m").agg(sums[0], F.count(F.lit(1)).alias("orders"))
    by_customer = long_levels(finest, CUSTOMER_LEVELS, ["m", "revenue", "orders"]).groupBy(*GROUP, "m").agg(*sums)
    parts = order_groups(lines, products, names).join(delivered.select("order_id", "m"), "order_id")
    by_line = parts.groupBy(*GROUP, "m").agg(sums[0], F.count(F.lit(1)).alias("orders"))
    monthly = by_customer.unionByName(by_line).withColumn("revenue", F.col("revenue").cast(MONEY))
    return compare_months(on_spine(monthly, GROUP, month_bounds(dated)), GROUP)


def delivery_comparisons(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame, names: DataFrame
) -> DataFrame:
    """Delivered orders, delivery times, on-time rate and delay of every group and purchase month."""
    times = order_times()
    timed = orders.select(
        "order_id", "customer_id", month_index("purchased_at").alias("m"), *[c.alias(name) for name, c in times.items()]
    )
    # Sums and counts can be added up again, from small groups to larger ones.
    sums = [f(name).alias(f"{kind}_{name}") for name in times for kind, f in (("sum", F.sum), ("n", F.count))]
    added = [f"{kind}_{name}" for name in times for kind in ("sum", "n")]
    finest = _with_customer(timed, customers).groupBy("region", "state", "m").agg(*sums)
    by_customer = long_levels(finest, CUSTOMER_LEVELS, ["m", *added]).groupBy(*GROUP, "m").agg(*[F.sum(c).alias(c) for c in added])
    by_line = order_groups(lines, products, names).join(timed, "order_id").groupBy(*GROUP, "m").agg(*sums)

    def ratio(total: str, count: str, name: str):
        return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double")).alias(name)

    return by_customer.unionByName(by_line).select(
        *GROUP,
        month_start_of_index("m").alias("month_start"),
        F.col("n_delivered").alias("delivered_orders"),
        ratio("sum_delivery_days", "n_delivery_days", "mean_delivery_days"),
        ratio("sum_promised_days", "n_promised_days", "mean_promised_days"),
        ratio("sum_on_time", "n_delivered", "on_time_rate"),
        ratio("sum_delay_days", "n_delay_days", "mean_delay_days"),
    )


# Jobs over a data folder --------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = ("shop_orders", "order_lines", "shoppers", "shop_products", "category_names")
    return [read_table(spark, data_dir, name) for name in tables]


def sales_comparisons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sales_comparisons`` over the raw tables of ``data_dir``."""
    return sales_comparisons(*_inputs(spark, data_dir))


def delivery_comparisons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``delivery_comparisons`` over the raw tables of ``data_dir``."""
    return delivery_comparisons(*_inputs(spark, data_dir))
