"""Where customers live and whether they come back."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_index, month_start_of_index
from starmetrics.operators.materialize import materialize
from starmetrics.operators.ranking import share_of_total
from starmetrics.operators.timeseries import month_bounds
from starmetrics.plans.commerce.prepare import MONEY, is_delivered
from starmetrics.plans.commerce.sales import revenue_per_order
from starmetrics.sources.tables import read_table


@cache
def _unaccented() -> dict[str, str]:
    """Every character that is one other character with combining marks, and that character."""
    plain = {}
    for char in map(chr, range(128, sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", char)
        base = [c for c in parts if not unicodedata.category(c).startswith("M")]
        if parts != char and len(base) == 1:
            plain[char] = base[0]
    return plain


def plain_name(name: Column) -> Column:
    """``name`` in lower case, without accents, with single spaces between words only."""
    plain = _unaccented()
    bare = F.regexp_replace(F.translate(name, "".join(plain), "".join(plain.values())), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(bare), r"(?U)\s+", " "))


def city_sales(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered sales per customer city, with all spellings of a city's name as one.

    Sales are summed per customer and then per spelling before names are
    compared, so the text work is done once per spelling.
    """
    delivered = orders.filter(is_delivered()).select("order_id", "customer_id")
    per_customer = delivered.join(revenue_per_order(lines), "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    placed = per_customer.join(customers.select("customer_id", "state", "city"), "customer_id", "left")
    sums = [F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")]
    spelled = placed.groupBy("state", "city").agg(F.count(F.lit(1)).alias("customers"), *sums)
    named = spelled.withColumn("city", plain_name(F.col("city")))
    cities = named.groupBy("state", "city").agg(F.sum("customers").alias("customers"), *sums)
    cities = cities.withColumn("revenue", F.col("revenue").cast(MONEY))
    return cities.select(
        "state", "city", "customers", "orders", "revenue", share_of_total("revenue", []).alias("revenue_share")
    )


def repeat_purchase_cohorts(orders: DataFrame) -> DataFrame:
    """Activity and second purchases of customers by the month of their first delivered purchase.

    Each cohort has a row for every month from its own to the latest month with
    a delivered order. A customer counts as a repeat customer from the month of
    their second order on.
    """
    bought = orders.filter(is_delivered()).groupBy("customer_id", month_index("purchased_at").alias("m")).agg(
        F.count(F.lit(1)).alias("n")
    )
    own = Window.partitionBy("customer_id")
    so_far = F.sum("n").over(own.orderBy("m"))
    months = bought.select(
        F.min("m").over(own).alias("cohort"), "m", ((so_far >= 2) & (so_far - F.col("n") < 2)).alias("second")
    )
    active = materialize(
        months.groupBy("cohort", "m").agg(F.count(F.lit(1)).alias("active_customers"), F.count_if("second").alias("new_repeats"))
    )
    cohorts = active.filter("m = cohort").select("cohort", F.col("active_customers").alias("cohort_size"))
    last = F.broadcast(month_bounds(active).select("hi"))
    spine = cohorts.crossJoin(last).select("cohort", "cohort_size", F.explode(F.sequence("cohort", "hi")).alias("m"))
    size = F.col("cohort_size")
    repeats = F.sum(F.coalesce("new_repeats", F.lit(0))).over(Window.partitionBy("cohort").orderBy("m"))
    rows = spine.join(active, ["cohort", "m"], "left").select(
        month_start_of_index("cohort").alias("cohort_month"),
        (F.col("m") - F.col("cohort")).cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        repeats.alias("repeat_customers"),
    )
    return rows.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / size).alias("retention"),
        "repeat_customers",
        (F.col("repeat_customers") / size).alias("repeat_rate"),
    )


def city_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``city_sales`` over the raw tables of ``data_dir``."""
    return city_sales(*[read_table(spark, data_dir, name) for name in ("shop_orders", "order_lines", "shoppers")])


def repeat_purchase_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``repeat_purchase_cohorts`` over the raw orders of ``data_dir``."""
    return repeat_purchase_cohorts(read_table(spark, data_dir, "shop_orders"))
