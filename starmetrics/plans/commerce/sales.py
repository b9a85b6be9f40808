"""Delivered revenue measures: monthly series, categories, breakdowns, KPIs.

Every measure starts from the same two reductions: line revenue summed per
order (a shuffle of the lines by ``order_id`` with partial aggregation) and a
join to the orders, which are already keyed by ``order_id``. Monthly series
are then aggregated to one row per month and compared across months with
window frames over the month index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.captions import format_decimal
from starmetrics.functions.dates import month_index, month_start_of_index
from starmetrics.functions.nulls import growth
from starmetrics.operators.breakdown import grouping_sets_breakdown
from starmetrics.operators.distinct import approx_distinct_per_group, distinct_with_null
from starmetrics.operators.ranking import dense_rank_desc, share_of_total, top_k
from starmetrics.operators.timeseries import on_spine, prev, trailing, year_to_date
from starmetrics.plans.commerce.prepare import MONEY, is_delivered, line_revenue, product_categories
from starmetrics.sources.tables import read_table


def revenue_per_order(lines: DataFrame) -> DataFrame:
    """Per order: revenue (blank-add rule, NULL when nothing summed) and line count."""
    return lines.groupBy("order_id").agg(
        F.sum(line_revenue(lines)).alias("revenue"), F.count(F.lit(1)).alias("items")
    )


def orders_with_revenue(orders: DataFrame, lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every order with its month index, delivered flag, line revenue and the columns ``keys``."""
    o = orders.select(
        *keys,
        "order_id",
        "purchased_at",
        is_delivered().alias("delivered"),
        month_index("purchased_at").alias("m"),
    )
    return o.join(revenue_per_order(lines), "order_id", "left")


def sales_measures(
    orders: DataFrame,
    lines: DataFrame,
    by: Sequence[str],
    customers: DataFrame | None = None,
) -> DataFrame:
    """Delivered revenue, orders, ticket, items per order and customers per ``by``.

    ``by`` may name order columns, ``month_start`` (the purchase month) and,
    when ``customers`` is given, customer columns (state, region, city). The
    customer count is over orders of every status, a NULL id counting once.
    """
    o = orders.withColumn("month_start", F.trunc(F.to_date("purchased_at"), "month"))
    if customers is not None:
        o = o.join(customers.select("customer_id", "state", "region", "city"), "customer_id", "left")
    per = o.join(revenue_per_order(lines), "order_id", "left")
    d = is_delivered()
    orders_n = F.nullif(F.count_distinct(F.when(d, F.col("order_id"))), F.lit(0))
    revenue = F.sum(F.when(d, F.col("revenue"))).cast(MONEY)
    items = F.coalesce(F.sum(F.when(d, F.col("items"))), F.lit(0))
    agg = per.groupBy(*by).agg(
        revenue.alias("revenue"),
        orders_n.alias("orders"),
        items.alias("items"),
        distinct_with_null("customer_id").alias("customers"),
    )
    return agg.select(
        *by,
        "revenue",
        "orders",
        F.try_divide(F.col("revenue").cast("double"), F.col("orders").cast("double")).alias("avg_ticket"),
        F.try_divide(F.col("items").cast("double"), F.col("orders").cast("double")).alias("items_per_order"),
        F.col("customers").cast("long").alias("customers"),
    )


def monthly_sales(orders: DataFrame, lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Delivered revenue, orders, ticket, growth and year-to-date per month.

    ``keys`` names columns of ``orders`` to give each of their values a series
    of its own. The spine covers every month from the first to the last
    purchase of any status; months without delivered sales have NULL measures.
    """
    per_order = orders_with_revenue(orders, lines, keys)
    d = F.col("delivered")
    monthly = per_order.groupBy(*keys, "m").agg(
        F.sum(F.when(d, F.col("revenue"))).cast(MONEY).alias("revenue"),
        F.nullif(F.count_distinct(F.when(d, F.col("order_id"))), F.lit(0)).alias("orders"),
    )
    return compare_months(on_spine(monthly, keys), keys)


def compare_months(s: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ticket, growth and year to date of ``revenue`` and ``orders`` on a month spine."""
    s = s.withColumn("year", F.floor(F.col("m") / 12))
    return s.select(
        *keys,
        month_start_of_index("m").alias("month_start"),
        "revenue",
        "orders",
        F.try_divide(F.col("revenue").cast("double"), F.col("orders").cast("double")).alias("avg_ticket"),
        growth("revenue", prev("revenue", keys, 1)).alias("revenue_mom_pct"),
        growth("revenue", prev("revenue", keys, 12)).alias("revenue_yoy_pct"),
        growth("orders", prev("orders", keys, 1)).alias("orders_mom_pct"),
        year_to_date(F.sum("revenue"), keys, "year").cast(MONEY).alias("revenue_ytd"),
    )


def state_monthly_sales(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """``monthly_sales`` of each customer state; orders of unknown customers have a NULL state.

    A customer listed more than once counts for the first state by name.
    """
    states = customers.groupBy("customer_id").agg(F.min("state").alias("state"))
    return monthly_sales(orders.join(states, "customer_id", "left"), lines, ["state"])


def revenue_ma3(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Three-month moving averages of revenue, per day of sales and per month.

    Daily revenue is aggregated first (one row per purchase date), then per
    month the revenue and the number of dates with revenue; the trailing
    frames divide the three-month revenue by the three-month count of days.
    """
    per_order = orders_with_revenue(orders, lines).withColumn("order_date", F.to_date("purchased_at"))
    daily = per_order.groupBy("order_date", "m").agg(
        F.sum(F.when(F.col("delivered"), F.col("revenue"))).alias("day_revenue")
    )
    monthly = daily.groupBy("m").agg(
        F.sum("day_revenue").alias("revenue"), F.count("day_revenue").alias("sale_days")
    )
    s = on_spine(monthly, [])
    return s.select(
        month_start_of_index("m").alias("month_start"),
        F.try_divide(
            trailing(F.sum("revenue"), [], 3).cast("double"),
            trailing(F.sum("sale_days"), [], 3).cast("double"),
        ).alias("revenue_ma3_daily"),
        trailing(F.avg(F.col("revenue").cast("double")), [], 3).alias("revenue_ma3_monthly"),
    )


def delivered_sales(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    names: DataFrame,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Revenue of delivered lines per month and product (and state), with the product's category.

    The lines are summed before the products are joined, so that join moves
    one row per product and month, however often a product is sold.
    """
    o = orders.filter(is_delivered()).select("order_id", "customer_id", month_index("purchased_at").alias("m"))
    if customers is not None:
        o = o.join(customers.select("customer_id", "state"), "customer_id", "left")
    j = lines.select("order_id", "product_id", line_revenue(lines).alias("line_revenue")).join(o, "order_id", "inner")
    keys = ["m", "product_id"] if customers is None else ["m", "product_id", "state"]
    sums = j.groupBy(*keys).agg(F.sum("line_revenue").alias("line_revenue"))
    return sums.join(product_categories(products, names), "product_id", "left")


def category_month_revenue(orders, lines, products, names) -> DataFrame:
    """Delivered revenue per (month index, English category), NULL category included."""
    s = delivered_sales(orders, lines, products, names)
    return s.groupBy("m", "category_en").agg(F.sum("line_revenue").cast(MONEY).alias("revenue"))


def category_share(orders, lines, products, names) -> DataFrame:
    """Each category's share of the month's delivered revenue."""
    r = category_month_revenue(orders, lines, products, names)
    return r.select(
        month_start_of_index("m").alias("month_start"),
        "category_en",
        "revenue",
        share_of_total("revenue", ["m"]).alias("share"),
    )


def category_rank(orders, lines, products, names) -> DataFrame:
    """Dense rank of categories by delivered revenue within each month."""
    r = category_month_revenue(orders, lines, products, names)
    return r.select(
        month_start_of_index("m").alias("month_start"),
        "category_en",
        "revenue",
        dense_rank_desc("revenue", ["m"]).cast("int").alias("rank"),
    )


def category_revenue_changes(orders, lines, products, names) -> DataFrame:
    """Delivered revenue per category and month with growth and year to date.

    Each category present in delivered sales gets every month from the first
    to the last month with delivered sales; growth follows the monthly sales
    rules (an empty month after sales gives -1, NULL without a prior value).
    """
    r = category_month_revenue(orders, lines, products, names)
    s = on_spine(r, ["category_en"]).withColumn("year", F.floor(F.col("m") / 12))
    keys = ["category_en"]
    return s.select(
        "category_en",
        month_start_of_index("m").alias("month_start"),
        "revenue",
        growth("revenue", prev("revenue", keys, 1)).alias("revenue_mom_pct"),
        growth("revenue", prev("revenue", keys, 12)).alias("revenue_yoy_pct"),
        year_to_date(F.sum("revenue"), keys, "year").cast(MONEY).alias("revenue_ytd"),
    )


def top_categories(orders, lines, products, names, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest delivered revenue."""
    s = delivered_sales(orders, lines, products, names).filter(F.col("category_en").isNotNull())
    r = s.groupBy("category_en").agg(F.sum("line_revenue").cast(MONEY).alias("revenue"))
    t = top_k(r, k, [F.col("revenue").desc_nulls_last(), F.col("category_en").asc()])
    return t.select(F.col("position").cast("int"), "category_en", "revenue")


def revenue_breakdown(orders, lines, customers, products, names) -> DataFrame:
    """Delivered revenue by state and category, by each alone and in total."""
    s = delivered_sales(orders, lines, products, names, customers)
    finest = s.groupBy("state", "category_en").agg(F.sum("line_revenue").alias("line_revenue"))
    out = grouping_sets_breakdown(
        finest,
        [
            ("state_category", ["state", "category_en"]),
            ("state", ["state"]),
            ("category", ["category_en"]),
            ("total", []),
        ],
        [F.sum("line_revenue").cast(MONEY).alias("revenue")],
    )
    return out.select("level", "state", "category_en", "revenue")


def unique_customers(orders: DataFrame) -> DataFrame:
    """Distinct customers per purchase month, any status; NULL counts once."""
    o = orders.select("customer_id", month_index("purchased_at").alias("m"))
    return o.groupBy("m").agg(distinct_with_null("customer_id").alias("customers")).select(
        month_start_of_index("m").alias("month_start"), F.col("customers").cast("long")
    )


def approx_unique_customers(orders: DataFrame) -> DataFrame:
    """Distinct customers per purchase month from one sketch a month."""
    o = orders.select("customer_id", month_index("purchased_at").alias("m"))
    r = approx_distinct_per_group(o, ["m"], "customer_id", out="customers_approx")
    return r.select(month_start_of_index("m").alias("month_start"), "customers_approx")


def items_per_order(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivered item rows per delivered order, per purchase month."""
    o = orders.filter(is_delivered()).select("order_id", month_index("purchased_at").alias("m"))
    per = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    j = o.join(per, "order_id", "left")
    agg = j.groupBy("m").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )
    return agg.select(
        month_start_of_index("m").alias("month_start"),
        "items",
        "orders",
        F.try_divide(F.col("items").cast("double"), F.col("orders").cast("double")).alias("items_per_order"),
    )


def sales_kpis(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly KPI row: sales and delivery figures plus dashboard captions."""
    from starmetrics.plans.commerce.delivery import delivery_metrics

    ms = monthly_sales(orders, lines)
    dm = delivery_metrics(orders).select("month_start", "mean_delivery_days", "on_time_rate", "mean_delay_days")
    j = ms.join(dm, "month_start", "left")
    mom = F.col("revenue_mom_pct")
    mom_label = F.when(mom.isNull(), F.lit("")).otherwise(
        F.concat(
            F.when(mom >= 0, F.lit("▲ +")).otherwise(F.lit("▼ ")),
            format_decimal(F.abs(mom) * 100, 1),
            F.lit("% vs mês anterior"),
        )
    )
    return j.select(
        "month_start",
        "revenue",
        "orders",
        "avg_ticket",
        "revenue_mom_pct",
        "mean_delivery_days",
        "on_time_rate",
        "mean_delay_days",
        F.concat(F.lit("R$ "), format_decimal(F.col("revenue") / F.lit(1_000_000), 1), F.lit("M")).alias(
            "revenue_label"
        ),
        mom_label.alias("mom_label"),
        F.concat(format_decimal(F.col("mean_delivery_days"), 1), F.lit(" dias em média")).alias("delivery_label"),
    )


# Jobs over a data folder --------------------------------------------------


def _shop(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``monthly_sales`` over the raw tables of ``data_dir``."""
    return monthly_sales(*_shop(spark, data_dir, "shop_orders", "order_lines"))


def state_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``state_monthly_sales`` over the raw tables of ``data_dir``."""
    return state_monthly_sales(*_shop(spark, data_dir, "shop_orders", "order_lines", "shoppers"))


def revenue_ma3_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``revenue_ma3`` over the raw tables of ``data_dir``."""
    return revenue_ma3(*_shop(spark, data_dir, "shop_orders", "order_lines"))


def category_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``category_share`` over the raw tables of ``data_dir``."""
    return category_share(*_shop(spark, data_dir, "shop_orders", "order_lines", "shop_products", "category_names"))


def category_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``category_rank`` over the raw tables of ``data_dir``."""
    return category_rank(*_shop(spark, data_dir, "shop_orders", "order_lines", "shop_products", "category_names"))


def category_revenue_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``category_revenue_changes`` over the raw tables of ``data_dir``."""
    return category_revenue_changes(
        *_shop(spark, data_dir, "shop_orders", "order_lines", "shop_products", "category_names")
    )


def top_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``top_categories`` over the raw tables of ``data_dir``."""
    return top_categories(*_shop(spark, data_dir, "shop_orders", "order_lines", "shop_products", "category_names"))


def revenue_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``revenue_breakdown`` over the raw tables of ``data_dir``."""
    return revenue_breakdown(
        *_shop(spark, data_dir, "shop_orders", "order_lines", "shoppers", "shop_products", "category_names")
    )


def unique_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``unique_customers`` over the raw tables of ``data_dir``."""
    return unique_customers(read_table(spark, data_dir, "shop_orders"))


def approx_unique_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``approx_unique_customers`` over the raw tables of ``data_dir``."""
    return approx_unique_customers(read_table(spark, data_dir, "shop_orders"))


def items_per_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``items_per_order`` over the raw tables of ``data_dir``."""
    return items_per_order(*_shop(spark, data_dir, "shop_orders", "order_lines"))


def sales_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sales_kpis`` over the raw tables of ``data_dir``."""
    return sales_kpis(*_shop(spark, data_dir, "shop_orders", "order_lines"))
