"""Sales at constant prices: growth without inflation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_index
from starmetrics.functions.nulls import growth
from starmetrics.operators.materialize import materialize
from starmetrics.operators.timeseries import by_month, growth_factor, month_bounds, on_spine, prev
from starmetrics.plans.commerce.sales import monthly_sales
from starmetrics.plans.indicators.series import INFLATION, code_series
from starmetrics.plans.indicators.star import latest_observations
from starmetrics.sources.tables import read_table


def price_levels(merged: DataFrame, bounds: DataFrame, code: str = INFLATION) -> DataFrame:
    """Compounded prices of each entity in every month up to ``bounds.hi``: ``entity``, ``m`` and ``level``.

    A month without a value has the latest level before it, and a month before
    the first value none. ``bounds`` is one row with the months ``lo`` and ``hi``
    to cover; earlier values count too.
    """
    rates = code_series(merged, code).filter("value IS NOT NULL").groupBy("entity", "m").agg(growth_factor(F.col("value")).alias("factor"))
    rates = materialize(rates)
    whole = month_bounds(rates.select("m").unionByName(bounds.select(F.col("lo").alias("m")))).select("lo").crossJoin(F.broadcast(bounds.select("hi")))
    return on_spine(rates, ["entity"], bounds=whole).select("entity", "m", F.product("factor").over(by_month(["entity"])).alias("level"))


def constant_price_sales(orders: DataFrame, lines: DataFrame, merged: DataFrame) -> DataFrame:
    """Delivered revenue per month as it was and at the prices of the last month, with yearly growth of both.

    Every entity with a consumer price index gives a series of its own, as the
    prices of its economy are applied to all sales. Only monthly sums meet the
    price levels, each by the month for which the level holds.
    """
    sales = monthly_sales(orders, lines).select("month_start", "revenue", "revenue_yoy_pct", month_index("month_start").alias("m"))
    sales = materialize(sales)
    levels = price_levels(merged, month_bounds(sales))
    last = F.max_by("level", "m").over(Window.partitionBy("entity"))
    priced = levels.withColumn("last_level", last).join(sales, "m")
    priced = priced.withColumn("real_revenue", F.col("revenue").cast("double") * F.col("last_level") / F.col("level"))
    return priced.select(
        "entity",
        "month_start",
        "revenue",
        "real_revenue",
        "revenue_yoy_pct",
        growth("real_revenue", prev("real_revenue", ["entity"], 12)).alias("real_yoy_pct"),
    )


def constant_price_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``constant_price_sales`` over the raw tables of ``data_dir``."""
    orders, lines, obs = (read_table(spark, data_dir, name) for name in ("shop_orders", "order_lines", "indicator_obs"))
    return constant_price_sales(orders, lines, latest_observations(obs))
