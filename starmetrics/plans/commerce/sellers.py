"""Reliability of sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.plans.commerce.prepare import MONEY, is_delivered, line_revenue
from starmetrics.sources.tables import read_table


def seller_scorecard(lines: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each seller's orders, revenue, late handovers to the carrier, cancellations and review scores.

    An order counts once for every seller with a line on it, whatever the number
    of lines. It was handed over late if it was shipped after the earliest limit
    of the seller's own lines. Reviews are summed per order before they meet the
    sellers, and a seller's orders before they are summed per seller, so a large
    seller adds one row per task. Rates without anything to divide by are NULL.
    """
    sold = lines.groupBy("seller_id", "order_id").agg(
        F.min("shipping_limit_at").alias("limit_at"), F.sum(line_revenue(lines)).alias("revenue")
    )
    score = F.col("score")
    scored = reviews.groupBy("order_id").agg(F.count(score).alias("scores"), F.sum(score).alias("score_sum"), F.count_if(score <= 2).alias("low_scores"))
    placed = orders.select("order_id", "status", "shipped_at").join(scored, "order_id", "left")
    per_order = sold.join(placed, "order_id")
    shipped, late = F.col("shipped_at").isNotNull(), F.col("shipped_at") > F.col("limit_at")
    return per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(is_delivered(), F.col("revenue"))).cast(MONEY).alias("revenue"),
        (F.count_if(F.col("status") == "canceled") / F.count(F.lit(1))).alias("canceled_rate"),
        F.try_divide(F.count_if(late), F.count_if(shipped)).alias("late_handover_rate"),
        F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
        F.try_divide(F.sum("low_scores"), F.sum("scores")).alias("low_score_rate"),
    )


def seller_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``seller_scorecard`` over the raw tables of ``data_dir``."""
    return seller_scorecard(*[read_table(spark, data_dir, name) for name in ("order_lines", "shop_orders", "shop_reviews")])
