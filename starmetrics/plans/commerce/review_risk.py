"""How likely a delivered order is to get a low review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.dates import whole_days_floor
from starmetrics.operators.joins import null_safe_join
from starmetrics.operators.materialize import materialize
from starmetrics.plans.commerce.prepare import is_delivered
from starmetrics.sources.tables import read_table

#: Parts of the orders; the risk of an order is learned from all parts but its own.
FOLDS = 10
#: Orders of the wider group that count beside those of a narrower one.
PRIOR_ORDERS = 20


def _banded(days: Column, width: int, low: int, high: int) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), F.floor(days / width))).cast("int")


def traits() -> dict[str, Column]:
    """What groups orders, the widest groups first: late or not, days after the promised date, days on the way in steps of four, state."""
    days_late = whole_days_floor("estimated_at", "delivered_at")
    return {
        "late": days_late >= 0,
        "days_late": _banded(days_late, 1, -1, 14),
        "waited": _banded(whole_days_floor("purchased_at", "delivered_at"), 4, 0, 10),
        "state": F.col("state"),
    }


def low_review_risk(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each delivered order with its estimated probability of a low review, and whether it got one.

    The estimate is the share of low reviews among orders that were equally
    late, took equally long and went to the same state. Small groups lean on the
    next wider one. Orders are dealt into parts by their id and an order's own part is left
    out of its estimate, so its reviews never tell on itself. All shares come from
    one small table of counts; without any review the risk is a half.
    """
    worst = reviews.groupBy("order_id").agg(F.min("score").alias("score"))
    delivered = orders.filter(is_delivered()).join(customers.select("customer_id", "state"), "customer_id", "left")
    known = traits()
    fold = F.pmod(F.xxhash64("order_id"), F.lit(FOLDS)).alias("fold")
    judged = delivered.select("order_id", *[value.alias(name) for name, value in known.items()], fold).join(worst, "order_id", "left").withColumn("low_review", F.col("score") <= 2)
    cells = materialize(judged.groupBy(*known, "fold").agg(F.count("low_review").alias("n"), F.count_if("low_review").alias("low")))

    def others(column: str, group: list[str]) -> Column:
        return F.sum(column).over(Window.partitionBy(*group)) - F.sum(column).over(Window.partitionBy(*group, "fold"))

    risk, group = (others("low", []) + 0.5) / (others("n", []) + 1), []
    for name in known:
        group = [*group, name]
        risk = (others("low", group) + PRIOR_ORDERS * risk) / (others("n", group) + PRIOR_ORDERS)
    rated = cells.select(*known, "fold", risk.alias("risk"))
    return null_safe_join(judged, rated, [*known, "fold"]).select("order_id", "risk", "low_review")


def low_review_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``low_review_risk`` over the raw tables of ``data_dir``."""
    return low_review_risk(*[read_table(spark, data_dir, name) for name in ("shop_orders", "shoppers", "shop_reviews")])
