"""Customer groups found in the purchase data itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators.clustering import group_points
from starmetrics.operators.materialize import materialize
from starmetrics.plans.commerce.rfm import rfm_metrics
from starmetrics.sources.tables import read_table

#: As many groups as campaigns are planned for.
GROUPS = 6
METRICS = ["recency", "frequency", "monetary"]


def customer_groups(metrics: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Customers grouped by what they bought, how often and how long ago; group 1 spends most on average.

    Metrics count by their order of magnitude, so that a few very large
    customers do not make groups of their own. Customers without a delivered
    order have none.
    """
    known = metrics.select("customer_id", *METRICS).dropna()
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in METRICS]
    grouped = materialize(group_points(known.select("*", *logs), [f"log_{c}" for c in METRICS], groups))
    order = [r["group"] for r in grouped.groupBy("group").agg(F.avg("monetary").alias("spent")).orderBy(F.desc("spent"), "group").collect()]
    number = F.array_position(F.lit(order), F.col("group")) if order else F.lit(0)
    return grouped.select("customer_id", *METRICS, number.cast("int").alias("group_no"))


def customer_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``customer_groups`` over the raw tables of ``data_dir``."""
    return customer_groups(rfm_metrics(*[read_table(spark, data_dir, name) for name in ("shoppers", "shop_orders", "order_lines")]))
