"""Products bought together in one order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators.materialize import materialize
from starmetrics.plans.commerce.prepare import is_delivered
from starmetrics.sources.tables import read_table

#: Orders from which a set of products is a pattern.
MIN_ORDERS = 2


def bought_together(orders: DataFrame, lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Rules from some products of a delivered order to one more, for all sets found in ``min_orders`` orders.

    ``antecedent`` is sorted; ``orders`` counts the orders that hold the whole
    set, ``support`` is their share, ``confidence`` their share among the orders
    with the antecedent, and ``lift`` how much higher that is than the
    consequent's share of all orders. Sets grow in parallel, each task from the
    orders that hold its own products.
    """
    bought = lines.join(orders.filter(is_delivered()).select("order_id"), "order_id", "left_semi")
    baskets = materialize(bought.groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    total = baskets.count()
    # Half an order below the bound, so that rounding the share never excludes it.
    share = min(1.0, (min_orders - 0.5) / max(total, 1))
    rules = FPGrowth(itemsCol="items", minSupport=share, minConfidence=0.0).fit(baskets).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("orders"),
        "support",
        "confidence",
        "lift",
    )


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``bought_together`` over the raw tables of ``data_dir``."""
    return bought_together(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines"))
