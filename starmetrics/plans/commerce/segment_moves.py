"""How customers move between marketing segments from quarter to quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_index, month_start_of_index, whole_days_floor
from starmetrics.operators.materialize import materialize
from starmetrics.operators.ranking import share_of_total
from starmetrics.plans.commerce.prepare import MONEY, is_delivered
from starmetrics.plans.commerce.rfm import CAMPAIGN_RULES, rfm_scores, rfm_segment
from starmetrics.plans.commerce.sales import revenue_per_order
from starmetrics.sources.tables import read_table

NO_DATA = "no_data"


def quarter_ends(orders: DataFrame) -> DataFrame:
    """Every quarter ``q`` between the first and the last purchase, with the day after the latest purchase so far (``anchor``)."""
    latest = materialize(orders.groupBy("q").agg(F.max("purchased_at").alias("latest")))
    quarters = latest.agg(F.min("q").alias("lo"), F.max("q").alias("hi")).filter("lo is not null")
    quarters = quarters.select(F.explode(F.sequence("lo", "hi")).alias("q"))
    so_far = F.max("latest").over(Window.orderBy("q"))
    return quarters.join(latest, "q", "left").select("q", (so_far + F.expr("INTERVAL 1 DAY")).alias("anchor"))


def metrics_over_time(customers: DataFrame, orders: DataFrame, lines: DataFrame, ends: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every customer at the end of each quarter since their first delivered order.

    Purchases are summed per customer and quarter; running totals then fill the
    quarters up to the customer's next purchase.
    """
    bought = orders.filter(is_delivered()).join(revenue_per_order(lines).select("order_id", "revenue"), "order_id", "left")
    active = bought.groupBy("customer_id", "q").agg(
        F.max("purchased_at").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue")
    )
    own = Window.partitionBy("customer_id").orderBy("q")
    totals = active.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id",
        F.max("last").over(own).alias("last_purchase"),
        F.sum("n").over(own).alias("frequency"),
        F.sum("revenue").over(own).cast(MONEY).alias("monetary"),
        "q",
        (F.lead("q").over(own) - 1).alias("until"),
    )
    last = F.broadcast(ends.agg(F.max("q").alias("hi")))
    filled = totals.crossJoin(last).withColumn("q", F.explode(F.sequence("q", F.coalesce("until", "hi"))))
    return filled.join(ends, "q").select(
        "q", "customer_id", whole_days_floor("last_purchase", "anchor").alias("recency"), "frequency", "monetary"
    )


def segment_moves(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers per quarter, segment at its start and segment at its end.

    Segments are those of the marketing campaigns, judged with what was bought
    up to the end of a quarter: its own reference date and its own score cuts.
    Staying in a segment is a move to itself. Customers without a delivered
    order so far are never listed one by one; they are all others.
    """
    orders = orders.withColumn("q", F.floor(month_index("purchased_at") / 3).cast("int"))
    ends = materialize(quarter_ends(orders))
    placed = rfm_scores(metrics_over_time(customers, orders, lines, ends), by=["q"]).withColumn("to_segment", rfm_segment(CAMPAIGN_RULES))
    before = F.lag("to_segment", 1, NO_DATA).over(Window.partitionBy("customer_id").orderBy("q"))
    moves = materialize(
        placed.withColumn("from_segment", before).groupBy("q", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    )
    everyone = F.broadcast(customers.agg(F.count(F.lit(1)).alias("everyone")))
    bought = moves.groupBy("q").agg(F.sum("customers").alias("bought"))
    others = ends.select("q").join(bought, "q", "left").crossJoin(everyone).select(
        "q", F.lit(NO_DATA).alias("from_segment"), F.lit(NO_DATA).alias("to_segment"),
        (F.col("everyone") - F.coalesce("bought", F.lit(0))).alias("customers"),
    )
    first = F.broadcast(ends.agg(F.min("q").alias("first")))
    moves = moves.unionByName(others).crossJoin(first).filter("q > first").groupBy("q", "from_segment", "to_segment").agg(
        F.sum("customers").alias("customers")
    )
    return moves.filter("customers > 0").select(
        month_start_of_index(F.col("q") * 3).alias("quarter_start"), "from_segment", "to_segment", "customers",
        share_of_total("customers", ["q", "from_segment"]).alias("share"),
    )


def segment_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``segment_moves`` over the raw tables of ``data_dir``."""
    return segment_moves(*[read_table(spark, data_dir, name) for name in ("shoppers", "shop_orders", "order_lines")])
