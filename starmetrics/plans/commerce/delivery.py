"""Delivery performance: elapsed days, promises, punctuality and delays.

Elapsed days are the floor of elapsed 24-hour periods, so a delivery 23 hours
late counts 0 days late and a delivery before its purchase is negative. An
unknown delivery time never counts as on time: it leaves the numerators but
stays in the denominators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_index, month_start_of_index, whole_days_floor
from starmetrics.operators.stats import survival_curve
from starmetrics.plans.commerce.prepare import is_delivered
from starmetrics.sources.tables import read_table


def _times():
    return F.col("purchased_at"), F.col("delivered_at"), F.col("estimated_at")


def _on_time(missing_on_time: bool):
    _, delivered, estimated = _times()
    on_time = delivered <= estimated
    return (on_time | delivered.isNull()) if missing_on_time else on_time


def order_times(missing_on_time: bool = False) -> dict[str, Column]:
    """Per order, what the delivery figures add up: flags and day counts, NULL where they do not apply."""
    purchased, delivered, estimated = _times()
    dl = is_delivered()
    return {
        "delivered": F.when(dl, F.lit(1)),
        "on_time": F.when(dl & _on_time(missing_on_time), F.lit(1)),
        "delivery_days": F.when(dl, whole_days_floor(purchased, delivered)),
        "promised_days": whole_days_floor(purchased, estimated),
        "delay_days": F.when(dl & (delivered > estimated), whole_days_floor(estimated, delivered)),
    }


def delivery_measures() -> list[Column]:
    """Aggregates over the columns of ``order_times``, for any grouping of orders.

    The on-time rate is NULL, not 0, when no delivered order is on time.
    """
    return [
        F.avg("delivery_days").alias("mean_delivery_days"),
        F.avg("promised_days").alias("mean_promised_days"),
        F.try_divide(F.sum("on_time").cast("double"), F.sum("delivered").cast("double")).alias("on_time_rate"),
        F.avg("delay_days").alias("mean_delay_days"),
    ]


def delivery_metrics(orders: DataFrame, missing_on_time: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """Per purchase month: mean delivery, mean promise, on-time rate, mean delay.

    ``keys`` names columns of ``orders`` to give each of their values figures of its own.

    By default a delivered order without a delivery time is not on time (it
    stays in the denominator only); ``missing_on_time=True`` counts it as on
    time, as a dashboard comparing a blank time with the estimate does.
    """
    times = [c.alias(name) for name, c in order_times(missing_on_time).items()]
    o = orders.select(*keys, month_index("purchased_at").alias("m"), *times)
    agg = o.groupBy(*keys, "m").agg(*delivery_measures())
    return agg.select(
        *keys,
        month_start_of_index("m").alias("month_start"),
        "mean_delivery_days",
        "mean_promised_days",
        "on_time_rate",
        "mean_delay_days",
    )


def delivery_days_by_customer(orders: DataFrame) -> DataFrame:
    """Per customer: delivered orders and their mean delivery days."""
    purchased, delivered, _ = _times()
    dl = is_delivered()
    return orders.groupBy("customer_id").agg(
        F.count_if(dl).alias("delivered_orders"),
        F.avg(F.when(dl, whole_days_floor(purchased, delivered))).alias("mean_delivery_days"),
    )


def on_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """On-time rate of delivered orders per customer state."""
    d = orders.filter(is_delivered()).select("customer_id", "delivered_at", "estimated_at")
    j = d.join(customers.select("customer_id", "state"), "customer_id", "left")
    return j.groupBy("state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        (F.count_if(_on_time(False)) / F.count(F.lit(1))).alias("on_time_rate"),
    )


def delivery_waiting_times(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of a state's orders still not delivered after so many days, for every day on which some arrived.

    Orders on their way count as waiting up to the latest purchase or delivery
    of the whole table, so slow deliveries are not missed because they are not
    over yet. Canceled and unavailable orders, delivered ones without a time and
    negative times are left out. An unknown state is a group of its own.
    """
    purchased, delivered, _ = _times()
    latest = F.broadcast(orders.agg(F.greatest(F.max(purchased), F.max(delivered)).alias("latest")))
    arrived = is_delivered()
    waiting = ~arrived & ~F.col("status").isin("canceled", "unavailable")
    end = F.when(arrived, delivered).when(waiting, F.col("latest"))
    o = orders.select("customer_id", "status", "purchased_at", "delivered_at").crossJoin(latest)
    o = o.select("customer_id", arrived.alias("arrived"), whole_days_floor(purchased, end).alias("day")).filter("day >= 0")
    placed = o.join(customers.select("customer_id", "state"), "customer_id", "left")
    return survival_curve(placed, ["state"], "day", "arrived").select(
        "state", "day", "at_risk", F.col("events").alias("arrived"), F.col("survival").alias("waiting_share")
    )


def delivery_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``delivery_metrics`` over the raw tables of ``data_dir``."""
    return delivery_metrics(read_table(spark, data_dir, "shop_orders"))


def delivery_days_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``delivery_days_by_customer`` over the raw tables of ``data_dir``."""
    return delivery_days_by_customer(read_table(spark, data_dir, "shop_orders"))


def on_time_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``on_time_by_state`` over the raw tables of ``data_dir``."""
    return on_time_by_state(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "shoppers"))


def delivery_waiting_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``delivery_waiting_times`` over the raw tables of ``data_dir``."""
    return delivery_waiting_times(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "shoppers"))
