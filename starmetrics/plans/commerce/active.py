"""Active customers over moving windows, from stored monthly summaries.

Each load of orders adds one fixed-size sketch of its customers per purchase
month. Sketches merge without counting anyone twice, so any window of months is
read from them alone, however many orders they stand for, and loading the same
orders again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_index, month_start_of_index
from starmetrics.operators.timeseries import month_bounds, spine
from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_dir

#: Binary logarithm of the ids that a sketch keeps: exact up to these, about 0.8 % off (standard deviation) above.
SKETCH_LG = 14
SUMMARY_SCHEMA = "m int, customers binary"


def add_customer_summaries(orders: DataFrame, path: str) -> None:
    """Add the customers of ``orders`` to the monthly summaries at ``path``."""
    monthly = orders.groupBy(month_index("purchased_at").alias("m")).agg(F.theta_sketch_agg("customer_id", SKETCH_LG).alias("customers"))
    monthly.write.mode("append").parquet(path)


def active_customers(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Distinct customers of each month and the ``months - 1`` before it, from the first to the last month with orders."""
    bounds = month_bounds(summaries)
    # A month's customers count in every window that holds the month.
    windows = F.explode(F.sequence(F.col("m"), F.col("m") + months - 1)).alias("m")
    merged = summaries.select(windows, "customers").groupBy("m").agg(F.theta_sketch_estimate(F.theta_union_agg("customers", SKETCH_LG)).alias("n"))
    rows = spine(bounds).join(merged, "m", "left")
    return rows.select(month_start_of_index("m").alias("month_start"), F.coalesce("n", F.lit(0)).cast("long").alias("active_customers"))


def active_customers_12m_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all orders of ``data_dir`` in a fresh table and count the customers of each year up to a month."""
    path = shared_dir(spark, "customer_summaries")
    add_customer_summaries(read_table(spark, data_dir, "shop_orders"), path)
    return active_customers(spark.read.schema(SUMMARY_SCHEMA).parquet(path))
