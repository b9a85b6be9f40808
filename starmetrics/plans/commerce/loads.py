"""Landing the shop tables: from quoted text files to clean Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmetrics.plans.commerce.prepare import clean_order_lines, clean_orders
from starmetrics.sources.files import read_quoted_csv
from starmetrics.sources.schemas import SHOP_ORDERS, SHOP_REVIEWS
from starmetrics.sources.sinks import write_table
from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_dir


def load_orders(spark: SparkSession, landing_path: str, target: str) -> DataFrame:
    """Read raw orders from quoted CSV, clean them and store the clean table.

    Order rows have no free text, so the files are read line by line and
    split across tasks.
    """
    raw = read_quoted_csv(spark, landing_path, SHOP_ORDERS, multiline=False)
    return write_table(clean_orders(raw), target)


def load_reviews(spark: SparkSession, landing_path: str, target: str) -> DataFrame:
    """Land reviews from quoted CSV whose comments may span several lines.

    Text survives byte for byte: line breaks (CR included), quotes, commas,
    edge spaces and emoji; a quoted empty field stays an empty string.
    """
    raw = read_quoted_csv(spark, landing_path, SHOP_REVIEWS, multiline=True)
    return write_table(raw, target)


def clean_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw order lines as money and store the clean table."""
    clean = clean_order_lines(read_table(spark, data_dir, "order_lines"))
    return write_table(clean, shared_dir(spark, "clean_order_lines"))
