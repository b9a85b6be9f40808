"""Reading the raw tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmetrics.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))
