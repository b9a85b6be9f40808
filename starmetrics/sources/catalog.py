"""Publishing tables in the catalog without ever deleting data."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmetrics.sources.sinks import write_table


def publish_table(
    spark: SparkSession, df: DataFrame, table: str, location: str, partition_by: Sequence[str] = ()
) -> None:
    """(Re)register ``table`` as an external Parquet table holding ``df``.

    The data goes to a new folder below ``location``; the catalog entry is
    then pointed at it, in one step if the table has the same columns as
    before and no partitions. Otherwise the entry is dropped and created
    again. Dropping an external table removes only its catalog entry, so
    earlier data stays on disk; a managed table of the same name is refused.
    """
    folder = f"{location.rstrip('/')}/{table.split('.')[-1]}/{uuid.uuid4().hex}"
    write_table(df, folder, partition_by)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a managed table; refusing to replace it")
        if not partition_by and spark.table(table).schema.simpleString() == df.schema.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=folder, source="parquet")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
