"""Writing tables without ever deleting data.

A fresh table goes to a new folder; the write fails if the folder already
holds data. Writers return the table read back from storage with the declared schema, so
downstream steps start from the written files (a lineage cut) and a lost
executor never recomputes the upstream plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written Parquet table with the columns and types of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def read_if_any(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` with the given ``schema``; no rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rebalanced(df: DataFrame, by: Sequence[str], derived: Mapping[str, Column] | None = None) -> DataFrame:
    """``df`` with its rows brought together by the columns ``by``, ready for a partitioned write.

    ``derived`` gives columns of ``df`` as expressions over its other columns.
    They are worked out last, so neither the shuffle nor the sort that the writer
    needs has to hold them. ``by`` is then one text column or any number of
    numeric ones: the writer files empty texts with missing ones, which leaves
    only a single text column in order.
    """
    keys = [F.col(c) for c in by]
    if not derived:
        return df.hint("rebalance", *keys)
    moved = df.drop(*derived).hint("rebalance", *keys).sortWithinPartitions(*keys)
    return moved.withColumns(dict(derived)).select(*df.columns)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """Write ``df`` as a new table at ``path`` (optionally partitioned).

    The write fails if ``path`` already holds data; nothing is overwritten.
    A partitioned table is rebalanced on its partition columns first: small
    partitions get one file each, large ones are spread over several writers,
    and the number of files does not grow with the number of tasks. Columns named
    in ``derived`` are worked out from the others after that.
    """
    w = df.write
    if partition_by:
        w = rebalanced(df, partition_by, derived).write.partitionBy(*partition_by)
    w.mode("errorifexists").parquet(path)
    return read_back(df.sparkSession, path, df)
