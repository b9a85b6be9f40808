"""Tables whose groups are replaced as a whole, without deleting data.

Every load is written to a folder of its own, split by the group column. Only
then one row per replaced group is added to the small table of loads, and a
group's content is what its newest load holds. So a load that stops halfway is
never seen, and a reload that leaves no rows empties its groups. Superseded
loads are pruned when reading and stay on disk until the storage owner removes
them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.sources.sinks import read_if_any, rebalanced

LOAD, LOADED_NS = "load", "loaded_ns"


def write_load(df: DataFrame, path: str, group: str, derived: Mapping[str, Column] | None = None) -> str:
    """Write ``df`` below ``path``, split by ``group``, without making it visible; return the load's id.

    Rows are rebalanced on the group first, so that a group's files grow with
    its size and not with the number of tasks. Columns named in ``derived`` are
    worked out from the others after that.
    """
    load = uuid.uuid4().hex
    rebalanced(df, [group], derived).write.partitionBy(group).parquet(f"{path}/data/{LOAD}={load}")
    return load


def replace_groups(
    df: DataFrame, path: str, group: str, replaced: Sequence, derived: Mapping[str, Column] | None = None
) -> None:
    """Make ``df`` the whole content of the ``replaced`` values of ``group``, which are all that it holds.

    Of two loads of the same group, the one that ends last counts. ``derived`` is
    that of ``write_load``.
    """
    load = write_load(df, path, group, derived)
    values = df.sparkSession.createDataFrame([(v,) for v in replaced], T.StructType([df.schema[group]]))
    listed = values.select(group, F.lit(load).alias(LOAD), F.lit(time.time_ns()).alias(LOADED_NS))
    listed.coalesce(1).write.mode("append").parquet(f"{path}/loads")


def read_current(spark: SparkSession, path: str, like: DataFrame, group: str) -> DataFrame:
    """The newest load of every group at ``path``, with the columns of ``like``; no rows before the first load."""
    listed_schema = T.StructType([like.schema[group], T.StructField(LOAD, T.StringType()), T.StructField(LOADED_NS, T.LongType())])
    newest = read_if_any(spark, f"{path}/loads", listed_schema)
    newest = newest.groupBy(F.col(group).alias("_group")).agg(F.max_by(LOAD, F.struct(LOADED_NS, LOAD)).alias("_newest"))
    stored = read_if_any(spark, f"{path}/data", T.StructType([*like.schema.fields, T.StructField(LOAD, T.StringType())]))
    current = (F.col(LOAD) == F.col("_newest")) & F.col(group).eqNullSafe(F.col("_group"))
    return stored.join(newest, current, "left_semi").select(*like.columns)
