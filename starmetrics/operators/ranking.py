"""Ranks, shares and top-k lists.

Ranks and shares are windows partitioned by the period (or other grouping), so
each partition holds one row per ranked member (states, sectors, categories),
never raw facts. Top-k uses ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition: no global
sort of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(x: str, within: Sequence[str], null_as: float | int = 0) -> Column:
    """Dense rank of ``x``, highest first, NULL ranked as ``null_as``."""
    order = F.coalesce(F.col(x), F.lit(null_as)).desc()
    w = Window.partitionBy(*within).orderBy(order) if within else Window.orderBy(order)
    return F.dense_rank().over(w)


def share_of_total(x: str, within: Sequence[str]) -> Column:
    """``x`` over the sum of non-NULL ``x`` in its partition, as a double.

    NULL when ``x`` is NULL or the total is 0.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(F.col(x)).over(w)
    return F.try_divide(F.col(x).cast("double"), total.cast("double"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in that order."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))
