"""Distinct counts per group: exact, and approximate for very large inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_with_null(c: str) -> Column:
    """Distinct values of ``c``, a NULL (if any) counting as one more value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def approx_distinct_per_group(
    df: DataFrame, keys: Sequence[str], value: str, lg_entries: int = 14, out: str = "distinct_approx"
) -> DataFrame:
    """Distinct counts from one theta sketch per group, in a single pass.

    Sketches are built in every task and merged, so no values are shuffled. A
    sketch keeps up to ``2 ** lg_entries`` hashes: counts below that are exact,
    larger ones have a relative standard deviation of about
    ``2 ** (-lg_entries / 2)``. A NULL value counts as one more value.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries))
    has_null = F.max(F.col(value).isNull().cast("int"))
    return df.groupBy(*keys).agg((F.coalesce(sketch, F.lit(0)) + has_null).cast("long").alias(out))
