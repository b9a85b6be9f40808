"""Joins that treat NULL keys as ordinary values.

Group keys produced by aggregations may be NULL (a NULL state is a group of
its own). Joining such results back on plain equality would drop those
groups; ``<=>`` keeps them, and Spark still plans it as a hash or sort-merge
join on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` treating NULL as an ordinary value (``<=>``)."""
    if not keys:
        raise ValueError("keys must not be empty")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
