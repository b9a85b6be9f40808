"""Several groupings of one measure in a single result (grouping sets).

Spark evaluates all levels in one pass, copying every input row once per
level. Callers therefore pass sums at the finest level, not the fact itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouping_sets_breakdown(
    df: DataFrame,
    levels: Sequence[tuple[str, Sequence[str]]],
    aggs: Sequence[Column],
    level_col: str = "level",
) -> DataFrame:
    """Aggregate ``df`` at each named level of grouping columns.

    ``levels`` is a list of ``(name, columns)``; an empty column list is the
    grand total. Columns not grouped at a level are NULL, while NULL values of
    a grouped column stay groups of their own (told apart with
    ``grouping_id``).
    """
    all_cols: list[str] = []
    for _, cols in levels:
        for c in cols:
            if c not in all_cols:
                all_cols.append(c)
    gid = F.grouping_id(*[F.col(c) for c in all_cols]) if all_cols else F.lit(0)
    grouped = df.groupingSets([[F.col(c) for c in cols] for _, cols in levels], *[F.col(c) for c in all_cols])
    out = grouped.agg(*aggs, gid.alias("__gid"))
    level = None
    for name, cols in levels:
        mask = 0
        for i, c in enumerate(all_cols):
            if c not in cols:
                mask |= 1 << (len(all_cols) - 1 - i)
        cond = F.col("__gid") == F.lit(mask)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return out.withColumn(level_col, level).drop("__gid")


def long_levels(sums: DataFrame, levels: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """Each row of ``sums`` once per level: its name, the row's group there, and the columns ``keep``.

    ``levels`` maps level names to string columns. As every level copies all
    rows, ``sums`` holds sums at the finest level, not the fact itself.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("level"), F.col(c).alias("group_name")) for name, c in levels.items()])
    return sums.select(F.inline(pairs), *keep)
