"""Month spines and time windows over aggregated series.

Measures are aggregated once per key and month, placed on a spine that has a
row for every month between two bounds, and compared across months with
``rangeBetween`` frames over the month index ``m``. A range frame of one month
back returns NULL when that month is absent, where a row offset would silently
reach an older month.

The windows run over the aggregated series (keys x months), never over raw
facts, so a hot key costs one partition of a few hundred rows at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_start_of_index
from starmetrics.operators.joins import null_safe_join
from starmetrics.operators.materialize import materialize


def month_bounds(df: DataFrame, m_col: str = "m") -> DataFrame:
    """One row with the smallest and largest month index of ``df``."""
    return df.agg(F.min(m_col).alias("lo"), F.max(m_col).alias("hi"))


def spine(
    bounds: DataFrame,
    keys_df: DataFrame | None = None,
    step: int = 1,
    m_col: str = "m",
) -> DataFrame:
    """Every month index from ``lo`` to ``hi`` (``step`` apart), per key row.

    ``bounds`` has one row (columns ``lo``, ``hi``), such as the result of
    ``month_bounds``; it is broadcast, which is safe because a global
    aggregate has exactly one row. ``keys_df`` holds distinct key values.
    """
    months = F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(step))).alias(m_col)
    if keys_df is None:
        return bounds.select(months)
    return keys_df.crossJoin(F.broadcast(bounds)).select(*keys_df.columns, months)


def on_spine(
    series: DataFrame,
    keys: Sequence[str],
    bounds: DataFrame | None = None,
    step: int = 1,
    m_col: str = "m",
) -> DataFrame:
    """Left-join ``series`` (keys, m, values) onto a full month spine.

    The keys come from ``series`` itself; months absent for a key get NULL
    values. ``bounds`` defaults to the months present in ``series``. The
    series (an aggregate, one row per key and month) is materialized first,
    so the keys, the bounds and the join all read it instead of each
    re-scanning the facts it was aggregated from.
    """
    series = materialize(series)
    if bounds is None:
        bounds = month_bounds(series, m_col)
    keys = list(keys)
    keys_df = series.select(*keys).distinct() if keys else None
    sp = spine(bounds, keys_df, step, m_col)
    if not keys:
        return sp.join(series, m_col, "left")
    return null_safe_join(sp, series, [*keys, m_col], "left")


def by_month(keys: Sequence[str], m_col: str = "m") -> WindowSpec:
    """Window over a key's months in order (a single series when no keys)."""
    return Window.partitionBy(*keys).orderBy(m_col) if keys else Window.orderBy(m_col)


def prev(x: str | Column, keys: Sequence[str], k: int, m_col: str = "m") -> Column:
    """Value of ``x`` exactly ``k`` months earlier; NULL when that month is absent."""
    x = F.col(x) if isinstance(x, str) else x
    return F.max(x).over(by_month(keys, m_col).rangeBetween(-k, -k))


def trailing(
    agg: Column, keys: Sequence[str], months: int, m_col: str = "m"
) -> Column:
    """``agg`` over this month and the ``months - 1`` months before it."""
    return agg.over(by_month(keys, m_col).rangeBetween(-(months - 1), 0))


def year_to_date(agg: Column, keys: Sequence[str], year_col: str, m_col: str = "m") -> Column:
    """``agg`` from January of the same year through this month."""
    w = Window.partitionBy(*keys, year_col).orderBy(m_col).rangeBetween(Window.unboundedPreceding, 0)
    return agg.over(w)


def growth_factor(rate_pct: Column) -> Column:
    """Aggregate: ``product(1 + r/100)`` over the non-NULL rates (percent)."""
    return F.product(F.lit(1.0) + rate_pct.cast("double") / 100.0)


def factor_to_pct(factor: Column) -> Column:
    """A compounded growth factor as a percent change."""
    return (factor - 1.0) * 100.0
