"""NULL rules of BI measures, as Column expressions.

A measure over no rows is NULL ("blank"), not zero. In addition and
subtraction a blank side counts as 0 unless both sides are blank. Ratios
return NULL instead of failing on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_or_null(predicate: Column) -> Column:
    """Rows where ``predicate`` holds; NULL instead of 0."""
    return F.nullif(F.count_if(predicate), F.lit(0))


def blank_add(a: Column | str, b: Column | str) -> Column:
    """``a + b`` with a NULL side as 0; NULL only when both are NULL."""
    a, b = _col(a), _col(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def blank_sub(a: Column | str, b: Column | str) -> Column:
    """``a - b`` with a NULL side as 0; NULL only when both are NULL."""
    a, b = _col(a), _col(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_col(num), _col(den))


def growth(current: Column | str, prior: Column | str) -> Column:
    """Relative change ``(current - prior) / abs(prior)`` as a double.

    A NULL current value counts as 0, so an empty period after a non-empty one
    gives -1. NULL when ``prior`` is NULL or 0.
    """
    cur, pri = _col(current), _col(prior)
    num = (F.coalesce(cur, F.lit(0)) - pri).cast("double")
    return F.try_divide(num, F.abs(pri).cast("double"))


def single_value(x: Column | str) -> Column:
    """Aggregate: the group's value when all its rows hold the same non-NULL
    value, else NULL (a selected-value measure over a group)."""
    x = _col(x)
    same = (F.min(x) == F.max(x)) & (F.count(x) == F.count(F.lit(1)))
    return F.when(same, F.min(x))
