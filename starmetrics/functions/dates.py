"""Calendar arithmetic.

Months are handled as an integer index ``year * 12 + month - 1`` so that time
windows become ``rangeBetween`` frames over a number, which never bridge a gap
the way row offsets do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(d: Column | str) -> Column:
    """``year * 12 + month - 1`` of a date or timestamp."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def month_start_of_index(m: Column | str) -> Column:
    """First day of the month with index ``m``."""
    m = _col(m)
    return F.make_date(F.floor(m / 12).cast("int"), (F.pmod(m, F.lit(12)) + 1).cast("int"), F.lit(1))


def _elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def whole_days_floor(start: Column | str, end: Column | str) -> Column:
    """Floor of the elapsed time from ``start`` to ``end`` in 24-hour days.

    A delivery 1 hour before its estimate gives -1; 23 hours late gives 0.
    NULL when either side is NULL.
    """
    return F.floor(_elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("long")


def whole_days_trunc(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return (_elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("long")
