"""Dashboard captions: numbers and months written the pt-BR way.

Numbers are rounded half away from zero first (``format_number`` alone would
round half to even) and then written with ',' as decimal mark and '.' between
thousands groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Portuguese month abbreviations, January to December.
PT_MONTH_ABBR = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]


def round_half_up(x: Column, places: int) -> Column:
    """Round half away from zero.

    Spark rounds a double through its shortest decimal text, so a value
    printed as 1.005 rounds to 1.01, as a person reading it expects.
    """
    return F.round(x, places)


def format_decimal(x: Column, places: int, thousands: bool = True) -> Column:
    """``x`` rounded half up to ``places`` and written pt-BR style.

    ``1234567.25`` with 1 place gives ``1.234.567,3``; without thousands marks
    ``1234567,3``. NULL stays NULL.
    """
    text = F.format_number(round_half_up(x, places), places)
    if thousands:
        return F.translate(text, ",.", ".,")
    return F.translate(F.regexp_replace(text, ",", ""), ".", ",")


def month_year_label(d: Column) -> Column:
    """``jan/2024`` for any date in January 2024."""
    abbr = F.element_at(F.array(*[F.lit(m) for m in PT_MONTH_ABBR]), F.month(d))
    return F.concat(abbr, F.lit("/"), F.format_string("%04d", F.year(d)))
