"""Shaping landed tables: select and rename, typed casts, required keys.

These are the first steps of every load: keep the needed columns under
their model names, cast text to types (pt-BR numbers and day-first dates by
default), and drop rows whose key columns are missing. All are narrow
projections or filters, fused into the scan stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Number and date conventions per locale: thousands mark, decimal mark, date pattern.
LOCALES = {
    "pt-BR": (".", ",", "dd/MM/yyyy"),
    "en-US": (",", ".", "MM/dd/yyyy"),
}


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the columns in ``mapping`` (source name -> new name), in its order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def parse_number(text: Column, locale: str = "pt-BR") -> Column:
    """Locale number text without thousands marks and with '.' as decimal mark."""
    thousands, decimal, _ = LOCALES[locale]
    plain = F.replace(text, F.lit(thousands), F.lit(""))
    return F.translate(plain, decimal, ".") if decimal != "." else plain


def cast_columns(df: DataFrame, types: Mapping[str, str], locale: str = "pt-BR") -> DataFrame:
    """Cast text columns to the given Spark types; bad values become NULL.

    Numeric types are read with the locale's marks, ``date`` with its date
    pattern; other types use Spark's own parsing. Columns not named pass
    unchanged.
    """
    _, _, date_pattern = LOCALES[locale]
    cols = []
    for f in df.schema.fields:
        target = types.get(f.name)
        c = F.col(f.name)
        if target is None or not isinstance(f.dataType, T.StringType):
            cols.append(c if target is None else c.try_cast(target).alias(f.name))
            continue
        dt = T.DataType.fromDDL(target)
        if isinstance(dt, T.NumericType):
            cols.append(parse_number(c, locale).try_cast(target).alias(f.name))
        elif isinstance(dt, T.DateType):
            cols.append(F.try_to_date(c, date_pattern).alias(f.name))
        else:
            cols.append(c.try_cast(target).alias(f.name))
    return df.select(*cols)


def drop_missing_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL, or an empty string for text columns.

    Text is not trimmed: a value of spaces is kept.
    """
    cond = None
    for name in cols:
        c = F.col(name)
        ok = c.isNotNull()
        if isinstance(df.schema[name].dataType, T.StringType):
            ok = ok & (c != F.lit(""))
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.filter(cond)
