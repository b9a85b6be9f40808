"""Ordered rule chains: threshold bands and keyword groups (first match wins)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_upper_bounds(
    x: Column,
    bands: Sequence[tuple[float, str]],
    above: str,
    null_label: str | None = None,
) -> Column:
    """Label by inclusive upper bounds: the first ``x <= bound`` wins.

    ``null_label`` is returned for a NULL ``x``; ``above`` when every bound is
    exceeded.
    """
    expr = F.when(x.isNull(), F.lit(null_label))
    for bound, label in bands:
        expr = expr.when(x <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(above))


def band_lower_bounds(
    x: Column,
    bands: Sequence[tuple[float, str]],
    below: str,
    null_label: str | None = None,
) -> Column:
    """Label by inclusive lower bounds: the first ``x >= bound`` wins."""
    expr = F.when(x.isNull(), F.lit(null_label))
    for bound, label in bands:
        expr = expr.when(x >= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(below))


def first_substring_match(
    text: Column,
    rules: Sequence[tuple[Sequence[str], str]],
    fallback: str,
) -> Column:
    """Label of the first rule whose keywords occur in ``text``.

    Matching is case-sensitive; callers lower-case ``text`` themselves when a
    rule list is written in lower case. NULL text takes ``fallback``.
    """
    expr = None
    for keywords, label in rules:
        cond = None
        for k in keywords:
            c = text.contains(F.lit(k))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(fallback)
    return F.when(text.isNull(), F.lit(fallback)).otherwise(expr.otherwise(F.lit(fallback)))
