"""Statistics over groups: correlation and survival curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation of complete ``(x, y)`` pairs.

    NULL, not an error, with fewer than two pairs or when either side is constant over the
    pairs (where ``corr`` would divide by zero). Symmetric in ``x`` and ``y``.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    degenerate = (F.count(xs) < 2) | (F.min(xs) == F.max(xs)) | (F.min(ys) == F.max(ys))
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    return F.when(degenerate, F.lit(None).cast("double")).otherwise(r)


def likelihood_ratio(a: str, b: str, a_total: str, b_total: str) -> Column:
    """Signed log-likelihood ratio of ``a`` of ``a_total`` against ``b`` of ``b_total`` events.

    Twice the sum of count x ln(count / expected count) over the events counted
    and the others of both sides; negative when the first side has the smaller
    share.
    """
    a, b, all_a, all_b = (F.col(c).cast("double") for c in (a, b, a_total, b_total))
    total = F.lit(0.0)
    for cell, row, column in ((a, a + b, all_a), (b, a + b, all_b), (all_a - a, all_a + all_b - a - b, all_a), (all_b - b, all_a + all_b - a - b, all_b)):
        total += F.when(cell > 0, cell * F.log(cell * (all_a + all_b) / (row * column))).otherwise(0.0)
    return 2 * F.when(a * all_b < b * all_a, -total).otherwise(total)


def survival_curve(df: DataFrame, keys: Sequence[str], time: str, event: str) -> DataFrame:
    """Share of each group's subjects without the event after every time at which it happened.

    ``time`` is the whole number of periods that a row's subject was watched,
    and ``event`` says whether the watch ended with the event or is merely the
    latest known state. The share is the product-limit estimate. One row per
    ``keys`` and time with events: ``at_risk`` (subjects watched for at least
    so long), ``events`` and ``survival``. Rows are counted per time first, so
    windows see one row per group and time.
    """
    counted = df.groupBy(*keys, time).agg(F.count_if(event).alias("events"), F.count(F.lit(1)).alias("ended"))
    in_time = Window.partitionBy(*keys).orderBy(time)
    counted = counted.withColumn("at_risk", F.sum("ended").over(in_time.rowsBetween(0, Window.unboundedFollowing)))
    staying = F.product(1.0 - F.col("events") / F.col("at_risk")).over(in_time)
    return counted.withColumn("survival", staying).filter("events > 0").select(*keys, time, "at_risk", "events", "survival")
