"""Exact interpolated percentiles that never hold a whole group in one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer; with a third of all rows in one group that buffer, and the final sort,
land on a single executor. Here the work is split in three distributed steps:

1. count each distinct value per group (partial aggregation collapses
   repeats before the shuffle) and materialize those counts, so the later
   steps read them instead of the input;
2. sum those counts per order-preserving logarithmic bucket (about 0.1 %
   wide) and run a cumulative sum over the buckets of each group. A group has
   at most a few thousand non-empty buckets for any realistic value range,
   however many rows it has;
3. keep only the buckets holding a target rank (two per percentile), rank
   the distinct values inside them, and read off the two neighbours.

The percentile at ``p`` is the value at position ``1 + p (n - 1)`` of the
ascending values, interpolated linearly between neighbours. Positions and
the interpolation are computed in decimal arithmetic, so cuts of decimal or
integer inputs are exact and can be compared with ``>=`` without rounding
noise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.operators.materialize import materialize
from starmetrics.operators.joins import null_safe_join

BUCKETS_PER_E = 1000
_OFFSET = 1_000_000_000


def _bucket(v: Column) -> Column:
    """Order-preserving bucket id: negatives < 0 < positives, log-spaced."""
    d = v.cast("double")
    pos = F.lit(_OFFSET) + F.floor(F.log(d) * BUCKETS_PER_E)
    neg = F.lit(-_OFFSET) - F.floor(F.log(-d) * BUCKETS_PER_E)
    return F.when(d > 0, pos).when(d < 0, neg).otherwise(F.lit(0)).cast("long")


def _exact_type(dt: T.DataType) -> str:
    if isinstance(dt, T.DecimalType):
        return f"decimal({min(dt.precision + 2, 38)},{dt.scale})"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "decimal(20,0)"
    return "double"


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, str | Decimal],
    by: Sequence[str] = (),
    count_col: str | None = None,
    mean_col: str | None = None,
    keep_empty_groups: bool = False,
) -> DataFrame:
    """One row per group of ``by`` having a non-NULL ``value``.

    ``probs`` maps output column names to probabilities given as decimal
    strings (``{"median": "0.5"}``). Outputs are decimal for decimal and
    integer inputs, double otherwise. ``count_col`` and ``mean_col`` add the
    number of values and their mean (as a double), computed from the same
    distinct-value counts, so a caller needing them does not scan again.
    ``keep_empty_groups`` also returns groups whose values are all NULL, with
    NULL statistics, from the same pass.
    """
    by = list(by)
    vtype = _exact_type(df.schema[value].dataType)
    v = df.select(*by, F.col(value).cast(vtype).alias("__v"))
    if not keep_empty_groups:
        v = v.filter(F.col("__v").isNotNull())

    counted = v.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c")).withColumn("__b", _bucket(F.col("__v")))
    counted = materialize(counted)
    vc = counted.filter(F.col("__v").isNotNull())
    bc = vc.groupBy(*by, "__b").agg(F.sum("__c").alias("__bn"), F.sum(F.col("__v") * F.col("__c")).alias("__bs"))

    group_w = Window.partitionBy(*by) if by else Window.partitionBy()
    run_w = group_w.orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    bc = bc.withColumn("__end", F.sum("__bn").over(run_w)).withColumn("__n", F.sum("__bn").over(group_w))
    bc = bc.withColumn("__start", F.col("__end") - F.col("__bn"))
    bc = bc.withColumn("__sum", F.sum("__bs").over(group_w))

    targets = {}
    for name, p in probs.items():
        pos = F.lit(1) + F.lit(Decimal(str(p))) * (F.col("__n") - 1)
        lo = F.floor(pos).cast("long")
        hi = F.least(lo + 1, F.col("__n"))
        targets[name] = (lo, hi, pos - F.floor(pos))

    def holds(rank: Column, start: str, end: str) -> Column:
        return (F.col(start) < rank) & (rank <= F.col(end))

    needed = None
    for lo, hi, _ in targets.values():
        c = holds(lo, "__start", "__end") | holds(hi, "__start", "__end")
        needed = c if needed is None else needed | c
    sel = bc.filter(needed).select(*by, "__b", F.col("__start").alias("__bstart"), "__n", "__sum")

    keys = [*by, "__b"]
    inner = null_safe_join(vc, sel, keys, "inner")
    in_w = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    inner = inner.withColumn("__rend", F.col("__bstart") + F.sum("__c").over(in_w))
    inner = inner.withColumn("__rstart", F.col("__rend") - F.col("__c"))

    aggs = []
    for name, (lo, hi, frac) in targets.items():
        aggs.append(F.max(F.when(holds(lo, "__rstart", "__rend"), F.col("__v"))).alias(f"{name}__lo"))
        aggs.append(F.max(F.when(holds(hi, "__rstart", "__rend"), F.col("__v"))).alias(f"{name}__hi"))
        aggs.append(F.max(frac).alias(f"{name}__f"))
    aggs += [F.max("__n").alias("__n"), F.max("__sum").alias("__sum")]
    per = inner.groupBy(*by).agg(*aggs)
    outs = []
    if count_col:
        outs.append(F.col("__n").alias(count_col))
    if mean_col:
        outs.append((F.col("__sum").cast("double") / F.col("__n")).alias(mean_col))
    for name in targets:
        lo_v, hi_v, f = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__f")
        outs.append((lo_v + f * (hi_v - lo_v)).alias(name))
    result = per.select(*by, *outs)
    if keep_empty_groups and by:
        groups = counted.select(*by).distinct()
        result = null_safe_join(groups, result, by, "left")
    return result
