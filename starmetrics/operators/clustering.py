"""Grouping points around their means, the same way on every run."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.operators.materialize import materialize

#: Cells that stand for all points when the means are sought, at most.
CELLS = 20_000
#: Width of a cell to begin with, for values of standard deviation 1.
CELL_WIDTH = 1 / 16
#: Random starts of the search and passes over all points that settle the means.
STARTS, PASSES = 12, 3


def weighted_means(points: np.ndarray, weights: np.ndarray, groups: int, seed: int = 0) -> np.ndarray:
    """The best centres of several k-means searches, each started from points far apart."""
    best, least = points[:groups], np.inf
    rng = np.random.default_rng(seed)
    for _ in range(STARTS):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < groups:
            far = weights * ((points[:, None] - centres) ** 2).sum(2).min(1)
            if not far.any():
                break
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        own = None
        while True:
            distance = ((points[:, None] - centres) ** 2).sum(2)
            nearest = distance.argmin(1)
            if own is not None and (nearest == own).all():
                break
            own, held = nearest, np.bincount(nearest, weights, len(centres))
            sums = np.stack([np.bincount(own, weights * x, len(centres)) for x in points.T], 1)
            centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1e-300)[:, None], centres)
        if (cost := (weights * distance.min(1)).sum()) < least * (1 - 1e-9):
            best, least = centres, cost
    return best


def nearest_centre(names: Sequence[str], centres: np.ndarray) -> Column:
    """Number of the centre nearest to the columns ``names``; the first of equally near ones."""
    distance = lambda centre: sum(((F.col(c) - float(x)) ** 2 for c, x in zip(names, centre)), F.lit(0.0))
    ranked = [F.struct(distance(centre).alias("distance"), F.lit(k).alias("k")) for k, centre in enumerate(centres)]
    return F.array_min(F.array(*ranked))["k"]


def group_points(df: DataFrame, names: Sequence[str], groups: int, out: str = "group") -> DataFrame:
    """``df`` with the number of each row's group, so that groups lie close around their means.

    The columns ``names`` are first scaled to mean 0 and standard deviation 1 (0
    if constant). Points are summed up in cells, widened until they are few
    enough for one machine, however many points there are; the means found there
    are then settled over all points. Fewer distinct points than ``groups`` are a
    group each.
    """
    stats = df.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.avg, F.stddev_pop))).first()
    scaled = [F.when(F.lit(bool(stats[f"stddev_pop_{c}"])), (F.col(c) - F.lit(stats[f"avg_{c}"])) / F.lit(stats[f"stddev_pop_{c}"])).otherwise(0.0) for c in names]
    z = [f"_z{k}" for k in range(len(names))]
    points = materialize(df.select("*", *(x.alias(c) for x, c in zip(scaled, z))))
    few = points.select(*z).distinct().limit(groups + 1).toPandas().to_numpy(float)
    if len(few) <= groups:
        centres = few[np.lexsort(few.T)] if len(few) else np.zeros((1, len(names)))
    else:
        width = CELL_WIDTH
        while True:
            cells = points.groupBy(*(F.floor(F.col(c) / width).alias(f"_c{k}") for k, c in enumerate(z)))
            cells = cells.agg(F.count(F.lit(1)).alias("n"), *(F.avg(c).alias(c) for c in z))
            held = cells.limit(CELLS + 1).toPandas()
            # Narrower cells tell at least as many points apart as there are groups.
            if len(held) < groups:
                width /= 8
            elif len(held) > CELLS:
                width *= 2
            else:
                break
        held = held.sort_values([c for c in held if c.startswith("_c")])
        centres = weighted_means(held[z].to_numpy(float).round(9), held["n"].to_numpy(float), groups)
        for _ in range(PASSES):
            settled = points.groupBy(nearest_centre(z, centres).alias("k")).agg(*(F.avg(c).alias(c) for c in z)).toPandas().set_index("k")
            centres = np.array([settled.loc[k, z] if k in settled.index else centre for k, centre in enumerate(centres)], float)
    return points.withColumn(out, nearest_centre(z, centres)).drop(*z)
