"""Connected components of a large set of links.

Links are contracted to stars by alternating two steps (Kiveris et al., 2014):
every node first hands its larger neighbours, then its smaller ones, to the
smallest of them. Each step is a grouped minimum and a join, so a node with
very many links never sits in one task as a whole, and no links reach the
driver. The number of steps grows with the logarithm of the largest component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.operators.materialize import materialize


def _stars(links: DataFrame) -> DataFrame:
    """One contraction of ``links`` (``a`` > ``b``)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
    return small.select("l.*").filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a``, ``b``) but the smallest of each component.

    ``component`` is the smallest node of the component. Links of a node with
    itself and repeated links are fine; no links give no rows.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, links = now, materialize(_stars(links))


def lowest_labels(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest node number that each of ``nodes`` reaches over the links, for links held in memory."""
    labels = np.arange(nodes)
    while True:
        before = labels.copy()
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
        if (labels == before).all():
            return labels


def pairs_within(group: np.ndarray):
    """Index pairs of equal neighbours in a sorted ``group`` array, in blocks by distance.

    Yields arrays ``i``, ``j`` with ``i < j`` and ``group[i] == group[j]``; all
    pairs of all groups come exactly once, a bounded number at a time.
    """
    at, distance = np.arange(len(group)), 1
    while True:
        at = at[at + distance < len(group)]
        at = at[group[at] == group[at + distance]]
        if not len(at):
            return
        yield at, at + distance
        distance += 1
