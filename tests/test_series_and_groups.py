"""Changes of level and customer groups against exhaustive searches and planted cases."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np

from starmetrics.operators.changepoints import level_segments
from starmetrics.plans.commerce import groups
from starmetrics.plans.labour.breaks import net_jobs_breaks
from starmetrics.plans.labour.prepare import clean_movements
from tests.builders import movement, movements


def _best_cut(values):
    """The cheapest of all ways to cut a series into stretches of at least 3."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in pairwise(values)) / (2 * (n - 1))
    ways = []
    for breaks in range(n // 3):
        for inner in combinations(range(3, n - 2), breaks):
            starts = [0, *inner]
            parts = [values[a:b] for a, b in pairwise([*starts, n])]
            if all(len(p) >= 3 for p in parts):
                error = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts)
                ways.append((float(f"{error + 3 * math.log(n) * noise * breaks:.9g}"), breaks, starts))
    return min(ways)[2]


def test_segments_are_the_cheapest_of_all_cuts():
    pick = random.Random(5)
    for n in (6, 7, 10, 14):
        for _ in range(60):
            level = [pick.choice([0, 0, 5, 40]) for _ in range(n // 3 + 1)]
            values = [level[k // 3] + pick.randint(-2, 2) for k in range(n)]
            assert level_segments(values) == _best_cut(values)
    assert level_segments([7] * 40) == level_segments([1, 100, 1, 100, 1]) == [0]


def test_planted_break_in_net_jobs(spark):
    """12 months of 10, then 12 of 50; another series without any movement but in the first month."""
    rows = [movement(period=f"{2022 + k // 12}{k % 12 + 1:02d}", sector=None) for k in range(24) for _ in range(10 if k < 12 else 50)]
    got = net_jobs_breaks(clean_movements(movements(spark, [*rows, movement(period="202201", movement_type=3, state="RJ")]))).collect()
    found = sorted((r["state"], r["sector"], str(r["first_month"]), str(r["last_month"]), r["mean_net_jobs"], r["change"]) for r in got)
    assert found == [("RJ", "G", "2022-01-01", "2023-12-01", 0.0, None), ("SP", None, "2022-01-01", "2022-12-01", 10.0, None), ("SP", None, "2023-01-01", "2023-12-01", 50.0, 40.0)]


def _metrics(spark, rows):
    return spark.createDataFrame([(str(i), r, f, None if m is None else Decimal(m)) for i, (r, f, m) in enumerate(rows)], "customer_id string, recency long, frequency long, monetary decimal(19,4)")


def test_planted_customer_groups(spark):
    """Six tight groups far apart; then fewer distinct customers than groups, equal ones and none at all."""
    pick = random.Random(1)
    centres = [(5, 1, 20), (400, 1, 25), (6, 30, 900), (380, 28, 40_000), (3, 2, 60_000), (350, 40, 8)]
    planted = [k for k in range(6) for _ in range(50 * (k + 1))]
    rows = [(r + pick.randint(0, r // 50), f, m + pick.randint(0, m // 50)) for r, f, m in (centres[k] for k in planted)]
    got = groups.customer_groups(_metrics(spark, [*rows, (None, None, None)])).collect()
    assert len(got) == len(rows) and len({(planted[int(r["customer_id"])], r["group_no"]) for r in got}) == 6
    assert {planted[int(r["customer_id"])]: r["group_no"] for r in got} == {4: 1, 3: 2, 2: 3, 1: 4, 0: 5, 5: 6}
    few = groups.customer_groups(_metrics(spark, [(1, 1, 5), (1, 1, 5), (9, 1, 700)])).orderBy("customer_id").collect()
    assert [r["group_no"] for r in few] == [2, 2, 1]
    assert groups.customer_groups(_metrics(spark, [(None, 1, 5)])).count() == 0
