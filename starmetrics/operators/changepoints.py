"""Lasting changes of level in a series of whole numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

#: Values in a segment at least, and the weight of the penalty on every further segment.
LEAST_VALUES, PENALTY = 3, 3.0


def level_segments(values: Sequence[int], least: int = LEAST_VALUES, penalty: float = PENALTY) -> list[int]:
    """Where the segments of ``values`` start that explain it best by one mean each.

    The cost to keep small is the sum of squared distances from the means plus,
    for every segment but the first, ``penalty`` x ln(n) x the variance that the
    changes from value to value suggest. Costs that agree in 9 digits are ties:
    fewer segments win, then earlier breaks. Every prefix of the series is solved
    once, so the work grows with the square of its length.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    sums, squares = [0, *accumulate(values)], [0, *accumulate(v * v for v in values)]
    noise = sum((b - a) ** 2 for a, b in pairwise(values)) / (2 * (n - 1))
    step = penalty * math.log(n) * noise

    def spread(start: int, end: int) -> float:
        # Whole numbers up to the division, so that a constant stretch costs exactly 0.
        return ((end - start) * (squares[end] - squares[start]) - (sums[end] - sums[start]) ** 2) / (end - start)

    best: list[tuple[float, tuple[int, ...]] | None] = [None] * (n + 1)
    best[0] = (-step, ())
    for end in range(least, n + 1):
        found = [(known[0] + step + spread(start, end), (*known[1], start)) for start in range(end - least + 1) if (known := best[start])]
        best[end] = min(found, key=lambda f: (float(f"{f[0]:.9g}"), len(f[1]), f[1]))
    return list(best[n][1])
