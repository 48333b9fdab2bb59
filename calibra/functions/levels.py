"""Significance-level grids and the bin of a p-value among the levels.

A grid runs from ``min * r`` to ``max * r`` in integer steps of
``round((max * r - min * r) / n)`` and is divided by ``r`` again, so that the
levels are exact decimal fractions (0.05, not 0.05000000000000001).  The
evaluation uses r = 10,000 and n = 20 (21 levels 0.0, 0.05, ..., 1.0); the
older evaluation r = 10,000,000 and n = 10 (11 levels 0.0, 0.1, ..., 1.0).
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RESOLUTION = 10_000
OLD_RESOLUTION = 10_000_000


def check_level_params(min_eps: float, max_eps: float, n: int, resolution: int = RESOLUTION) -> None:
    """Reject level parameters that give no meaningful grid."""
    if n is None or n <= 0:
        raise ValueError(f"number of level steps must be > 0, got {n}")
    if not (0.0 <= min_eps < 1.0):
        raise ValueError(f"minimum level must lie in [0, 1), got {min_eps}")
    if not (0.0 < max_eps <= 1.0):
        raise ValueError(f"maximum level must lie in (0, 1], got {max_eps}")
    if min_eps >= max_eps:
        raise ValueError(f"minimum level {min_eps} must be below maximum {max_eps}")
    if _step(min_eps, max_eps, n, resolution) == 0:
        raise ValueError("level step rounds to 0; use fewer steps or a finer resolution")


def _step(min_eps: float, max_eps: float, n: int, resolution: int) -> int:
    return math.floor((max_eps * resolution - min_eps * resolution) / n + 0.5)


def epsilon_grid(min_eps: float = 0.0, max_eps: float = 1.0, n: int = 20,
                 resolution: int = RESOLUTION) -> list[float]:
    """Levels from min to max (inclusive while reached) in rounded steps."""
    check_level_params(min_eps, max_eps, n, resolution)
    lo = Decimal(repr(min_eps * resolution))
    hi = Decimal(repr(max_eps * resolution))
    step = _step(min_eps, max_eps, n, resolution)
    levels = []
    k = 0
    while lo + k * step <= hi:
        levels.append(float(lo + k * step) / resolution)
        k += 1
    return levels


def old_epsilon_grid(min_eps: float = 0.0, max_eps: float = 1.0, n: int = 10) -> list[float]:
    return epsilon_grid(min_eps, max_eps, n, OLD_RESOLUTION)


def levels_array(levels: list[float]) -> Column:
    return F.array(*[F.lit(float(e)) for e in levels])


def level_bin(p: Column, levels: list[float]) -> Column:
    """Number of levels strictly below ``p`` (0 .. len(levels)), as int.

    Levels are evenly spaced, so the bin is estimated arithmetically and then
    corrected by one comparison on each side against the exact level values;
    this keeps the expression inside whole-stage code generation instead of
    scanning the level array per row.  ``p`` must not be NaN.
    """
    k = len(levels)
    if k == 1:
        return F.when(p > F.lit(levels[0]), 1).otherwise(0)
    arr = levels_array(levels)
    e0 = levels[0]
    width = (levels[-1] - levels[0]) / (k - 1)
    est = F.least(F.greatest(F.ceil((p - F.lit(e0)) / F.lit(width)), F.lit(0)), F.lit(k)).cast("int")
    below = F.get(arr, est - 1)
    at = F.get(arr, est)
    return (F.when((est > 0) & (below >= p), est - 1)
            .when((est < k) & (at < p), est + 1)
            .otherwise(est)).cast("int")
