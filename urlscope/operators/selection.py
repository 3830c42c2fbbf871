"""Choosing model inputs one by one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from urlscope.operators.correlation import co_moments

#: A candidate of which less than this share is left, once the chosen ones explain the rest, adds nothing but rounding noise.
_NOTHING_NEW = 1e-9
#: Gains that differ by less are ties.
_SAME_GAIN = 1e-12


def forward_selection(df: DataFrame, candidates: list[str], target: str, steps: int) -> list[tuple[str, float]]:
    """``(candidate, r2)`` per step: the one that adds most to the least-squares fit of ``target``, and the fit's r2 with it.

    All values must be present. Ties go to the earlier candidate. One pass over
    ``df`` gives the sums of all products; every fit follows from those, as
    choosing a column takes what it explains out of all correlations.
    """
    present, sums, _, products = co_moments(df, [target, *candidates])
    total = np.diag(sums)
    spread = products - np.outer(total, total) / max(present[0, 0], 1)
    own = np.diag(spread)
    scale = np.where(own > _SAME_GAIN * np.diag(products), np.sqrt(np.maximum(own, 0)), np.inf)
    left = spread / np.outer(scale, scale)
    chosen, r2, free = [], 0.0, np.ones(len(candidates), bool)
    for _ in range(min(steps, len(candidates))):
        unexplained = np.diag(left)[1:]
        useful = free & (unexplained > _NOTHING_NEW)
        gain = np.where(useful, left[0, 1:] ** 2 / np.where(useful, unexplained, 1), np.where(free, 0, -1))
        best = int(np.flatnonzero(gain >= gain.max() - _SAME_GAIN)[0])
        if useful[best]:
            left = left - np.outer(left[:, best + 1], left[best + 1]) / left[best + 1, best + 1]
        free[best] = False
        r2 = min(1.0, r2 + float(gain[best]))
        chosen.append((candidates[best], r2))
    return chosen
