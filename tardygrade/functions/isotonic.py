"""Isotonic regression over the bins of a small histogram."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def fit_isotonic_curve(
    histogram: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on (score, positives, count) bins in ascending order.

    Returns each pool's mean score and positive rate; both are strictly increasing.
    """
    pools: list[np.ndarray] = []
    for score, positives, row_count in histogram:
        pool = np.array([score * row_count, positives, row_count], float)
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, positives, row_count = np.array(pools).T
    return score_sums / row_count, positives / row_count
