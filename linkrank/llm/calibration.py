"""Turn raw classifier values into probabilities that rise with them."""

from __future__ import annotations

import numpy as np


def isotonic_steps(values: np.ndarray, labels: np.ndarray, prior_rows: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Fit the best non-decreasing share of label 1 by pooling adjacent violators.

    Returns points for :func:`numpy.interp`.  Every pool is drawn towards the
    overall share as by ``prior_rows`` more rows, so small pools stay off 0 and 1.
    Without rows the result is one half everywhere.
    """
    if not len(values):
        return np.array([0.0]), np.array([0.5])
    order = np.argsort(values, kind="stable")
    overall = float(labels.mean())
    pools: list[list[float]] = []  # sum of labels, rows, sum of values
    for value, label in zip(values[order], labels[order]):
        pools.append([float(label), 1.0, float(value)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools)
    shares = (table[:, 0] + prior_rows * overall) / (table[:, 1] + prior_rows)
    return table[:, 2] / table[:, 1], np.maximum.accumulate(shares)
