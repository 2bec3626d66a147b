"""Cutting a series of numbers into runs that each stay near their mean."""

from __future__ import annotations

import numpy as np


def cheapest_runs(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """The starts of the runs of the cheapest division.

    A division costs ``penalty`` for every run, plus the squared distance of each value from
    the mean of its run; runs have at least ``shortest`` values.  A series too short for two
    runs is one.

    Keeps, for each place, the cheapest division up to it.  A start of the last run that is
    worse than ending a run here is given up for all later runs that could begin here, so
    the work grows with the length of the runs, not with that of the series.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    cost, previous = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    cost[0] = 0.0
    starts, until = np.zeros(1, np.int64), np.full(1, n + 1)
    for end in range(shortest, n + 1):
        if end - shortest >= shortest:
            starts, until = np.append(starts, end - shortest), np.append(until, n + 1)
        alive = until > end
        starts, until = starts[alive], until[alive]
        so_far = cost[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        best = int(so_far.argmin())
        cost[end], previous[end] = so_far[best] + penalty, starts[best]
        until = np.where(so_far >= cost[end], np.minimum(until, end + shortest), until)
    found, end = [], n
    while end > 0:
        end = int(previous[end])
        found.append(end)
    return found[::-1]
