"""Months in which a series moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SHORTEST = 3
#: Costs closer than this are equal.
CLOSE = 1e-9
SCHEMA = "commodity int, segment int, first_month date, last_month date, months int, level double, level_change double"


def best_breaks(y: np.ndarray, shortest: int = SHORTEST) -> tuple[int, ...]:
    """Where new segments begin in the cheapest division of ``y``.

    A division costs the squared deviations from its segments' means and, for
    each break, ``2 v ln(n)``, v being half the mean squared step.  Of equal
    costs fewer segments win, then earlier breaks.  The best division up to
    each value extends a best one up to an earlier value.
    """
    n = len(y)
    if n < 2 * shortest:
        return ()
    penalty = np.mean(np.diff(y) ** 2) * np.log(n)
    centred = y - y.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    best: list[tuple[float, tuple[int, ...]] | None] = [(-penalty, ())] + [None] * n
    for end in range(shortest, n + 1):
        for start in (0, *range(shortest, end - shortest + 1)):
            if best[start] is None:
                continue
            cost, breaks = best[start]
            cost += penalty + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            breaks = (*breaks, start) if start else ()
            now = best[end]
            if now is None or cost < now[0] - CLOSE or (cost <= now[0] + CLOSE and (len(breaks), breaks) < (len(now[1]), now[1])):
                best[end] = (cost, breaks)
    return best[n][1]


def level_segments(series: DataFrame) -> DataFrame:
    """Segments of lasting level of each ``commodity``'s ``y`` by ``month``, numbered from 1."""

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        y, months = rows["y"].to_numpy(), rows["month"].to_numpy()
        starts = [0, *best_breaks(y)]
        ends = [*starts[1:], len(y)]
        levels = [float(y[a:b].mean()) for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame({
            "commodity": rows["commodity"].iloc[0], "segment": range(1, len(starts) + 1),
            "first_month": months[starts], "last_month": months[[b - 1 for b in ends]], "months": np.diff([*starts, len(y)]),
            "level": levels, "level_change": [None, *np.diff(levels)]})

    return series.select("commodity", "month", "y").groupBy("commodity").applyInPandas(split, SCHEMA)  # a row a month at most
