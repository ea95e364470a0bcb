"""Lasting shifts in a zone's daily trips, which checks of a single day miss."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip_date


def level_changes(values: np.ndarray, min_days: int = 7, strength: float = 3.0) -> list[int]:
    """Where a series changes its level: the first index of each run but the first.

    The series is cut into runs of at least ``min_days`` values so that the
    squared differences from each run's mean, plus a penalty per cut, are
    smallest. The penalty is ``strength * ln(n)`` times the noise, which is half
    the mean squared difference between neighbours. Of equal cuttings, the one
    with fewer cuts wins, then the one with earlier cuts.
    """
    n = len(values)
    if n < 2 * min_days:
        return []
    values = values.astype(float) - np.round(np.mean(values))
    penalty = strength * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    same = 1e-9 * max(squares[-1], 1.0)
    best: list[tuple[float, list[int]]] = [(0.0, [])] + [(math.inf, [])] * n
    for stop in range(min_days, n + 1):
        starts = np.array([0, *range(min_days, stop - min_days + 1)])
        spread = squares[stop] - squares[starts] - (sums[stop] - sums[starts]) ** 2 / (stop - starts)
        costs = spread + np.array([best[s][0] for s in starts]) + penalty * (starts > 0)
        near = starts[costs <= costs.min() + same]
        cuts = min(([*best[s][1], int(s)] if s else [] for s in near), key=lambda c: (len(c), c))
        best[stop] = (float(costs.min()), cuts)
    return best[n][1]


def demand_shifts(staged: DataFrame, first: dt.date, last: dt.date, min_days: int = 7, strength: float = 3.0) -> DataFrame:
    """``pickup_location_id, shift_date, trips_before, trips_after`` for each lasting shift.

    Looks at the trips of every pickup zone per date from ``first`` to ``last``,
    0 on dates without any; see :func:`level_changes`. ``trips_before`` and
    ``trips_after`` are the mean daily trips of the run that ends and of the one
    that begins on ``shift_date``. Trips without a zone are left out.

    Trips are counted where they lie. Only one short row per zone, its daily
    counts, reaches Python.
    """
    day = trip_date("pickup_datetime")
    counts = (
        staged.where(F.col("pickup_location_id").isNotNull() & day.between(F.lit(first), F.lit(last)))
        .groupBy("pickup_location_id", F.datediff(day, F.lit(first)).alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    series = counts.groupBy("pickup_location_id").agg(F.collect_list("day").alias("days"), F.collect_list("trips").alias("trips"))
    length = (last - first).days + 1

    @F.pandas_udf("array<struct<day: int, before: double, after: double>>")
    def shifts(days: pd.Series, trips: pd.Series) -> pd.Series:
        found = []
        for at, n in zip(days, trips):
            values = np.zeros(length)
            values[at] = n
            edges = [0, *level_changes(values, min_days, strength), length]
            means = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:])]
            found.append([{"day": d, "before": a, "after": b} for d, a, b in zip(edges[1:-1], means, means[1:])])
        return pd.Series(found, dtype=object)

    return series.select("pickup_location_id", F.inline(shifts("days", "trips"))).select(
        "pickup_location_id",
        F.date_add(F.lit(first), F.col("day")).alias("shift_date"),
        F.col("before").alias("trips_before"),
        F.col("after").alias("trips_after"),
    )
