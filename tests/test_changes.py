"""Lasting shifts, misspelled zones and chained routes against brute force, on data made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from tests.conftest import assert_same_rows
from tripmart.operators import flows, shifts, spelling


def test_cuts_are_the_cheapest_of_all():
    draw = np.random.default_rng(8)
    for k in range(60):
        values = draw.poisson(6, 14) + np.repeat(draw.integers(0, 1 + k % 3 * 15, 2), 7)
        penalty = 3 * math.log(14) * np.mean(np.diff(values) ** 2) / 2
        found = []
        for n in range(5):
            for cuts in itertools.combinations(range(14), n):
                edges = [0, *cuts, 14]
                if min(np.diff(edges)) >= 3:
                    cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                    found.append((round(cost + n * penalty, 6), n, list(cuts)))
        assert shifts.level_changes(values, min_days=3) == min(found)[2]


def test_a_planted_shift_is_found_at_its_date(spark):
    first, last = dt.date(2023, 1, 1), dt.date(2023, 2, 9)
    draw = random.Random(3)
    rows = []
    for i in range(40):
        day = dt.datetime(2023, 1, 1, 12) + dt.timedelta(days=i)
        rows += [(1, day)] * (10 + draw.randint(0, 2) - 6 * (i >= 25)) + [(2, day)] * (10 + draw.randint(0, 2)) + [(None, day)]
    staged = spark.createDataFrame(rows, "pickup_location_id int, pickup_datetime timestamp_ntz")
    (found,) = shifts.demand_shifts(staged, first, last).collect()
    assert (found.pickup_location_id, found.shift_date) == (1, dt.date(2023, 1, 26))
    assert found.trips_before == sum(r[0] == 1 and r[1] < dt.datetime(2023, 1, 26) for r in rows) / 25
    assert shifts.demand_shifts(staged.limit(0), first, last).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, left[j] + 1, left[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_names_find_the_nearest_zone(spark):
    zones = ["Harbour gate", "Harbour gates", "Élm park", "Elm park", "Ox", "X", None, "A very long name of a place " * 4]
    draw = random.Random(6)
    typed = [" HARBOUR GATE ", "Harbor gte", "lm park", "", "o", "nothing like it", None]
    for zone in [z for z in zones if z] * 6:
        letters = list(zone)
        for _ in range(draw.randint(1, 3)):
            i = draw.randrange(len(letters) + 1)
            letters[i : i + draw.randint(0, 1)] = draw.choice(["", "q", "é"])
        typed.append("".join(letters))
    got = spelling.nearest_zones(
        spark.createDataFrame([(i % 5, t) for i, t in enumerate(typed)] * 2, "filter_id int, typed_name string"),
        spark.createDataFrame([(z,) for z in zones], "zone string"),
    )
    want = set()
    for i, t in enumerate(typed):
        if t is not None:
            distance, zone = min((edit_distance(t.strip(" ").lower(), z.strip(" ").lower()), z) for z in zones if z)
            want.add((i % 5, t, *((zone, distance) if distance <= 2 else (None, None))))
    assert_same_rows(got.collect(), want)


def test_travel_times_are_those_of_the_shortest_chains(spark):
    draw = random.Random(9)
    routes = {(a, b): float(draw.randint(1, 12)) / 2 for a in range(12) for b in range(12) if draw.random() < 0.17}
    routes |= {(a, a + 1): 1.0 for a in range(20, 31)}
    best = {(a, b): (t, 1) for (a, b), t in routes.items() if a != b}
    places = {p for pair in best for p in pair}
    for via, a, b in itertools.product(places, places, places):
        if a != b and (a, via) in best and (via, b) in best:
            way = tuple(x + y for x, y in zip(best[a, via], best[via, b]))
            best[a, b] = min(best.get((a, b), way), way)
    want = [(a, b, 1, routes[a, b]) if (a, b) in routes else (a, b, legs, t) for (a, b), (t, legs) in best.items()]
    schema = "pickup_location_id int, dropoff_location_id int, median_duration_min double"
    rows = [(a, b, t) for (a, b), t in routes.items()] + [(None, 3, 1.0), (3, None, 1.0)]
    assert_same_rows(flows.travel_matrix(spark.createDataFrame(rows, schema)).collect(), want)
    assert flows.travel_matrix(spark.createDataFrame([], schema)).count() == 0
