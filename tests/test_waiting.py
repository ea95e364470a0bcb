"""Waiting cars against a queue simulated trip by trip, and alert periods against single monitoring runs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

from tests.conftest import assert_same_rows
from tests.test_by_hand import trips_of
from tripmart.operators import monitors
from tripmart.operators.waiting import moments_by_zone, squeezed, zone_waiting_times

HOUR = dt.timedelta(hours=1)


def simulated(trips, patience=HOUR):
    """Serve each zone's pickups in order, each by the car that has waited longest."""
    events = defaultdict(list)
    for pickup, dropoff, start, stop in trips:
        events[start].append((pickup, 1))
        events[stop].append((dropoff, 0))  # at one moment, cars come before they are taken
    found = defaultdict(lambda: [0, []])
    for zone in events.keys() - {None}:
        cars = deque()
        for at, is_pickup in sorted(events[zone]):
            if not is_pickup:
                cars.append(at)
                continue
            while cars and at - cars[0] > patience:
                cars.popleft()
            row = found[zone, at.hour]
            row[0] += 1
            if cars:
                row[1].append((at - cars.popleft()).total_seconds() / 60)
    return [(*key, n, len(waits), sum(waits) / len(waits) if waits else None) for key, (n, waits) in found.items()]


def test_cars_are_taken_as_in_a_simulated_queue(spark):
    draw = random.Random(11)
    rows = []
    # Made-up trips around a change of weeks: a busy zone, a quiet one, and ends without a zone.
    for _ in range(1500):
        start, stop = draw.choices([1, 2, None], [6, 3, 1]), draw.choices([1, 2, None], [6, 3, 1])
        rows.append((draw.choice((7, 8, 9, 15, 16)), draw.randrange(1440), draw.choice((1, 5, 60, 200)), start[0], stop[0], 1.0, 1.0, 1.0))
    # Taken after exactly an hour; a minute later, the car has left.
    rows += [(20, 600, 10, 3, 4, 1.0, 1.0, 1.0), (20, 670, 5, 4, 5, 1.0, 1.0, 1.0), (20, 736, 5, 5, 3, 1.0, 1.0, 1.0)]
    trips = trips_of(spark, rows)
    plain = [tuple(r)[:4] for r in trips.collect()]
    got = zone_waiting_times(trips).collect()
    assert_same_rows(got, simulated(plain))
    assert {(r.location_id, r.avg_wait_min) for r in got if r.location_id > 3} == {(4, 60.0), (5, None)}
    assert zone_waiting_times(trips.limit(0)).count() == 0


def test_cars_may_wait_for_weeks_and_come_or_go_together(spark):
    draw = random.Random(3)
    # Made-up trips that often start or end at one moment, some repeated, with a week in which few cars come.
    rows = [(draw.choice((1, 2, 8, 21, 22)), 60 * draw.randrange(8, 12), 60, draw.choice((1, 1, 2)), draw.choice((1, 2, 2)), 1.0, 1.0, 1.0) for _ in range(300)]
    trips = trips_of(spark, rows + rows[:50])
    plain = [tuple(r)[:4] for r in trips.collect()]
    for minutes in (60, 10 * 24 * 60):
        assert_same_rows(zone_waiting_times(trips, minutes).collect(), simulated(plain, dt.timedelta(minutes=minutes)))


def test_queues_are_shuffled_once(spark):
    moments = moments_by_zone(trips_of(spark, [(7, 600, 10, 1, 2, 1.0, 1.0, 1.0)]), 60)
    steps = squeezed(moments.withColumns({"low": moments.left, "high": moments.arrived}), "location_id", "week")
    assert steps._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_alert_periods_match_a_run_on_every_date(spark):
    draw = random.Random(5)
    # Made-up trips with two gaps, changing volume and free rides from 14 March on.
    days = [1, 2, 3, 4, 8, 9, 10, 14, 15, 16, 20]
    rows = [(day, draw.randrange(1440), 5, 1, 2, 1.0, 0.0 if day == 14 else 9.0, 10.0) for day in days for _ in range(draw.choice((2, 5, 9)))]
    trips = trips_of(spark, rows)
    fired = defaultdict(set)
    for day in range(1, 21):
        seen = trips.where(f"pickup_datetime < timestamp_ntz'2023-03-{day + 1:02}'")
        for row in monitors.alerts(seen, f"2023-03-{day + 1:02} 00:00:00").collect():
            fired[row.check].add(day)
    want = []
    for check, on in fired.items():
        for day in sorted(d for d in on if d - 1 not in on):
            end = next(d for d in range(day, 22) if d not in on)
            want.append((check, dt.date(2023, 3, day), dt.date(2023, 3, end) if end < 21 else None))
    assert len(fired) == 3
    # The rows of a date may be spread over files.
    inputs = monitors.daily_monitor_inputs(trips.where("minute(pickup_datetime) < 30"))
    inputs = inputs.union(monitors.daily_monitor_inputs(trips.where("minute(pickup_datetime) >= 30")))
    assert_same_rows(monitors.alert_periods(inputs).collect(), want)
