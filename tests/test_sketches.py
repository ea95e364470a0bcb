"""Sketch results checked against exact answers computed by brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from tests.conftest import table_dir
from tripmart.functions import trip_date
from tripmart.operators import sketches
from tripmart.plans.model import TripModel, load_requests


@pytest.fixture(scope="module")
def model(spark):
    return TripModel.from_tables(spark, table_dir("sf0.01"))


def test_fare_quantiles_are_within_one_percent_of_rank(model):
    values = defaultdict(list)
    for r in model.fact.select(trip_date("pickup_datetime").alias("d"), "total_amount").collect():
        values[r.d].append(r.total_amount)
    for r in sketches.daily_fare_quantiles(model.fact).collect():
        data = sorted(values[r.trip_date])
        n = len(data)
        assert r.trips == n
        for q, estimate in ((0.5, r.median_total), (0.9, r.p90_total)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(data) if v == estimate]
            assert ranks, f"{estimate} is not a value of {r.trip_date}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_routes_within_five_percent(model):
    exact = defaultdict(set)
    trips = defaultdict(int)
    for r in model.staged.select(
        trip_date("pickup_datetime").alias("d"), "pickup_location_id", "dropoff_location_id"
    ).collect():
        trips[r.d] += 1
        if r.pickup_location_id is not None and r.dropoff_location_id is not None:
            exact[r.d].add((r.pickup_location_id, r.dropoff_location_id))
    for r in sketches.daily_distinct_routes(model.staged).collect():
        assert r.trips == trips[r.trip_date]
        want = len(exact[r.trip_date])
        assert abs(r.routes_estimate - want) <= 0.05 * want


def test_stored_summaries_answer_any_request(spark):
    folder = table_dir("sf0.001")
    rows = TripModel.from_tables(spark, folder).zone_rows.toPandas()
    days = rows.pickup_datetime.dt.date
    asked = load_requests(spark, folder)
    # Made-up requests: no list, an empty one, one of nothing, a range without a day.
    odd = [(-1, dt.date(1990, 1, 1), dt.date(2090, 1, 1), None), (-2, dt.date(2023, 1, 5), dt.date(2023, 1, 9), [])]
    odd += [(-3, dt.date(2023, 1, 1), dt.date(2023, 3, 9), [None]), (-4, dt.date(2023, 2, 1), dt.date(2023, 1, 1), None)]
    asked = asked.select("filter_id", "start_date", "end_date", "zones").union(spark.createDataFrame(odd, asked.select("filter_id", "start_date", "end_date", "zones").schema))
    summaries = sketches.zone_day_summaries(TripModel.from_tables(spark, folder).zone_rows).checkpoint()
    got = {r.filter_id: r for r in sketches.estimate_requests(summaries, asked).collect()}
    for r in asked.collect():
        kept = rows[(days >= r.start_date) & (days <= r.end_date)]
        if r.zones:
            kept = kept[kept.pickup_zone.isin([z for z in r.zones if z is not None])]
        routes = kept[["pickup_location_id", "dropoff_location_id"]].dropna().drop_duplicates()
        found = got[r.filter_id]
        assert found.total_trips == len(kept) and abs(found.routes_estimate - len(routes)) <= 0.05 * len(routes)
        totals = sorted(kept.total_amount)
        for q, value in ((0.5, found.median_total), (0.9, found.p90_total)):
            if not totals:
                assert value is None
                continue
            low, high = totals.index(value) + 1, len(totals) - totals[::-1].index(value)
            off = max(low - math.ceil(q * len(totals)), math.ceil(q * len(totals)) - high, 0)
            assert off <= 1 + 0.01 * len(totals)
    assert len(got) == asked.count()


def test_summaries_are_merged_before_they_are_shuffled(spark):
    folder = table_dir("sf0.001")
    summaries = sketches.zone_day_summaries(TripModel.from_tables(spark, folder).zone_rows).checkpoint()
    plan = sketches.estimate_requests(summaries, load_requests(spark, folder))._jdf.queryExecution().optimizedPlan().toString()
    # A request is spread over the years it touches, not over its days, each with a summary of its own.
    spreads = [line for line in plan.splitlines() if "Generate explode(sequence(" in line]
    assert spreads and all("explode(sequence(year(" in line for line in spreads)
