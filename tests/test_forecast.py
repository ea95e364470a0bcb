"""The hourly demand forecast: better than last fortnight's demand, and blind to later trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import table_dir
from tripmart.functions import minutes_crossed, ntz_literal
from tripmart.operators.forecast import trip_minutes, zone_demand_forecast
from tripmart.plans.model import TripModel

START = dt.datetime(2023, 3, 17)


def test_forecast_beats_the_demand_of_two_weeks_before(spark):
    staged = TripModel.from_tables(spark, table_dir("sf0.01")).staged
    rows = {(r[0], r[1]): (r[2], r[3]) for r in zone_demand_forecast(staged, START).collect()}
    zones = {zone for zone, _ in rows}
    assert len(rows) == 336 * len(zones)
    fortnight = dt.timedelta(days=14)
    before = {(r[0], r[1]): r[2] for r in zone_demand_forecast(staged, START - fortnight).collect()}
    error = sum((forecast - actual) ** 2 for actual, forecast in rows.values())
    naive = sum((before.get((z, t - fortnight), 0) - actual) ** 2 for (z, t), (actual, _) in rows.items())
    assert error <= 0.7 * naive
    history = staged.filter(F.col("pickup_datetime") < ntz_literal(START))
    blind = {(r[0], r[1]): r[3] for r in zone_demand_forecast(history, START).collect()}
    assert blind == {key: forecast for key, (_, forecast) in rows.items()}


def test_trip_minutes_are_told_well_and_without_the_trip_itself(spark):
    staged = TripModel.from_tables(spark, table_dir("sf0.01")).staged
    told = trip_minutes(staged, START)
    rows = told.toPandas()
    assert len(rows) == staged.where(F.col("pickup_datetime") >= ntz_literal(START)).count()
    assert rows.expected_min.between(0, 1e6).all()
    history = staged.where(F.col("dropoff_datetime") < ntz_literal(START))
    usual = history.agg(F.median(minutes_crossed("pickup_datetime", "dropoff_datetime"))).first()[0]
    assert (rows.expected_min - rows.actual_min).abs().mean() <= 0.6 * (usual - rows.actual_min).abs().mean()
    later = staged.where(F.col("pickup_datetime") >= ntz_literal(START)).limit(5)
    assert {r.expected_min for r in trip_minutes(later, START).collect()} == {0.0}
