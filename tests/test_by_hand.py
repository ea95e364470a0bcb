"""Reports and alerts on a few made-up trips, against figures worked out by hand."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest

from tests.conftest import assert_same_rows
from tripmart.jobs import monitoring
from tripmart.operators import flows, monitors, reports

SCHEMA = """pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int,
pickup_zone string, trip_distance double, fare_amount double, total_amount double"""


def trips_of(spark, rows):
    """Trips of a day of March 2023: day, minute of the day, minutes, zones, miles, fare and total."""
    made = []
    for day, minute, minutes, start, stop, miles, fare, total in rows:
        at = dt.datetime(2023, 3, day) + dt.timedelta(minutes=minute)
        made.append((at, at + dt.timedelta(minutes=minutes), start, stop, f"Zone {start}", miles, fare, total))
    return spark.createDataFrame(made, SCHEMA)


@pytest.fixture(scope="module")
def trips(spark):
    steady = [(day, 600 + i, 10, 1, 2, 2.0, 8.0, 10.0) for day in (1, 2, 3) for i in range(4)]
    return trips_of(spark, [*steady, (4, 600, 30, 1, 2, 6.0, 0.0, 20.0), (4, 615, 30, 2, 1, 3.0, -1.0, 4.0)])


def test_alerts_name_what_they_saw(trips):
    # The newest pickup is on 4 March at 10:15; the earlier days had 4 trips each, this one 2.
    found = monitors.alerts(trips, "2023-03-07 10:15:00").collect()
    assert_same_rows([r[:3] for r in found], [("freshness", 3.0, 1.0), ("invalid_fares", 2.0, 0.0), ("volume_drop", 0.5, 0.8)])
    assert [r[0] for r in monitors.alerts(trips.where("fare_amount > 0"), "2023-03-04 23:00:00").collect()] == []


def test_the_summary_file_holds_the_latest_day(trips, tmp_path):
    monitoring.monitor(trips.sparkSession, trips, "2023-03-05 00:00:00", str(tmp_path / "summary"))
    (path,) = glob.glob(str(tmp_path / "summary" / "*.csv"))
    with open(path) as file:
        (row,) = csv.DictReader(file)
    assert row == {"tanggal": "2023-03-04", "total_trip": "2", "total_revenue": "24.0", "avg_fare": "12.0"}


def test_each_zone_is_compared_with_its_own_days(trips):
    drops = monitors.zone_volume_drop(trips).collect()
    day = dt.date(2023, 3, 4)
    assert_same_rows(drops, [(1, day, 1, 4.0, 0.25, "alert"), (2, day, 1, None, None, "insufficient_history")])
    far = monitors.zone_distance_anomaly(trips).collect()
    assert_same_rows(far, [(1, day, 6.0, 2.0, 2.0)])


def test_routes_flows_and_shares(trips):
    assert_same_rows(flows.route_travel_times(trips).collect(), [(1, 2, 13, 140.0, 30 / 13, 10.0), (2, 1, 1, 4.0, 3.0, 30.0)])
    assert_same_rows(flows.zone_flow_balance(trips).collect(), [(1, 10, 13, 1, -12), (2, 10, 1, 13, 12)])
    shares = reports.monthly_zone_share(trips).collect()
    month = dt.date(2023, 3, 1)
    want = [("Zone 1", 13, 140.0, 1300 / 14, 14000 / 144), ("Zone 2", 1, 4.0, 100 / 14, 400 / 144)]
    assert_same_rows(shares, [(month, *row) for row in want])
    speeds = reports.zone_hour_speed_profile(trips).collect()
    assert_same_rows(speeds, [("Zone 1", 10, 13, 12.0), ("Zone 2", 10, 1, 6.0)])
