"""A nine-trip, six-zone fixture with hand-computed expected results."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripmart.jobs import marts
from tripmart.operators import enrich, filters, monitors, reports
from tripmart.plans.model import TripModel
from tripmart.schemas import RAW_TRIP_SCHEMA, ZONE_SEED_SCHEMA

D = dt.date


def T(month, day, h, m, s=0):
    return dt.datetime(2023, month, day, h, m, s)


# pickup, dropoff, distance, fare, total, passengers, from, to, payment
TRIPS = [
    (T(1, 1, 10, 0), T(1, 1, 10, 30), 5.0, 20.0, 25.0, 1.0, 1, 2, 1),
    (T(1, 1, 10, 0, 59), T(1, 1, 10, 1, 1), 1.0, 3.0, 5.0, None, 2, 1, 2),
    (T(1, 2, 11, 0, 1), T(1, 2, 11, 0, 59), 0.5, 0.0, 4.0, 2.0, 3, 1, 0),
    (T(1, 2, 23, 50), T(1, 3, 0, 20), 5.5, 15.0, 20.0, 4.0, 99, 5, None),
    (T(1, 5, 8, 0), T(1, 5, 8, 15), 6.0, 30.0, 36.0, 1.0, 4, 1, 1),
    (T(1, 5, 9, 0), T(1, 5, 9, 10), 0.0, 5.0, 6.0, 1.0, 1, 1, 1),
    (T(1, 5, 9, 0), T(1, 5, 9, 10), 2.0, -5.0, -6.0, 1.0, 1, 1, 4),
    (T(1, 5, 9, 0), T(1, 5, 9, 0), 2.0, 5.0, 6.0, 1.0, 1, 1, 3),
    (None, T(1, 5, 9, 10), 2.0, 5.0, 6.0, 1.0, 1, 1, 5),
]
ZONES = [
    (1, "Queens", "JFK Airport", "Airports"),
    (2, "Queens", "Corona", "Boro Zone"),
    (3, "Queens", " CORONA ", "Boro Zone"),
    (4, "Staten Island", "Prince's Bay", "Boro Zone"),
    (5, "Unknown", "N/A", "N/A"),
    (None, None, "No key", None),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (2, pu, do, pax, dist, 1.0, "N", fr, to, pay, fare, 0.0, 0.5, 0.0, 0.0, 1.0, total, 2.5, 0.0)
        for pu, do, dist, fare, total, pax, fr, to, pay in TRIPS
    ]
    raw = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    zones = spark.createDataFrame(ZONES, ZONE_SEED_SCHEMA)
    return TripModel(raw=raw, zones=zones)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_fact_minutes_and_speed(model):
    got = sorted(rows(model.fact, "pickup_datetime", "trip_duration_min", "avg_speed_mph"))
    assert [(m, s) for _, m, s in got][:2] == [(30, 10.0), (1, 60.0)]
    assert got[2][1] == 0 and math.isinf(got[2][2])
    assert [(m, s) for _, m, s in got][3:] == [(30, 11.0), (15, 24.0)]


def test_daily_metrics(model):
    got = sorted(rows(model.daily, "trip_date", "total_trips", "avg_distance", "avg_fare", "avg_passengers", "avg_speed"))
    assert got[0] == (D(2023, 1, 1), 2, 3.0, 15.0, 1.0, 35.0)
    assert got[1][:5] == (D(2023, 1, 2), 2, 3.0, 12.0, 3.0) and math.isinf(got[1][5])
    assert got[2] == (D(2023, 1, 5), 1, 6.0, 36.0, 1.0, 24.0)


def test_dim_zones(model):
    got = sorted(rows(model.dim, "location_id", "borough", "zone"), key=lambda r: r[0])
    assert [r[0] for r in got] == [1, 2, 3, 4, 99]
    assert got[-1] == (99, None, None)


def test_kpis_trend_and_latest_day(model):
    assert rows(reports.kpi_summary(model.fact), "total_trips", "total_revenue", "avg_fare") == [(5, 90.0, 18.0)]
    assert rows(reports.daily_trend(model.fact), "trip_date", "total_trips", "total_revenue", "avg_fare") == [
        (D(2023, 1, 1), 2, 30.0, 15.0),
        (D(2023, 1, 2), 2, 24.0, 12.0),
        (D(2023, 1, 5), 1, 36.0, 36.0),
    ]
    assert rows(reports.latest_day_summary(model.fact), "tanggal", "total_trip", "total_revenue", "avg_fare") == [
        (D(2023, 1, 5), 1, 36.0, 36.0)
    ]


def test_heatmap_and_top_zones(model):
    assert rows(reports.demand_heatmap(model.zone_rows), "pickup_zone", "pickup_hour", "total_trips") == [
        ("Corona", 10, 1),
        ("Corona", 11, 1),
        ("Jfk airport", 10, 1),
        ("Prince's bay", 8, 1),
        (None, 23, 1),
    ]
    assert rows(reports.top_zones(model.zone_rows), "pickup_zone", "total_revenue", "total_trips") == [
        ("Prince's bay", 36.0, 1),
        ("Jfk airport", 25.0, 1),
        (None, 20.0, 1),
        ("Corona", 9.0, 2),
    ]


def test_payment_share(model):
    assert rows(reports.payment_share(model.fact), "payment_method", "total_trips", "percentage") == [
        ("Credit Card", 2, 40.0),
        ("Other", 2, 40.0),
        ("Cash", 1, 20.0),
    ]


def test_filtered_kpis(model):
    got = filters.filtered_kpis(model.zone_rows, "2023-01-02", "2023-01-05", ["Corona", "Prince's bay"])
    assert rows(got, "total_trips", "total_revenue", "avg_fare") == [(2, 40.0, 20.0)]
    everything = filters.filtered_kpis(model.zone_rows, "2023-01-01", "2023-01-05", None)
    assert rows(everything, "total_trips")[0][0] == 5
    none = filters.filtered_kpis(model.zone_rows, "2023-01-05", "2023-01-01", [])
    assert rows(none, "total_trips", "total_revenue", "avg_fare") == [(0, None, None)]


def test_pickup_at_end_of_range_is_kept(model):
    late = filters.filtered_kpis(model.zone_rows, "2023-01-01", "2023-01-02", None)
    assert rows(late, "total_trips")[0][0] == 4


def test_monitors(model):
    fresh_ok = monitors.freshness(model.fact, dt.datetime(2023, 1, 7, 7, 59, 59))
    assert rows(fresh_ok, "lag_days", "status") == [(1, "ok")]
    fresh_alert = monitors.freshness(model.fact, dt.datetime(2023, 1, 7, 8, 0, 0))
    assert rows(fresh_alert, "lag_days", "status") == [(2, "alert")]
    assert rows(monitors.invalid_fares(model.fact), "total_rows", "invalid_fare", "status") == [(5, 1, "alert")]
    volume = monitors.volume_drop(model.fact)
    assert rows(volume, "latest_trips", "historical_avg", "ratio", "status") == [(1, 2.0, 0.5, "alert")]
    anomaly = monitors.distance_anomaly(model.daily)
    assert rows(anomaly, "trip_date", "avg_distance", "avg_30_day_distance", "distance_ratio_change") == [
        (D(2023, 1, 5), 6.0, 3.0, 1.0)
    ]


def test_declared_checks(spark, model, tmp_path):
    result = marts.build_marts(spark, model.raw, model.zones, str(tmp_path / "warehouse"))
    got = {(r.model, r.column, r.check): (r.failures, r.passed) for r in result.collect()}
    assert len(got) == 13
    assert got[("fct_trips", "dropoff_location_id", "relationships")] == (1, False)
    assert sum(1 for failures, passed in got.values() if passed) == 12


def test_empty_fact(spark, model):
    empty = model.fact.filter(F.lit(False))
    assert rows(reports.kpi_summary(empty), "total_trips", "total_revenue", "avg_fare") == [(0, None, None)]
    assert reports.latest_day_summary(empty).count() == 0
    assert rows(monitors.freshness(empty, "2023-01-07 00:00:00"), "latest", "status") == [(None, "no_data")]
    assert rows(monitors.invalid_fares(empty), "total_rows", "invalid_fare", "status") == [(0, None, "ok")]
    assert rows(monitors.volume_drop(empty), "status") == [("no_data",)]


def test_views_latest_rows_and_empty_check(spark, model):
    from tripmart.operators import quality

    names = model.register_views()
    assert "int_trips_enhanced" in names
    assert spark.sql("SELECT count(*) AS n FROM int_trips_enhanced").first().n == 5
    latest = monitors.latest_date_rows(model.daily)
    assert rows(latest, "trip_date", "total_trips") == [(D(2023, 1, 5), 1)]
    _, verdict = quality.check_empty(monitors.distance_anomaly(model.daily))
    assert rows(verdict, "failures", "passed") == [(1, False)]
    _, ok = quality.check_empty(model.daily.filter(F.lit(False)))
    assert rows(ok, "failures", "passed") == [(0, True)]


def test_append_table_creates_then_appends(spark, model, tmp_path):
    from tripmart.jobs import ingest

    target = str(tmp_path / "staging")
    assert ingest.append_table(spark, model.raw, target) == 9
    assert ingest.append_table(spark, model.raw, target) == 18


def test_strict_build_raises_after_writing(spark, model, tmp_path):
    warehouse = str(tmp_path / "strict")
    with pytest.raises(marts.DataCheckFailed, match="relationships"):
        marts.build_marts(spark, model.raw, model.zones, warehouse, strict=True)
    assert marts.read_fact(spark, f"{warehouse}/fct_trips").count() == 5


def test_row_level_checks(model):
    from tripmart.operators import quality

    orphans = quality.check_relationship(model.fact, "dropoff_location_id", model.dim, "location_id")
    assert rows(orphans, "pickup_location_id", "dropoff_location_id") == [(99, 5)]
    assert quality.check_not_null(model.fact, "pickup_zone").count() == 1
    assert quality.check_unique(model.dim, "location_id").count() == 0
    assert rows(quality.duplicate_zone_ids(model.zones), "location_id") == []
    failures = quality.relationship_failures(model.fact, "dropoff_location_id", model.dim, "location_id")
    assert rows(failures, "key", "rows") == [(5, 1)]


def test_marts_from_no_trips(spark, model, tmp_path):
    warehouse = str(tmp_path / "empty")
    result = marts.build_marts(spark, model.raw.filter(F.lit(False)), model.zones, warehouse).collect()
    assert len(result) == 13
    assert all(r.failures == 0 for r in result if r.model in ("fct_trips", "int_trips_enhanced", "agg_daily_stats"))
    assert marts.read_fact(spark, f"{warehouse}/fct_trips").count() == 0
    written, passed = marts.write_distance_anomaly(spark, model.daily.filter(F.lit(False)), str(tmp_path / "anomaly"))
    assert passed and written.count() == 0
