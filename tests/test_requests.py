"""Stored requests answered at once, checked against one filter per request."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, table_dir
from tripmart.operators import filters, reports
from tripmart.operators import requests as ops
from tripmart.plans.model import TripModel, load_requests

D = dt.date

# Made-up requests: a wide range, a single day, start after end, an empty and
# a NULL zone list, repeated names, a name matching nothing, an apostrophe,
# and a range with no trips at all.
REQUESTS = [
    (1, D(2023, 1, 1), D(2023, 3, 31), None),
    (2, D(2023, 2, 14), D(2023, 2, 14), []),
    (3, D(2023, 3, 5), D(2023, 3, 1), None),
    (4, D(2023, 1, 10), D(2023, 2, 20), ["Central station plaza", "Central station plaza", "Riverside yards"]),
    (5, D(2023, 2, 1), D(2023, 2, 28), ["Fisher's landing", "No such zone"]),
    (6, D(2020, 1, 1), D(2020, 12, 31), None),
    (7, D(2022, 12, 31), D(2023, 1, 2), ["CENTRAL STATION PLAZA"]),
    (8, D(2008, 1, 1), D(2030, 1, 1), []),
]


@pytest.fixture(scope="module")
def inputs(spark):
    model = TripModel.from_tables(spark, table_dir("sf0.001"))
    schema = "filter_id bigint, start_date date, end_date date, zones array<string>"
    return model.zone_rows, spark.createDataFrame(REQUESTS, schema)


def brute_force(zone_rows, report):
    out = []
    for fid, start, end, zones in REQUESTS:
        for row in report(filters.report_slice(zone_rows, start, end, zones)).collect():
            out.append((fid, *row))
    return out


def test_request_kpis(inputs):
    zone_rows, requests = inputs
    want = brute_force(zone_rows, reports.kpi_summary)
    assert_same_rows(ops.request_kpis(zone_rows, requests).collect(), want)


def test_request_daily_trend(inputs):
    zone_rows, requests = inputs
    want = brute_force(zone_rows, lambda s: reports.daily_trend(s, with_avg=False))
    assert_same_rows(ops.request_daily_trend(zone_rows, requests).collect(), want)


def test_request_top_zones(inputs):
    zone_rows, requests = inputs

    def ranked(s):
        top = reports.top_zones(s).collect()
        return [(i + 1, r.pickup_zone, r.total_revenue, r.total_trips) for i, r in enumerate(top)]

    want = []
    for fid, start, end, zones in REQUESTS:
        want += [(fid, *r) for r in ranked(filters.report_slice(zone_rows, start, end, zones))]
    got = ops.request_top_zones(zone_rows, requests).collect()
    assert_same_rows(got, want)


def test_request_heatmap(inputs):
    zone_rows, requests = inputs
    want = brute_force(zone_rows, reports.demand_heatmap)
    assert_same_rows(ops.request_heatmap(zone_rows, requests).collect(), want)


def test_request_payment_counts(inputs):
    zone_rows, requests = inputs
    want = brute_force(zone_rows, reports.payment_counts)
    assert_same_rows(ops.request_payment_counts(zone_rows, requests).collect(), want)


def test_stored_requests_cover_every_request(spark):
    folder = table_dir("sf0.001")
    model = TripModel.from_tables(spark, folder)
    stored = load_requests(spark, folder)
    kpis = ops.request_kpis(model.zone_rows, stored)
    assert kpis.count() == stored.count()
    backwards = stored.filter(F.col("start_date") > F.col("end_date")).select("filter_id")
    empty = kpis.join(backwards, "filter_id").collect()
    assert all(r.total_trips == 0 and r.total_revenue is None for r in empty)


def test_request_zone_matches_flags_raw_spellings(spark, inputs):
    from tripmart.plans.model import TripModel

    model = TripModel.from_tables(spark, table_dir("sf0.001"))
    got = {
        (r.filter_id, r.position): (r.zone, r.matched, r.suggested_zone)
        for r in ops.request_zone_matches(inputs[1], model.staged_zones, model.zone_count).collect()
    }
    assert got[(4, 1)] == ("Central station plaza", True, "Central station plaza")
    assert got[(4, 2)] == ("Central station plaza", True, "Central station plaza")
    assert got[(5, 2)] == ("No such zone", False, None)
    assert got[(7, 1)] == ("CENTRAL STATION PLAZA", False, "Central station plaza")
    assert not any(fid in (1, 2, 3, 6, 8) for fid, _ in got)


def test_requests_over_no_trips(inputs):
    zone_rows, requests = inputs
    empty = zone_rows.filter(F.lit(False))
    kpis = ops.request_kpis(empty, requests).collect()
    assert sorted((r.filter_id, r.total_trips, r.total_revenue, r.avg_fare) for r in kpis) == [
        (fid, 0, None, None) for fid, *_ in REQUESTS
    ]
    for answer in (ops.request_top_zones, ops.request_heatmap, ops.request_payment_counts, ops.request_daily_trend):
        assert answer(empty, requests).count() == 0
