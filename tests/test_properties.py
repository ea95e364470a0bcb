"""Properties: reports agree with each other, and results do not depend on the
session time zone or on the number of shuffle partitions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, table_dir
from tripmart.functions import minutes_crossed, sentence_case
from tripmart.operators import quality, reports
from tripmart.plans import checks
from tripmart.plans import reports as plan_reports
from tripmart.plans.model import TripModel


@pytest.fixture(scope="module")
def model(spark):
    return TripModel.from_tables(spark, table_dir("sf0.001"))


def test_report_counts_add_up(model):
    total = model.fact.count()
    slice_total = model.zone_rows.count()
    assert reports.daily_metrics(model.fact).agg(F.sum("total_trips")).first()[0] == total
    assert reports.payment_counts(model.fact).agg(F.sum("total_trips")).first()[0] == total
    assert reports.hourly_speed_profile(model.fact).agg(F.sum("total_trips")).first()[0] == total
    assert reports.zone_revenue(model.zone_rows).agg(F.sum("total_trips")).first()[0] == slice_total
    assert reports.demand_heatmap(model.zone_rows).agg(F.sum("total_trips")).first()[0] == slice_total
    matrix = reports.demand_matrix(model.zone_rows)
    hours = sum(F.col(f"hour_{h:02d}") for h in range(24))
    by_zone = {r.pickup_zone: r.n for r in matrix.select("pickup_zone", hours.alias("n")).collect()}
    assert by_zone == {r.pickup_zone: r.total_trips for r in reports.zone_revenue(model.zone_rows).collect()}


def test_unfiltered_dashboard_view_equals_static_reports(model):
    from tripmart.operators import filters

    lo, hi = reports.date_bounds(model.fact).first()
    kpis = filters.filtered_kpis(model.zone_rows, lo, hi, None).first()
    assert kpis.total_trips == model.zone_rows.count()
    assert_same_rows(
        filters.filtered_heatmap(model.zone_rows, lo, hi, None).collect(),
        reports.demand_heatmap(model.zone_rows).collect(),
    )


QUERIES = [
    plan_reports.build_daily_stats,
    plan_reports.pickup_demand_heatmap,
    plan_reports.hourly_speed_profile,
    plan_reports.filtered_kpis,
    checks.data_freshness,
    checks.zone_volume_drop,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_results_ignore_time_zone_and_partitioning(spark, query):
    folder = table_dir("sf0.001")
    base = query(spark, folder).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = query(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(other, base)


def _sentence(text):
    if text is None:
        return None
    t = text.strip(" ")
    return t[:1].upper() + t[1:].lower()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aBc 'É-/ÿz", max_size=12)), min_size=1, max_size=20))
def test_sentence_case_matches_its_definition(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "z string")
    assert [r[0] for r in df.select(sentence_case("z")).collect()] == [_sentence(n) for n in names]


def _minutes(a, b):
    def floor(t):
        return t.replace(second=0, microsecond=0)

    return int((floor(b) - floor(a)).total_seconds() // 60)


stamps = st.datetimes(min_value=dt.datetime(2008, 1, 1), max_value=dt.datetime(2024, 12, 31))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=1, max_size=20))
def test_minutes_crossed_matches_wall_clock_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(minutes_crossed("a", "b")).collect()]
    assert got == [_minutes(a, b) for a, b in pairs]


def test_repeated_rows_are_those_a_counter_finds(model):
    counts = Counter(tuple(row) for row in model.raw.collect())
    found = {tuple(row)[:-1]: row.copies for row in quality.repeated_rows(model.raw).collect()}
    assert found and found == {row: n for row, n in counts.items() if n > 1}



def test_hourly_windows_ignore_time_zone(spark, model):
    from tripmart.streaming.file_stream import hourly_zone_counts

    base = hourly_zone_counts(model.raw).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = hourly_zone_counts(model.raw).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, base)
    assert all(r.window_start.minute == 0 and r.window_start.second == 0 for r in base)
