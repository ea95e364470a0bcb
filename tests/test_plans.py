"""Physical plans: broadcast joins, pushed filters, pruned scans, no Python."""

from __future__ import annotations

import pytest

from tests.conftest import table_dir
from tripmart.operators import reports as operators
from tripmart.plans import checks, model, reports, requests


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return table_dir("sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        reports.kpi_summary,
        reports.top_revenue_zones,
        reports.pickup_demand_heatmap,
        reports.filtered_kpis,
        reports.dropoff_zone_revenue,
        checks.zone_volume_drop,
    ],
)
def test_trips_are_never_shuffled_for_zone_joins_and_no_python_runs(spark, folder, query):
    text = plan(query(spark, folder))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan(reports.kpi_summary(spark, folder))
    assert "fare_amount" not in text and "tip_amount" not in text
    assert "ReadSchema" not in text or "total_amount" in text


def test_date_filter_reaches_the_parquet_scan(spark, folder):
    text = reports.filtered_kpis(spark, folder)._jdf.queryExecution().executedPlan().toString()
    explained = reports.filtered_kpis(spark, folder)
    formatted = explained._sc._jvm.PythonSQLUtils.explainString(explained._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-02-01T00:00)" in formatted
    assert "LessThan(tpep_pickup_datetime,2023-03-01T00:00)" in formatted
    assert "BroadcastHashJoin" in text


def test_orphan_check_scans_the_trips_once(spark, folder):
    formatted = checks.orphan_dropoff_zones(spark, folder)
    text = formatted._sc._jvm.PythonSQLUtils.explainString(formatted._jdf.queryExecution(), "formatted")
    assert text.count("yellow_trips_2023_02.parquet") == 1
    assert "LeftAnti" not in text


def test_dashboard_scans_the_fact_once_and_counts_nothing_without_trips(spark, folder):
    rows = model.TripModel.from_tables(spark, folder).zone_rows
    view = operators.dashboard(rows)
    text = view._sc._jvm.PythonSQLUtils.explainString(view._jdf.queryExecution(), "formatted")
    assert text.count("yellow_trips_2023_02.parquet") == 1
    assert [tuple(r) for r in operators.dashboard(rows.limit(0)).collect()] == [("kpis", None, None, None, None, 0, None, None)]


def test_requests_read_the_cube_not_the_trips(spark, folder):
    text = plan(requests.request_heatmap(spark, folder))
    assert "yellow_trips" not in text
    assert "BroadcastHashJoin" in text


def test_scale_settings(spark):
    from tripmart.session import SCALE_SETTINGS, apply_scale_settings

    before = {k: spark.conf.get(k, None) for k in [*SCALE_SETTINGS, "spark.sql.shuffle.partitions"]}
    try:
        apply_scale_settings(spark, shuffle_partitions=64)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
