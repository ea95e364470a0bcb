"""Every named query with DuckDB SQL against DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, duck_for, table_dir
from tripmart.plans import checks, jobs, reports, requests

MODULES = (reports, checks, jobs, requests)


def _pairs():
    for module in MODULES:
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and not name.startswith("_") and name != "MODEL_SQL":
                query = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(query):
                    yield pytest.param(query, getattr(module, name), id=query.__name__)


FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = table_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize("query,sql", list(_pairs()))
def test_query_matches_duckdb_sql(spark, folder, duck, query, sql):
    result = query(spark, folder)
    expected = duck.execute(sql).fetchall()
    assert_same_rows(result.collect(), expected)


def test_sorted_reports_keep_their_order(spark, duck, folder):
    for query, sql in [
        (reports.daily_revenue_trend, reports.DAILY_REVENUE_TREND_SQL),
        (reports.pickup_demand_heatmap, reports.PICKUP_DEMAND_HEATMAP_SQL),
        (reports.payment_method_counts, reports.PAYMENT_METHOD_COUNTS_SQL),
        (reports.top_revenue_zones, reports.TOP_REVENUE_ZONES_SQL),
        (reports.pickup_zone_options, reports.PICKUP_ZONE_OPTIONS_SQL),
        (reports.filtered_zone_options, reports.FILTERED_ZONE_OPTIONS_SQL),
        (reports.recent_daily_counts, reports.RECENT_DAILY_COUNTS_SQL),
    ]:
        assert_same_rows(query(spark, folder).collect(), duck.execute(sql).fetchall(), ordered=True)
