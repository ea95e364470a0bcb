"""Writing jobs: ingest modes, resumable ingest, upserts, mart rebuilds, monitoring."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, table_dir
from tests.test_sources import _BASE, drifted, write_file
from tripmart.jobs import daily, ingest, marts, monitoring
from tripmart.operators import enrich, reports, staging
from tripmart.plans.model import TripModel, monthly_trip_files, table_path
from tripmart.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, ZONE_SEED_SCHEMA
from tripmart.sources import conform_to_raw, read_trip_file, read_zone_table


@pytest.fixture()
def files(tmp_path):
    return {
        "jan": write_file(tmp_path / "jan.parquet", _BASE),
        "feb": write_file(tmp_path / "feb.parquet", drifted(_BASE)),
    }


def test_ingest_reports_counts_and_refuses_an_existing_table(spark, tmp_path, files):
    target = str(tmp_path / "raw")
    report = ingest.ingest(spark, files, target)
    assert [tuple(r) for r in report.collect()] == [("jan", 1, 2, 2), ("feb", 2, 2, 4)]
    assert ingest.read_raw_table(spark, target).count() == 4
    with pytest.raises(AnalysisException):
        ingest.ingest(spark, files, target)
    again = ingest.ingest(spark, files, target, mode="append")
    assert [r.cumulative_rows for r in again.collect()] == [6, 8]
    assert ingest.read_raw_table(spark, target).count() == 8
    ingest.ingest(spark, files, target, mode="overwrite")
    assert ingest.read_raw_table(spark, target).count() == 4


def test_invalid_file_loads_nothing(spark, tmp_path, files):
    bad = write_file(tmp_path / "bad.parquet", {k: v for k, v in _BASE.items() if k != "total_amount"})
    target = tmp_path / "raw"
    with pytest.raises(ingest.InvalidTripFiles, match="total_amount"):
        ingest.ingest(spark, {**files, "bad": bad}, str(target))
    assert not target.exists()


def test_incremental_load_counts_after_each_file(spark, tmp_path, files):
    target = str(tmp_path / "raw")
    report = ingest.load_incrementally(spark, files, target)
    assert [tuple(r) for r in report.collect()] == [("jan", 1, 2, 2), ("feb", 2, 2, 4)]
    with pytest.raises(AnalysisException):
        ingest.load_incrementally(spark, files, target)


def test_resumable_ingest_survives_a_failed_write(spark, tmp_path, files):
    target = str(tmp_path / "raw")
    broken = tmp_path / "mar.parquet"
    broken.write_bytes(b"not a parquet file")  # made-up corrupt delivery
    with pytest.raises(Exception):
        ingest.resumable_ingest(spark, {**files, "mar": str(broken)}, target)
    assert ingest.committed_files(spark, target) == {"jan", "feb"}
    assert ingest.read_raw_table(spark, target).count() == 4
    write_file(broken, _BASE)
    table = ingest.resumable_ingest(spark, {**files, "mar": str(broken)}, target)
    assert table.count() == 6
    before = sorted(glob.glob(os.path.join(target, "source_file=*", "*.parquet")))
    ingest.resumable_ingest(spark, {**files, "mar": str(broken)}, target)
    assert sorted(glob.glob(os.path.join(target, "source_file=*", "*.parquet"))) == before


def test_rewriting_a_half_loaded_file_keeps_one_copy(spark, tmp_path, files):
    target = str(tmp_path / "raw")
    ingest.resumable_ingest(spark, {"jan": files["jan"]}, target)
    ingest.write_file_partition(spark, "feb", files["feb"], target)
    assert ingest.resumable_ingest(spark, files, target).count() == 4


def _facts(spark, folder):
    zones = staging.clean_zones(read_zone_table(spark, table_path(folder, "taxi_zones")))
    out = {}
    for name, path in monthly_trip_files(folder).items():
        out[name] = enrich.enrich_trips(staging.clean_trips(conform_to_raw(read_trip_file(spark, path))), zones)
    return out


def test_upsert_merges_late_trips_and_is_idempotent(spark, tmp_path):
    folder = table_dir("sf0.001")
    facts = _facts(spark, folder)
    names = list(facts)
    target = str(tmp_path / "daily")
    daily.build_partials({n: facts[n] for n in names[:2]}, target)
    def files():
        return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(target, "source_file=*", "*.parquet"))}

    before = files()
    daily.merge_file(spark, facts[names[2]], names[2], target)
    first = daily.daily_stats(daily.read_partials(spark, target)).collect()
    daily.merge_file(spark, facts[names[2]], names[2], target)
    second = daily.daily_stats(daily.read_partials(spark, target)).collect()
    assert_same_rows(first, second)
    assert_same_rows(first, reports.daily_metrics(TripModel.from_tables(spark, folder).fact).collect())
    assert before and before.items() < files().items()


def test_a_corrected_file_leaves_nothing_of_its_earlier_version(spark, tmp_path):
    facts = _facts(spark, table_dir("sf0.001"))
    a, b, _ = facts
    target = str(tmp_path / "daily")
    daily.build_partials({a: facts[a], b: facts[b]}, target)
    daily.merge_file(spark, facts[b].filter(F.lit(False)), b, target)
    left = daily.daily_stats(daily.read_partials(spark, target)).collect()
    assert_same_rows(left, reports.daily_metrics(facts[a]).collect())


def test_marts_rebuild_gives_the_same_tables(spark, tmp_path):
    model = TripModel.from_tables(spark, table_dir("sf0.001"))
    warehouse = str(tmp_path / "warehouse")
    first = marts.build_marts(spark, model.raw, model.zones, warehouse).collect()
    fact1 = marts.read_fact(spark, f"{warehouse}/fct_trips").collect()
    second = marts.build_marts(spark, model.raw, model.zones, warehouse).collect()
    fact2 = marts.read_fact(spark, f"{warehouse}/fct_trips").collect()
    assert_same_rows(first, second)
    assert_same_rows(fact1, fact2)
    assert len(first) == 13


def test_checks_count_trips_without_reading_them_again(spark, tmp_path):
    # Made-up trips: two to a zone without pickups, one without a dropoff zone, one from a zone listed twice.
    trips = [(1, 2), (1, 2), (1, None), (3, 1), (None, 3)]
    raw = conform_to_raw(spark.createDataFrame([{**dict.fromkeys(RAW_TRIP_COLUMNS), "PULocationID": a, "DOLocationID": b} for a, b in trips], RAW_TRIP_SCHEMA))
    start, stop = (F.lit(f"2023-01-02 10:{m}:00").cast("timestamp_ntz") for m in (10, 20))
    raw = raw.withColumns({"tpep_pickup_datetime": start, "tpep_dropoff_datetime": stop, "trip_distance": F.lit(1.0), "total_amount": F.lit(5.0)})
    zones = spark.createDataFrame([(1, "A", "One", "x"), (3, "A", "Three", "x"), (3, "A", "Third", "x")], ZONE_SEED_SCHEMA)
    checks = marts.build_marts(spark, raw, zones, str(tmp_path / "warehouse"))
    got = {(r.model, r.column, r.check): r.failures for r in checks.collect()}
    assert got["fct_trips", "dropoff_location_id", "relationships"] == 2
    assert got["stg_taxi_trips", "dropoff_location_id", "not_null"] == 1
    assert got["dim_zones", "location_id", "unique"] == 1
    assert got["int_trips_enhanced", "avg_speed_mph", "not_null"] == 0
    assert not any("fct_trips" in path for path in checks.inputFiles())


def test_monitoring_writes_summary_and_fails_on_empty_fact(spark, tmp_path):
    model = TripModel.from_tables(spark, table_dir("sf0.001"))
    summary = str(tmp_path / "summary")
    alerts = monitoring.monitor(spark, model.fact, dt.datetime(2023, 4, 3), summary)
    checks = {r.check for r in alerts.collect()}
    assert checks <= {"freshness", "invalid_fares", "volume_drop"}
    header = open(glob.glob(os.path.join(summary, "*.csv"))[0]).readline().strip()
    assert header == "tanggal,total_trip,total_revenue,avg_fare"
    with pytest.raises(monitoring.EmptyFact):
        monitoring.monitor(spark, model.fact.filter(F.lit(False)), dt.datetime(2023, 4, 3), str(tmp_path / "s2"))


def test_reports_over_written_marts_prune_dates(spark, tmp_path):
    from tripmart.operators import filters
    from tripmart.plans.model import MartModel

    model = TripModel.from_tables(spark, table_dir("sf0.01"))
    warehouse = str(tmp_path / "warehouse")
    marts.build_marts(spark, model.raw, model.zones, warehouse)
    mart = MartModel.from_warehouse(spark, warehouse)
    zones = ["Central station plaza", "Riverside yards", "Fisher's landing"]
    for report in (filters.filtered_kpis, filters.filtered_top_zones, filters.filtered_heatmap):
        got = report(mart.zone_rows, "2023-02-01", "2023-02-28", zones)
        want = report(model.zone_rows, "2023-02-01", "2023-02-28", zones)
        assert_same_rows(got.collect(), want.collect())
    sliced = filters.filtered_kpis(mart.zone_rows, "2023-02-01", "2023-02-28", None)
    text = sliced._sc._jvm.PythonSQLUtils.explainString(sliced._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    assert_same_rows(mart.daily.collect(), model.daily.collect())


def test_rebuild_replaces_every_date_even_with_dynamic_overwrite(spark, tmp_path):
    model = TripModel.from_tables(spark, table_dir("sf0.001"))
    warehouse = str(tmp_path / "warehouse")
    marts.build_marts(spark, model.raw, model.zones, warehouse)
    later = model.raw.filter(F.col("tpep_pickup_datetime") >= F.lit("2023-02-01").cast("timestamp_ntz"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        marts.build_marts(spark, later, model.zones, warehouse)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    dates = marts.read_fact(spark, f"{warehouse}/fct_trips").agg(F.min(F.to_date("pickup_datetime"))).first()[0]
    assert dates >= dt.date(2023, 2, 1)
