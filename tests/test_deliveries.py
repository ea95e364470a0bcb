"""Corrected deliveries, refunds and archives of small files. Faulty files and refunds are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, table_dir
from tripmart.jobs import archive, deliveries, ingest
from tripmart.operators import refunds
from tripmart.plans.model import TripModel, monthly_trip_files, raw_zones
from tripmart.schemas import RAW_TRIP_SCHEMA


class Stopped(RuntimeError):
    """A run that ends in the middle of its work."""


def stop_after(monkeypatch, module, name, calls):
    """Let ``module.name`` work ``calls`` times and stop the run after the last."""
    own, left = getattr(module, name), [calls]

    def wrapped(*args, **kwargs):
        result = own(*args, **kwargs)
        left[0] -= 1
        if not left[0]:
            raise Stopped(name)
        return result

    monkeypatch.setattr(module, name, wrapped)


def test_a_corrected_file_replaces_the_faulty_one_wherever_a_run_stops(spark, tmp_path, monkeypatch):
    folder, warehouse = table_dir("sf0.001"), str(tmp_path / "warehouse")
    files, zones = monthly_trip_files(folder), raw_zones(spark, folder)
    name = "yellow_trips_2023_02"
    faulty = spark.read.parquet(files[name]).where("VendorID = 1")
    early = faulty.withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime") - F.expr("INTERVAL 28 DAYS"))
    early.write.parquet(str(tmp_path / "faulty"))
    first = files | {name: str(tmp_path / "faulty")}
    assert deliveries.daily_stats(spark, warehouse).count() == 0
    assert deliveries.deliver(spark, first, zones, warehouse) == list(files)
    before = deliveries.daily_stats(spark, warehouse).collect()
    for calls in (1, 2, 3):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_after(patch, deliveries.marts, "write_table", calls)
            deliveries.deliver(spark, {name: files[name]}, zones, warehouse)
        assert_same_rows(deliveries.daily_stats(spark, warehouse).collect(), before)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_after(patch, deliveries, "publish", 1)
        deliveries.deliver(spark, {name: files[name]}, zones, warehouse)
    # That run had published its tables; starting again, or delivering the same rows once more, changes nothing.
    assert deliveries.deliver(spark, files, zones, warehouse) == []
    model = TripModel.from_tables(spark, folder)
    assert_same_rows(deliveries.daily_stats(spark, warehouse).collect(), model.daily.collect())
    assert deliveries.raw_trips(spark, warehouse).exceptAll(model.raw).isEmpty()
    assert deliveries.raw_trips(spark, warehouse).count() == model.raw.count()
    assert deliveries.trip_fact(spark, warehouse).exceptAll(model.fact).isEmpty()
    assert deliveries.trip_fact(spark, warehouse).count() == model.fact.count()


def test_only_a_repeated_delivery_is_read_for_its_checksum(spark, tmp_path, monkeypatch):
    folder, warehouse, read = table_dir("sf0.001"), str(tmp_path / "warehouse"), []
    own = deliveries.checksum
    monkeypatch.setattr(deliveries, "checksum", lambda raw: read.append(own(raw)) or read[-1])
    files, zones = monthly_trip_files(folder), raw_zones(spark, folder)
    spark.read.parquet(files["yellow_trips_2023_01"]).limit(0).write.parquet(str(tmp_path / "empty"))
    files = {"january": files["yellow_trips_2023_01"], "empty": str(tmp_path / "empty")}
    assert deliveries.deliver(spark, files, zones, warehouse) == list(files) and not read
    number, versions = deliveries.published(spark, warehouse)
    assert deliveries.deliver(spark, files, zones, warehouse) == []
    assert read == [versions[name][1] for name in files] and read[1] == "0-0"
    # A warehouse whose manifest still has the checksum in the version's name.
    deliveries.publish(spark, warehouse, number + 1, {name: (f"1-{mark}", None) for name, (_, mark) in versions.items()})
    assert deliveries.deliver(spark, files, zones, warehouse) == []


def test_each_refund_cancels_one_equal_charge(spark):
    def trip(total, minute=0, vendor=1, place=5, distance=1.0):
        start = dt.datetime(2023, 2, 1, 10, minute)
        values = {"VendorID": vendor, "tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=9)}
        values |= {"PULocationID": place, "DOLocationID": 7, "trip_distance": distance, "total_amount": total}
        return tuple(values.get(c) for c in RAW_TRIP_SCHEMA.fieldNames())

    rows = [trip(10.1), trip(10.1), trip(-10.1)]  # two charges, one refund: one stays
    rows += [trip(20.0, 1, place=None), trip(-20.0, 1, place=None), trip(-20.0, 1, place=None)]  # one refund too many
    rows += [trip(30.0, 2), trip(-30.0, 3), trip(-30.01, 2), trip(-30.0, 2, vendor=2)]  # none fits
    rows += [trip(40.0, 4, distance=0.0), trip(-40.0, 4)]  # not a valid trip
    got = refunds.daily_net_revenue(spark.createDataFrame(rows, RAW_TRIP_SCHEMA)).collect()
    assert_same_rows(got, [(dt.date(2023, 2, 1), 4, 2, 70.2, 40.1)])
    assert refunds.daily_net_revenue(spark.createDataFrame([], RAW_TRIP_SCHEMA)).count() == 0


def test_an_archive_loads_whole_or_not_at_all(spark, tmp_path):
    folder = tmp_path / "archive"
    os.makedirs(folder)
    want = {}
    for name, path in monthly_trip_files(table_dir("sf0.001")).items():
        trips = pq.read_table(path)
        for i in range(0, len(trips), 40):
            pq.write_table(trips.slice(i, 40), folder / f"{name}_{i}.parquet")
            want[f"{name}_{i}"] = len(trips.slice(i, 40))
    pq.write_table(trips.slice(0, 0), folder / "without_rows.parquet")
    report = archive.load_archive(spark, str(folder), str(tmp_path / "raw"))
    assert {r.file: r.rows for r in report.collect()} == want | {"without_rows": 0}
    model = TripModel.from_tables(spark, table_dir("sf0.001"))
    loaded = ingest.read_raw_table(spark, str(tmp_path / "raw"))
    assert loaded.count() == model.raw.count() and loaded.exceptAll(model.raw).isEmpty()

    pq.write_table(trips.rename_columns([*trips.column_names[:-1], "tip"]), folder / "odd.parquet")
    pq.write_table(trips.drop_columns(["extra"]), folder / "few.parquet")
    with pytest.raises(ingest.InvalidTripFiles, match="few, odd$"):
        archive.load_archive(spark, str(folder), str(tmp_path / "other"))
    assert not os.path.exists(tmp_path / "other")
