"""File-arrival streams: restarts, a replayed batch, drifted files, late trips."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, table_dir
from tests.test_sources import _BASE, drifted, write_file
from tripmart.jobs.ingest import read_raw_table
from tripmart.operators import monitors, staging
from tripmart.plans.model import TripModel, monthly_trip_files, table_path
from tripmart.sources import read_zone_table, union_trip_files
from tripmart.streaming import file_stream


def land(source, landing):
    os.makedirs(landing, exist_ok=True)
    name = os.path.basename(source)
    shutil.copyfile(source, os.path.join(landing, "." + name))
    os.replace(os.path.join(landing, "." + name), os.path.join(landing, name))


def forget_last_commit(ckpt):
    """Leave the checkpoint as if the query died while it wrote its last batch; returns that batch."""
    last = max((n for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    return last


def test_raw_stream_restarts_without_loss_or_duplicates(spark, tmp_path):
    sources = tmp_path / "sources"
    sources.mkdir()
    jan = write_file(sources / "jan.parquet", _BASE)
    feb = write_file(sources / "feb.parquet", drifted(_BASE))
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    land(jan, landing)
    file_stream.stream_raw_trips(spark, landing, sink, ckpt).awaitTermination()
    land(feb, landing)
    file_stream.stream_raw_trips(spark, landing, sink, ckpt).awaitTermination()
    file_stream.stream_raw_trips(spark, landing, sink, ckpt).awaitTermination()
    got = read_raw_table(spark, sink)
    want = union_trip_files(spark, {"jan": jan, "feb": feb})
    assert_same_rows(got.collect(), want.collect())


def test_replayed_batch_replaces_its_own_output(spark, tmp_path):
    folder = table_dir("sf0.001")
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    staged_sink, quarantine = str(tmp_path / "staged"), str(tmp_path / "quarantine")
    for path in monthly_trip_files(folder).values():
        land(path, landing)
    file_stream.stream_quarantine(spark, landing, staged_sink, quarantine, ckpt).awaitTermination()
    forget_last_commit(ckpt)
    file_stream.stream_quarantine(spark, landing, staged_sink, quarantine, ckpt).awaitTermination()
    model = TripModel.from_tables(spark, folder)
    assert_same_rows(file_stream.read_staged(spark, staged_sink).collect(), model.staged.collect())
    assert_same_rows(
        file_stream.read_quarantine(spark, quarantine).collect(), staging.rejected_trips(model.raw).collect()
    )


def test_daily_and_hourly_streams_match_batch(spark, tmp_path):
    folder = table_dir("sf0.001")
    zones = read_zone_table(spark, table_path(folder, "taxi_zones"))
    landing = str(tmp_path / "landing")
    daily_state, hourly_state = str(tmp_path / "daily"), str(tmp_path / "hourly")
    for path in monthly_trip_files(folder).values():
        land(path, landing)
        file_stream.stream_daily_stats(spark, landing, zones, daily_state, str(tmp_path / "c1")).awaitTermination()
        file_stream.stream_hourly_zone_pickups(spark, landing, hourly_state, str(tmp_path / "c2")).awaitTermination()
    model = TripModel.from_tables(spark, folder)
    assert_same_rows(file_stream.daily_stats_table(spark, daily_state).collect(), model.daily.collect())
    hour = F.make_timestamp_ntz(
        F.year("pickup_datetime"), F.month("pickup_datetime"), F.dayofmonth("pickup_datetime"),
        F.hour("pickup_datetime"), F.lit(0), F.lit(0),
    )
    want = model.staged.groupBy(hour.alias("w"), "pickup_location_id").count()
    assert_same_rows(file_stream.hourly_zone_pickups_table(spark, hourly_state).collect(), want.collect())


def test_hourly_stream_replay_keeps_totals(spark, tmp_path):
    folder = table_dir("sf0.001")
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "hourly"), str(tmp_path / "ckpt")
    for path in monthly_trip_files(folder).values():
        land(path, landing)
    file_stream.stream_hourly_zone_pickups(spark, landing, sink, ckpt).awaitTermination()
    first = file_stream.hourly_zone_pickups_table(spark, sink).collect()
    forget_last_commit(ckpt)
    file_stream.stream_hourly_zone_pickups(spark, landing, sink, ckpt).awaitTermination()
    assert_same_rows(file_stream.hourly_zone_pickups_table(spark, sink).collect(), first)
    assert sum(r.trips for r in first) == TripModel.from_tables(spark, folder).staged.count()


def test_aggregates_survive_a_stop_between_removing_old_files_and_adding_new_ones(spark, tmp_path):
    folder = table_dir("sf0.001")
    zones = read_zone_table(spark, table_path(folder, "taxi_zones"))
    landing, daily, hourly = (str(tmp_path / x) for x in ("landing", "daily", "hourly"))
    c1, c2 = str(tmp_path / "c1"), str(tmp_path / "c2")
    for hour, path in enumerate(monthly_trip_files(folder).values()):
        land(path, landing)
        # Distinct times, so that March is surely the last batch.
        os.utime(os.path.join(landing, os.path.basename(path)), (1_700_000_000 + 3600 * hour,) * 2)

    def run():
        file_stream.stream_daily_stats(spark, landing, zones, daily, c1).awaitTermination()
        file_stream.stream_hourly_zone_pickups(spark, landing, hourly, c2).awaitTermination()
        tables = file_stream.daily_stats_table(spark, daily), file_stream.hourly_zone_pickups_table(spark, hourly)
        return [t.collect() for t in tables]

    before = run()
    forget_last_commit(c1)
    shutil.rmtree(os.path.join(daily, "source_file=yellow_trips_2023_03"))
    shutil.rmtree(os.path.join(hourly, f"batch_id={forget_last_commit(c2)}"))
    for got, want in zip(run(), before):
        assert_same_rows(got, want)


def test_streams_before_any_file_arrives(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    raw_sink, staged, quarantine = str(tmp_path / "raw"), str(tmp_path / "staged"), str(tmp_path / "quarantine")
    file_stream.stream_raw_trips(spark, landing, raw_sink, str(tmp_path / "c1")).awaitTermination()
    file_stream.stream_quarantine(spark, landing, staged, quarantine, str(tmp_path / "c2")).awaitTermination()
    assert read_raw_table(spark, raw_sink).count() == 0
    assert file_stream.read_staged(spark, staged).count() == 0
    assert file_stream.read_quarantine(spark, quarantine).count() == 0
    assert file_stream.read_staged(spark, staged).columns[0] == "vendor_id"


def test_a_file_with_an_old_modification_time_still_arrives(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    hourly, hourly_ckpt = str(tmp_path / "hourly"), str(tmp_path / "hourly-ckpt")
    (tmp_path / "sources").mkdir()
    for name, days_old in (("newer", 0), ("older", 30)):
        land(write_file(tmp_path / "sources" / f"{name}.parquet", _BASE), landing)
        at = os.path.getmtime(os.path.join(landing, f"{name}.parquet")) - days_old * 86400
        os.utime(os.path.join(landing, f"{name}.parquet"), (at, at))
        file_stream.stream_raw_trips(spark, landing, sink, ckpt).awaitTermination()
        file_stream.stream_hourly_zone_pickups(spark, landing, hourly, hourly_ckpt).awaitTermination()
        if name == "newer":
            rows, trips = read_raw_table(spark, sink).count(), file_stream.hourly_zone_pickups_table(spark, hourly).agg({"trips": "sum"}).first()[0]
    assert read_raw_table(spark, sink).count() == 2 * rows > 0
    assert file_stream.hourly_zone_pickups_table(spark, hourly).agg({"trips": "sum"}).first()[0] == 2 * trips


def test_alerts_from_the_stream_survive_a_replayed_batch(spark, tmp_path):
    folder = table_dir("sf0.001")
    zones = read_zone_table(spark, table_path(folder, "taxi_zones"))
    landing, state, ckpt = (str(tmp_path / name) for name in ("landing", "state", "ckpt"))
    for path in monthly_trip_files(folder).values():
        land(path, landing)
    file_stream.stream_monitor_inputs(spark, landing, zones, state, ckpt).awaitTermination()
    forget_last_commit(ckpt)
    file_stream.stream_monitor_inputs(spark, landing, zones, state, ckpt).awaitTermination()
    want = monitors.alert_periods(monitors.daily_monitor_inputs(TripModel.from_tables(spark, folder).fact))
    assert_same_rows(file_stream.monitor_alerts_table(spark, state).collect(), want.collect())
