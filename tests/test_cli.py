"""The command line: a report, a mart build with failing checks, monitoring."""

from __future__ import annotations

import glob
import os

from tests.conftest import table_dir
from tripmart.__main__ import main, named_query
from tripmart.plans import reports


def test_named_query_lookup():
    assert named_query("kpi_summary") is reports.kpi_summary


def test_report_marts_and_monitor(spark, tmp_path, capsys):
    folder = table_dir("sf0.001")
    assert main(["report", "kpi_summary", "--data", folder]) == 0
    assert "total_trips" in capsys.readouterr().out
    out = str(tmp_path / "kpis")
    assert main(["report", "kpi_summary", "--data", folder, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
    warehouse = str(tmp_path / "warehouse")
    # The tables hold dropoff-only zones, so the relationship check fails.
    assert main(["marts", "--data", folder, "--warehouse", warehouse]) == 1
    assert "relationships" in capsys.readouterr().out
    summary = str(tmp_path / "summary")
    assert main(["monitor", "--warehouse", warehouse, "--as-of", "2023-04-03 00:00:00", "--summary", summary]) == 0
    assert glob.glob(os.path.join(summary, "*.csv"))


def test_ingest_command(spark, tmp_path, capsys):
    import pytest
    from pyspark.errors import AnalysisException

    from tripmart.jobs.ingest import read_raw_table

    folder = table_dir("sf0.001")
    target = str(tmp_path / "raw")
    assert main(["ingest", "--data", folder, "--target", target]) == 0
    assert "cumulative_rows" in capsys.readouterr().out
    rows = read_raw_table(spark, target).count()
    with pytest.raises(AnalysisException):
        main(["ingest", "--data", folder, "--target", target])
    assert main(["ingest", "--data", folder, "--target", target, "--mode", "overwrite"]) == 0
    assert read_raw_table(spark, target).count() == rows


def test_any_month_reaches_the_marts_through_the_raw_table(spark, tmp_path, capsys):
    from tests.test_sources import _BASE, drifted, write_file
    from tripmart.jobs.marts import read_fact

    folder = tmp_path / "files"
    folder.mkdir()
    write_file(folder / "yellow_trips_2023_01.parquet", _BASE)
    write_file(folder / "yellow_trips_2023_04.parquet", drifted(_BASE))
    write_file(folder / "green_trips_2023_01.parquet", {"other": _BASE["extra"]})
    seed = tmp_path / "zones.csv"
    seed.write_text('"LocationID","Borough","Zone","service_zone"\r\n140,"East"," HARBOUR gate",N/A\r\n', newline="")
    raw, marts = str(tmp_path / "raw"), str(tmp_path / "warehouse")
    assert main(["ingest", "--data", str(folder), "--target", raw]) == 0
    assert main(["marts", "--raw", raw, "--zones", str(seed), "--warehouse", marts]) == 1
    zones = [r.pickup_zone for r in read_fact(spark, f"{marts}/fct_trips").collect()]
    assert sorted(zones, key=str) == ["Harbour gate", "Harbour gate", None, None]
    capsys.readouterr()
    assert main(["dashboard", "--warehouse", marts]) == 0
    assert "Harbour gate" in capsys.readouterr().out
    output = str(tmp_path / "view")
    chosen = ["--start", "2023-01-01", "--end", "2023-01-01", "--zone", "Harbour gate"]
    assert main(["dashboard", "--warehouse", marts, *chosen, "--output", output]) == 0
    view = spark.read.parquet(output)
    assert {r.pickup_zone for r in view.where("report = 'heatmap'").collect()} == {"Harbour gate"}
    assert view.where("report = 'daily_trend' AND trip_date != '2023-01-01'").isEmpty()


def test_queries_open_only_the_tables_they_need(spark, tmp_path):
    import shutil

    for name in ("taxi_zones", "yellow_trips_2023_01", "yellow_trips_2023_02", "yellow_trips_2023_03"):
        target = tmp_path / ("zones" if name == "taxi_zones" else "trips")
        target.mkdir(exist_ok=True)
        shutil.copy(os.path.join(table_dir("sf0.001"), f"{name}.parquet"), target)
    assert reports.stage_zones(spark, str(tmp_path / "zones")).count() > 0
    assert reports.stage_trips(spark, str(tmp_path / "trips")).count() > 0
