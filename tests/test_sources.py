"""Trip file validation, by-name union of drifted files, and the zone CSV seed."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from tripmart.schemas import RAW_TRIP_COLUMNS
from tripmart.sources import load_zone_seed, union_trip_files, validate_trip_files

# Made-up trip values for the files below.
_BASE = {
    "VendorID": pa.array([1, 2], pa.int64()),
    "tpep_pickup_datetime": pa.array([dt.datetime(2023, 1, 1, 10), dt.datetime(2023, 1, 2, 11)], pa.timestamp("us")),
    "tpep_dropoff_datetime": pa.array([dt.datetime(2023, 1, 1, 10, 30), dt.datetime(2023, 1, 2, 11, 5)], pa.timestamp("us")),
    "passenger_count": pa.array([1.0, None], pa.float64()),
    "trip_distance": pa.array([2.5, 1.0], pa.float64()),
    "RatecodeID": pa.array([1.0, 99.0], pa.float64()),
    "store_and_fwd_flag": pa.array(["N", None], pa.string()),
    "PULocationID": pa.array([140, 7], pa.int64()),
    "DOLocationID": pa.array([7, 266], pa.int64()),
    "payment_type": pa.array([1, 0], pa.int64()),
    "fare_amount": pa.array([10.0, 5.0], pa.float64()),
    "extra": pa.array([0.0, 0.0], pa.float64()),
    "mta_tax": pa.array([0.5, 0.5], pa.float64()),
    "tip_amount": pa.array([2.0, 0.0], pa.float64()),
    "tolls_amount": pa.array([0.0, 0.0], pa.float64()),
    "improvement_surcharge": pa.array([1.0, 1.0], pa.float64()),
    "total_amount": pa.array([16.0, 9.0], pa.float64()),
    "congestion_surcharge": pa.array([2.5, 2.5], pa.float64()),
    "airport_fee": pa.array([0.0, 1.75], pa.float64()),
}


def write_file(path, columns: dict) -> str:
    pq.write_table(pa.table(columns), str(path))
    return str(path)


def drifted(columns: dict) -> dict:
    """The February layout: int counts, int32 ids, Airport_fee, other order."""
    out = dict(columns)
    out["passenger_count"] = pa.array([1, None], pa.int64())
    out["RatecodeID"] = pa.array([1, 99], pa.int64())
    out["PULocationID"] = pa.array([140, 7], pa.int32())
    out["DOLocationID"] = pa.array([7, 266], pa.int32())
    out["Airport_fee"] = out.pop("airport_fee")
    return dict(reversed(list(out.items())))


def test_validation_reports_every_file(spark, tmp_path):
    good = write_file(tmp_path / "good.parquet", _BASE)
    renamed = write_file(tmp_path / "renamed.parquet", drifted(_BASE))
    missing = write_file(tmp_path / "missing.parquet", {k: v for k, v in _BASE.items() if k != "extra"})
    extra = write_file(tmp_path / "extra.parquet", {**_BASE, "ehail_fee": pa.array([None, None], pa.float64())})
    lower = {("vendorid" if k == "VendorID" else k): v for k, v in _BASE.items()}
    lowered = write_file(tmp_path / "lower.parquet", lower)
    files = {"good": good, "renamed": renamed, "missing": missing, "extra": extra, "lower": lowered}
    got = {r.file: (r.ok, r.missing, r.unexpected) for r in validate_trip_files(spark, files).collect()}
    assert got["good"] == (True, [], [])
    assert got["renamed"] == (True, [], [])
    assert got["missing"] == (False, ["extra"], [])
    assert got["extra"] == (False, [], ["ehail_fee"])
    assert got["lower"] == (False, ["VendorID"], ["vendorid"])


def test_union_aligns_drifted_files_by_name(spark, tmp_path):
    a = write_file(tmp_path / "a.parquet", _BASE)
    b = write_file(tmp_path / "b.parquet", drifted(_BASE))
    c = write_file(tmp_path / "c.parquet", _BASE)
    raw = union_trip_files(spark, {"a": a, "b": b, "c": c})
    assert tuple(raw.columns) == RAW_TRIP_COLUMNS
    assert raw.schema["passenger_count"].dataType.simpleString() == "double"
    assert raw.schema["PULocationID"].dataType.simpleString() == "bigint"
    rows = raw.select("PULocationID", "passenger_count", "RatecodeID", "airport_fee").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(140, 1.0, 1.0, 0.0), (7, None, 99.0, 1.75)] * 3, key=str
    )


def test_union_can_tag_rows_with_their_file(spark, tmp_path):
    a = write_file(tmp_path / "a.parquet", _BASE)
    b = write_file(tmp_path / "b.parquet", drifted(_BASE))
    tagged = union_trip_files(spark, {"jan": a, "feb": b}, source_column="source_file")
    counts = {r.source_file: r["count"] for r in tagged.groupBy("source_file").count().collect()}
    assert counts == {"jan": 2, "feb": 2}


def test_zone_seed_csv(spark, tmp_path):
    # A made-up lookup: CRLF line ends, quoted and unquoted text, N/A, an empty
    # field, blanks inside quotes, an apostrophe, a repeated row.
    text = (
        "LocationID,Borough,Zone,service_zone\r\n"
        '1,"Harlan",Harlan Field Airport,"Airport"\r\n'
        '2,"Marrow Hill"," RIVERSIDE YARDS ","Outer Zone"\r\n'
        '3,"Port Ivory",Fisher\'s Landing,"Core Zone"\r\n'
        '3,"Port Ivory",Fisher\'s Landing,"Core Zone"\r\n'
        '264,"Unknown",N/A,"N/A"\r\n'
        '151,"Marrow Hill",,"Outer Zone"\r\n'
        ',"none","a, b","none"\r\n'
    )
    path = tmp_path / "zones.csv"
    path.write_bytes(text.encode("utf-8"))
    rows = [tuple(r) for r in load_zone_seed(spark, str(path)).collect()]
    assert rows == [
        (1, "Harlan", "Harlan Field Airport", "Airport"),
        (2, "Marrow Hill", " RIVERSIDE YARDS ", "Outer Zone"),
        (3, "Port Ivory", "Fisher's Landing", "Core Zone"),
        (3, "Port Ivory", "Fisher's Landing", "Core Zone"),
        (264, "Unknown", "N/A", "N/A"),
        (151, "Marrow Hill", None, "Outer Zone"),
        (None, "none", "a, b", "none"),
    ]
