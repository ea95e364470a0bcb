"""Column expressions on hand-made rows, including session time zones with DST."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripmart.functions import (
    minutes_crossed,
    payment_label,
    pickup_hour,
    round_cents,
    sentence_case,
    speed_mph,
    to_int_half_even,
    whole_days_between,
)


def test_sentence_case(spark):
    rows = [("JFK Airport",), (" CORONA ",), ("Prince's Bay",), ("N/A",), (None,), ("",), ("  Église Square",)]
    df = spark.createDataFrame(rows, "z string")
    got = [r[0] for r in df.select(sentence_case("z")).collect()]
    assert got == ["Jfk airport", "Corona", "Prince's bay", "N/a", None, "", "Église square"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_minutes_crossed_counts_boundaries(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [
            (dt.datetime(2023, 1, 1, 10, 0, 59), dt.datetime(2023, 1, 1, 10, 1, 1), 1),
            (dt.datetime(2023, 1, 2, 11, 0, 1), dt.datetime(2023, 1, 2, 11, 0, 59), 0),
            (dt.datetime(2023, 1, 2, 23, 50, 0), dt.datetime(2023, 1, 3, 0, 20, 0), 30),
            # A span inside the daylight-saving gap of New York: still 20 wall-clock minutes.
            (dt.datetime(2023, 3, 12, 1, 50, 30), dt.datetime(2023, 3, 12, 2, 10, 10), 20),
        ]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want long")
        got = df.select(minutes_crossed("a", "b").alias("m"), "want").collect()
        assert [r.m for r in got] == [r.want for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_speed_mph(spark):
    df = spark.createDataFrame([(5.0, 30), (1.0, 1), (0.5, 0), (0.0, 10), (None, 5)], "d double, m long")
    got = [r[0] for r in df.select(speed_mph("d", "m")).collect()]
    assert got[:2] == [10.0, 60.0]
    assert math.isinf(got[2]) and got[2] > 0
    assert got[3] is None and got[4] is None
    nulls = [r[0] for r in df.select(speed_mph("d", "m", on_zero="null")).collect()]
    assert nulls[2] is None


def test_round_cents_rounds_the_double_times_100(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (0.125,), (-0.125,), (None,)], "x double")
    assert [r[0] for r in df.select(round_cents("x")).collect()] == [1.0, 0.28, 0.13, -0.13, None]


def test_to_int_half_even(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (2.7,), (None,)], "x double")
    assert [r[0] for r in df.select(to_int_half_even("x", True)).collect()] == [2, 2, 3, None]


def test_payment_label(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (0,), (None,)], "p int")
    assert [r[0] for r in df.select(payment_label("p")).collect()] == [
        "Credit Card",
        "Cash",
        "No Charge",
        "Dispute",
        "Unknown",
        "Other",
        "Other",
    ]


def test_pickup_hour_is_bigint(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 23, 59, 59),)], "t timestamp_ntz")
    out = df.select(pickup_hour("t").alias("h"))
    assert out.schema["h"].dataType.simpleString() == "bigint"
    assert out.first().h == 23


def test_whole_days_between_floors(spark):
    as_of = dt.datetime(2023, 1, 7, 8, 0, 0)
    rows = [
        (dt.datetime(2023, 1, 5, 8, 0, 1), 1),  # 47 h 59 min 59 s
        (dt.datetime(2023, 1, 5, 8, 0, 0), 2),
        (dt.datetime(2023, 1, 9, 10, 0, 0), -3),
        (dt.datetime(2023, 1, 7, 8, 0, 0), 0),
    ]
    df = spark.createDataFrame(rows, "latest timestamp_ntz, want long")
    got = df.select(
        whole_days_between(F.col("latest"), F.lit("2023-01-07 08:00:00").cast("timestamp_ntz")).alias("d"), "want"
    ).collect()
    assert [r.d for r in got] == [r.want for r in got]
    assert as_of.hour == 8
