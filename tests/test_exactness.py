"""Ties between equal revenues, and day counts across a clock change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.functions.columns import whole_days_between
from tripmart.operators.reports import top_zones


def test_equal_revenues_are_ordered_by_name(spark):
    rows = [("Zebra", 0.1), ("Zebra", 0.2), ("Alpha", 0.3)]
    top = top_zones(spark.createDataFrame(rows, "pickup_zone string, total_amount double")).collect()
    assert [r.pickup_zone for r in top] == ["Alpha", "Zebra"]


def test_days_ignore_the_session_time_zone(spark):
    rows = [(dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2023, 3, 14, 2, 45))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
            assert df.select(whole_days_between(F.col("a"), F.col("b"))).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
