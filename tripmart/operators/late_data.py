"""Late data: trips whose pickup month differs from the month of their file."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip_date


def late_trip_counts(trips: DataFrame, file_months: Mapping[str, dt.date], source: str = "source_file") -> DataFrame:
    """Per file and pickup month: ``file, pickup_month, trips, late``.

    ``trips`` are raw trips tagged with their file name in ``source``;
    ``file_months`` gives each file's month (its first day). ``late`` is true
    when the pickup month is before the file's month and NULL when the pickup
    is NULL. No cleaning applies.
    """
    months = F.create_map(*[x for name, month in file_months.items() for x in (F.lit(name), F.lit(month))])
    counts = trips.groupBy(
        F.col(source).alias("file"),
        F.trunc(trip_date("tpep_pickup_datetime"), "month").alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    return counts.withColumn("late", F.col("pickup_month") < months[F.col("file")])
