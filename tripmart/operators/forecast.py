"""Daily trip volume forecast and shortfall flags.

Trip volume follows the day of week, so each date's expected count is learnt
from the same weekday in the preceding weeks that have trips: the mean and
spread of up to ``weeks`` earlier counts of that weekday. A date whose count
falls below ``threshold`` times the forecast is flagged ``low``; a date with
fewer than ``min_history`` earlier same-weekday dates gets
``insufficient_history``. The model runs on the per-date counts (one row per
date), partitioned by weekday, so every window partition is bounded by the
time span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import minutes_crossed, ntz_literal, trip_date
from tripmart.session import bounded_broadcast, ensure_checkpoint_dir


def daily_counts(fact: DataFrame) -> DataFrame:
    """``trip_date, actual_trips`` for every date with trips."""
    return fact.groupBy(trip_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("actual_trips")
    )


def volume_forecast(
    counts: DataFrame,
    weeks: int = 4,
    threshold: float = 0.7,
    min_history: int = 2,
) -> DataFrame:
    """``trip_date, weekday, actual_trips, expected_trips, expected_stddev,
    history_dates, ratio, status`` for every date of ``counts``."""
    weekday = F.dayofweek("trip_date")
    history = Window.partitionBy("weekday").orderBy("trip_date").rowsBetween(-weeks, -1)
    with_history = counts.withColumn("weekday", weekday).select(
        "trip_date",
        "weekday",
        "actual_trips",
        F.avg("actual_trips").over(history).alias("expected_trips"),
        F.stddev_samp("actual_trips").over(history).alias("expected_stddev"),
        F.count("actual_trips").over(history).alias("history_dates"),
    )
    ratio = F.when(F.col("expected_trips") > 0, F.col("actual_trips") / F.col("expected_trips"))
    status = (
        F.when(F.col("history_dates") < min_history, "insufficient_history")
        .when(ratio < threshold, "low")
        .otherwise("ok")
    )
    return with_history.withColumn("ratio", ratio).withColumn("status", status)


def zone_demand_forecast(staged: DataFrame, start: dt.datetime, hours: int = 336, weeks: int = 8) -> DataFrame:
    """Expected pickups per zone id and hour from ``start`` on, next to the actual ones.

    The forecast is the mean over the ``weeks`` weeks before ``start`` of the
    same zone, weekday and hour; weeks without such a pickup count as 0. Every
    zone id with a trip before ``start`` gets ``hours`` rows. Gives
    ``pickup_location_id, forecast_hour, actual_trips, forecast_trips``.
    """
    epoch = dt.datetime(1970, 1, 1)
    first = int((start - epoch).total_seconds()) // 3600
    hour = F.unix_date(trip_date("pickup_datetime")).cast("long") * 24 + F.hour("pickup_datetime")
    ensure_checkpoint_dir(staged.sparkSession)
    demand = (
        staged.where("pickup_location_id IS NOT NULL")
        .groupBy("pickup_location_id", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .checkpoint()
    )
    history = demand.where(F.col("hour") < first)
    slot = F.pmod("hour", F.lit(7 * 24))
    oldest = history.agg(F.min("hour")).first()[0]
    if oldest is not None:
        # A short history is averaged over the weeks that it covers.
        weeks = min(weeks, -(-(first - oldest) // (7 * 24)))
    usual = (
        history.where(F.col("hour") >= first - weeks * 7 * 24)
        .groupBy("pickup_location_id", slot.alias("slot"))
        .agg((F.sum("trips") / weeks).alias("usual"))
    )
    ahead = F.explode(F.sequence(F.lit(first), F.lit(first + hours - 1))).alias("hour")
    grid = history.select("pickup_location_id").distinct().select("pickup_location_id", ahead)
    return (
        grid.withColumn("slot", slot)
        .join(usual, ["pickup_location_id", "slot"], "left")
        .join(demand, ["pickup_location_id", "hour"], "left")
        .select(
            "pickup_location_id",
            F.timestamp_add("HOUR", F.col("hour").cast("int"), ntz_literal(epoch)).alias("forecast_hour"),
            F.coalesce("trips", F.lit(0)).cast("long").alias("actual_trips"),
            F.coalesce("usual", F.lit(0.0)).alias("forecast_trips"),
        )
    )


def trip_minutes(staged: DataFrame, start: dt.datetime, min_trips: int = 20) -> DataFrame:
    """Expected minutes of every trip picked up from ``start`` on, learned from trips that ended before it.

    Gives ``pickup_datetime, pickup_location_id, dropoff_location_id,
    trip_distance, actual_min, expected_min``. A trip takes its planned distance
    times the usual minutes per mile of earlier trips of about that length: in
    the same hour of day and between the same zones if there are ``min_trips`` of
    them, else in the same hour, else at any time. Lengths that hardly occurred
    take the median minutes of all trips, and 0 if there is no history.

    Each of the small tables of usual paces is joined by broadcast behind a
    count of its rows.
    """
    trips = staged.withColumns(
        {
            "actual_min": minutes_crossed("pickup_datetime", "dropoff_datetime"),
            "hour": F.hour("pickup_datetime"),
            # Lengths in one step differ by at most a fifth.
            "length_step": F.floor(F.log2("trip_distance") * 4),
        }
    )
    history = trips.where(F.col("dropoff_datetime") < ntz_literal(start))
    pace = F.col("actual_min") / F.col("trip_distance")
    levels = [["hour", "length_step", "pickup_location_id", "dropoff_location_id"], ["hour", "length_step"], ["length_step"]]
    ahead = trips.where(F.col("pickup_datetime") >= ntz_literal(start))
    for i, keys in enumerate(levels):
        usual = history.groupBy(*keys).agg(F.median(pace).alias(f"pace_{i}"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_trips)
        ahead = ahead.join(bounded_broadcast(usual.drop("n")), keys, "left")
    overall = history.agg(F.median("actual_min")).first()[0]
    expected = F.coalesce(*(F.col(f"pace_{i}") for i in range(len(levels)))) * F.col("trip_distance")
    return ahead.select(
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "trip_distance",
        "actual_min",
        F.coalesce(expected, F.lit(float(overall or 0))).alias("expected_min"),
    )
