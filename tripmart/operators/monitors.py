"""Monitors: freshness, invalid fares, volume drops and distance anomalies.

Every verdict is an expression over an aggregate: the trips are scanned once
into per-date (or per zone and date) rows, and windows run over those rows,
which the time span bounds. Statuses are ``ok``, ``alert``, ``no_data`` or
``insufficient_history``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import ntz_literal, trip_date, whole_days_between



def daily_monitor_inputs(fact: DataFrame, *keys: str) -> DataFrame:
    """Per pickup date, and ``keys`` if any: ``trips, revenue, latest_pickup, invalid_fares``.

    The one aggregate every monitor and the daily summary read. It has one
    row per date, so a monitoring run scans the fact once and can persist
    this small table for all of its checks.
    """
    return fact.groupBy(trip_date("pickup_datetime").alias("trip_date"), *keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.max("pickup_datetime").alias("latest_pickup"),
        F.count_if(F.col("fare_amount") <= 0).alias("invalid_fares"),
    )


def freshness_from_daily(days: DataFrame, as_of: dt.datetime | str, max_lag_days: int = 1) -> DataFrame:
    """:func:`freshness` over :func:`daily_monitor_inputs` rows."""
    latest = F.max("latest_pickup")
    lag = whole_days_between(latest, ntz_literal(as_of))
    return days.agg(latest.alias("latest"), lag.alias("lag_days")).select(
        "latest",
        "lag_days",
        F.when(F.col("latest").isNull(), "no_data")
        .when(F.col("lag_days") > max_lag_days, "alert")
        .otherwise("ok")
        .alias("status"),
    )


def freshness(fact: DataFrame, as_of: dt.datetime | str, max_lag_days: int = 1) -> DataFrame:
    """``latest, lag_days, status``: the newest pickup and the whole days from it
    to ``as_of`` (rounded down, negative for a future pickup). Alerts when
    the lag is above ``max_lag_days``; an empty fact gives ``no_data``."""
    return freshness_from_daily(daily_monitor_inputs(fact), as_of, max_lag_days)


def invalid_fares_from_daily(days: DataFrame) -> DataFrame:
    """:func:`invalid_fares` over :func:`daily_monitor_inputs` rows."""
    return days.agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("total_rows"),
        F.sum("invalid_fares").cast("long").alias("invalid_fare"),
    ).select(
        "total_rows",
        "invalid_fare",
        F.when(F.col("invalid_fare") > 0, "alert").otherwise("ok").alias("status"),
    )


def invalid_fares(fact: DataFrame) -> DataFrame:
    """``total_rows, invalid_fare, status``: rows with ``fare_amount <= 0``.

    NULL fares do not count; the count is NULL on an empty fact. Any invalid
    fare alerts.
    """
    return invalid_fares_from_daily(daily_monitor_inputs(fact))


def _volume_verdict(latest_trips: Column, historical: Column, dates: Column, threshold: float) -> tuple[Column, Column]:
    ratio = (
        F.when(dates < 2, F.lit(None).cast("double"))
        .when(historical > 0, latest_trips / historical)
        .otherwise(F.lit(1.0))
    )
    status = (
        F.when(dates == 0, "no_data")
        .when(dates < 2, "insufficient_history")
        .when(ratio < threshold, "alert")
        .otherwise("ok")
    )
    return ratio, status


def volume_drop_from_daily(days: DataFrame, days_back: int = 7, threshold: float = 0.8) -> DataFrame:
    """:func:`volume_drop` over :func:`daily_monitor_inputs` rows."""
    recent = days.orderBy(F.col("trip_date").desc()).limit(days_back)
    agg = recent.agg(
        F.max("trip_date").alias("latest_date"),
        F.max_by("trips", "trip_date").alias("latest_trips"),
        F.sum("trips").alias("all_trips"),
        F.count(F.lit(1)).alias("dates"),
    )
    historical = F.when(
        F.col("dates") > 1, (F.col("all_trips") - F.col("latest_trips")) / (F.col("dates") - 1)
    ).cast("double")
    with_hist = agg.withColumn("historical_avg", historical)
    ratio, status = _volume_verdict(F.col("latest_trips"), F.col("historical_avg"), F.col("dates"), threshold)
    return with_hist.select(
        "latest_date", "latest_trips", "historical_avg", ratio.alias("ratio"), status.alias("status")
    )


def volume_drop(fact: DataFrame, days: int = 7, threshold: float = 0.8) -> DataFrame:
    """``latest_date, latest_trips, historical_avg, ratio, status``.

    Among the ``days`` latest dates with trips, the latest count over the mean
    of the others. The top dates come from a top-k over the per-date counts,
    so nothing but ``days`` rows reaches the final aggregate.
    """
    return volume_drop_from_daily(daily_monitor_inputs(fact), days, threshold)


def latest_day_from_daily(days: DataFrame) -> DataFrame:
    """``tanggal, total_trip, total_revenue, avg_fare`` of the latest date."""
    return (
        days.orderBy(F.col("trip_date").desc())
        .limit(1)
        .select(
            F.col("trip_date").alias("tanggal"),
            F.col("trips").alias("total_trip"),
            F.col("revenue").alias("total_revenue"),
            (F.col("revenue") / F.col("trips")).alias("avg_fare"),
        )
    )


def zone_volume_drop(fact: DataFrame, days: int = 7, threshold: float = 0.8) -> DataFrame:
    """:func:`volume_drop` for every non-NULL pickup zone id separately.

    Per-(id, date) counts, then a window per id over its dates; each window
    partition holds one zone's dates, bounded by the time span.
    """
    counts = (
        fact.filter(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", trip_date("pickup_datetime").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    newest_first = Window.partitionBy("pickup_location_id").orderBy(F.col("trip_date").desc())
    recent = counts.withColumn("rank", F.row_number().over(newest_first)).filter(F.col("rank") <= days)
    agg = recent.groupBy("pickup_location_id").agg(
        F.max("trip_date").alias("latest_date"),
        F.max_by("trips", "trip_date").alias("latest_trips"),
        F.sum("trips").alias("all_trips"),
        F.count(F.lit(1)).alias("dates"),
    )
    historical = F.when(
        F.col("dates") > 1, (F.col("all_trips") - F.col("latest_trips")) / (F.col("dates") - 1)
    ).cast("double")
    with_hist = agg.withColumn("historical_avg", historical)
    ratio, status = _volume_verdict(F.col("latest_trips"), F.col("historical_avg"), F.col("dates"), threshold)
    return with_hist.select(
        "pickup_location_id",
        "latest_date",
        "latest_trips",
        "historical_avg",
        ratio.alias("ratio"),
        status.alias("status"),
    )


def trailing_average(daily: DataFrame, column: str, rows: int = 30, partition: tuple[str, ...] = (), order: str = "trip_date") -> Column:
    """Unweighted mean of ``column`` over up to ``rows`` preceding rows (not
    calendar days), current row excluded; NULL on the first row."""
    window = Window.partitionBy(*partition).orderBy(order).rowsBetween(-rows, -1)
    return F.avg(column).over(window)


def relative_change(value: Column, baseline: Column) -> Column:
    """``value / baseline - 1``; NULL when the baseline is 0 or NULL."""
    return value / F.nullif(baseline, F.lit(0.0)) - 1


def distance_baseline(daily: DataFrame, rows: int = 30) -> DataFrame:
    """Per daily row: ``trip_date, avg_distance, avg_30_day_distance,
    distance_ratio_change``. The window spans the whole daily table, one row
    per date, so its single partition is bounded by the time span."""
    with_base = daily.select(
        "trip_date", "avg_distance", trailing_average(daily, "avg_distance", rows).alias("avg_30_day_distance")
    )
    return with_base.withColumn(
        "distance_ratio_change", relative_change(F.col("avg_distance"), F.col("avg_30_day_distance"))
    )


def latest_date_rows(df: DataFrame, date_col: str = "trip_date") -> DataFrame:
    """Rows of ``df`` at its maximum date (all of them when the date repeats).

    The maximum is a one-row aggregate joined back on the date: a broadcast
    of one row, no window over the whole input.
    """
    latest = df.agg(F.max(date_col).alias("latest_date"))
    return df.join(F.broadcast(latest), F.col(date_col) == F.col("latest_date"), "left_semi")


def distance_anomaly(daily: DataFrame, rows: int = 30, threshold: float = 0.2) -> DataFrame:
    """The latest date's baseline row, only if ``|change| > threshold``."""
    base = distance_baseline(daily, rows)
    latest = Window.orderBy(F.col("trip_date").desc())
    return (
        base.withColumn("newest", F.row_number().over(latest))
        .filter((F.col("newest") == 1) & (F.abs(F.col("distance_ratio_change")) > threshold))
        .drop("newest")
    )


def zone_distance_anomaly(fact: DataFrame, rows: int = 30, threshold: float = 0.2) -> DataFrame:
    """:func:`distance_anomaly` for every non-NULL pickup zone id separately."""
    daily = (
        fact.filter(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", trip_date("pickup_datetime").alias("trip_date"))
        .agg(F.avg("trip_distance").alias("avg_distance"))
    )
    key = ("pickup_location_id",)
    base = daily.withColumn("avg_30_day_distance", trailing_average(daily, "avg_distance", rows, key))
    base = base.withColumn(
        "distance_ratio_change", relative_change(F.col("avg_distance"), F.col("avg_30_day_distance"))
    )
    newest = Window.partitionBy(*key).orderBy(F.col("trip_date").desc())
    return (
        base.withColumn("newest", F.row_number().over(newest))
        .filter((F.col("newest") == 1) & (F.abs(F.col("distance_ratio_change")) > threshold))
        .select("pickup_location_id", "trip_date", "avg_distance", "avg_30_day_distance", "distance_ratio_change")
    )


def alerts_from_daily(
    days: DataFrame,
    as_of: dt.datetime | str,
    max_lag_days: int = 1,
    days_back: int = 7,
    threshold: float = 0.8,
) -> DataFrame:
    """``check, observed, threshold, message`` for each firing monitor.

    Freshness fires when the lag is above ``max_lag_days``, invalid fares when
    any exist, volume drop when the ratio is below ``threshold``. One monitor
    firing does not stop the others.
    """
    fresh = freshness_from_daily(days, as_of, max_lag_days).filter(F.col("status") == "alert").select(
        F.lit("freshness").alias("check"),
        F.col("lag_days").cast("double").alias("observed"),
        F.lit(float(max_lag_days)).alias("threshold"),
        F.format_string("latest pickup %s is %d days old", F.col("latest").cast("string"), F.col("lag_days")).alias(
            "message"
        ),
    )
    fares = invalid_fares_from_daily(days).filter(F.col("status") == "alert").select(
        F.lit("invalid_fares").alias("check"),
        F.col("invalid_fare").cast("double").alias("observed"),
        F.lit(0.0).alias("threshold"),
        F.format_string("%d of %d trips have a zero or negative fare", F.col("invalid_fare"), F.col("total_rows")).alias(
            "message"
        ),
    )
    volume = volume_drop_from_daily(days, days_back, threshold).filter(F.col("status") == "alert").select(
        F.lit("volume_drop").alias("check"),
        F.col("ratio").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
        F.format_string(
            "%d trips on %s, %.2f of the mean of the previous dates",
            F.col("latest_trips"),
            F.col("latest_date").cast("string"),
            F.col("ratio"),
        ).alias("message"),
    )
    return fresh.unionByName(fares).unionByName(volume)


def alerts(fact: DataFrame, as_of: dt.datetime | str, **kwargs) -> DataFrame:
    """:func:`alerts_from_daily` straight from the fact."""
    return alerts_from_daily(daily_monitor_inputs(fact), as_of, **kwargs)


def alert_periods(days: DataFrame, max_lag_days: int = 1, days_back: int = 7, threshold: float = 0.8) -> DataFrame:
    """When each monitor started and stopped firing: ``check, opened_on, closed_on``.

    ``days`` are :func:`daily_monitor_inputs` rows; a date may have several, one
    per file that brought trips of it. Every date from the first to the last is
    judged as :func:`alerts_from_daily` would at the midnight after it, from the
    trips picked up until then. ``closed_on`` is the first date without the
    alert, NULL while it still fires on the last date. Windows run over one row
    per date.
    """
    dates = days.groupBy("trip_date").agg(
        F.sum("trips").alias("trips"),
        F.max("latest_pickup").alias("latest_pickup"),
        F.sum("invalid_fares").alias("invalid_fares"),
    )
    by_date = Window.orderBy("trip_date")
    recent = by_date.rowsBetween(1 - days_back, 0)
    others = F.count("*").over(recent) - 1
    historical = F.when(others > 0, (F.sum("trips").over(recent) - F.col("trips")) / others)
    known = dates.select(
        "trip_date",
        "latest_pickup",
        (F.sum("invalid_fares").over(by_date.rowsBetween(Window.unboundedPreceding, 0)) > 0).alias("invalid_fares"),
        (_volume_verdict(F.col("trips"), historical, others + 1, threshold)[1] == "alert").alias("volume_drop"),
        F.date_sub(F.lead("trip_date").over(by_date), 1).alias("until"),
    )
    # What was known on a date with trips holds until the next such date.
    day = F.explode(F.sequence("trip_date", F.coalesce("until", "trip_date"))).alias("day")
    known = known.select("latest_pickup", "invalid_fares", "volume_drop", F.col("until").isNull().alias("newest"), day)
    midnight = F.date_add("day", 1).cast("timestamp_ntz")
    known = known.withColumn("freshness", whole_days_between("latest_pickup", midnight) > max_lag_days)
    checks = F.array(*(F.when(F.col(c), F.lit(c)) for c in ("freshness", "invalid_fares", "volume_drop")))
    firing = known.select("day", "newest", F.explode(checks).alias("check")).where("check IS NOT NULL")
    # Dates in a row keep their distance from their number among the check's dates.
    number = F.row_number().over(Window.partitionBy("check").orderBy("day"))
    return (
        firing.withColumn("series", F.date_sub("day", number))
        .groupBy("check", "series")
        .agg(
            F.min("day").alias("opened_on"),
            F.when(~F.bool_or("newest"), F.date_add(F.max("day"), 1)).alias("closed_on"),
        )
        .drop("series")
    )
