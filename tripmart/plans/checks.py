"""Named data-check and monitor queries over a folder of trip tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import forecast, monitors, quality, staging
from tripmart.plans.model import MODEL_SQL, ZONE_TABLE, TripModel, raw_trips, table_path
from tripmart.sources import read_zone_table

# Clock time the monitors measure staleness against.
MONITOR_AS_OF = dt.datetime(2023, 4, 3, 0, 0, 0)


def _model(spark: SparkSession, data_dir: str) -> TripModel:
    return TripModel.from_tables(spark, data_dir)


def missing_required_trip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips lacking a required time or zone id, one row per missing column."""
    return quality.missing_required_fields(staging.clean_trips(raw_trips(spark, data_dir)))


MISSING_REQUIRED_TRIP_FIELDS_SQL = MODEL_SQL + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS failed_column, pickup_datetime, dropoff_datetime, pickup_location_id,
       dropoff_location_id, trip_distance, total_amount FROM stg WHERE {c} IS NULL"""
    for c in quality.REQUIRED_TRIP_COLUMNS
)


def duplicate_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids listed more than once in the lookup."""
    return quality.duplicate_zone_ids(read_zone_table(spark, table_path(data_dir, ZONE_TABLE)))


DUPLICATE_ZONE_IDS_SQL = """SELECT CAST(LocationID AS INTEGER) AS location_id, count(*) AS occurrences
FROM taxi_zones WHERE LocationID IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def orphan_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropoff ids of the fact missing from the pickup-built zone dimension."""
    return quality.orphan_dropoffs(_model(spark, data_dir).fact)


ORPHAN_DROPOFF_ZONES_SQL = (
    MODEL_SQL
    + """SELECT dropoff_location_id, count(*) AS failing_rows FROM fact
WHERE dropoff_location_id IS NOT NULL
  AND dropoff_location_id NOT IN (SELECT location_id FROM dim WHERE location_id IS NOT NULL)
GROUP BY 1"""
)


def repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records found more than once across the monthly files."""
    return quality.repeated_rows(raw_trips(spark, data_dir))


REPEATED_TRIP_ROWS_SQL = MODEL_SQL + "SELECT *, count(*) AS copies FROM raw GROUP BY ALL HAVING count(*) > 1"


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from the latest pickup to the monitoring clock, with a verdict."""
    return monitors.freshness(_model(spark, data_dir).fact, MONITOR_AS_OF)


DATA_FRESHNESS_SQL = (
    MODEL_SQL
    + """, l AS (SELECT max(pickup_datetime) AS latest FROM fact)
SELECT latest,
       CAST(floor((epoch_us(TIMESTAMP '2023-04-03 00:00:00') - epoch_us(latest)) / 86400000000.0) AS BIGINT)
         AS lag_days,
       CASE WHEN latest IS NULL THEN 'no_data'
            WHEN floor((epoch_us(TIMESTAMP '2023-04-03 00:00:00') - epoch_us(latest)) / 86400000000.0) > 1
            THEN 'alert' ELSE 'ok' END AS status
FROM l"""
)


def invalid_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a zero or negative fare, with a verdict."""
    return monitors.invalid_fares(_model(spark, data_dir).fact)


INVALID_FARE_COUNT_SQL = (
    MODEL_SQL
    + """SELECT count(*) AS total_rows, CAST(sum(CASE WHEN fare_amount <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_fare,
       CASE WHEN sum(CASE WHEN fare_amount <= 0 THEN 1 ELSE 0 END) > 0 THEN 'alert' ELSE 'ok' END AS status
FROM fact"""
)


def trip_volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest date's trips against the mean of up to six earlier dates."""
    return monitors.volume_drop(_model(spark, data_dir).fact)


_VOLUME_VERDICT_SQL = """SELECT {key}latest_date, latest_trips, historical_avg,
       CASE WHEN n < 2 THEN NULL WHEN historical_avg > 0 THEN latest_trips / historical_avg ELSE 1.0 END AS ratio,
       CASE WHEN n = 0 THEN 'no_data' WHEN n < 2 THEN 'insufficient_history'
            WHEN (CASE WHEN historical_avg > 0 THEN latest_trips / historical_avg ELSE 1.0 END) < 0.8 THEN 'alert'
            ELSE 'ok' END AS status
FROM a"""

TRIP_VOLUME_DROP_SQL = (
    MODEL_SQL
    + """, d AS (SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips FROM fact GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY trip_date DESC) AS rn FROM d),
a AS (SELECT max(trip_date) FILTER (WHERE rn = 1) AS latest_date,
             max(trips) FILTER (WHERE rn = 1) AS latest_trips,
             avg(trips) FILTER (WHERE rn BETWEEN 2 AND 7) AS historical_avg,
             count(*) FILTER (WHERE rn <= 7) AS n FROM r)
"""
    + _VOLUME_VERDICT_SQL.format(key="")
)


def zone_volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume-drop monitor run for every pickup zone id."""
    return monitors.zone_volume_drop(_model(spark, data_dir).fact)


ZONE_VOLUME_DROP_SQL = (
    MODEL_SQL
    + """, d AS (SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips
           FROM fact WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_location_id ORDER BY trip_date DESC) AS rn FROM d),
a AS (SELECT pickup_location_id,
             max(trip_date) FILTER (WHERE rn = 1) AS latest_date,
             max(trips) FILTER (WHERE rn = 1) AS latest_trips,
             avg(trips) FILTER (WHERE rn BETWEEN 2 AND 7) AS historical_avg,
             count(*) FILTER (WHERE rn <= 7) AS n FROM r GROUP BY 1)
"""
    + _VOLUME_VERDICT_SQL.format(key="pickup_location_id, ")
)


def trailing_distance_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's mean distance against the mean of the 30 previous dates with trips."""
    return monitors.distance_baseline(_model(spark, data_dir).daily)


BASELINE_SQL = (
    MODEL_SQL
    + """, b AS (
  SELECT trip_date, avg_distance,
         avg(avg_distance) OVER (ORDER BY trip_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS avg_30_day_distance
  FROM daily),
c AS (SELECT *, avg_distance / nullif(avg_30_day_distance, 0) - 1 AS distance_ratio_change FROM b)
"""
)
TRAILING_DISTANCE_BASELINE_SQL = BASELINE_SQL + "SELECT * FROM c"


def zone_distance_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance anomaly check run for every pickup zone id."""
    return monitors.zone_distance_anomaly(_model(spark, data_dir).fact)


ZONE_DISTANCE_ANOMALY_SQL = (
    MODEL_SQL
    + """, d AS (SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS trip_date,
                  avg(trip_distance) AS avg_distance
           FROM fact WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, avg(avg_distance) OVER (PARTITION BY pickup_location_id ORDER BY trip_date
                 ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS avg_30_day_distance,
             row_number() OVER (PARTITION BY pickup_location_id ORDER BY trip_date DESC) AS rn FROM d)
SELECT pickup_location_id, trip_date, avg_distance, avg_30_day_distance,
       avg_distance / nullif(avg_30_day_distance, 0) - 1 AS distance_ratio_change
FROM b WHERE rn = 1 AND abs(avg_distance / nullif(avg_30_day_distance, 0) - 1) > 0.2"""
)


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected trips per date from the same weekday of the four preceding
    weeks with trips; dates below 70% of the forecast are flagged ``low``."""
    return forecast.volume_forecast(forecast.daily_counts(_model(spark, data_dir).fact))


DAILY_VOLUME_FORECAST_SQL = (
    MODEL_SQL
    + """, d AS (SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS actual_trips FROM fact GROUP BY 1),
w AS (SELECT trip_date, dayofweek(trip_date) + 1 AS weekday, actual_trips,
             avg(actual_trips) OVER h AS expected_trips, stddev_samp(actual_trips) OVER h AS expected_stddev,
             count(actual_trips) OVER h AS history_dates
      FROM d WINDOW h AS (PARTITION BY dayofweek(trip_date) ORDER BY trip_date
                          ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN expected_trips > 0 THEN actual_trips / expected_trips END AS ratio,
       CASE WHEN history_dates < 2 THEN 'insufficient_history'
            WHEN actual_trips / expected_trips < 0.7 THEN 'low' ELSE 'ok' END AS status
FROM w"""
)
