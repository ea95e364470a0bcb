"""Named queries that load, build or monitor: each writes below a fresh run
folder in the shared checkpoint folder and returns its report or table."""

from __future__ import annotations

import datetime as dt
import re
import warnings

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs import daily as daily_job
from tripmart.jobs import ingest as ingest_job
from tripmart.jobs import marts as marts_job
from tripmart.jobs import monitoring as monitoring_job
from tripmart.operators import late_data, reports, staging
from tripmart.operators.enrich import enrich_trips
from tripmart.operators.requests import all_reports
from tripmart.plans.checks import BASELINE_SQL, MONITOR_AS_OF
from tripmart.plans.model import (
    MODEL_SQL,
    MONTHLY_TRIP_TABLES,
    PAYMENT_LABEL_SQL,
    MartModel,
    TripModel,
    load_requests,
    monthly_trip_files,
    table_path,
)
from tripmart.session import new_run_dir
from tripmart.sources import read_trip_file, read_zone_table
from tripmart.sources import union_trip_files as union_files
from tripmart.sources import validate_trip_files as validate_files
from tripmart.sources.trip_files import conform_to_raw

# Candidate files of the column check: the monthly yellow files and a green
# file of another fleet that a careless run could pick up.
CANDIDATE_TRIP_TABLES: tuple[str, ...] = MONTHLY_TRIP_TABLES + ("green_trips_2023_01",)


def file_month(name: str) -> dt.date:
    """First day of the month a ``..._YYYY_MM`` file name stands for."""
    match = re.search(r"(\d{4})_(\d{2})$", name)
    if not match:
        raise ValueError(f"no month in file name {name!r}")
    return dt.date(int(match.group(1)), int(match.group(2)), 1)


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column check of every candidate trip file, with missing and unexpected names."""
    files = {name: table_path(data_dir, name) for name in CANDIDATE_TRIP_TABLES}
    return validate_files(spark, files)


def union_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly files as one bag of raw trips aligned by column name."""
    return union_files(spark, monthly_trip_files(data_dir))


UNION_TRIP_FILES_SQL = MODEL_SQL + "SELECT * FROM raw"


def late_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file and pickup month: trips, and whether they arrived late."""
    files = monthly_trip_files(data_dir)
    trips = union_files(spark, files, source_column="source_file")
    return late_data.late_trip_counts(trips, {name: file_month(name) for name in files})


LATE_TRIP_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS file, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trips,
       CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) < DATE '{file_month(t).isoformat()}' AS late
FROM {t} GROUP BY 2"""
    for t in MONTHLY_TRIP_TABLES
)


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw trips per monthly file and reason."""
    files = monthly_trip_files(data_dir)
    return staging.rejection_counts(union_files(spark, files, source_column="source_file"))


REJECTION_REASON_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS file, reason, count(*) AS rejected_rows FROM (
  SELECT CASE
    WHEN trip_distance IS NULL OR total_amount IS NULL
         OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_value'
    WHEN trip_distance <= 0 THEN 'distance'
    WHEN total_amount <= 0 THEN 'total'
    WHEN tpep_pickup_datetime >= tpep_dropoff_datetime THEN 'time_order' END AS reason
  FROM {t}) WHERE reason IS NOT NULL GROUP BY reason"""
    for t in MONTHLY_TRIP_TABLES
)


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the monthly files, load them into a new raw table, report the load."""
    return ingest_job.ingest(spark, monthly_trip_files(data_dir), f"{new_run_dir(spark, 'ingest')}/raw_trips")


def load_trips_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw table from the first file, append the others, count after each."""
    target = f"{new_run_dir(spark, 'incremental')}/raw_trips"
    return ingest_job.load_incrementally(spark, monthly_trip_files(data_dir), target)


_LOAD_REPORT_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS file, {i} AS load_order, (SELECT count(*) FROM {t}) AS rows"
    for i, t in enumerate(MONTHLY_TRIP_TABLES, start=1)
)
INGEST_TRIP_FILES_SQL = f"""WITH r AS ({_LOAD_REPORT_ROWS})
SELECT file, CAST(load_order AS INTEGER) AS load_order, rows,
       sum(rows) OVER (ORDER BY load_order) AS cumulative_rows FROM r"""
LOAD_TRIPS_INCREMENTALLY_SQL = INGEST_TRIP_FILES_SQL


def build_trip_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fact, dimension and daily tables to a new warehouse; run the checks."""
    model = TripModel.from_tables(spark, data_dir)
    return marts_job.build_marts(spark, model.raw, model.zones, new_run_dir(spark, "marts"))


BUILD_TRIP_MARTS_SQL = (
    MODEL_SQL
    + """SELECT 'stg_taxi_zones' AS model, 'location_id' AS "column", 'not_null' AS "check",
       (SELECT count(*) FROM zones WHERE location_id IS NULL) AS failures
UNION ALL SELECT 'stg_taxi_zones', 'zone_name', 'not_null', (SELECT count(*) FROM zones WHERE zone_name IS NULL)
UNION ALL SELECT 'stg_taxi_zones', 'location_id', 'unique',
       (SELECT count(*) FROM (SELECT location_id FROM zones WHERE location_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_taxi_trips', 'pickup_datetime', 'not_null', (SELECT count(*) FROM stg WHERE pickup_datetime IS NULL)
UNION ALL SELECT 'stg_taxi_trips', 'dropoff_datetime', 'not_null', (SELECT count(*) FROM stg WHERE dropoff_datetime IS NULL)
UNION ALL SELECT 'stg_taxi_trips', 'pickup_location_id', 'not_null',
       (SELECT count(*) FROM stg WHERE pickup_location_id IS NULL)
UNION ALL SELECT 'stg_taxi_trips', 'dropoff_location_id', 'not_null',
       (SELECT count(*) FROM stg WHERE dropoff_location_id IS NULL)
UNION ALL SELECT 'int_trips_enhanced', 'avg_speed_mph', 'not_null', (SELECT count(*) FROM fact WHERE avg_speed_mph IS NULL)
UNION ALL SELECT 'fct_trips', 'dropoff_location_id', 'relationships',
       (SELECT count(*) FROM fact WHERE dropoff_location_id IS NOT NULL
          AND dropoff_location_id NOT IN (SELECT location_id FROM dim WHERE location_id IS NOT NULL))
UNION ALL SELECT 'dim_zones', 'location_id', 'unique',
       (SELECT count(*) FROM (SELECT location_id FROM dim WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'agg_daily_stats', 'trip_date', 'not_null', (SELECT count(*) FROM daily WHERE trip_date IS NULL)
UNION ALL SELECT 'agg_daily_stats', 'total_trips', 'not_null', (SELECT count(*) FROM daily WHERE total_trips IS NULL)
UNION ALL SELECT 'agg_daily_stats', 'avg_fare', 'not_null', (SELECT count(*) FROM daily WHERE avg_fare IS NULL)"""
)
BUILD_TRIP_MARTS_SQL = f"SELECT *, failures = 0 AS passed FROM ({BUILD_TRIP_MARTS_SQL})"


def run_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, then monitor the written fact as of 2023-04-03 00:00.

    Writes the latest-day summary CSV below the run folder and returns the
    fired alerts.
    """
    model = TripModel.from_tables(spark, data_dir)
    run = new_run_dir(spark, "monitoring")
    marts_job.build_marts(spark, model.raw, model.zones, run)
    fact = marts_job.read_fact(spark, f"{run}/fct_trips")
    return monitoring_job.monitor(spark, fact, MONITOR_AS_OF, f"{run}/daily_summary")


def distance_anomaly_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest date's distance anomaly (if any) as the anomaly table;
    the check passes when the returned table is empty, and warns otherwise."""
    model = TripModel.from_tables(spark, data_dir)
    target = f"{new_run_dir(spark, 'anomaly')}/daily_anomaly_check"
    written, passed = marts_job.write_distance_anomaly(spark, model.daily, target)
    if not passed:
        warnings.warn("the latest date's mean trip distance is an anomaly", stacklevel=2)
    return written


DISTANCE_ANOMALY_CHECK_SQL = (
    BASELINE_SQL
    + """SELECT * FROM c WHERE trip_date = (SELECT max(trip_date) FROM c)
  AND abs(distance_ratio_change) > 0.2"""
)


def upsert_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily statistics from the January and February files, then merge
    the March file, rewriting only the dates its trips (late ones included)
    touch. Returns the daily statistics after the merge."""
    files = monthly_trip_files(data_dir)
    zones = staging.clean_zones(read_zone_table(spark, table_path(data_dir, "taxi_zones")))

    def fact_of(path: str) -> DataFrame:
        return enrich_trips(staging.clean_trips(conform_to_raw(read_trip_file(spark, path))), zones)

    names = list(files)
    target = f"{new_run_dir(spark, 'daily')}/daily_partials"
    daily_job.build_partials({n: fact_of(files[n]) for n in names[:-1]}, target)
    daily_job.merge_file(spark, fact_of(files[names[-1]]), names[-1], target)
    return daily_job.daily_stats(daily_job.read_partials(spark, target))


UPSERT_DAILY_STATS_SQL = MODEL_SQL + "SELECT * FROM daily"


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, then serve the dashboard's opening view from them alone."""
    model = TripModel.from_tables(spark, data_dir)
    warehouse = new_run_dir(spark, "dashboard")
    marts_job.build_marts(spark, model.raw, model.zones, warehouse)
    return reports.dashboard(MartModel.from_warehouse(spark, warehouse).zone_rows)


REFRESH_DASHBOARD_SQL = (
    MODEL_SQL
    + f"""SELECT 'kpis' AS report, CAST(NULL AS DATE) AS trip_date, CAST(NULL AS VARCHAR) AS pickup_zone,
       CAST(NULL AS BIGINT) AS pickup_hour, CAST(NULL AS VARCHAR) AS payment_method, count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       round(avg(CAST(total_amount AS DECIMAL(38,10))) * 100) / 100 AS avg_fare FROM zslice
UNION ALL SELECT 'daily_trend', trip_date, NULL, NULL, NULL, count(*), sum(total_amount), NULL FROM zslice GROUP BY trip_date
UNION ALL SELECT * FROM (
  SELECT 'top_zones', NULL, pickup_zone, NULL, NULL, count(*), sum(total_amount), NULL FROM zslice GROUP BY pickup_zone
  ORDER BY sum(CAST(total_amount AS DECIMAL(28,10))) DESC, pickup_zone ASC NULLS LAST LIMIT 10)
UNION ALL SELECT 'heatmap', NULL, pickup_zone, pickup_hour, NULL, count(*), NULL, NULL FROM zslice GROUP BY pickup_zone, pickup_hour
UNION ALL SELECT 'payments', NULL, NULL, NULL, {PAYMENT_LABEL_SQL}, count(*), NULL, NULL FROM zslice GROUP BY 5"""
)


def serve_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, then answer every stored request with all reports from them alone."""
    model = TripModel.from_tables(spark, data_dir)
    warehouse = new_run_dir(spark, "requests")
    marts_job.build_marts(spark, model.raw, model.zones, warehouse)
    return all_reports(MartModel.from_warehouse(spark, warehouse).zone_rows, load_requests(spark, data_dir))


SERVE_DASHBOARD_REQUESTS_SQL = (
    MODEL_SQL
    + f""", rs AS (
  SELECT r.filter_id, z.*, {PAYMENT_LABEL_SQL} AS payment_method FROM dashboard_filters r JOIN zslice z
    ON z.trip_date BETWEEN r.start_date AND r.end_date
   AND (r.zones IS NULL OR len(r.zones) = 0 OR list_contains(r.zones, z.pickup_zone))
), ranked AS (
  SELECT filter_id, pickup_zone, count(*) AS n, sum(total_amount) AS revenue,
         row_number() OVER (PARTITION BY filter_id ORDER BY sum(CAST(total_amount AS DECIMAL(28,10))) DESC,
                            pickup_zone ASC NULLS LAST) AS nth FROM rs GROUP BY 1, 2)
SELECT r.filter_id, 'kpis' AS report, CAST(NULL AS DATE) AS trip_date, CAST(NULL AS VARCHAR) AS pickup_zone,
       CAST(NULL AS BIGINT) AS pickup_hour, CAST(NULL AS VARCHAR) AS payment_method, count(rs.filter_id) AS total_trips,
       sum(total_amount) AS total_revenue, round(avg(CAST(total_amount AS DECIMAL(38,10))) * 100) / 100 AS avg_fare
FROM dashboard_filters r LEFT JOIN rs USING (filter_id) GROUP BY r.filter_id
UNION ALL SELECT filter_id, 'daily_trend', trip_date, NULL, NULL, NULL, count(*), sum(total_amount), NULL FROM rs GROUP BY 1, 3
UNION ALL SELECT filter_id, 'top_zones', NULL, pickup_zone, NULL, NULL, n, revenue, NULL FROM ranked WHERE nth <= 10
UNION ALL SELECT filter_id, 'heatmap', NULL, pickup_zone, pickup_hour, NULL, count(*), NULL, NULL FROM rs GROUP BY 1, 4, 5
UNION ALL SELECT filter_id, 'payments', NULL, NULL, NULL, payment_method, count(*), NULL, NULL FROM rs GROUP BY 1, 6"""
)
