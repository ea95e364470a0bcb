"""Named report queries over a folder of trip tables.

Each query takes ``(spark, data_dir)``, reads the monthly yellow trip files
and the zone lookup there, and returns a lazy DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
tables; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import enrich, filters, flows, forecast, sketches, staging, waiting
from tripmart.operators import reports as ops
from tripmart.plans.model import MODEL_SQL, PAYMENT_LABEL_SQL, TripModel, raw_trips, raw_zones

# Date range and zone list of the fixed dashboard view the filtered reports answer.
REPORT_START = dt.date(2023, 2, 1)
REPORT_END = dt.date(2023, 2, 28)
REPORT_ZONES = ("Central station plaza", "Riverside yards", "Fisher's landing")


def _model(spark: SparkSession, data_dir: str) -> TripModel:
    return TripModel.from_tables(spark, data_dir)


def _valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips alone, for queries that need no zone lookup."""
    return staging.clean_trips(raw_trips(spark, data_dir))


# Staging and marts ---------------------------------------------------------


def type_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with staged names and types; nothing dropped."""
    return staging.type_trips(raw_trips(spark, data_dir))


TYPE_RAW_TRIPS_SQL = MODEL_SQL + "SELECT * FROM typed"


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips: typed, renamed, positive distance and total, pickup before dropoff."""
    return _valid_trips(spark, data_dir)


STAGE_TRIPS_SQL = MODEL_SQL + "SELECT * FROM stg"


def stage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup rows with an id, typed, with sentence-case zone names."""
    return staging.clean_zones(raw_zones(spark, data_dir))


STAGE_ZONES_SQL = MODEL_SQL + "SELECT * FROM zones"


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact: valid trips with pickup borough and zone, minutes and speed."""
    return _model(spark, data_dir).fact


ENRICH_TRIPS_SQL = MODEL_SQL + "SELECT * FROM fact"


def build_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension: distinct pickup zones that valid trips use."""
    return _model(spark, data_dir).dim


BUILD_DIM_ZONES_SQL = MODEL_SQL + "SELECT * FROM dim"


def build_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips and mean distance, fare, passengers and speed."""
    return _model(spark, data_dir).daily


BUILD_DAILY_STATS_SQL = MODEL_SQL + "SELECT * FROM daily"


def rejected_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips that cleaning drops, each with the first failing reason."""
    return staging.rejected_trips(raw_trips(spark, data_dir))


REJECTED_TRIP_ROWS_SQL = (
    MODEL_SQL
    + """SELECT * FROM (
  SELECT raw.*, CASE
    WHEN trip_distance IS NULL OR total_amount IS NULL
         OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_value'
    WHEN trip_distance <= 0 THEN 'distance'
    WHEN total_amount <= 0 THEN 'total'
    WHEN tpep_pickup_datetime >= tpep_dropoff_datetime THEN 'time_order' END AS reason
  FROM raw) WHERE reason IS NOT NULL"""
)


# Reports over the fact -----------------------------------------------------


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count, total revenue and mean fare (cents) of the fact."""
    return ops.kpi_summary(_model(spark, data_dir).fact)


KPI_SUMMARY_SQL = (
    MODEL_SQL
    + """SELECT count(*) AS total_trips, sum(total_amount) AS total_revenue,
       round(avg(CAST(total_amount AS DECIMAL(38,10))) * 100) / 100 AS avg_fare FROM fact"""
)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per pickup date, ascending."""
    return ops.daily_trend(_model(spark, data_dir).fact)


DAILY_REVENUE_TREND_SQL = (
    MODEL_SQL
    + """SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS total_trips,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_fare
FROM fact GROUP BY 1 ORDER BY 1"""
)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per calendar month of pickup."""
    return ops.monthly_trend(_model(spark, data_dir).fact)


MONTHLY_REVENUE_TREND_SQL = (
    MODEL_SQL
    + """SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month, count(*) AS total_trips,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_fare
FROM fact GROUP BY 1 ORDER BY 1"""
)


def payment_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment label, most used first."""
    return ops.payment_counts(_model(spark, data_dir).fact)


PAYMENT_METHOD_COUNTS_SQL = (
    MODEL_SQL
    + f"""SELECT {PAYMENT_LABEL_SQL} AS payment_method, count(*) AS total_trips
FROM fact GROUP BY 1 ORDER BY 2 DESC, 1"""
)


def payment_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and percentage share per payment label."""
    return ops.payment_share(_model(spark, data_dir).fact)


PAYMENT_METHOD_SHARE_SQL = (
    MODEL_SQL
    + f""", c AS (SELECT {PAYMENT_LABEL_SQL} AS payment_method, count(*) AS total_trips FROM fact GROUP BY 1)
SELECT payment_method, total_trips,
       round(CAST(total_trips AS DOUBLE) * 100 / CAST(sum(total_trips) OVER () AS DOUBLE) * 100) / 100 AS percentage
FROM c ORDER BY 2 DESC, 1"""
)


def daily_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment mix of each pickup date: trips per label and share of the date."""
    return ops.daily_payment_share(_model(spark, data_dir).fact)


DAILY_PAYMENT_SHARE_SQL = (
    MODEL_SQL
    + f""", c AS (SELECT CAST(pickup_datetime AS DATE) AS trip_date, {PAYMENT_LABEL_SQL} AS payment_method,
               count(*) AS total_trips FROM fact GROUP BY 1, 2)
SELECT trip_date, payment_method, total_trips,
       round(CAST(total_trips AS DOUBLE) * 100
             / CAST(sum(total_trips) OVER (PARTITION BY trip_date) AS DOUBLE) * 100) / 100 AS percentage
FROM c"""
)


def trip_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest pickup date of the fact."""
    return ops.date_bounds(_model(spark, data_dir).fact)


TRIP_DATE_BOUNDS_SQL = (
    MODEL_SQL
    + """SELECT min(CAST(pickup_datetime AS DATE)) AS min_date, max(CAST(pickup_datetime AS DATE)) AS max_date
FROM fact"""
)


def recent_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the seven latest pickup dates with trips, newest first."""
    return ops.recent_daily_counts(_model(spark, data_dir).fact)


RECENT_DAILY_COUNTS_SQL = (
    MODEL_SQL
    + """SELECT CAST(pickup_datetime AS DATE) AS tanggal, count(*) AS trips
FROM fact GROUP BY 1 ORDER BY 1 DESC LIMIT 7"""
)


def latest_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare of the latest pickup date."""
    return ops.latest_day_summary(_model(spark, data_dir).fact)


LATEST_DAY_SUMMARY_SQL = (
    MODEL_SQL
    + """SELECT CAST(pickup_datetime AS DATE) AS tanggal, count(*) AS total_trip,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_fare
FROM fact GROUP BY 1 ORDER BY 1 DESC LIMIT 1"""
)


def hourly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour: trips, zero-minute trips and mean finite speed."""
    return ops.hourly_speed_profile(_model(spark, data_dir).fact)


HOURLY_SPEED_PROFILE_SQL = (
    MODEL_SQL
    + """SELECT hour(pickup_datetime) AS pickup_hour, count(*) AS total_trips,
       count(*) FILTER (WHERE trip_duration_min = 0) AS zero_minute_trips,
       avg(avg_speed_mph) FILTER (WHERE trip_duration_min > 0) AS avg_speed_mph
FROM fact GROUP BY 1 ORDER BY 1"""
)


# Reports over the zone slice -----------------------------------------------


def zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips per cleaned pickup zone name."""
    return ops.zone_revenue(_model(spark, data_dir).zone_rows)


ZONE_REVENUE_SQL = (
    MODEL_SQL
    + """SELECT pickup_zone, sum(total_amount) AS total_revenue, count(*) AS total_trips
FROM zslice GROUP BY 1"""
)


def dropoff_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips per cleaned dropoff zone name."""
    model = _model(spark, data_dir)
    return ops.dropoff_zone_revenue(model.staged, model.staged_zones, model.zone_count)


DROPOFF_ZONE_REVENUE_SQL = (
    MODEL_SQL
    + """, tri AS (SELECT DISTINCT location_id, borough, zone_name FROM zones)
SELECT t.zone_name AS dropoff_zone, sum(s.total_amount) AS total_revenue, count(*) AS total_trips
FROM stg s LEFT JOIN tri t ON s.dropoff_location_id = t.location_id
WHERE s.dropoff_location_id IS NOT NULL GROUP BY 1"""
)


def top_revenue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zones with the highest revenue."""
    return ops.top_zones(_model(spark, data_dir).zone_rows)


TOP_REVENUE_ZONES_SQL = ZONE_REVENUE_SQL + " ORDER BY total_revenue DESC, pickup_zone ASC NULLS LAST LIMIT 10"


def borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per pickup borough."""
    return ops.borough_revenue(_model(spark, data_dir).zone_rows)


BOROUGH_REVENUE_SQL = (
    MODEL_SQL
    + """SELECT pickup_borough AS borough, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_fare
FROM zslice GROUP BY 1"""
)


def zone_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup date and zone."""
    return ops.zone_daily_revenue(_model(spark, data_dir).zone_rows)


ZONE_DAILY_REVENUE_SQL = (
    MODEL_SQL
    + """SELECT trip_date, pickup_zone, count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM zslice GROUP BY 1, 2"""
)


def zone_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment mix of each pickup zone: trips per label and share of the zone."""
    return ops.zone_payment_share(_model(spark, data_dir).zone_rows)


ZONE_PAYMENT_SHARE_SQL = (
    MODEL_SQL
    + f""", c AS (SELECT pickup_zone, {PAYMENT_LABEL_SQL} AS payment_method, count(*) AS total_trips
               FROM zslice GROUP BY 1, 2)
SELECT pickup_zone, payment_method, total_trips,
       round(CAST(total_trips AS DOUBLE) * 100
             / CAST(sum(total_trips) OVER (PARTITION BY pickup_zone) AS DOUBLE) * 100) / 100 AS percentage
FROM c"""
)


def pickup_demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and hour of day."""
    return ops.demand_heatmap(_model(spark, data_dir).zone_rows)


PICKUP_DEMAND_HEATMAP_SQL = (
    MODEL_SQL
    + """SELECT pickup_zone, pickup_hour, count(*) AS total_trips
FROM zslice GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2"""
)


def demand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone by hour grid of trips, hours as columns, zeros filled."""
    return ops.demand_matrix(_model(spark, data_dir).zone_rows)


DEMAND_MATRIX_SQL = (
    MODEL_SQL
    + "SELECT pickup_zone, "
    + ", ".join(f"count(*) FILTER (WHERE pickup_hour = {h}) AS hour_{h:02d}" for h in range(24))
    + " FROM zslice GROUP BY 1"
)


def pickup_zone_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted zone names with at least one pickup, NULL last."""
    return enrich.zone_options(_model(spark, data_dir).zone_rows)


PICKUP_ZONE_OPTIONS_SQL = MODEL_SQL + "SELECT DISTINCT pickup_zone AS zone FROM zslice ORDER BY 1 ASC NULLS LAST"


# Filtered reports ----------------------------------------------------------


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the fixed dashboard view (February, three zones)."""
    return filters.filtered_kpis(_model(spark, data_dir).zone_rows, REPORT_START, REPORT_END, REPORT_ZONES)


def filtered_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue of the fixed dashboard view."""
    return filters.filtered_trend(_model(spark, data_dir).zone_rows, REPORT_START, REPORT_END, REPORT_ZONES)


def filtered_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten revenue zones of the fixed dashboard view."""
    return filters.filtered_top_zones(_model(spark, data_dir).zone_rows, REPORT_START, REPORT_END, REPORT_ZONES)


def filtered_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone by hour trips of the fixed dashboard view."""
    return filters.filtered_heatmap(_model(spark, data_dir).zone_rows, REPORT_START, REPORT_END, REPORT_ZONES)


def filtered_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment label of the fixed dashboard view."""
    return filters.filtered_payments(_model(spark, data_dir).zone_rows, REPORT_START, REPORT_END, REPORT_ZONES)


def filtered_zone_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone names with pickups in the fixed dashboard view's date range."""
    return filters.filtered_zone_options(_model(spark, data_dir).zone_rows, REPORT_START, REPORT_END)


FILTERED_ZONE_OPTIONS_SQL = (
    MODEL_SQL
    + """SELECT DISTINCT pickup_zone AS zone FROM zslice
WHERE trip_date BETWEEN DATE '2023-02-01' AND DATE '2023-02-28' ORDER BY 1 ASC NULLS LAST"""
)


_REPORT_SLICE_SQL = (
    MODEL_SQL
    + """, fslice AS (
  SELECT * FROM zslice
  WHERE trip_date BETWEEN DATE '2023-02-01' AND DATE '2023-02-28'
    AND pickup_zone IN ('Central station plaza', 'Riverside yards', 'Fisher''s landing'))
"""
)
FILTERED_KPIS_SQL = (
    _REPORT_SLICE_SQL
    + """SELECT count(*) AS total_trips, sum(total_amount) AS total_revenue,
       round(avg(CAST(total_amount AS DECIMAL(38,10))) * 100) / 100 AS avg_fare FROM fslice"""
)
FILTERED_DAILY_TREND_SQL = (
    _REPORT_SLICE_SQL
    + "SELECT trip_date, count(*) AS total_trips, sum(total_amount) AS total_revenue FROM fslice GROUP BY 1 ORDER BY 1"
)
FILTERED_TOP_ZONES_SQL = (
    _REPORT_SLICE_SQL
    + """SELECT pickup_zone, sum(total_amount) AS total_revenue, count(*) AS total_trips FROM fslice
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10"""
)
FILTERED_HEATMAP_SQL = (
    _REPORT_SLICE_SQL
    + """SELECT pickup_zone, pickup_hour, count(*) AS total_trips FROM fslice
GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2"""
)
FILTERED_PAYMENT_COUNTS_SQL = (
    _REPORT_SLICE_SQL
    + f"""SELECT {PAYMENT_LABEL_SQL} AS payment_method, count(*) AS total_trips FROM fslice
GROUP BY 1 ORDER BY 2 DESC, 1"""
)


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zones with the highest revenue: cleaning, both joins,
    aggregation and top-k in one plan."""
    return top_revenue_zones(spark, data_dir).select(
        "pickup_zone", F.col("total_revenue"), F.col("total_trips")
    )


# Sketches --------------------------------------------------------------------


def approx_daily_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the charged total per pickup date."""
    return sketches.daily_fare_quantiles(_model(spark, data_dir).fact)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pickup-dropoff zone pairs per pickup date."""
    return sketches.daily_distinct_routes(_valid_trips(spark, data_dir))


# Zones over time, and trips between zones ----------------------------------

# First hour of the demand forecast; everything earlier is its history.
FORECAST_START = dt.datetime(2023, 3, 17)


def zone_hour_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean finite speed per pickup zone and hour of day."""
    return ops.zone_hour_speed_profile(_model(spark, data_dir).zone_rows)


ZONE_HOUR_SPEED_PROFILE_SQL = (
    MODEL_SQL
    + """SELECT pickup_zone, pickup_hour, count(*) AS total_trips,
       avg(avg_speed_mph) FILTER (WHERE trip_duration_min > 0) AS avg_speed_mph
FROM zslice GROUP BY 1, 2"""
)


def monthly_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's share of a calendar month's trips and revenue."""
    return ops.monthly_zone_share(_model(spark, data_dir).zone_rows)


MONTHLY_ZONE_SHARE_SQL = (
    MODEL_SQL
    + """SELECT CAST(date_trunc('month', trip_date) AS DATE) AS trip_month, pickup_zone,
       count(*) AS total_trips, sum(total_amount) AS total_revenue,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER m AS trip_share,
       sum(total_amount) * 100 / sum(sum(total_amount)) OVER m AS revenue_share
FROM zslice GROUP BY 1, 2 WINDOW m AS (PARTITION BY CAST(date_trunc('month', trip_date) AS DATE))"""
)


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean distance and median minutes per pickup and dropoff id."""
    return flows.route_travel_times(_valid_trips(spark, data_dir))


ROUTE_TRAVEL_TIMES_SQL = (
    MODEL_SQL
    + """SELECT pickup_location_id, dropoff_location_id, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       avg(trip_distance) AS avg_distance,
       median(date_diff('minute', pickup_datetime, dropoff_datetime)) AS median_duration_min
FROM stg GROUP BY 1, 2"""
)


def forecast_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes that each trip from 17 March 2023 on should take, told before it starts."""
    return forecast.trip_minutes(_valid_trips(spark, data_dir), dt.datetime(2023, 3, 17))


def zone_travel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected travel time between all zones, by chains of routes where no trip went directly."""
    return flows.travel_matrix(route_travel_times(spark, data_dir))


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and their difference per zone id and hour of day."""
    return flows.zone_flow_balance(_valid_trips(spark, data_dir))


ZONE_FLOW_BALANCE_SQL = (
    MODEL_SQL
    + """, ends AS (
  SELECT pickup_location_id AS location_id, hour(pickup_datetime) AS hour_of_day, 1 AS d, 0 AS a FROM stg
  UNION ALL SELECT dropoff_location_id, hour(dropoff_datetime), 0, 1 FROM stg)
SELECT location_id, hour_of_day, sum(d) AS departures, sum(a) AS arrivals, sum(a) - sum(d) AS net_arrivals
FROM ends GROUP BY 1, 2"""
)


def zone_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, pickups served by a waiting car, and the cars' mean wait, per zone id and hour."""
    return waiting.zone_waiting_times(_valid_trips(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once on each pickup date, and when."""
    return flows.peak_trips_under_way(_valid_trips(spark, data_dir))


PEAK_TRIPS_UNDER_WAY_SQL = (
    MODEL_SQL
    + """, starts AS (SELECT DISTINCT pickup_datetime AS t FROM stg),
begun AS (SELECT t, (SELECT count(*) FROM stg WHERE pickup_datetime <= t) AS n FROM starts),
ended AS (SELECT t, (SELECT count(*) FROM stg WHERE dropoff_datetime <= t) AS n FROM starts),
way AS (SELECT b.t, b.n - e.n AS n FROM begun b JOIN ended e ON b.t = e.t)
SELECT CAST(t AS DATE) AS trip_date, max(n) AS peak_trips, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM way GROUP BY 1"""
)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual pickups per zone id and hour for two weeks from 2023-03-17."""
    return forecast.zone_demand_forecast(_valid_trips(spark, data_dir), FORECAST_START)
