"""The trip model over a folder of tables, assembled lazily.

``TripModel.from_tables(spark, data_dir)`` reads the three monthly yellow trip
files and the zone lookup from ``data_dir`` (``<name>.parquet`` each) and
exposes the staged trips, the fact, the zone slice and the daily statistics
as lazy DataFrames. Nothing is cached: each query is one plan from the
Parquet scans, so Catalyst prunes columns and pushes filters into every scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import enrich, reports, staging
from tripmart.sources import read_requests, read_zone_table, union_trip_files

# The monthly yellow trip tables of the first quarter of 2023, in load order.
MONTHLY_TRIP_TABLES: tuple[str, ...] = (
    "yellow_trips_2023_01",
    "yellow_trips_2023_02",
    "yellow_trips_2023_03",
)
ZONE_TABLE = "taxi_zones"
REQUEST_TABLE = "dashboard_filters"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def monthly_trip_files(data_dir: str, tables: tuple[str, ...] = MONTHLY_TRIP_TABLES) -> dict[str, str]:
    """Table name to path of each monthly trip file, in load order."""
    return {name: table_path(data_dir, name) for name in tables}


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trip files as raw trips, for queries that need no zone lookup."""
    return union_trip_files(spark, monthly_trip_files(data_dir))


def raw_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup alone."""
    return read_zone_table(spark, table_path(data_dir, ZONE_TABLE))


@dataclass
class TripModel:
    """Raw trips and zones, and every relation derived from them."""

    raw: DataFrame
    zones: DataFrame
    on_zero: str = field(default="inf")
    known_zone_count: int | None = field(default=None)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "TripModel":
        """Open the trip files and count the zone lookup at the same time:
        both are small driver-side jobs, independent of each other."""

        def zones_and_count() -> tuple[DataFrame, int]:
            zones = read_zone_table(spark, table_path(data_dir, ZONE_TABLE))
            return zones, staging.clean_zones(zones).count()

        with ThreadPoolExecutor(max_workers=1) as pool:
            pending = pool.submit(zones_and_count)
            raw = union_trip_files(spark, monthly_trip_files(data_dir))
            zones, count = pending.result()
        return cls(raw=raw, zones=zones, known_zone_count=count)

    @cached_property
    def staged(self) -> DataFrame:
        """Valid, typed trips (``stg_taxi_trips``)."""
        return staging.clean_trips(self.raw)

    @cached_property
    def staged_zones(self) -> DataFrame:
        """Zones with an id and a sentence-case name (``stg_taxi_zones``)."""
        return staging.clean_zones(self.zones)

    @cached_property
    def zone_count(self) -> int:
        """Rows of the cleaned zone lookup: one small job, and the size bound
        of every lookup-derived table joined to the trips."""
        if self.known_zone_count is not None:
            return self.known_zone_count
        return self.staged_zones.count()

    @cached_property
    def fact(self) -> DataFrame:
        """The trip fact (``fct_trips``)."""
        return enrich.enrich_trips(self.staged, self.staged_zones, self.on_zero, self.zone_count)

    @cached_property
    def zone_rows(self) -> DataFrame:
        """The zone slice zone reports group by."""
        return enrich.zone_slice(self.staged, self.staged_zones, self.zone_count)

    @cached_property
    def dim(self) -> DataFrame:
        """The zone dimension (``dim_zones``)."""
        return enrich.dim_zones(self.fact)

    @cached_property
    def daily(self) -> DataFrame:
        """Daily statistics (``agg_daily_stats``)."""
        return reports.daily_metrics(self.fact)

    def register_views(self) -> list[str]:
        """Expose the raw trips and the model relations to Spark SQL as
        temporary views; returns their names. They stay lazy: a SQL query
        over them is planned from the Parquet scans like the DataFrames are."""
        views = {
            "yellow_tripdata": self.raw,
            "taxi_zone_lookup": self.zones,
            "stg_taxi_trips": self.staged,
            "stg_taxi_zones": self.staged_zones,
            "int_trips_enhanced": self.fact,
            "int_daily_metrics": self.daily,
        }
        for name, frame in views.items():
            frame.createOrReplaceTempView(name)
        return list(views)


@dataclass
class MartModel:
    """The written marts of a warehouse folder, for reports that read tables
    instead of raw files: the fact keeps its ``pickup_date`` partition column
    so date filters prune folders, and the zone slice joins the fact to the
    written dimension (broadcast behind a row-count check)."""

    fact: DataFrame
    dim: DataFrame

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse: str) -> "MartModel":
        from tripmart.jobs.marts import read_dim, read_fact

        return cls(
            fact=read_fact(spark, f"{warehouse}/fct_trips", with_partition=True),
            dim=read_dim(spark, f"{warehouse}/dim_zones"),
        )

    @cached_property
    def zone_rows(self) -> DataFrame:
        """Fact rows with a pickup id, once per dimension row of that id."""
        return enrich.join_dimension(self.fact, self.dim)

    @cached_property
    def daily(self) -> DataFrame:
        return reports.daily_metrics(self.fact)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report requests of ``data_dir``."""
    return read_requests(spark, table_path(data_dir, REQUEST_TABLE))


# DuckDB statements that restate the model from its definition, used as
# independent expected results for the Spark plans. They read views named
# after the tables. Staged int casts round halves to even in DuckDB, minutes
# come from date_diff, which counts minute boundaries, and names are cleaned
# with trim, upper and lower.
_RAW_SELECT = """SELECT CAST(VendorID AS BIGINT) AS VendorID,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
    CAST(passenger_count AS DOUBLE) AS passenger_count,
    CAST(trip_distance AS DOUBLE) AS trip_distance,
    CAST(RatecodeID AS DOUBLE) AS RatecodeID,
    CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
    CAST(PULocationID AS BIGINT) AS PULocationID,
    CAST(DOLocationID AS BIGINT) AS DOLocationID,
    CAST(payment_type AS BIGINT) AS payment_type,
    CAST(fare_amount AS DOUBLE) AS fare_amount,
    CAST(extra AS DOUBLE) AS extra,
    CAST(mta_tax AS DOUBLE) AS mta_tax,
    CAST(tip_amount AS DOUBLE) AS tip_amount,
    CAST(tolls_amount AS DOUBLE) AS tolls_amount,
    CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
    CAST(total_amount AS DOUBLE) AS total_amount,
    CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
    CAST(airport_fee AS DOUBLE) AS airport_fee"""

RAW_TRIPS_SQL = "\nUNION ALL\n".join(f"{_RAW_SELECT}\n  FROM {t}" for t in MONTHLY_TRIP_TABLES)

TYPED_TRIPS_SQL = """SELECT CAST(VendorID AS INTEGER) AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    CAST(passenger_count AS INTEGER) AS passenger_count,
    trip_distance,
    CAST(RatecodeID AS INTEGER) AS rate_code_id,
    store_and_fwd_flag,
    CAST(PULocationID AS INTEGER) AS pickup_location_id,
    CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
    CAST(payment_type AS INTEGER) AS payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, airport_fee
  FROM raw"""

MODEL_SQL = f"""WITH raw AS (
{RAW_TRIPS_SQL}
), typed AS (
{TYPED_TRIPS_SQL}
), stg AS (
  SELECT * FROM typed
  WHERE trip_distance > 0 AND total_amount > 0 AND pickup_datetime < dropoff_datetime
), zones AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id,
         upper(substr(trim(Zone), 1, 1)) || lower(substr(trim(Zone), 2)) AS zone_name,
         Borough AS borough, service_zone
  FROM taxi_zones WHERE LocationID IS NOT NULL
), fact AS (
  SELECT s.*, z.borough AS pickup_borough, z.zone_name AS pickup_zone,
         date_diff('minute', s.pickup_datetime, s.dropoff_datetime) AS trip_duration_min,
         CASE WHEN s.trip_distance = 0 THEN NULL
              WHEN date_diff('minute', s.pickup_datetime, s.dropoff_datetime) = 0 THEN CAST('inf' AS DOUBLE)
              ELSE s.trip_distance / (CAST(date_diff('minute', s.pickup_datetime, s.dropoff_datetime) AS DOUBLE) / 60.0)
         END AS avg_speed_mph
  FROM stg s LEFT JOIN zones z ON s.pickup_location_id = z.location_id
), dim AS (
  SELECT DISTINCT pickup_location_id AS location_id, pickup_borough AS borough, pickup_zone AS zone FROM fact
), zslice AS (
  SELECT f.* EXCLUDE (pickup_borough, pickup_zone), d.borough AS pickup_borough, d.zone AS pickup_zone,
         CAST(f.pickup_datetime AS DATE) AS trip_date, hour(f.pickup_datetime) AS pickup_hour
  FROM fact f JOIN dim d ON f.pickup_location_id = d.location_id
), daily AS (
  SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS total_trips,
         avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_fare,
         avg(passenger_count) AS avg_passengers, avg(avg_speed_mph) AS avg_speed
  FROM fact GROUP BY 1
)
"""

PAYMENT_LABEL_SQL = """CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
    WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' ELSE 'Other' END"""
