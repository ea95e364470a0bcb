"""Column names and types of the trip and zone tables at each stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a raw yellow-taxi trip record and the types the raw trip
# table stores them as. Files may spell, order and type them differently; they
# are always matched by name.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
RAW_TRIP_COLUMNS: tuple[str, ...] = tuple(RAW_TRIP_SCHEMA.fieldNames())

# Other spellings of raw column names found in monthly files.
COLUMN_ALIASES: dict[str, str] = {"Airport_fee": "airport_fee"}

# Raw name, staged name and staged type of each trip column, in staged order.
STAGED_TRIP_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("VendorID", "vendor_id", "int"),
    ("tpep_pickup_datetime", "pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", "double"),
    ("RatecodeID", "rate_code_id", "int"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    ("PULocationID", "pickup_location_id", "int"),
    ("DOLocationID", "dropoff_location_id", "int"),
    ("payment_type", "payment_type", "int"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
    ("congestion_surcharge", "congestion_surcharge", "double"),
    ("airport_fee", "airport_fee", "double"),
)
STAGED_TRIP_NAMES: tuple[str, ...] = tuple(s for _, s, _ in STAGED_TRIP_COLUMNS)
_STAGED_TYPES = {
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
}
STAGED_TRIP_SCHEMA = T.StructType(
    [T.StructField(staged, _STAGED_TYPES[kind]) for _, staged, kind in STAGED_TRIP_COLUMNS]
)

# Columns the trip fact adds to the staged trip columns.
FACT_EXTRA_COLUMNS: tuple[str, ...] = (
    "pickup_borough",
    "pickup_zone",
    "trip_duration_min",
    "avg_speed_mph",
)
FACT_COLUMNS: tuple[str, ...] = STAGED_TRIP_NAMES + FACT_EXTRA_COLUMNS

# The zone lookup as its CSV seed declares it.
ZONE_SEED_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

DAILY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("avg_distance", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_passengers", T.DoubleType()),
        T.StructField("avg_speed", T.DoubleType()),
    ]
)
