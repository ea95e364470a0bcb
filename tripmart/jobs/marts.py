"""Building the trip marts and running the declared data checks.

``fct_trips`` is written once, partitioned by pickup date (a storage column,
not part of the fact's 23 columns) so date filters prune whole folders;
``dim_zones`` and ``agg_daily_stats`` are then derived from the written fact,
not recomputed from raw trips. The zone dimension and the checks of the fact
share one scan, whose counts are kept in a hidden folder beside the marts.
Before the partitioned write the fact is rebalanced by date: adaptive execution
splits busy dates and merges quiet ones, so no date becomes one giant task and
no task writes a file per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import trip_date
from tripmart.operators import enrich, monitors, quality, reports, staging
from tripmart.schemas import DAILY_STATS_SCHEMA, FACT_COLUMNS

DATE_PARTITION = "pickup_date"

FACT_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        *[
            T.StructField(c, T.DoubleType())
            for c in (
                "fare_amount",
                "extra",
                "mta_tax",
                "tip_amount",
                "tolls_amount",
                "improvement_surcharge",
                "total_amount",
                "congestion_surcharge",
                "airport_fee",
            )
        ],
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("trip_duration_min", T.LongType()),
        T.StructField("avg_speed_mph", T.DoubleType()),
    ]
)
DIM_SCHEMA = "location_id int, borough string, zone string"
COUNTS_FOLDER = "_zone_counts"
COUNTS_SCHEMA = """pickup_location_id int, pickup_borough string, pickup_zone string, dropoff_location_id int,
is_pickup boolean, trips bigint, without_speed bigint"""
ANOMALY_SCHEMA = "trip_date date, avg_distance double, avg_30_day_distance double, distance_ratio_change double"


def write_table(df: DataFrame, target: str, partition_by: str | None = None) -> None:
    """Fully rebuild ``target`` from ``df``, optionally partitioned by a column.

    A partitioned write is rebalanced on that column first, so a busy value is
    split over several tasks and a quiet one does not make a file per task.
    The overwrite is static whatever the session sets: a rebuild replaces the
    whole table, so no partition of an earlier build survives.
    """
    writer = df if partition_by is None else df.hint("rebalance", partition_by)
    writer = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)


def write_fact(fact: DataFrame, target: str) -> None:
    """Overwrite ``target`` with the fact, partitioned by pickup date."""
    write_table(fact.withColumn(DATE_PARTITION, trip_date("pickup_datetime")), target, DATE_PARTITION)


def read_fact(spark: SparkSession, target: str, with_partition: bool = False) -> DataFrame:
    """The written fact with its 23 columns (declared schema: an empty fact
    leaves no file to infer one from). With ``with_partition`` the storage
    column ``pickup_date`` is kept, so date filters prune whole folders."""
    schema = T.StructType([*FACT_SCHEMA.fields, T.StructField(DATE_PARTITION, T.DateType())])
    fact = spark.read.schema(schema).parquet(target)
    return fact if with_partition else fact.select(*FACT_COLUMNS)


def read_dim(spark: SparkSession, target: str) -> DataFrame:
    """The written zone dimension."""
    return spark.read.schema(DIM_SCHEMA).parquet(target)


class DataCheckFailed(RuntimeError):
    """Raised by a strict mart build when a declared check fails."""


def build_marts(
    spark: SparkSession, raw: DataFrame, zones: DataFrame, warehouse: str, strict: bool = False
) -> DataFrame:
    """Write ``fct_trips``, ``dim_zones`` and ``agg_daily_stats`` below
    ``warehouse`` (replacing earlier versions), then run the 13 declared
    checks. Returns ``model, column, check, failures, passed``; failing
    checks leave the written tables in place. With ``strict`` a failing
    check raises :class:`DataCheckFailed` after the tables are written.
    """
    staged_zones = staging.clean_zones(zones)
    staged = staging.clean_trips(raw)
    write_fact(enrich.enrich_trips(staged, staged_zones), f"{warehouse}/fct_trips")
    fact = read_fact(spark, f"{warehouse}/fct_trips")
    write_table(enrich.zone_counts(fact), f"{warehouse}/{COUNTS_FOLDER}")
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{warehouse}/{COUNTS_FOLDER}")
    write_table(enrich.dim_zones(counts.where("is_pickup")), f"{warehouse}/dim_zones")
    write_table(reports.daily_metrics(fact), f"{warehouse}/agg_daily_stats")
    dim = spark.read.schema(DIM_SCHEMA).parquet(f"{warehouse}/dim_zones")
    daily = spark.read.schema(DAILY_STATS_SCHEMA).parquet(f"{warehouse}/agg_daily_stats")
    checks = run_checks(staged_zones, staged, counts, dim, daily)
    if strict:
        failed = [f"{r.model}.{r.column} {r.check}" for r in checks.filter(~F.col("passed")).collect()]
        if failed:
            raise DataCheckFailed("failed checks: " + ", ".join(failed))
    return checks


def run_checks(
    staged_zones: DataFrame,
    staged: DataFrame,
    counts: DataFrame,
    dim: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """The declared checks, one ``model, column, check, failures, passed`` row each.

    NULL checks of one table share a single aggregate over it. The fact is
    checked by its counts per zone (:func:`enrich.zone_counts`).
    """
    by_pickup = counts.where("is_pickup")
    parts = [
        quality.not_null_counts("stg_taxi_zones", staged_zones, ["location_id", "zone_name"]),
        _count_rows("stg_taxi_zones", "location_id", "unique", quality.check_unique(staged_zones, "location_id")),
        quality.not_null_counts(
            "stg_taxi_trips",
            staged,
            list(quality.REQUIRED_TRIP_COLUMNS),
        ),
        _sum_rows("int_trips_enhanced", "avg_speed_mph", "not_null", by_pickup.select(F.col("without_speed").alias("rows"))),
        _sum_rows(
            "fct_trips",
            "dropoff_location_id",
            "relationships",
            quality.relationship_failures(counts.where("NOT is_pickup"), "dropoff_location_id", dim, "location_id", rows="trips"),
        ),
        _count_rows("dim_zones", "location_id", "unique", quality.check_unique(dim, "location_id")),
        quality.not_null_counts("agg_daily_stats", daily, ["trip_date", "total_trips", "avg_fare"]),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumn("passed", F.col("failures") == 0)


def _count_rows(model: str, column: str, check: str, failing: DataFrame) -> DataFrame:
    return failing.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column"), F.lit(check).alias("check"), "failures"
    )


def _sum_rows(model: str, column: str, check: str, failing_keys: DataFrame) -> DataFrame:
    return failing_keys.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column"), F.lit(check).alias("check"), "failures"
    )


def write_distance_anomaly(spark: SparkSession, daily: DataFrame, target: str, threshold: float = 0.2) -> tuple[DataFrame, bool]:
    """Write the distance anomaly row (if any) as the anomaly table.

    Returns the written table and whether the check passed (no row).
    """
    write_table(monitors.distance_anomaly(daily, threshold=threshold), target)
    written = spark.read.schema(ANOMALY_SCHEMA).parquet(target)
    return written, written.limit(1).count() == 0
