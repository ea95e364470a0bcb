"""Daily statistics kept up to date as monthly files arrive.

The stored table holds sums per trip date and source file, one partition per
file. A new file adds its own partition; its late trips count on their own dates
and no other file's sums are rewritten. Merging a file again replaces all that
its earlier version brought. :func:`daily_stats` turns the sums into
``trip_date, total_trips, avg_distance, avg_fare, avg_passengers, avg_speed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import trip_date
from tripmart.jobs import partials

PARTIALS_SCHEMA = (
    "source_file string, total_trips bigint, "
    "distance_sum double, distance_n bigint, fare_sum double, fare_n bigint, "
    "passengers_sum double, passengers_n bigint, speed_sum double, speed_n bigint, trip_date date"
)
_MEASURES = (
    ("distance", "trip_distance"),
    ("fare", "total_amount"),
    ("passengers", "passenger_count"),
    ("speed", "avg_speed_mph"),
)


def daily_partials(fact: DataFrame, source_file: str | None = None) -> DataFrame:
    """Per trip date: row count and, per measure, sum and non-NULL count.

    Without ``source_file`` the fact tells in a column of that name where each row is from.
    """
    if source_file is not None:
        fact = fact.withColumn("source_file", F.lit(source_file))
    aggs = [F.count(F.lit(1)).alias("total_trips")]
    for name, column in _MEASURES:
        aggs.append(F.sum(F.col(column).cast("double")).alias(f"{name}_sum"))
        aggs.append(F.count(column).alias(f"{name}_n"))
    sums = fact.groupBy("source_file", trip_date("pickup_datetime").alias("trip_date")).agg(*aggs)
    return sums.select(*[f.split(" ")[0] for f in PARTIALS_SCHEMA.split(", ")])


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def daily_stats(partials: DataFrame) -> DataFrame:
    """Combine partials of all files into the daily statistics."""
    sums = partials.groupBy("trip_date").agg(
        F.sum("total_trips").alias("total_trips"),
        *[F.sum(f"{m}_sum").alias(f"{m}_sum") for m, _ in _MEASURES],
        *[F.sum(f"{m}_n").alias(f"{m}_n") for m, _ in _MEASURES],
    )
    return sums.select(
        "trip_date",
        "total_trips",
        _mean(F.col("distance_sum"), F.col("distance_n")).alias("avg_distance"),
        _mean(F.col("fare_sum"), F.col("fare_n")).alias("avg_fare"),
        _mean(F.col("passengers_sum"), F.col("passengers_n")).alias("avg_passengers"),
        _mean(F.col("speed_sum"), F.col("speed_n")).alias("avg_speed"),
    )


def read_partials(spark: SparkSession, target: str) -> DataFrame:
    """The stored daily partials, or an empty frame when the table does not exist."""
    return partials.read_partials(spark, target, T.StructType.fromDDL(PARTIALS_SCHEMA)).filter("total_trips > 0")


def merge_file(spark: SparkSession, fact: DataFrame, source_file: str, target: str) -> None:
    """Store one file's trips (as fact rows), replacing what that file brought before."""
    merge_files(spark, fact.withColumn("source_file", F.lit(source_file)), [source_file], target)


def merge_files(spark: SparkSession, fact: DataFrame, names: list[str], target: str) -> None:
    """Store the trips of the files ``names``, told apart by ``source_file``, in one write.

    Each file also leaves a row without trips, so that a corrected version
    without any valid trip still replaces the earlier one.
    """
    seen = spark.createDataFrame([(name, 0) for name in names], "source_file string, total_trips bigint")
    rows = daily_partials(fact).unionByName(seen, allowMissingColumns=True)
    partials.replace_own(rows, target, "source_file")


def build_partials(fact_by_file: dict[str, DataFrame], target: str) -> None:
    """Create the stored partials from several files' fact rows in one write."""
    parts = [daily_partials(fact, name) for name, fact in fact_by_file.items()]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    # Replaces the whole table whatever the session's overwrite mode.
    writer = table.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("source_file").parquet(target)
