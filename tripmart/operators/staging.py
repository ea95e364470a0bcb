"""Staging: typed, renamed and cleaned trips and zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import sentence_case, to_int_half_even
from tripmart.schemas import STAGED_TRIP_COLUMNS

# Reasons a raw trip is dropped, in the order they are tested.
REJECTION_REASONS: tuple[str, ...] = ("missing_value", "distance", "total", "time_order")


def type_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 19 staged snake-case columns with staged types; no row is dropped.

    Integer-typed raw columns become int; floating ones go to the nearest int,
    halves to even (1.5 and 2.5 give 2, 2.7 gives 3). Columns named in
    ``keep`` are carried along unchanged after them.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for raw_name, staged_name, staged_type in STAGED_TRIP_COLUMNS:
        src = F.col(raw_name)
        if staged_type == "int":
            fractional = isinstance(types.get(raw_name), (T.DoubleType, T.FloatType, T.DecimalType))
            expr = to_int_half_even(src, fractional)
        else:
            expr = src.cast(staged_type)
        cols.append(expr.alias(staged_name))
    return raw.select(*cols, *keep)


def valid_trip(distance: Column, total: Column, pickup: Column, dropoff: Column) -> Column:
    """Positive distance, positive total and pickup strictly before dropoff.

    NULL in any of the four makes the predicate NULL, which a filter drops.
    """
    return (distance > 0) & (total > 0) & (pickup < dropoff)


def clean_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed trips that pass :func:`valid_trip`; repeats are kept.

    Fare, passenger count and dates are not checked. The filter runs on the
    typed columns; Catalyst pushes the single-column parts to the scan.
    """
    staged = type_trips(raw, keep)
    return staged.filter(
        valid_trip(
            F.col("trip_distance"),
            F.col("total_amount"),
            F.col("pickup_datetime"),
            F.col("dropoff_datetime"),
        )
    )


def rejection_reason(raw: DataFrame) -> Column:
    """First reason a raw trip fails cleaning, NULL for a valid trip."""
    distance, total = F.col("trip_distance"), F.col("total_amount")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return (
        F.when(distance.isNull() | total.isNull() | pickup.isNull() | dropoff.isNull(), "missing_value")
        .when(distance <= 0, "distance")
        .when(total <= 0, "total")
        .when(pickup >= dropoff, "time_order")
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw trips cleaning drops, with the raw columns and a ``reason``.

    Together with :func:`clean_trips` they account for every raw trip.
    """
    return raw.withColumn("reason", rejection_reason(raw)).filter(F.col("reason").isNotNull())


def rejection_counts(raw: DataFrame, source: str = "source_file") -> DataFrame:
    """``file, reason, rejected_rows`` per file and rejection reason.

    ``raw`` carries each row's file name in ``source``. One aggregate over
    the raw rows, so the size of what cleaning drops is known per delivery
    without listing every rejected row.
    """
    return (
        raw.select(F.col(source).alias("file"), rejection_reason(raw).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("file", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def clean_zones(zones: DataFrame) -> DataFrame:
    """Lookup rows with an id: ``location_id, zone_name, borough, service_zone``.

    Repeats are kept; the zone name is put in sentence case.
    """
    return zones.filter(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").cast("int").alias("location_id"),
        sentence_case("Zone").alias("zone_name"),
        F.col("Borough").alias("borough"),
        F.col("service_zone").alias("service_zone"),
    )
