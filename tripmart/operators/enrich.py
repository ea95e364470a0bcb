"""The trip fact, the zone dimension and the zone slice reports group by.

Joins here are equi-joins on the pickup zone id against the zone lookup, which
does not grow with the trips; it is broadcast behind a row-count check, so the
trip side is never shuffled for enrichment.

Zone slice. Zone reports join each fact row to the dimension (the distinct
``(id, borough, zone)`` triples that the fact holds) on the pickup id. A
trip with pickup id ``i`` is in the fact once per lookup row of ``i`` (or
once with NULL names), and each of those rows meets every distinct
``(borough, zone)`` of ``i``. The same multiset comes from joining the valid
trips once to :func:`slice_pairs`, a lookup-sized table holding one row per
(lookup row of ``i``, distinct pair of ``i``). That avoids a second scan of
the trips to build the dimension before the join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import minutes_crossed, speed_mph
from tripmart.schemas import STAGED_TRIP_NAMES
from tripmart.session import bounded_broadcast, broadcast_within


def enrich_trips(
    staged: DataFrame,
    zones: DataFrame,
    on_zero: str = "inf",
    zone_rows: int | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """The trip fact: staged trips left-joined to the cleaned zones on pickup id.

    Adds ``pickup_borough``, ``pickup_zone``, ``trip_duration_min`` (minute
    boundaries crossed) and ``avg_speed_mph``. Unknown ids get NULL names; a
    lookup id listed twice yields the trip twice. Dropoffs are not looked up.
    The columns in ``keep`` follow.
    """
    lookup = zones.select(
        F.col("location_id").alias("zone_location_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone_name").alias("pickup_zone"),
    )
    small = bounded_broadcast(lookup) if zone_rows is None else broadcast_within(lookup, zone_rows)
    joined = staged.join(
        small,
        F.col("pickup_location_id") == F.col("zone_location_id"),
        "left",
    )
    minutes = minutes_crossed("pickup_datetime", "dropoff_datetime")
    return joined.select(
        *STAGED_TRIP_NAMES,
        "pickup_borough",
        "pickup_zone",
        minutes.alias("trip_duration_min"),
        speed_mph("trip_distance", minutes, on_zero).alias("avg_speed_mph"),
        *keep,
    )


def dim_zones(fact: DataFrame) -> DataFrame:
    """Distinct ``location_id, borough, zone`` of the pickups in the fact.

    Zones used only for dropoffs are absent; unknown pickup ids appear with
    NULL names. Partial aggregation keeps the shuffle at one row per distinct
    triple per task, whatever the skew of pickup zones.
    """
    return fact.select(
        F.col("pickup_location_id").alias("location_id"),
        F.col("pickup_borough").alias("borough"),
        F.col("pickup_zone").alias("zone"),
    ).distinct()


def zone_counts(fact: DataFrame) -> DataFrame:
    """Trips of the fact per pickup zone (id and names), and again per dropoff id.

    ``is_pickup`` tells the two kinds of rows apart. ``trips`` counts a row's trips and
    ``without_speed`` those with a NULL speed. The size follows the zones, not the
    trips, so whatever needs no more than this reads it instead of the fact.
    """
    pickup, dropoff = ["pickup_location_id", "pickup_borough", "pickup_zone"], "dropoff_location_id"
    return fact.groupingSets([pickup, [dropoff]], *pickup, dropoff).agg(
        (F.grouping(dropoff) == 1).alias("is_pickup"),
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("avg_speed_mph").isNull()).alias("without_speed"),
    )


def slice_pairs(zones: DataFrame) -> DataFrame:
    """``location_id, slice_borough, slice_zone``: one row per lookup row of an
    id and distinct cleaned ``(borough, zone)`` of that id."""
    rows = zones.select("location_id")
    pairs = zones.select(
        F.col("location_id").alias("pair_location_id"),
        F.col("borough").alias("slice_borough"),
        F.col("zone_name").alias("slice_zone"),
    ).distinct()
    return rows.join(pairs, F.col("location_id") == F.col("pair_location_id")).select(
        "location_id", "slice_borough", "slice_zone"
    )


def zone_slice(staged: DataFrame, zones: DataFrame, zone_rows: int | None = None) -> DataFrame:
    """Fact rows with a pickup id, each once per dimension row of that id.

    Returns the staged trip columns plus ``pickup_borough`` and
    ``pickup_zone`` taken from the dimension triple. Trips without a pickup id
    drop out; ids missing from the lookup keep one row with NULL names.
    With ``zone_rows`` lookup rows the pair table has at most its square.
    """
    pairs = slice_pairs(zones)
    pairs = bounded_broadcast(pairs) if zone_rows is None else broadcast_within(pairs, zone_rows * zone_rows)
    return (
        staged.filter(F.col("pickup_location_id").isNotNull())
        .join(pairs, F.col("pickup_location_id") == F.col("location_id"), "left")
        .select(
            *STAGED_TRIP_NAMES,
            F.col("slice_borough").alias("pickup_borough"),
            F.col("slice_zone").alias("pickup_zone"),
        )
    )


def join_dimension(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The zone slice from a written fact and dimension: fact rows with a
    pickup id joined to the dimension rows of that id, whose borough and zone
    replace the fact's. Other fact columns (a partition column included) are
    kept."""
    names = dim.select(
        F.col("location_id").alias("dim_location_id"),
        F.col("borough").alias("dim_borough"),
        F.col("zone").alias("dim_zone"),
    )
    kept = [c for c in fact.columns if c not in ("pickup_borough", "pickup_zone")]
    return (
        fact.filter(F.col("pickup_location_id").isNotNull())
        .join(bounded_broadcast(names), F.col("pickup_location_id") == F.col("dim_location_id"))
        .select(*kept, F.col("dim_borough").alias("pickup_borough"), F.col("dim_zone").alias("pickup_zone"))
    )


def zone_options(zone_rows: DataFrame) -> DataFrame:
    """Sorted distinct ``zone`` names of the slice, NULL last."""
    return (
        zone_rows.select(F.col("pickup_zone").alias("zone"))
        .distinct()
        .orderBy(F.col("zone").asc_nulls_last())
    )
