"""How long free cars wait in a zone, and how many pickups find none.

Every dropoff leaves a free car in its zone. A pickup takes the car that has
waited longest; a car that nobody takes within the hour leaves. Cars are
numbered in order of arrival, so the state of a zone's queue is one number: how
many cars have gone, taken or not. A pickup turns it from ``gone`` into
``min(max(gone, left) + 1, arrived)``, where ``left`` cars arrived too long ago
and ``arrived`` cars have come so far.

Such steps combine into one step of the same kind. Each zone's time is therefore
cut into weeks that are solved side by side for any start, and a busy zone is the
work of many tasks. One row per zone and week then tells each week its start.
Cars still free when a week ends are listed in the next one too, so all that
belongs together lies in one partition after a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import wall_clock_micros
from tripmart.session import bounded_broadcast, ensure_checkpoint_dir

MINUTE = 60_000_000
HOUR = 60 * MINUTE
WEEK = 7 * 24 * HOUR

#: Wider than any count of cars.
ANY = 1 << 60


def week_of(at: Column) -> Column:
    """Number of the week that a time in microseconds lies in."""
    return F.floor(at / WEEK)


def squeezed(steps: DataFrame, *keys: str) -> DataFrame:
    """Add the range ``least`` to ``most`` to which all earlier steps of the same keys squeeze any start.

    A step moves a number up to ``low`` if it is lower, then down to ``high``.
    ``steps`` must come straight from a window over ``keys``: that leaves the rows
    of a group together and in order, so they need no shuffle or sort here.
    Rows pass through Python one after another, so no group has to fit into memory.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, least, most = None, -ANY, ANY
        for rows in batches:
            ranges = []
            for low, high, *own in zip(*(rows[c].tolist() for c in ("low", "high", *keys))):
                if own != current:
                    current, least, most = own, -ANY, ANY
                ranges.append((least, most))
                least, most = min(max(least, low), high), min(max(most, low), high)
            yield rows.assign(least=[r[0] for r in ranges], most=[r[1] for r in ranges])

    schema = T.StructType([*steps.schema.fields, T.StructField("least", T.LongType()), T.StructField("most", T.LongType())])
    return steps.mapInPandas(walk, schema)


def moments_by_zone(staged: DataFrame, patience_min: int) -> DataFrame:
    """Each pickup (``pickups`` is 1) and each car that comes (0), by zone and week, with counts up to then.

    A car is also listed in later weeks in which it may still wait, so each week
    is counted on its own. ``before`` and ``number`` count the earlier pickups and
    cars, ``arrived`` the cars that have come by then, and ``left`` those that came
    over ``patience_min`` before.
    """

    def moment(zone: str, at: Column, until: Column, pickups: int) -> Column:
        weeks = F.sequence(week_of(at), week_of(until)).alias("weeks")
        return F.struct(F.col(zone).alias("location_id"), at.alias("at"), F.lit(pickups).alias("pickups"), weeks)

    patience = patience_min * MINUTE
    pickup, dropoff = wall_clock_micros("pickup_datetime"), wall_clock_micros("dropoff_datetime")
    moments = F.array(
        moment("pickup_location_id", pickup, pickup, 1),
        moment("dropoff_location_id", dropoff, dropoff + patience, 0),
    )
    in_order = Window.partitionBy("location_id", "week").orderBy("at")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    cars = F.sum(1 - F.col("pickups"))
    return (
        staged.select(F.inline(moments))
        .where("location_id IS NOT NULL")
        .select("location_id", F.explode("weeks").alias("week"), "at", "pickups")
        .select(
            "*",
            F.coalesce(F.sum("pickups").over(earlier), F.lit(0)).alias("before"),
            F.coalesce(cars.over(earlier), F.lit(0)).alias("number"),
            cars.over(in_order.rangeBetween(Window.unboundedPreceding, 0)).alias("arrived"),
            F.coalesce(cars.over(in_order.rangeBetween(Window.unboundedPreceding, -patience - 1)), F.lit(0)).alias("left"),
        )
    )


def zone_waiting_times(staged: DataFrame, patience_min: int = 60) -> DataFrame:
    """Per zone id and hour of pickup: ``pickups, served_pickups, avg_wait_min``.

    The mean covers the cars taken and is NULL if there were none. A car can be
    taken from the moment it arrives until exactly ``patience_min`` later, also
    after midnight. Ends of trips without a zone id count for no zone.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    is_pickup = F.col("pickups") == 1

    # Counted from the pickups so far, a step has fixed bounds and adds nothing. A car that comes is no step.
    low = F.when(is_pickup, F.col("left") - F.col("before")).otherwise(-ANY)
    high = F.when(is_pickup, F.col("arrived") - F.col("before") - 1).otherwise(ANY)
    steps = moments_by_zone(staged, patience_min).select(
        "location_id", "week", "at", "pickups", "before", "number", low.alias("low"), high.alias("high")
    )
    steps = squeezed(steps, "location_id", "week").checkpoint()

    # What each week does to any start, and how its own count differs from one over all weeks.
    def stepped(bound: str) -> Column:
        return F.max_by(F.least(F.greatest(bound, "low"), "high"), F.col("before") + F.col("number"))

    is_new = week_of(F.col("at")) == F.col("week")
    weeks = steps.groupBy("location_id", "week").agg(
        stepped("least").alias("low"),
        stepped("most").alias("high"),
        F.sum(F.when(is_pickup, -1).when(is_new, 1).otherwise(0)).alias("added"),
        F.count_if(~is_new).alias("carried"),
    )
    earlier = Window.partitionBy("location_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.withColumn("shift", F.coalesce(F.sum("added").over(earlier), F.lit(0)) - F.col("carried")).select(
        "location_id", "week", "shift", (F.col("low") + F.col("shift")).alias("low"), (F.col("high") + F.col("shift")).alias("high")
    )

    def within(start: Column) -> Column:
        return F.least(F.greatest(start, "least"), "most")

    starts = squeezed(weeks, "location_id").select("location_id", "week", (within(F.lit(0)) - F.col("shift")).alias("start"))
    first = F.greatest(within(F.col("start")), "low")

    # Cars and the pickups that took them meet by the car's number in its zone and week.
    car = F.when(~is_pickup, F.col("number")).when(first <= F.col("high"), first + F.col("before"))
    waits = (
        steps.join(bounded_broadcast(starts.checkpoint()), ["location_id", "week"])
        .select(
            "location_id",
            "week",
            car.alias("car"),
            F.when(is_pickup, F.col("at")).alias("taken"),
            F.when(~is_pickup, F.col("at")).alias("came"),
        )
        .where("car IS NOT NULL")
        .groupBy("location_id", "week", "car")
        .agg(F.max("taken").alias("at"), F.max("came").alias("came"))
        .where("at IS NOT NULL")
    )
    hour = F.pmod(F.floor(F.col("at") / HOUR), F.lit(24)).alias("hour_of_day")
    both = steps.where(is_pickup).select("location_id", hour, "pickups").unionByName(
        waits.select("location_id", hour, (F.col("at") - F.col("came")).alias("wait")), allowMissingColumns=True
    )
    return (
        both.groupBy("location_id", "hour_of_day")
        .agg(F.sum("pickups").alias("pickups"), F.count("wait").alias("served_pickups"), F.sum("wait").alias("wait"))
        .select(
            "location_id",
            "hour_of_day",
            "pickups",
            "served_pickups",
            F.when(F.col("served_pickups") > 0, F.col("wait") / F.col("served_pickups") / MINUTE).alias("avg_wait_min"),
        )
    )
