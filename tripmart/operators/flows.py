"""How trips move: routes between zones, arrivals against departures, trips under way.

All work on valid staged trips and never look zones up. Trips are aggregated
before any window, so windows see one row per zone, hour or clock time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import minutes_crossed, pickup_hour, trip_date
from tripmart.session import broadcast_within, ensure_checkpoint_dir

#: More than any chain of routes has legs.
LEGS = 1 << 20


def route_travel_times(staged: DataFrame) -> DataFrame:
    """Per pickup and dropoff id: trips, revenue, mean distance, median minutes.

    Direction matters and a NULL id is a value of its own. The median is exact:
    each task sends how often every duration occurs, not the trips.
    """
    return staged.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.median(minutes_crossed("pickup_datetime", "dropoff_datetime")).alias("median_duration_min"),
    )


def travel_matrix(routes: DataFrame) -> DataFrame:
    """Expected minutes between all zones: ``from_location_id, to_location_id, legs, travel_min``.

    ``routes`` are those of :func:`route_travel_times`. A pair with trips of its
    own takes their median time. Any other takes the quickest chain of routes,
    of equally quick ones that with fewest legs; pairs that no chain connects
    have no row. Each step joins the known chains with each other, so chains of
    any length are found in a few steps. The table has at most one row per pair
    of zones, however many trips there are.
    """
    ensure_checkpoint_dir(routes.sparkSession)
    # A way is one number, half minutes before legs: ways are added and compared as a whole.
    way = F.round(F.col("median_duration_min") * 2).cast("long") * LEGS + 1
    ends = [F.col("pickup_location_id").alias("start"), F.col("dropoff_location_id").alias("stop")]
    direct = routes.where("pickup_location_id != dropoff_location_id").select(*ends, way.alias("way")).checkpoint()
    ways, before = direct, None
    while True:
        state = ways.agg(F.count("*"), F.sum("way")).first()
        if state == before:
            break
        before = state
        onward = ways.select(F.col("start").alias("stop"), F.col("stop").alias("end"), F.col("way").alias("rest"))
        chains = ways.join(broadcast_within(onward, state[0], exact=True), "stop").where("start != end")
        chains = chains.select("start", F.col("end").alias("stop"), F.col("way") + F.col("rest"))
        ways = ways.union(chains).groupBy("start", "stop").agg(F.min("way").alias("way")).checkpoint()
    own = direct.withColumnRenamed("way", "own")
    way = F.coalesce("own", "way")
    return ways.join(own, ["start", "stop"], "left").select(
        F.col("start").alias("from_location_id"),
        F.col("stop").alias("to_location_id"),
        (way % LEGS).cast("int").alias("legs"),
        (F.floor(way / LEGS) / 2).alias("travel_min"),
    )


def zone_flow_balance(staged: DataFrame) -> DataFrame:
    """Per zone id and hour of day: ``departures, arrivals, net_arrivals``.

    A trip departs in the hour of its pickup and arrives in that of its dropoff.
    """
    ends = F.array(
        F.struct(
            F.col("pickup_location_id").alias("location_id"),
            pickup_hour("pickup_datetime").alias("hour_of_day"),
            F.lit(True).alias("departs"),
        ),
        F.struct(
            F.col("dropoff_location_id").alias("location_id"),
            pickup_hour("dropoff_datetime").alias("hour_of_day"),
            F.lit(False).alias("departs"),
        ),
    )
    flows = (
        staged.select(F.explode(ends).alias("end"))
        .select("end.*")
        .groupBy("location_id", "hour_of_day")
        .agg(F.count_if("departs").alias("departures"), F.count_if(~F.col("departs")).alias("arrivals"))
    )
    return flows.withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))


def peak_trips_under_way(staged: DataFrame) -> DataFrame:
    """Per pickup date: the most trips under way at one of its pickup times, and the earliest such time.

    A trip is under way from its pickup until just before its dropoff. Each
    clock time adds its pickups and takes off its dropoffs; running totals are
    built inside every hour and start from the sum of all earlier hours, so no
    task sorts more than one hour's clock times.
    """
    moments = F.array(
        F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("pickups")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("pickups")),
    )
    changes = (
        staged.select(F.explode(moments).alias("m"))
        .select("m.*")
        .groupBy("moment")
        .agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups"))
        .withColumn("trip_date", trip_date("moment"))
        .withColumn("hour", F.hour("moment"))
    )
    earlier = Window.orderBy("trip_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("trip_date", "hour").agg(F.sum("change").alias("change"))
    hours = hours.select("trip_date", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("trip_date", "hour").orderBy("moment"))
    under_way = changes.withColumn("so_far", so_far).join(hours, ["trip_date", "hour"])
    peak = F.min(F.struct((-F.col("so_far") - F.col("carried")).alias("less"), "moment"))
    return (
        under_way.where("pickups > 0")
        .groupBy("trip_date")
        .agg(peak.alias("peak"))
        .select("trip_date", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.moment").alias("peak_at"))
    )
