"""Approximate per-date statistics from mergeable sketches.

Both use Spark's built-in sketch aggregates: each task builds a small sketch
per date and only sketches are shuffled, so memory per group stays bounded
however many trips a date (or a hot zone) holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip_date
from tripmart.session import bounded_broadcast

# Rank accuracy of the quantile sketch: estimates are within n / accuracy
# ranks of the exact quantile.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Size of the stored quantile sketches: ranks are off by about a third of a percent.
KLL_SIZE = 800
# Logarithm of the registers of the stored distinct-count sketches: about 0.8% off.
HLL_LOG_SIZE = 14


def daily_fare_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup date: ``trips`` (exact) and the approximate median and 90th
    percentile of ``total_amount`` (each an actual value of that date)."""
    quantiles = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (
        fact.groupBy(trip_date("pickup_datetime").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"), quantiles.alias("q"))
        .select("trip_date", "trips", F.col("q")[0].alias("median_total"), F.col("q")[1].alias("p90_total"))
    )


def daily_distinct_routes(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per pickup date: ``trips`` (exact) and ``routes_estimate``, the
    approximate number of distinct (pickup id, dropoff id) pairs with both
    ids present (0 when none)."""
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    route = F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu, do))
    return staged.groupBy(trip_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(route, rsd).cast("double").alias("routes_estimate"),
    )


def zone_day_summaries(zone_rows: DataFrame) -> DataFrame:
    """``trip_date, pickup_zone, trips, routes, totals``: what each zone's day adds to any report.

    ``routes`` is a sketch of the distinct (pickup id, dropoff id) pairs and
    ``totals`` one of the charged totals. Both can be merged over any dates and
    zones, so stored summaries answer later questions without the trips.
    """
    route = F.shiftleft(F.col("pickup_location_id").cast("long"), 32) + F.col("dropoff_location_id")
    return zone_rows.groupBy(trip_date("pickup_datetime").alias("trip_date"), "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(route, HLL_LOG_SIZE).alias("routes"),
        F.kll_sketch_agg_double("total_amount", KLL_SIZE).alias("totals"),
    )


def days_by_year(summaries: DataFrame, *keys: str) -> DataFrame:
    """``*keys, year, days``: the summaries of a year's days in one row, at most 366 of them."""
    day = F.struct("trip_date", "trips", "routes", "totals")
    return summaries.groupBy(*keys, F.year("trip_date").alias("year")).agg(F.collect_list(day).alias("days"))


def merged_days() -> Column:
    """One summary of those ``days`` that lie between ``first_day`` and ``last_day``; NULL if none does.

    It merges the sketches within the row, so that only the merged one goes on.
    """

    def merge(one: Column, other: Column) -> Column:
        return F.struct(
            (one.trips + other.trips).alias("trips"),
            F.hll_union(one.routes, other.routes).alias("routes"),
            F.kll_sketch_merge_double(one.totals, other.totals).alias("totals"),
        )

    picked = F.filter("days", lambda day: day.trip_date.between(F.col("first_day"), F.col("last_day")))
    parts = F.transform(picked, lambda day: F.struct(day.trips.alias("trips"), day.routes.alias("routes"), day.totals.alias("totals")))
    return F.when(F.size(parts) > 0, F.reduce(F.slice(parts, 2, F.size(parts)), F.get(parts, F.lit(0)), merge))


def estimate_requests(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """``filter_id, total_trips, routes_estimate, median_total, p90_total`` of every request.

    Reads only :func:`zone_day_summaries`, best stored. Trips are counted
    exactly. The days of a request are merged where their summaries lie, so one
    summary per request and listed zone is shuffled, however many days it spans.
    Equal requests are answered once, and so are equal dates of a zone. Without
    trips the answer is ``0, 0, NULL, NULL``.
    """
    merged = [
        F.sum("part.trips").alias("trips"),
        F.hll_union_agg("part.routes").alias("routes"),
        F.kll_merge_agg_double("part.totals").alias("totals"),
    ]
    first, last = summaries.agg(F.min("trip_date"), F.max("trip_date")).first()
    names = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("zones", F.array().cast("array<string>")))))
    asked = requests.select(
        "filter_id", "start_date", "end_date", (F.coalesce(F.size("zones"), F.lit(0)) > 0).alias("listed"), names.alias("names")
    )
    ask = ["start_date", "end_date", "listed", "names"]
    start, end = F.greatest("start_date", F.lit(first)), F.least("end_date", F.lit(last))
    dated = asked.select(*ask, start.alias("first_day"), end.alias("last_day")).distinct().where("first_day <= last_day")
    years = dated.withColumn("year", F.explode(F.sequence(F.year("first_day"), F.year("last_day"))))
    # Merging takes time, not space: a fixed number of tasks keeps few large ones from doing it all.
    tasks = 4 * requests.sparkSession.sparkContext.defaultParallelism

    per_day = summaries.select("trip_date", F.struct("trips", "routes", "totals").alias("part")).groupBy("trip_date").agg(*merged)
    whole = years.where("NOT listed").repartition(tasks).join(F.broadcast(days_by_year(per_day)), "year")

    place = ["pickup_zone", "year"]
    spans = years.where("listed").withColumn("pickup_zone", F.explode("names"))
    spans = spans.groupBy(*place, "first_day", "last_day").agg(F.collect_list(F.struct(*ask)).alias("asks"))
    zones = spans.repartition(tasks, *place).join(days_by_year(summaries, "pickup_zone").repartition(tasks, *place), place)
    zones = zones.select("asks", merged_days().alias("part")).select(F.explode("asks").alias("ask"), "part").select("ask.*", "part")

    parts = whole.select(*ask, merged_days().alias("part")).union(zones).where("part IS NOT NULL")
    answers = parts.groupBy(*ask).agg(*merged)
    answers = answers.select(
        *ask,
        "trips",
        F.hll_sketch_estimate("routes").cast("double").alias("routes"),
        F.kll_sketch_get_quantile_double("totals", F.lit(0.5)).alias("median_total"),
        F.kll_sketch_get_quantile_double("totals", F.lit(0.9)).alias("p90_total"),
    )
    return asked.join(bounded_broadcast(answers), ask, "left").select(
        "filter_id",
        F.coalesce("trips", F.lit(0)).cast("long").alias("total_trips"),
        F.coalesce("routes", F.lit(0.0)).alias("routes_estimate"),
        "median_total",
        "p90_total",
    )
