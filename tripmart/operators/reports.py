"""Report aggregations over the trip fact and the zone slice.

Each is a partial aggregate before one small shuffle keyed by low-cardinality
groups (dates, zones, hours, payment labels), so a hot pickup zone costs one
row per task, not a skewed reducer. Windows run only on aggregated rows: one
per payment label, per zone or per date, all bounded by the lookup size or the
time span, never by the trip count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import EXACT_DECIMAL, exact_mean, minutes_crossed, payment_label, pickup_hour, round_cents, speed_mph, trip_date
from tripmart.session import broadcast_within



def _count() -> F.Column:
    return F.count(F.lit(1))


def daily_metrics(fact: DataFrame) -> DataFrame:
    """Per pickup date: ``total_trips, avg_distance, avg_fare, avg_passengers,
    avg_speed``. ``avg_fare`` is the mean of ``total_amount``; means skip NULLs;
    one infinite speed makes the day's mean speed infinite."""
    return fact.groupBy(trip_date("pickup_datetime").alias("trip_date")).agg(
        _count().alias("total_trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("passenger_count").alias("avg_passengers"),
        F.avg("avg_speed_mph").alias("avg_speed"),
    )


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row: ``total_trips, total_revenue, avg_fare`` (rounded to cents).

    An empty input gives ``(0, NULL, NULL)``.
    """
    return fact.agg(
        _count().alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        round_cents(exact_mean("total_amount")).alias("avg_fare"),
    )


def daily_trend(fact: DataFrame, with_avg: bool = True) -> DataFrame:
    """Per pickup date, ascending: trips, revenue and (optionally) mean fare."""
    aggs = [_count().alias("total_trips"), F.sum("total_amount").alias("total_revenue")]
    if with_avg:
        aggs.append(F.avg("total_amount").alias("avg_fare"))
    return fact.groupBy(trip_date("pickup_datetime").alias("trip_date")).agg(*aggs).orderBy("trip_date")


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Per calendar month of pickup (its first day), ascending: trips, revenue, mean fare."""
    return (
        fact.groupBy(F.trunc(trip_date("pickup_datetime"), "month").alias("trip_month"))
        .agg(
            _count().alias("total_trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("total_amount").alias("avg_fare"),
        )
        .orderBy("trip_month")
    )


def zone_revenue(zone_rows: DataFrame) -> DataFrame:
    """Per cleaned pickup zone name (NULL is a group): revenue and trips."""
    return zone_rows.groupBy("pickup_zone").agg(
        F.sum("total_amount").alias("total_revenue"),
        _count().alias("total_trips"),
    )


def dropoff_zone_revenue(staged: DataFrame, zones: DataFrame, zone_rows: int) -> DataFrame:
    """Per cleaned dropoff zone name: ``dropoff_zone, total_revenue, total_trips``.

    Each valid trip with a dropoff id counts once per distinct cleaned
    ``(borough, zone)`` of that id in the lookup; ids missing from the lookup
    form the NULL zone. The distinct lookup triples (at most ``zone_rows``)
    are broadcast, so the trips are not shuffled for the join.
    """
    triples = zones.select(
        F.col("location_id").alias("dropoff_id"), "borough", F.col("zone_name").alias("dropoff_zone")
    ).distinct()
    return (
        staged.filter(F.col("dropoff_location_id").isNotNull())
        .join(broadcast_within(triples, zone_rows), F.col("dropoff_location_id") == F.col("dropoff_id"), "left")
        .groupBy("dropoff_zone")
        .agg(F.sum("total_amount").alias("total_revenue"), _count().alias("total_trips"))
    )


def top_zones(zone_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with the highest revenue; ties by name, NULL last.

    Zones are ordered by exact decimal sums: double sums of equal revenues can
    differ in their last digits.
    """
    return (
        zone_rows.groupBy("pickup_zone")
        .agg(
            F.sum("total_amount").alias("total_revenue"),
            _count().alias("total_trips"),
            F.sum(F.col("total_amount").cast("decimal(28,10)")).alias("exact"),
        )
        .orderBy(F.col("exact").desc(), F.col("pickup_zone").asc_nulls_last())
        .limit(k)
        .drop("exact")
    )


def borough_revenue(zone_rows: DataFrame) -> DataFrame:
    """Per pickup borough as written in the lookup: trips, revenue, mean fare."""
    return zone_rows.groupBy(F.col("pickup_borough").alias("borough")).agg(
        _count().alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_fare"),
    )


def zone_daily_revenue(zone_rows: DataFrame) -> DataFrame:
    """Per pickup date and zone: trips and revenue."""
    return zone_rows.groupBy(trip_date("pickup_datetime").alias("trip_date"), "pickup_zone").agg(
        _count().alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
    )


def demand_heatmap(zone_rows: DataFrame) -> DataFrame:
    """Trips per zone and pickup hour; empty cells absent; zone (NULL last), hour."""
    return (
        zone_rows.groupBy("pickup_zone", pickup_hour("pickup_datetime").alias("pickup_hour"))
        .agg(_count().alias("total_trips"))
        .orderBy(F.col("pickup_zone").asc_nulls_last(), "pickup_hour")
    )


def demand_matrix(zone_rows: DataFrame) -> DataFrame:
    """One row per zone with ``hour_00`` .. ``hour_23`` trip counts, 0 when none.

    A single aggregate of 24 conditional counts: no pivot discovery job and
    one shuffle.
    """
    hour = pickup_hour("pickup_datetime")
    return zone_rows.groupBy("pickup_zone").agg(
        *[F.count_if(hour == h).alias(f"hour_{h:02d}") for h in range(24)]
    )


def payment_counts(fact: DataFrame) -> DataFrame:
    """Trips per payment label, most used first, ties by label."""
    return (
        fact.groupBy(payment_label("payment_type").alias("payment_method"))
        .agg(_count().alias("total_trips"))
        .orderBy(F.col("total_trips").desc(), "payment_method")
    )


def _share(counts: DataFrame, *partition: str) -> DataFrame:
    whole = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return counts.withColumn(
        "percentage",
        round_cents(F.col("total_trips") * 100 / F.sum("total_trips").over(whole)),
    )


def payment_share(fact: DataFrame) -> DataFrame:
    """Trips and percentage share per payment label (at most six rows)."""
    return _share(payment_counts(fact)).orderBy(F.col("total_trips").desc(), "payment_method")


def zone_payment_share(zone_rows: DataFrame) -> DataFrame:
    """Per zone and payment label: trips and share of the zone's trips."""
    counts = zone_rows.groupBy("pickup_zone", payment_label("payment_type").alias("payment_method")).agg(
        _count().alias("total_trips")
    )
    return _share(counts, "pickup_zone")


def daily_payment_share(fact: DataFrame) -> DataFrame:
    """Per pickup date and payment label: trips and share of the date's trips."""
    counts = fact.groupBy(trip_date("pickup_datetime").alias("trip_date"), payment_label("payment_type").alias("payment_method")).agg(
        _count().alias("total_trips")
    )
    return _share(counts, "trip_date")


def date_bounds(fact: DataFrame) -> DataFrame:
    """One row: earliest and latest pickup date (NULLs on an empty fact)."""
    return fact.agg(F.min(trip_date("pickup_datetime")).alias("min_date"), F.max(trip_date("pickup_datetime")).alias("max_date"))


def recent_daily_counts(fact: DataFrame, days: int = 7) -> DataFrame:
    """``tanggal, trips`` of the ``days`` latest dates that have trips, newest first."""
    return (
        fact.groupBy(trip_date("pickup_datetime").alias("tanggal"))
        .agg(_count().alias("trips"))
        .orderBy(F.col("tanggal").desc())
        .limit(days)
    )


def latest_day_summary(fact: DataFrame) -> DataFrame:
    """``tanggal, total_trip, total_revenue, avg_fare`` of the latest date; no row if empty."""
    return (
        fact.groupBy(trip_date("pickup_datetime").alias("tanggal"))
        .agg(
            _count().alias("total_trip"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("total_amount").alias("avg_fare"),
        )
        .orderBy(F.col("tanggal").desc())
        .limit(1)
    )


def hourly_speed_profile(fact: DataFrame) -> DataFrame:
    """Per pickup hour: trips, trips inside one clock minute, and the mean speed
    of the others (their speed is finite)."""
    minutes = F.col("trip_duration_min")
    return (
        fact.groupBy(pickup_hour("pickup_datetime").alias("pickup_hour"))
        .agg(
            _count().alias("total_trips"),
            F.count_if(minutes == 0).alias("zero_minute_trips"),
            F.avg(F.when(minutes > 0, F.col("avg_speed_mph"))).alias("avg_speed_mph"),
        )
        .orderBy("pickup_hour")
    )


def zone_hour_speed_profile(zone_rows: DataFrame) -> DataFrame:
    """Per zone and pickup hour: trips and the mean of the finite speeds.

    Trips inside one clock minute have no finite speed; they count as trips only.
    """
    minutes = minutes_crossed("pickup_datetime", "dropoff_datetime")
    return zone_rows.groupBy("pickup_zone", pickup_hour("pickup_datetime").alias("pickup_hour")).agg(
        _count().alias("total_trips"),
        F.avg(speed_mph("trip_distance", minutes, on_zero="null")).alias("avg_speed_mph"),
    )


def monthly_zone_share(zone_rows: DataFrame) -> DataFrame:
    """Per calendar month of pickup and zone: trips, revenue and their share of the month in percent."""
    totals = zone_rows.groupBy(F.trunc(trip_date("pickup_datetime"), "month").alias("trip_month"), "pickup_zone").agg(
        _count().alias("total_trips"), F.sum("total_amount").alias("total_revenue")
    )
    month = Window.partitionBy("trip_month")
    return totals.withColumns(
        {
            "trip_share": F.col("total_trips") * 100 / F.sum("total_trips").over(month),
            "revenue_share": F.col("total_revenue") * 100 / F.sum("total_revenue").over(month),
        }
    )


#: Dashboard reports by the columns that each is grouped by.
DASHBOARD_KEYS = {
    "kpis": (),
    "daily_trend": ("trip_date",),
    "top_zones": ("pickup_zone",),
    "heatmap": ("pickup_zone", "pickup_hour"),
    "payments": ("payment_method",),
}


def dashboard(fact_slice: DataFrame, k: int = 10) -> DataFrame:
    """All five dashboard reports over one zone slice, as rows told apart by ``report``.

    Columns: ``report, trip_date, pickup_zone, pickup_hour, payment_method,
    total_trips, total_revenue, avg_fare``; those a report lacks are NULL.
    Grouping sets give all of them in one scan. An empty slice has only its
    ``kpis`` row.
    """
    columns = ("trip_date", "pickup_zone", "pickup_hour", "payment_method")
    trips = fact_slice.select(
        trip_date("pickup_datetime").alias("trip_date"),
        "pickup_zone",
        pickup_hour("pickup_datetime").alias("pickup_hour"),
        payment_label("payment_type").alias("payment_method"),
        "total_amount",
        F.lit(1).alias("trips"),
    )
    # A row that counts nothing, so that there is a total even without trips.
    none = fact_slice.sparkSession.range(1).select(F.lit(0).alias("trips"))
    sums = (
        trips.unionByName(none, allowMissingColumns=True)
        .groupingSets([[F.col(c) for c in keys] for keys in DASHBOARD_KEYS.values()], *columns)
        .agg(
            F.grouping_id().alias("set"),
            F.sum("trips").alias("total_trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum(F.col("total_amount").cast(EXACT_DECIMAL)).alias("exact"),
        )
    )
    # Each bit of the grouping id, the first column's highest, says that a column is not among the keys.
    sets = {name: sum(1 << 3 - i for i, c in enumerate(columns) if c not in keys) for name, keys in DASHBOARD_KEYS.items()}
    report = reduce(lambda e, item: F.when(F.col("set") == item[1], item[0]).otherwise(e), sets.items(), F.lit(None))
    rank = F.row_number().over(Window.partitionBy("report").orderBy(F.col("exact").desc(), F.col("pickup_zone").asc_nulls_last()))
    named = sums.withColumn("report", report).where("total_trips > 0 OR report = 'kpis'").withColumn("rank", rank)
    mean = round_cents((F.col("exact") / F.col("total_trips")).cast("double"))
    return named.where((F.col("report") != "top_zones") | (F.col("rank") <= k)).select(
        "report",
        *columns,
        "total_trips",
        F.when(F.col("report").isin("kpis", "daily_trend", "top_zones"), F.col("revenue")).alias("total_revenue"),
        F.when((F.col("report") == "kpis") & (F.col("total_trips") > 0), mean).alias("avg_fare"),
    )
