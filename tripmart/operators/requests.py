"""Answering every stored report request at once.

Requests are data and grow with the trips; each names a pickup-date range and
an optional zone list. Joining every request to the trips it selects would
cost (requests x trips). Instead the zone slice is first reduced to a cube,
one row per (trip date, zone, report dimension), whose size the time span and
the zone lookup bound. Requests are then answered from the cube:

- Dates that have trips are numbered 1..N. A request's range becomes the
  ordinal interval ``(lo, hi]``, looked up in a calendar of the data's days.
- For each cube key (zone and report dimension) running totals over the
  ordinals are laid out densely: one row per key and ordinal from the key's
  first date on. A total over ``(lo, hi]`` is then ``C(hi) - C(lo)``, two
  equi-join lookups per key and request, whatever the range's length.
- A request without a zone list joins every key on the ordinal ``hi``; a
  zone list is exploded (repeats removed) and joined on zone and ``hi``.

Counts are exact. Revenue is summed per cube cell in double, then the running
totals are kept in ``decimal(38,10)`` so that ``C(hi) - C(lo)`` adds no
cancellation error and equal revenues stay equal for top-k tie-breaks; the
results are cast back to double.
The cube, the date ordinals and the running totals are broadcast behind a
row-count check; requests are never shuffled against the trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import EXACT_DECIMAL, payment_label, pickup_hour, round_cents, sentence_case, trip_date
from tripmart.session import bounded_broadcast, broadcast_within, ensure_checkpoint_dir

EXACT_REVENUE = EXACT_DECIMAL


def by_hour() -> tuple[str, Column]:
    """What the heatmap is grouped by, besides the zone."""
    return "pickup_hour", pickup_hour("pickup_datetime")


def by_payment() -> tuple[str, Column]:
    """What the payment report is grouped by, besides the zone."""
    return "payment_method", payment_label("payment_type")


def slice_cube(zone_rows: DataFrame, dims: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """``trip_date, pickup_zone, *dims, trips, revenue`` of the zone slice.

    The trips are scanned once; the cube is checkpointed to the shared
    checkpoint folder, so the size checks and the several uses below read
    the small cube instead of scanning the trips again.
    """
    keys = [trip_date("pickup_datetime").alias("trip_date"), F.col("pickup_zone")]
    keys += [expr.alias(name) for name, expr in dims]
    cube = zone_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast("decimal(28,10)")).cast("double").alias("revenue"),
    )
    ensure_checkpoint_dir(cube.sparkSession)
    return cube.checkpoint()


def date_ordinals(cube: DataFrame) -> DataFrame:
    """``trip_date, ordinal``: the cube's dates numbered 1..N in order.

    One row per date with trips; the single-partition window sorts only
    those few rows.
    """
    dates = cube.select("trip_date").distinct()
    return dates.withColumn("ordinal", F.row_number().over(Window.orderBy("trip_date")))


def date_calendar(cube: DataFrame) -> DataFrame:
    """``day, ordinal, is_trip_date``: every calendar day from the first to the
    last date with trips, with how many dates with trips fall on or before it.

    The cube's dates are numbered 1..N (a window over the N dates only) and
    each ordinal is spread over the days up to the next date with trips, so
    the table has one row per day of the data's time span.
    """
    ordinals = date_ordinals(cube)
    following = F.lead("trip_date").over(Window.orderBy("trip_date"))
    spans = ordinals.select(
        "ordinal",
        F.col("trip_date").alias("first_day"),
        F.coalesce(F.date_sub(following, 1), F.col("trip_date")).alias("last_day"),
    )
    days = spans.select(F.explode(F.sequence("first_day", "last_day")).alias("day"), "ordinal", "first_day")
    return days.select("day", "ordinal", (F.col("day") == F.col("first_day")).alias("is_trip_date"))


@dataclass(frozen=True)
class Calendar:
    """The checkpointed calendar of a cube, broadcast-ready, with its span."""

    days: DataFrame
    dates: int
    first_day: object
    last_day: object

    @classmethod
    def of(cls, cube: DataFrame) -> "Calendar":
        table = date_calendar(cube).checkpoint()
        stats = table.agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("ordinal").alias("dates"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        ).first()
        return cls(broadcast_within(table, stats.rows, exact=True), stats.dates or 0, stats.first_day, stats.last_day)

    @property
    def ordinals(self) -> DataFrame:
        """``trip_date, ordinal`` of the dates with trips (``dates`` rows,
        hinted for broadcast: a checkpointed table carries no size estimate)."""
        dated = self.days.filter("is_trip_date").select(F.col("day").alias("trip_date"), "ordinal")
        return broadcast_within(dated, self.dates, exact=True)


def request_bounds(requests: DataFrame, calendar: DataFrame, last_day) -> DataFrame:
    """``filter_id, zones, lo, hi``: the request's dates as ordinals ``(lo, hi]``.

    ``hi`` counts the dates with trips up to the end date, ``lo`` those before
    the start date; both are found by an equi-join on the day against the
    broadcast calendar. Days after ``last_day`` are clamped to it; days before
    the first date with trips miss the calendar and count 0. A range with no
    date with trips (a start after its end included) gets ``hi <= lo`` and is
    dropped. No request is shuffled.
    """
    last = F.lit(last_day)
    hi_day = F.least(F.col("end_date"), last)
    lo_day = F.least(F.date_sub(F.col("start_date"), 1), last)
    hi_cal = calendar.select(F.col("day").alias("hi_day"), F.col("ordinal").alias("hi_ordinal"))
    lo_cal = calendar.select(F.col("day").alias("lo_day"), F.col("ordinal").alias("lo_ordinal"))
    return (
        requests.select("filter_id", "zones", hi_day.alias("hi_at"), lo_day.alias("lo_at"))
        .join(hi_cal, F.col("hi_at") == F.col("hi_day"), "left")
        .join(lo_cal, F.col("lo_at") == F.col("lo_day"), "left")
        .select(
            "filter_id",
            "zones",
            F.coalesce(F.col("lo_ordinal"), F.lit(0)).alias("lo"),
            F.coalesce(F.col("hi_ordinal"), F.lit(0)).alias("hi"),
        )
        .filter(F.col("hi") > F.col("lo"))
    )


def running_totals(cube: DataFrame, ordinals: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """``*keys, at, cum_trips, cum_revenue``: totals of each key over ordinals
    ``1..at``, one row per key and ordinal from the key's first ordinal to
    ``n``; ``ordinals`` should come broadcast.

    Each key's window holds at most N rows; the dense layout comes from
    exploding each running total over the ordinals up to the key's next one.
    """
    with_ord = cube.join(ordinals, "trip_date")
    by_key = Window.partitionBy(*keys).orderBy("ordinal")
    running = with_ord.select(
        *keys,
        "ordinal",
        F.sum("trips").over(by_key.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_trips"),
        F.sum(F.col("revenue").cast(EXACT_REVENUE)).over(by_key.rowsBetween(Window.unboundedPreceding, 0)).alias(
            "cum_revenue"
        ),
        F.coalesce(F.lead("ordinal").over(by_key) - 1, F.lit(n)).alias("until"),
    )
    return running.select(
        *keys,
        F.explode(F.sequence(F.col("ordinal"), F.col("until"))).alias("at"),
        "cum_trips",
        "cum_revenue",
    )


def _totals_schema(cube: DataFrame, keys: Sequence[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in cube.schema.fields}
    cols = ", ".join(f"{k} {types[k]}" for k in keys)
    return f"filter_id bigint, {cols}, trips bigint, revenue {EXACT_REVENUE}"


def _no_zone_list(zones: Column) -> Column:
    return zones.isNull() | (F.size(zones) == 0)


def over_zones(cube: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """The cube with all zones taken together, under the zone NULL."""
    return cube.groupBy("trip_date", *dims).agg(
        F.lit(None).cast("string").alias("pickup_zone"),
        F.sum("trips").alias("trips"),
        F.sum(F.col("revenue").cast(EXACT_REVENUE)).cast("double").alias("revenue"),
    )


def split_totals(requests: DataFrame, cube: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """:func:`range_totals` whose zones are to be summed anyway.

    A request without a zone list meets one row per ``dims``, not one per zone.
    """
    listed = ~_no_zone_list(F.col("zones"))
    every_zone = range_totals(requests.where(~listed), over_zones(cube, dims).checkpoint(), dims)
    return every_zone.unionByName(range_totals(requests.where(listed), cube, dims))


def range_totals(requests: DataFrame, cube: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """``filter_id, pickup_zone, *dims, trips, revenue`` over each request's
    slice, for every key with at least one slice row (revenue as decimal).

    The date ordinals and the dense running totals are checkpointed once;
    their row counts are the proven bounds for broadcasting them.
    """
    keys = ["pickup_zone", *dims]
    calendar = Calendar.of(cube)
    if calendar.dates == 0:
        return requests.sparkSession.createDataFrame([], _totals_schema(cube, keys))
    bounds = request_bounds(requests, calendar.days, calendar.last_day)
    dense = running_totals(cube, calendar.ordinals, keys, calendar.dates).checkpoint()
    totals = broadcast_within(dense, dense.count(), exact=True)

    every_zone = bounds.filter(_no_zone_list(F.col("zones"))).select("filter_id", "lo", "hi")
    upper_all = every_zone.join(totals, F.col("at") == F.col("hi")).drop("at")

    listed = bounds.filter(~_no_zone_list(F.col("zones"))).select(
        "filter_id", "lo", "hi", F.explode(F.array_distinct("zones")).alias("wanted_zone")
    )
    upper_listed = (
        listed.join(totals, (F.col("pickup_zone") == F.col("wanted_zone")) & (F.col("at") == F.col("hi")))
        .drop("at", "wanted_zone")
    )
    upper = upper_all.unionByName(upper_listed)

    lower = totals.select(
        *[F.col(k).alias(f"lower_{k}") for k in keys],
        F.col("at").alias("lower_at"),
        F.col("cum_trips").alias("lower_trips"),
        F.col("cum_revenue").alias("lower_revenue"),
    )
    match = F.col("lower_at") == F.col("lo")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"lower_{k}"))
    joined = upper.join(lower, match, "left")
    trips = F.col("cum_trips") - F.coalesce(F.col("lower_trips"), F.lit(0))
    revenue = F.col("cum_revenue") - F.coalesce(F.col("lower_revenue"), F.lit(0).cast(EXACT_REVENUE))
    return joined.select("filter_id", *keys, trips.alias("trips"), revenue.alias("revenue")).filter(
        F.col("trips") > 0
    )


def request_kpis(zone_rows: DataFrame, requests: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """``filter_id, total_trips, total_revenue, avg_fare`` of every request;
    ``(0, NULL, NULL)`` for an empty slice.

    Every request contributes one zero row next to its per-key totals, and a
    single aggregation by request (map-side combined, one exchange) gives all
    requests, empty ones included, with no join back to the request table.
    """
    totals = split_totals(requests, cube or slice_cube(zone_rows)).select(
        "filter_id", F.col("trips").cast("long").alias("trips"), "revenue"
    )
    zeros = requests.select(
        "filter_id", F.lit(0).cast("long").alias("trips"), F.lit(None).cast(EXACT_REVENUE).alias("revenue")
    )
    per_request = totals.unionByName(zeros).groupBy("filter_id").agg(
        F.sum("trips").alias("total_trips"), F.sum("revenue").alias("exact_revenue")
    )
    mean = (F.col("exact_revenue") / F.col("total_trips")).cast("double")
    return per_request.select(
        "filter_id",
        F.col("total_trips").cast("long").alias("total_trips"),
        F.col("exact_revenue").cast("double").alias("total_revenue"),
        F.when(F.col("total_trips") > 0, round_cents(mean)).alias("avg_fare"),
    )


def request_top_zones(zone_rows: DataFrame, requests: DataFrame, k: int = 10, cube: DataFrame | None = None) -> DataFrame:
    """``filter_id, rank, pickup_zone, total_revenue, total_trips``: each
    request's ``k`` highest-revenue zones; ties by zone name, NULL last."""
    zones = range_totals(requests, cube or slice_cube(zone_rows))
    order = Window.partitionBy("filter_id").orderBy(F.col("revenue").desc(), F.col("pickup_zone").asc_nulls_last())
    return (
        zones.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(
            "filter_id",
            F.col("rank").cast("int").alias("rank"),
            "pickup_zone",
            F.col("revenue").cast("double").alias("total_revenue"),
            F.col("trips").alias("total_trips"),
        )
    )


def request_heatmap(zone_rows: DataFrame, requests: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """``filter_id, pickup_zone, pickup_hour, total_trips``; empty cells absent."""
    cube = cube or slice_cube(zone_rows, [by_hour()])
    return range_totals(requests, cube, ["pickup_hour"]).select(
        "filter_id", "pickup_zone", "pickup_hour", F.col("trips").alias("total_trips")
    )


def request_payment_counts(zone_rows: DataFrame, requests: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """``filter_id, payment_method, total_trips`` of every request."""
    cube = cube or slice_cube(zone_rows, [by_payment()])
    return (
        split_totals(requests, cube, ["payment_method"])
        .groupBy("filter_id", "payment_method")
        .agg(F.sum("trips").alias("total_trips"))
    )


def request_daily_trend(zone_rows: DataFrame, requests: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """``filter_id, trip_date, total_trips, total_revenue`` per request and date.

    The output is per date: each request is expanded to the ordinals of its
    dates with trips, ``(lo, hi]`` from the calendar, and, with a zone list,
    to its zones; each (request, date, zone) then meets one cube row in an
    equi-join against the broadcast cube.
    """
    cube = cube or slice_cube(zone_rows)
    calendar = Calendar.of(cube)
    if calendar.dates == 0:
        return requests.sparkSession.createDataFrame(
            [], "filter_id bigint, trip_date date, total_trips bigint, total_revenue double"
        )
    bounds = request_bounds(requests, calendar.days, calendar.last_day)
    request_dates = bounds.select(
        "filter_id", "zones", F.explode(F.sequence(F.col("lo") + 1, F.col("hi"))).alias("ordinal")
    )
    by_ordinal = cube.join(calendar.ordinals, "trip_date")
    per_date = by_ordinal.groupBy("ordinal", "trip_date").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
    )
    per_date = broadcast_within(per_date, calendar.dates, exact=True)
    from_all = (
        request_dates.filter(_no_zone_list(F.col("zones")))
        .join(per_date, "ordinal")
        .select("filter_id", "trip_date", "trips", "revenue")
    )
    listed = request_dates.filter(~_no_zone_list(F.col("zones"))).select(
        "filter_id", "ordinal", F.explode(F.array_distinct("zones")).alias("pickup_zone")
    )
    from_listed = listed.join(bounded_broadcast(by_ordinal), ["ordinal", "pickup_zone"]).select(
        "filter_id", "trip_date", "trips", "revenue"
    )
    return (
        from_all.unionByName(from_listed)
        .groupBy("filter_id", "trip_date")
        .agg(F.sum("trips").alias("total_trips"), F.sum("revenue").alias("total_revenue"))
    )


def all_reports(zone_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """All five dashboard reports of every request, told apart by ``report``.

    Columns: ``filter_id, report, trip_date, pickup_zone, pickup_hour,
    payment_method, total_trips, total_revenue, avg_fare``; those a report lacks
    are NULL. The trips are read once, into a cube that all reports share.
    """
    finest = slice_cube(zone_rows, [by_hour(), by_payment()])

    def cube(*dims: str) -> DataFrame:
        exact = F.sum(F.col("revenue").cast(EXACT_REVENUE)).cast("double")
        return finest.groupBy("trip_date", "pickup_zone", *dims).agg(F.sum("trips").alias("trips"), exact.alias("revenue")).checkpoint()

    plain = cube()
    reports = {
        "kpis": request_kpis(zone_rows, requests, plain),
        "daily_trend": request_daily_trend(zone_rows, requests, plain),
        "top_zones": request_top_zones(zone_rows, requests, cube=plain).drop("rank"),
        "heatmap": request_heatmap(zone_rows, requests, cube("pickup_hour")),
        "payments": request_payment_counts(zone_rows, requests, cube("payment_method")),
    }
    types = {
        "trip_date": "date",
        "pickup_zone": "string",
        "pickup_hour": "long",
        "payment_method": "string",
        "total_trips": "long",
        "total_revenue": "double",
        "avg_fare": "double",
    }
    parts = [
        report.select(
            "filter_id",
            F.lit(name).alias("report"),
            *[(F.col(c) if c in report.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
        )
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def request_zone_matches(requests: DataFrame, zone_names: DataFrame, zone_rows_bound: int) -> DataFrame:
    """``filter_id, position, zone, matched, suggested_zone`` for every name a
    stored request lists (1-based position, repeats kept).

    ``matched`` says whether the name equals a cleaned zone name exactly; a
    name that matches nothing selects no trips, silently. ``suggested_zone``
    is the cleaned name the listed one becomes after sentence-casing, when
    such a zone exists (so ``CENTRAL STATION PLAZA`` points to ``Central
    station plaza``). ``zone_names`` are the lookup's cleaned names, at most
    ``zone_rows_bound`` rows, joined by broadcast.
    """
    names = broadcast_within(
        zone_names.select(F.col("zone_name").alias("known_name")).distinct(), zone_rows_bound
    )
    listed = requests.select("filter_id", F.posexplode("zones").alias("position", "zone"))
    exact = listed.join(names, F.col("zone") == F.col("known_name"), "left").select(
        "filter_id", "position", "zone", F.col("known_name").isNotNull().alias("matched")
    )
    fixed = names.select(F.col("known_name").alias("suggested_zone"))
    return exact.join(fixed, sentence_case(F.col("zone")) == F.col("suggested_zone"), "left").select(
        "filter_id",
        (F.col("position") + 1).cast("int").alias("position"),
        "zone",
        "matched",
        "suggested_zone",
    )
