"""Built-in Spark column expressions for the trip model.

All of them stay inside whole-stage code generation (no Python UDFs) and give
the same answer in any session time zone: trip timestamps are wall-clock
``timestamp_ntz`` values and are never converted to an instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their report labels; any other code, NULL included,
# is reported as "Other".
PAYMENT_LABELS: tuple[tuple[int, str], ...] = (
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
    (5, "Unknown"),
)
OTHER_PAYMENT_LABEL = "Other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentence_case(name: Column | str) -> Column:
    """Trim outer spaces, upper-case the first character, lower-case the rest.

    ``'JFK Airport'`` gives ``'Jfk airport'`` and ``' CORONA '`` gives
    ``'Corona'``. NULL stays NULL. Unlike ``initcap`` only the first word is
    capitalised.
    """
    trimmed = F.trim(_col(name))
    return F.concat(F.upper(F.substr(trimmed, F.lit(1), F.lit(1))), F.lower(F.substr(trimmed, F.lit(2))))


def _minute_number(ts: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of the wall-clock minute holding ``ts``."""
    return F.unix_date(F.to_date(ts)).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed between two wall-clock timestamps.

    The end truncated to the minute minus the start truncated to the minute, so
    10:00:59 to 10:01:01 is 1. Computed from calendar fields, which keeps it
    independent of the session time zone (no daylight-saving gaps).
    """
    return _minute_number(_col(end)) - _minute_number(_col(start))


def speed_mph(distance: Column | str, minutes: Column | str, on_zero: str = "inf") -> Column:
    """Average speed of a trip in miles per hour.

    NULL when the distance is 0. A trip inside one clock minute has 0 minutes;
    its speed is +Infinity (``on_zero="inf"``) or NULL (``on_zero="null"``).
    """
    if on_zero not in ("inf", "null"):
        raise ValueError("on_zero must be 'inf' or 'null'")
    d, m = _col(distance), _col(minutes)
    zero_value = F.lit(float("inf")) if on_zero == "inf" else F.lit(None).cast("double")
    return (
        F.when(d == 0, F.lit(None).cast("double"))
        .when(m == 0, zero_value)
        .otherwise(d / (m / F.lit(60.0)))
    )


def trip_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of a wall-clock timestamp, as bigint."""
    return F.hour(_col(ts)).cast("long")


def payment_label(code: Column | str) -> Column:
    """Report label of a payment type code."""
    c = _col(code)
    expr = None
    for value, label in PAYMENT_LABELS:
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr.otherwise(OTHER_PAYMENT_LABEL)


def round_cents(x: Column | str) -> Column:
    """Round a double to 2 places: the value times 100 to the nearest integer,
    halves away from zero, divided by 100 (1.005 gives 1.0, 0.125 gives 0.13)."""
    return F.round(_col(x) * 100) / 100


# Exact decimal type for money sums whose result is rounded to cents.
EXACT_DECIMAL = "decimal(38,10)"


def exact_mean(x: Column | str) -> Column:
    """Mean of a money column computed exactly, returned as the nearest double.

    A mean that lies exactly on a half cent (25.495) must round the same way
    whatever order the rows were summed in; summing as ``decimal(38,10)``
    makes the mean exact before it becomes a double.
    """
    return F.avg(_col(x).cast(EXACT_DECIMAL)).cast("double")


def to_int_half_even(x: Column | str, source_is_fractional: bool) -> Column:
    """Cast to int; a floating value goes to the nearest int, halves to even."""
    c = _col(x)
    return (F.bround(c, 0) if source_is_fractional else c).cast("int")


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime, date or ISO string."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def _time_of_day(ts: Column) -> Column:
    """Seconds since midnight, from the wall-clock fields, so no time zone matters."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def whole_days_between(earlier: Column | str, later: Column | str) -> Column:
    """Elapsed wall-clock days from ``earlier`` to ``later``, rounded down.

    47 hours 59 minutes is 1; a negative span rounds toward minus infinity.
    Works on calendar fields, so it ignores the session time zone.
    """
    a, b = _col(earlier), _col(later)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days - F.when(_time_of_day(b) < _time_of_day(a), 1).otherwise(0)


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from the start of 1970 to ``ts`` on a clock that is never put forward or back."""
    ts = _col(ts)
    seconds = F.unix_date(F.to_date(ts)).cast("long") * 86_400 + _time_of_day(ts)
    return (seconds * 1_000_000).cast("long")
