"""Column expressions shared by the operators. Each returns a ``Column``."""

from tripmart.functions.columns import (
    EXACT_DECIMAL,
    exact_mean,
    minutes_crossed,
    ntz_literal,
    payment_label,
    pickup_hour,
    round_cents,
    sentence_case,
    speed_mph,
    to_int_half_even,
    trip_date,
    wall_clock_micros,
    whole_days_between,
)

__all__ = [
    "EXACT_DECIMAL",
    "exact_mean",
    "minutes_crossed",
    "ntz_literal",
    "payment_label",
    "pickup_hour",
    "round_cents",
    "sentence_case",
    "speed_mph",
    "to_int_half_even",
    "trip_date",
    "wall_clock_micros",
    "whole_days_between",
]
