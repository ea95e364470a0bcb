"""The monitoring run: freshness, invalid fares, volume drop and the summary file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import monitors
from tripmart.session import ensure_checkpoint_dir

SUMMARY_COLUMNS = ("tanggal", "total_trip", "total_revenue", "avg_fare")


class EmptyFact(RuntimeError):
    """Raised when the trip fact holds no rows to monitor."""


def write_summary_csv(summary: DataFrame, target: str) -> None:
    """Overwrite ``target`` with the one-row daily summary as CSV with a header
    (a folder holding one part file)."""
    summary.select(*SUMMARY_COLUMNS).coalesce(1).write.mode("overwrite").option("header", True).csv(target)


def monitor(
    spark: SparkSession,
    fact: DataFrame,
    as_of: dt.datetime | str,
    summary_path: str,
    max_lag_days: int = 1,
    days: int = 7,
    threshold: float = 0.8,
) -> DataFrame:
    """Run the three monitors, overwrite the latest-day summary CSV, return alerts.

    The fact is scanned once into a per-date aggregate, checkpointed to the
    shared checkpoint folder; every monitor and the summary read that small
    table. An alert does not stop the other checks; an empty fact raises
    :class:`EmptyFact`.
    """
    ensure_checkpoint_dir(spark)
    days_table = monitors.daily_monitor_inputs(fact).checkpoint()
    if days_table.limit(1).count() == 0:
        raise EmptyFact("the trip fact is empty")
    write_summary_csv(monitors.latest_day_from_daily(days_table), summary_path)
    return monitors.alerts_from_daily(days_table, as_of, max_lag_days, days, threshold)
