"""Report filters: a pickup date range and an optional list of zone names.

The date range is applied to the pickup timestamp as a half-open interval
``[start 00:00, end + 1 day 00:00)``, which equals "pickup date between start
and end" and lets Parquet skip row groups by their timestamp statistics.
Zone names are passed as literals, never pasted into SQL text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import ntz_literal
from tripmart.operators import reports


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


# Date partition column of the written trip fact.
DATE_PARTITION = "pickup_date"


def filter_dates(df: DataFrame, start: dt.date | str, end: dt.date | str, ts: str = "pickup_datetime") -> DataFrame:
    """Rows whose pickup date lies in ``[start, end]``; empty when start > end.

    On the written fact, which carries the ``pickup_date`` partition column,
    the same range is also stated on that column so only the folders of the
    wanted dates are listed and read.
    """
    first, last = _as_date(start), _as_date(end)
    col = F.col(ts)
    kept = df.filter((col >= ntz_literal(first)) & (col < ntz_literal(last + dt.timedelta(days=1))))
    if DATE_PARTITION in df.columns:
        kept = kept.filter(F.col(DATE_PARTITION).between(F.lit(first), F.lit(last)))
    return kept


def filter_zones(df: DataFrame, zones: Sequence[str] | None, col: str = "pickup_zone") -> DataFrame:
    """Rows whose zone equals one of ``zones`` exactly.

    ``None`` or an empty list means no filter; otherwise NULL zones never match.
    """
    if not zones:
        return df
    return df.filter(F.col(col).isin(list(dict.fromkeys(zones))))


def report_slice(
    zone_rows: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """The zone slice restricted to a date range and a zone list."""
    return filter_zones(filter_dates(zone_rows, start, end), zones)


def filtered_kpis(zone_rows: DataFrame, start, end, zones=None) -> DataFrame:
    """Trip count, revenue and mean fare (cents) of the filtered slice."""
    return reports.kpi_summary(report_slice(zone_rows, start, end, zones))


def filtered_trend(zone_rows: DataFrame, start, end, zones=None) -> DataFrame:
    """Trips and revenue per pickup date of the filtered slice, ascending."""
    return reports.daily_trend(report_slice(zone_rows, start, end, zones), with_avg=False)


def filtered_top_zones(zone_rows: DataFrame, start, end, zones=None, k: int = 10) -> DataFrame:
    """Top ``k`` revenue zones of the filtered slice; filters apply before the cut."""
    return reports.top_zones(report_slice(zone_rows, start, end, zones), k)


def filtered_heatmap(zone_rows: DataFrame, start, end, zones=None) -> DataFrame:
    """Trips per zone and hour of the filtered slice."""
    return reports.demand_heatmap(report_slice(zone_rows, start, end, zones))


def filtered_payments(zone_rows: DataFrame, start, end, zones=None) -> DataFrame:
    """Trips per payment label of the filtered slice, most used first."""
    return reports.payment_counts(report_slice(zone_rows, start, end, zones))


def filtered_zone_options(zone_rows: DataFrame, start, end) -> DataFrame:
    """Sorted zone names with at least one pickup in the date range, NULL last:
    the options a filter form can offer without selecting nothing."""
    from tripmart.operators.enrich import zone_options

    return zone_options(filter_dates(zone_rows, start, end))
