"""Named queries answering every stored dashboard request at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import requests as ops
from tripmart.operators import sketches
from tripmart.plans.model import MODEL_SQL, PAYMENT_LABEL_SQL, TripModel, load_requests
from tripmart.session import new_run_dir


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return TripModel.from_tables(spark, data_dir).zone_rows, load_requests(spark, data_dir)


def request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline trips, revenue and mean fare of every stored request."""
    return ops.request_kpis(*_inputs(spark, data_dir))


def request_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue of every stored request."""
    return ops.request_daily_trend(*_inputs(spark, data_dir))


def request_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue pickup zones of every stored request."""
    return ops.request_top_zones(*_inputs(spark, data_dir))


def request_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone by hour trips of every stored request."""
    return ops.request_heatmap(*_inputs(spark, data_dir))


def request_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment label of every stored request."""
    return ops.request_payment_counts(*_inputs(spark, data_dir))


def estimate_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of each zone's day, then estimate every stored request's
    distinct routes and usual charges from the summaries alone."""
    zone_rows, asked = _inputs(spark, data_dir)
    summaries = f"{new_run_dir(spark, 'summaries')}/zone_days"
    sketches.zone_day_summaries(zone_rows).write.parquet(summaries)
    return sketches.estimate_requests(spark.read.parquet(summaries), asked)


# Each request joined straight to the slice rows it selects.
_REQUEST_ROWS_SQL = (
    MODEL_SQL
    + """, rs AS (
  SELECT r.filter_id, z.*
  FROM dashboard_filters r JOIN zslice z
    ON z.trip_date BETWEEN r.start_date AND r.end_date
   AND (r.zones IS NULL OR len(r.zones) = 0 OR list_contains(r.zones, z.pickup_zone)))
"""
)
REQUEST_KPIS_SQL = (
    _REQUEST_ROWS_SQL
    + """SELECT r.filter_id, coalesce(a.total_trips, 0) AS total_trips, a.total_revenue, a.avg_fare
FROM dashboard_filters r LEFT JOIN (
  SELECT filter_id, count(*) AS total_trips, sum(total_amount) AS total_revenue,
         round(avg(CAST(total_amount AS DECIMAL(38,10))) * 100) / 100 AS avg_fare
  FROM rs GROUP BY 1) a USING (filter_id)"""
)
REQUEST_DAILY_TREND_SQL = (
    _REQUEST_ROWS_SQL
    + "SELECT filter_id, trip_date, count(*) AS total_trips, sum(total_amount) AS total_revenue FROM rs GROUP BY 1, 2"
)
REQUEST_TOP_ZONES_SQL = (
    _REQUEST_ROWS_SQL
    + """SELECT filter_id, CAST(rank AS INTEGER) AS rank, pickup_zone, total_revenue, total_trips FROM (
  SELECT filter_id, pickup_zone, sum(total_amount) AS total_revenue, count(*) AS total_trips,
         row_number() OVER (PARTITION BY filter_id
                            ORDER BY sum(total_amount) DESC, pickup_zone ASC NULLS LAST) AS rank
  FROM rs GROUP BY 1, 2) WHERE rank <= 10"""
)
REQUEST_HEATMAP_SQL = (
    _REQUEST_ROWS_SQL
    + "SELECT filter_id, pickup_zone, pickup_hour, count(*) AS total_trips FROM rs GROUP BY 1, 2, 3"
)
REQUEST_PAYMENT_COUNTS_SQL = (
    _REQUEST_ROWS_SQL
    + f"SELECT filter_id, {PAYMENT_LABEL_SQL} AS payment_method, count(*) AS total_trips FROM rs GROUP BY 1, 2"
)


def request_zone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone name the stored requests list, whether it matches a cleaned
    zone name, and the cleaned name its sentence-cased spelling would match."""
    model = TripModel.from_tables(spark, data_dir)
    return ops.request_zone_matches(load_requests(spark, data_dir), model.staged_zones, model.zone_count)


REQUEST_ZONE_MATCHES_SQL = (
    MODEL_SQL
    + """, names AS (SELECT DISTINCT zone_name FROM zones),
listed AS (SELECT filter_id, generate_subscripts(zones, 1) AS position, unnest(zones) AS zone
           FROM dashboard_filters)
SELECT l.filter_id, CAST(l.position AS INTEGER) AS position, l.zone,
       EXISTS (SELECT 1 FROM names n WHERE n.zone_name = l.zone) AS matched,
       (SELECT n.zone_name FROM names n
        WHERE n.zone_name = upper(substr(trim(l.zone), 1, 1)) || lower(substr(trim(l.zone), 2))) AS suggested_zone
FROM listed l"""
)
