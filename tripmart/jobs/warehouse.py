"""The whole warehouse from delivered files: raw table, marts and data checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs import ingest, marts
from tripmart.sources import load_zone_seed, read_zone_table


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from its CSV seed, or from Parquet if the path ends so."""
    return read_zone_table(spark, path) if path.rstrip("/").endswith(".parquet") else load_zone_seed(spark, path)


def build_warehouse(spark: SparkSession, files: Mapping[str, str], zones: str, warehouse: str) -> DataFrame:
    """Load all trip ``files`` and the ``zones`` file, then build the marts from the loaded table.

    Writes ``raw_trips``, ``fct_trips``, ``dim_zones`` and ``agg_daily_stats``
    below ``warehouse``, replacing earlier versions, and returns the data
    checks. If any file has wrong columns, nothing is written.
    """
    target = f"{warehouse}/raw_trips"
    ingest.ingest(spark, files, target, mode="overwrite")
    return marts.build_marts(spark, ingest.read_raw_table(spark, target), read_zones(spark, zones), warehouse)
