"""Stored report requests: a pickup date range and an optional zone list each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """``filter_id, start_date, end_date, zones`` of each stored request."""
    return spark.read.parquet(path).select("filter_id", "start_date", "end_date", "zones")
