"""The zone lookup: ids, boroughs and zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import ZONE_SEED_SCHEMA


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup stored as Parquet, with the seed's four columns."""
    return spark.read.parquet(path).select(*ZONE_SEED_SCHEMA.fieldNames())


def load_zone_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV: a header line, CRLF or LF line ends, mixed quoting.

    Types come from the declared seed schema, never inferred. An empty
    unquoted field is NULL; text such as ``N/A`` stays text; blanks inside
    quotes, case and non-ASCII letters are kept exactly.
    """
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .schema(ZONE_SEED_SCHEMA)
        .csv(path)
    )
