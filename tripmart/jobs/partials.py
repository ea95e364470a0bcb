"""Tables whose partitions each belong to one writer: a source file or a batch.

A write replaces its own partition and touches no other. If it is stopped
halfway, even while old files are being swapped for new ones, only rows that the
same write brings again are missing. Repeating it gives the full table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.session import is_missing_path


def read_partials(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The stored rows with ``schema``'s columns, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def replace_own(rows: DataFrame, target: str, owner: str) -> None:
    """Write ``rows``, replacing what the owners they name wrote before."""
    (
        rows.hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(owner)
        .parquet(target)
    )
