"""Loading monthly trip files into the raw trip table.

The raw table is Parquet partitioned by ``source_file``, the name each file
was loaded under. Partitioning by file makes a reload of one file replace
exactly that file's rows (dynamic partition overwrite), which is what lets an
interrupted ingest restart without losing or doubling a file, and it makes
per-file row counts a metadata-only read. :func:`read_raw_table` returns the
19 raw columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from tripmart.session import is_missing_path
from tripmart.sources import conform_to_raw, read_trip_file, union_trip_files, validate_trip_files

SOURCE_COLUMN = "source_file"
LEDGER_FOLDER = "_ingest_log"
LOAD_REPORT_SCHEMA = "file string, load_order int, rows bigint, cumulative_rows bigint"
_LEDGER_SCHEMA = "file string, load_order int, rows bigint"


class InvalidTripFiles(ValueError):
    """Raised when a file's columns do not match the raw trip schema."""


def read_raw_table(spark: SparkSession, target: str) -> DataFrame:
    """The raw trip table: 19 raw columns, every file's rows (none yet if the
    table has not been written, as for a stream that has seen no file)."""
    try:
        table = spark.read.schema(_table_schema()).parquet(target)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        table = spark.createDataFrame([], _table_schema())
    return table.select(*RAW_TRIP_COLUMNS)


def _table_schema() -> T.StructType:
    return T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField(SOURCE_COLUMN, T.StringType())])


def _table_rows(spark: SparkSession, target: str) -> int:
    try:
        return spark.read.schema(_table_schema()).parquet(target).count()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return 0


def ingest(
    spark: SparkSession,
    files: Mapping[str, str],
    target: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Validate every file, then load them all in one write; report the load.

    If any file fails validation nothing is written and
    :class:`InvalidTripFiles` is raised. ``mode`` is ``errorifexists``
    (default: fail if the table exists), ``overwrite`` or ``append``. Returns
    ``file, load_order, rows, cumulative_rows`` in load order. Per-file row
    counts are observed during the write itself, with no second scan.
    """
    report = validate_trip_files(spark, files)
    bad = report.filter(~F.col("ok")).collect()
    if bad:
        detail = "; ".join(f"{r.file}: missing {r.missing}, unexpected {r.unexpected}" for r in bad)
        raise InvalidTripFiles(f"trip files do not match the raw schema: {detail}")
    prior = _table_rows(spark, target) if mode == "append" else 0
    names = list(files)
    observation = Observation("ingest")
    raw = union_trip_files(spark, files, source_column=SOURCE_COLUMN).observe(
        observation, *[F.count_if(F.col(SOURCE_COLUMN) == n).alias(f"f{i}") for i, n in enumerate(names)]
    )
    # Overwrite replaces the whole table whatever the session's overwrite mode.
    raw.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(SOURCE_COLUMN).parquet(target)
    counts = observation.get
    rows, total = [], prior
    for i, name in enumerate(names):
        total += counts[f"f{i}"]
        rows.append((name, i + 1, counts[f"f{i}"], total))
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def load_incrementally(spark: SparkSession, files: Mapping[str, str], target: str) -> DataFrame:
    """Create the raw table from the first file, then append each later one.

    No validation; the first write fails if the table exists. Each later file
    is matched by column name and cast to the table's types. The table is
    counted after each file (a footer-only count).
    """
    rows = []
    for order, (name, path) in enumerate(files.items(), start=1):
        part = conform_to_raw(read_trip_file(spark, path)).withColumn(SOURCE_COLUMN, F.lit(name))
        observation = Observation(f"load_{order}")
        part = part.observe(observation, F.count(F.lit(1)).alias("rows"))
        part.write.mode("errorifexists" if order == 1 else "append").partitionBy(SOURCE_COLUMN).parquet(target)
        rows.append((name, order, observation.get["rows"], _table_rows(spark, target)))
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def committed_files(spark: SparkSession, target: str) -> set[str]:
    """Names of the files whose load the ingest ledger records as committed."""
    try:
        ledger = spark.read.schema(_LEDGER_SCHEMA).json(f"{target}/{LEDGER_FOLDER}")
        return {r.file for r in ledger.select("file").distinct().collect()}
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return set()


def write_file_partition(spark: SparkSession, name: str, path: str, target: str) -> int:
    """Write one file's rows as partition ``source_file=<name>``, replacing it.

    Dynamic partition overwrite stages the new rows in a hidden folder and
    swaps the partition in at job commit, so a failed write leaves the
    previous state visible and a repeated write leaves one copy.
    """
    observation = Observation(f"file_{name}")
    part = conform_to_raw(read_trip_file(spark, path)).withColumn(SOURCE_COLUMN, F.lit(name))
    part = part.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        part.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_COLUMN)
        .parquet(target)
    )
    return int(observation.get["rows"])


def resumable_ingest(spark: SparkSession, files: Mapping[str, str], target: str) -> DataFrame:
    """Load files one by one so that a stopped run can simply be started again.

    A ledger below the table (a hidden folder) records each committed file.
    A restart skips committed files and rewrites the partition of any file
    that was being written, so no file is lost or present twice. A run after
    completion changes nothing. Returns the raw table.
    """
    done = committed_files(spark, target)
    for order, (name, path) in enumerate(files.items(), start=1):
        if name in done:
            continue
        rows = write_file_partition(spark, name, path, target)
        record = spark.createDataFrame([(name, order, rows)], _LEDGER_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{target}/{LEDGER_FOLDER}")
    return read_raw_table(spark, target)


def append_table(spark: SparkSession, source: DataFrame | list[str], target: str) -> int:
    """Create or append: add a frame, or the rows of Parquet files, to ``target``.

    No validation and no de-duplication; files are read as they are. Returns
    the number of rows the table holds afterwards (a footer-only count).
    """
    frame = source if isinstance(source, DataFrame) else spark.read.parquet(*source)
    frame.write.mode("append").parquet(target)
    return spark.read.parquet(target).count()
