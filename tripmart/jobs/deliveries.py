"""A warehouse in which a corrected trip file replaces its faulty delivery in every table at once.

Each delivery of a file gets folders of its own in the raw table, the trip fact
and the daily sums. A manifest names the delivery that counts for each file.
Publishing a new manifest, one small file, switches all tables in one step:
readers see either the old delivery everywhere or the new one. Rows of other
files are never rewritten, so a correction costs as much as its own file.

Layout below the warehouse folder::

    raw_trips/source_file=NAME/version=N/
    fct_trips/source_file=NAME/version=N/pickup_date=DATE/
    daily_sums/source_file=NAME/version=N/
    manifests/N/

The manifest also keeps a checksum of each file's rows. That of a new file is
taken while its rows are written, so only a repeated delivery is read for it first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import trip_date
from tripmart.jobs import daily, marts
from tripmart.operators import enrich, staging
from tripmart.schemas import FACT_COLUMNS, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from tripmart.session import is_missing_path
from tripmart.sources import conform_to_raw, read_trip_file

MANIFEST = "number int, source_file string, version string, checksum string"
RAW, FACT, DAILY = "raw_trips", "fct_trips", "daily_sums"


def stored_schema(table: str) -> T.StructType:
    """The columns of a table's files and folders."""
    own = {
        RAW: lambda: RAW_TRIP_SCHEMA,
        FACT: lambda: T.StructType([*marts.FACT_SCHEMA.fields, T.StructField(marts.DATE_PARTITION, T.DateType())]),
        DAILY: lambda: T.StructType.fromDDL(daily.PARTIALS_SCHEMA.removeprefix("source_file string, ")),
    }[table]()
    return T.StructType([*own.fields, *(T.StructField(c, T.StringType()) for c in ("source_file", "version"))])


def published(spark: SparkSession, warehouse: str) -> tuple[int, dict[str, tuple[str, str]]]:
    """Number of the newest manifest, and version and checksum of each file that counts; ``(0, {})`` at first."""
    try:
        rows = spark.read.schema(MANIFEST).json(f"{warehouse}/manifests/*").collect()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        rows = []
    number = max((row.number for row in rows), default=0)
    # Older manifests have the checksum in the version's name.
    return number, {
        row.source_file: (row.version, row.checksum or row.version.partition("-")[2]) for row in rows if row.number == number
    }


def publish(spark: SparkSession, warehouse: str, number: int, versions: Mapping[str, tuple[str, str]]) -> None:
    """Make ``versions`` count. The manifest appears whole or not at all, since it is a single file."""
    rows = spark.createDataFrame([(number, name, *version) for name, version in sorted(versions.items())], MANIFEST)
    # A stopped attempt may have left an empty folder.
    rows.coalesce(1).write.mode("overwrite").json(f"{warehouse}/manifests/{number}")


def version_folder(warehouse: str, table: str, name: str, version: str) -> str:
    return f"{warehouse}/{table}/source_file={name}/version={version}"


def read_current(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The rows of ``table`` that the newest manifest names, with their ``source_file``."""
    schema = stored_schema(table)
    _, versions = published(spark, warehouse)
    if not versions:
        return spark.createDataFrame([], schema).drop("version")
    folders = [version_folder(warehouse, table, name, version) for name, (version, _) in versions.items()]
    return spark.read.schema(schema).option("basePath", f"{warehouse}/{table}").parquet(*folders).drop("version")


def raw_trips(spark: SparkSession, warehouse: str) -> DataFrame:
    """The raw trips of all current deliveries."""
    return read_current(spark, warehouse, RAW).select(*RAW_TRIP_COLUMNS)


def trip_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """The trip fact of all current deliveries."""
    return read_current(spark, warehouse, FACT).select(*FACT_COLUMNS)


def daily_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily statistics of all current deliveries, from the stored sums."""
    return daily.daily_stats(read_current(spark, warehouse, DAILY))


def checksum_parts(raw: DataFrame) -> list[Column]:
    """Aggregates that tell the rows of a file, whatever their order."""
    total = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(total, F.lit(0)).cast("string").alias("total")]


def checksum_of(parts: Mapping[str, int | str]) -> str:
    """A short name for the rows of a file from their :func:`checksum_parts`."""
    return f"{parts['rows']}-{str(parts['total']).replace('-', 'm')}"


def checksum(raw: DataFrame) -> str:
    """The checksum of a file's rows, in a scan of its own."""
    return checksum_of(raw.agg(*checksum_parts(raw)).first().asDict())


def deliver(spark: SparkSession, files: Mapping[str, str], zones: DataFrame, warehouse: str) -> list[str]:
    """Load ``files``, each in place of its earlier delivery of that name, and switch all tables to them at once.

    Returns the names that changed something: a file whose rows are those
    already loaded is left alone. A run that stops anywhere leaves the published
    tables as they were; started again, it writes its unpublished folders anew.
    One job at a time may deliver to a warehouse.
    """
    number, versions = published(spark, warehouse)
    lookup = staging.clean_zones(zones)
    changed = {}
    for name, path in files.items():
        raw = conform_to_raw(read_trip_file(spark, path))
        if name in versions and versions[name][1] == checksum(raw):
            continue
        version, seen = str(number + 1), Observation(name)
        folders = {table: version_folder(warehouse, table, name, version) for table in (RAW, FACT, DAILY)}
        marts.write_table(raw.observe(seen, *checksum_parts(raw)), folders[RAW])
        stored = spark.read.schema(RAW_TRIP_SCHEMA).parquet(folders[RAW])
        fact = enrich.enrich_trips(staging.clean_trips(stored), lookup)
        dated = fact.withColumn(marts.DATE_PARTITION, trip_date("pickup_datetime"))
        marts.write_table(dated, folders[FACT], marts.DATE_PARTITION)
        fact = marts.read_fact(spark, folders[FACT])
        marts.write_table(daily.daily_partials(fact, name).drop("source_file"), folders[DAILY])
        changed[name] = version, checksum_of(seen.get)
    if changed:
        publish(spark, warehouse, number + 1, versions | changed)
    return list(changed)
