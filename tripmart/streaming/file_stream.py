"""Streams fed by trip files arriving in a watched folder.

Monthly files drift in physical types (an id is int32 in one month and int64
in the next, a count double or int64), and Spark's Parquet reader cannot read
an INT64 column as DOUBLE, so a Parquet file stream with one declared schema
fails on the first drifted file. The stream therefore tracks file arrivals:
a ``binaryFile`` stream over the folder that selects only ``path`` (file
contents are never loaded by it). Each micro-batch reads its new files by
column name into the declared raw schema (:func:`conform_to_raw`).

Exactly once. The stream checkpoint records which files each batch holds,
and a restarted query replays an unfinished batch with the same files. Every
sink is written keyed by source file: raw and staged rows into partitions
``source_file=<name>`` with dynamic partition overwrite, daily statistics as
sums per file, hourly counts per batch (:mod:`tripmart.jobs.partials`).
A replayed batch therefore replaces its own earlier output and nothing is
lost or doubled, whenever the query was stopped.

The hourly zone pickups need only columns whose types agree across files,
so that stream is a plain Parquet stream with a declared schema and a
stateful windowed aggregation whose state lives in the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.jobs import daily as daily_job
from tripmart.jobs import partials
from tripmart.jobs.ingest import SOURCE_COLUMN
from tripmart.operators import enrich, monitors, staging
from tripmart.schemas import RAW_TRIP_SCHEMA, STAGED_TRIP_NAMES, STAGED_TRIP_SCHEMA
from tripmart.sources import union_trip_files

# Staged trips as the quarantine stream writes them, keyed by source file.
STAGED_SINK_SCHEMA = T.StructType([*STAGED_TRIP_SCHEMA.fields, T.StructField(SOURCE_COLUMN, T.StringType())])

# The fixed schema of the binaryFile source; only ``path`` is ever selected.
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("trips", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


# A file stream skips files that are older than its newest one by more than
# this. A landed file may keep an old modification time, and none may be lost.
ANY_FILE_AGE = "36500d"


def file_arrivals(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming frame of ``path`` for each new ``*.parquet`` file in ``landing``.

    Files are picked up oldest first, ``files_per_batch`` per micro-batch.
    Names starting with ``.`` or ``_`` are ignored, so a producer can write
    under a hidden name and rename when the file is complete.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(ARRIVAL_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_FILE_AGE)
        .load(landing)
        .select("path")
    )


def file_name(path: str) -> str:
    """The name a landed file is tracked under: its base name without ``.parquet``."""
    base = os.path.basename(path.rstrip("/"))
    return base[: -len(".parquet")] if base.endswith(".parquet") else base


def _batch_files(batch: DataFrame) -> dict[str, str]:
    # One row per file of the micro-batch: at most files_per_batch paths.
    return {file_name(r.path): r.path for r in batch.select("path").collect()}


def _raw_rows(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    return union_trip_files(spark, files, source_column=SOURCE_COLUMN)


def _write_by_file(rows: DataFrame, target: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_COLUMN)
        .parquet(target)
    )


def _start(
    arrivals: DataFrame,
    handle: Callable[[SparkSession, dict[str, str]], None],
    checkpoint: str,
    name: str,
    available_now: bool,
    interval: str = "1 minute",
) -> StreamingQuery:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        files = _batch_files(batch)
        if files:
            handle(batch.sparkSession, files)

    writer = arrivals.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_raw_trips(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Append every row of every arriving file to the raw trip table ``sink``.

    The sink has the raw table layout (:func:`tripmart.jobs.ingest.read_raw_table`).
    """

    def handle(session: SparkSession, files: dict[str, str]) -> None:
        _write_by_file(_raw_rows(session, files), sink)

    return _start(file_arrivals(spark, landing, files_per_batch), handle, checkpoint, "raw_trips", available_now)


def stream_quarantine(
    spark: SparkSession,
    landing: str,
    staged_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Split arriving trips into cleaned staged trips and rejected rows with a reason.

    Each sink reads the batch's files itself, which costs less than a stored copy.
    :func:`read_quarantine` and :func:`read_staged` read them back.
    """

    def handle(session: SparkSession, files: dict[str, str]) -> None:
        raw = _raw_rows(session, files)
        _write_by_file(staging.clean_trips(raw, keep=[SOURCE_COLUMN]), staged_sink)
        _write_by_file(staging.rejected_trips(raw), quarantine_sink)

    return _start(file_arrivals(spark, landing, files_per_batch), handle, checkpoint, "quarantine", available_now)


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """Rejected rows: the 19 raw columns and ``reason`` (none before the first file)."""
    schema = T.StructType(
        [*RAW_TRIP_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField(SOURCE_COLUMN, T.StringType())]
    )
    return partials.read_partials(spark, sink, schema).drop(SOURCE_COLUMN)


def read_staged(spark: SparkSession, sink: str) -> DataFrame:
    """Cleaned staged trips written by :func:`stream_quarantine` (none before
    the first file)."""
    return partials.read_partials(spark, sink, STAGED_SINK_SCHEMA).select(*STAGED_TRIP_NAMES)


def stream_daily_stats(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    state: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep per-date, per-file partial sums of the trip fact up to date.

    Late trips update their own dates. :func:`daily_stats_table` reads the
    statistics.
    """

    def handle(session: SparkSession, files: dict[str, str]) -> None:
        staged = staging.clean_trips(_raw_rows(session, files), keep=[SOURCE_COLUMN])
        fact = enrich.enrich_trips(staged, staging.clean_zones(zones), keep=[SOURCE_COLUMN])
        daily_job.merge_files(session, fact, list(files), state)

    return _start(file_arrivals(spark, landing, files_per_batch), handle, checkpoint, "daily_stats", available_now)


def daily_stats_table(spark: SparkSession, state: str) -> DataFrame:
    """Daily statistics from the stream's partial sums."""
    return daily_job.daily_stats(daily_job.read_partials(spark, state))


MONITOR_STATE_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("trips", T.LongType()),
        T.StructField("latest_pickup", T.TimestampNTZType()),
        T.StructField("invalid_fares", T.LongType()),
        T.StructField(SOURCE_COLUMN, T.StringType()),
    ]
)


def stream_monitor_inputs(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    state: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep what the monitors need of every arriving file: one row per pickup date.

    Late trips change the record of their own dates, so :func:`monitor_alerts_table`
    also corrects alerts of the past.
    """

    def handle(session: SparkSession, files: dict[str, str]) -> None:
        staged = staging.clean_trips(_raw_rows(session, files), keep=[SOURCE_COLUMN])
        fact = enrich.enrich_trips(staged, staging.clean_zones(zones), keep=[SOURCE_COLUMN])
        # A file without valid trips leaves a row too, which replaces its earlier version.
        seen = session.createDataFrame([(name, 0) for name in files], f"{SOURCE_COLUMN} string, trips bigint")
        rows = monitors.daily_monitor_inputs(fact, SOURCE_COLUMN).unionByName(seen, allowMissingColumns=True)
        partials.replace_own(rows.select(*MONITOR_STATE_SCHEMA.fieldNames()), state, SOURCE_COLUMN)

    return _start(file_arrivals(spark, landing, files_per_batch), handle, checkpoint, "monitor_inputs", available_now)


def monitor_alerts_table(spark: SparkSession, state: str) -> DataFrame:
    """``check, opened_on, closed_on`` of every alert, as of the files taken so far."""
    return monitors.alert_periods(partials.read_partials(spark, state, MONITOR_STATE_SCHEMA).where("trips > 0"))


# Columns the hourly pickup stream reads. Their types agree across the monthly
# files once int32 zone ids are widened to int64, which the Parquet reader
# does, so a plain Parquet stream with this declared schema reads every file.
HOURLY_INPUT_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("PULocationID", T.LongType()),
    ]
)
HOURLY_KEYS = ("window_start", "pickup_location_id")


def hourly_zone_counts(trips: DataFrame) -> DataFrame:
    """Valid trips per one-hour pickup window and pickup zone id (streaming or
    batch): ``window_start, pickup_location_id, trips``."""
    valid = trips.filter(
        staging.valid_trip(
            F.col("trip_distance"),
            F.col("total_amount"),
            F.col("tpep_pickup_datetime"),
            F.col("tpep_dropoff_datetime"),
        )
    )
    counts = valid.groupBy(
        F.window("tpep_pickup_datetime", "1 hour").alias("window"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    return counts.select(
        F.col("window.start").alias("window_start"),
        "pickup_location_id",
        "trips",
    )


def stream_hourly_zone_pickups(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Count valid trips per one-hour pickup window and pickup zone id.

    A stateful windowed aggregation: running counts per (window, zone) live in
    the state store of ``checkpoint``. There is no watermark, because late
    trips are never dropped; a late trip updates its own window, however late
    it arrives, and state grows with windows times zones (the time span, not
    the trip count). Each micro-batch emits the windows it changed (update
    mode), and ``sink`` keeps them in a partition of that batch. A replayed
    batch re-emits the same totals into its own partition. A sink belongs to
    one ``checkpoint``; :func:`hourly_zone_pickups_table` reads the newest totals.
    """
    trips = (
        spark.readStream.schema(HOURLY_INPUT_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_FILE_AGE)
        .parquet(landing)
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        partials.replace_own(batch.withColumn("batch_id", F.lit(batch_id)), sink, "batch_id")

    writer = (
        hourly_zone_counts(trips)
        .writeStream.queryName("hourly_zone_pickups")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keep)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_zone_pickups_table(spark: SparkSession, sink: str) -> DataFrame:
    """``window_start, pickup_location_id, trips`` written by the hourly stream."""
    totals = partials.read_partials(spark, sink, HOURLY_SCHEMA)
    return totals.groupBy(*HOURLY_KEYS).agg(F.max_by("trips", "batch_id").alias("trips"))
