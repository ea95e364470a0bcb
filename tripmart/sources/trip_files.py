"""Monthly trip files: column checks and a by-name union into raw trips.

Files of the same feed drift: a column may be spelled ``Airport_fee``, ids may
be int32 in one month and int64 in the next, counts double or int64, and the
column order changes. Spark's Parquet reader cannot read an INT64 column as
DOUBLE, so one scan over all files with a declared schema fails. Instead the
files are grouped by their footer schema, each group is scanned once, renamed
and cast by column name to the raw types, and the groups are unioned by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import COLUMN_ALIASES, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA


def read_trip_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every column of one trip file (or of files sharing one schema)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def normalize_columns(df: DataFrame, aliases: Mapping[str, str] = COLUMN_ALIASES) -> DataFrame:
    """Rename alternative spellings (``Airport_fee``) to the raw names."""
    present = {old: new for old, new in aliases.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def conform_to_raw(df: DataFrame, schema: T.StructType = RAW_TRIP_SCHEMA, keep: Iterable[str] = ()) -> DataFrame:
    """Select the raw columns by name, cast to the raw types, in raw order, then those in ``keep``.

    A column the frame lacks raises an analysis error: validate first.
    """
    df = normalize_columns(df)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *keep)


def _as_named_paths(files: Mapping[str, str] | Iterable[str]) -> dict[str, str]:
    if isinstance(files, Mapping):
        return dict(files)
    return {p: p for p in files}


def _open_all(spark: SparkSession, named: dict[str, str]) -> dict[str, DataFrame]:
    """One DataFrame per file; the footer reads behind schema inference run
    concurrently (each is a small job), so many files cost about one."""
    if len(named) == 1:
        return {name: spark.read.parquet(path) for name, path in named.items()}
    with ThreadPoolExecutor(max_workers=min(8, len(named))) as pool:
        frames = dict(zip(named, pool.map(lambda p: spark.read.parquet(p), named.values())))
    return frames


def file_column_names(spark: SparkSession, files: Mapping[str, str] | Iterable[str]) -> dict[str, list[str]]:
    """Column names of each file, read from the Parquet footer only."""
    return {name: frame.columns for name, frame in _open_all(spark, _as_named_paths(files)).items()}


def union_trip_files(
    spark: SparkSession,
    files: Mapping[str, str] | Iterable[str],
    source_column: str | None = None,
) -> DataFrame:
    """Bag union of trip files aligned by column name, in the raw schema.

    Each footer is read once; files with one footer schema share a scan.
    With ``source_column`` each row also carries the name its file was given
    (a mapping key, else its path).
    """
    named = _as_named_paths(files)
    frames = _open_all(spark, named)
    groups: dict[str, list[str]] = {}
    for name, frame in frames.items():
        groups.setdefault(frame.schema.json(), []).append(name)
    parts = []
    for members in groups.values():
        if source_column is not None or len(members) == 1:
            for name in members:
                part = conform_to_raw(frames[name])
                if source_column is not None:
                    part = part.withColumn(source_column, F.lit(name))
                parts.append(part)
        else:
            shared = frames[members[0]].schema
            scan = spark.read.schema(shared).parquet(*[named[n] for n in members])
            parts.append(conform_to_raw(scan))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def trip_files_in(spark: SparkSession, folder: str, pattern: str = "yellow_trips_*.parquet") -> dict[str, str]:
    """Name (without ending) to path of every trip file in ``folder`` that fits ``pattern``, by name.

    Spark lists the folder, so it may lie in any store that Spark reads. A table
    written as a folder of part files counts as one file.
    """
    root = folder.rstrip("/")
    found = spark.read.format("binaryFile").load(f"{root}/{pattern}").select("path").collect()
    names = {next(part for part in row.path.split("/") if fnmatch(part, pattern)) for row in found}
    return {name.rsplit(".", 1)[0]: f"{root}/{name}" for name in sorted(names)}


def validate_trip_files(
    spark: SparkSession,
    files: Mapping[str, str] | Iterable[str],
    expected: Iterable[str] = RAW_TRIP_COLUMNS,
    aliases: Mapping[str, str] = COLUMN_ALIASES,
) -> DataFrame:
    """One row per file: ``file, ok, missing, unexpected``.

    After renaming aliases, a file is ok when its column-name set equals the
    expected set, compared case-sensitively. Both lists are sorted and empty
    when there is nothing to report. Types, order and rows are ignored, and
    every file is reported.
    """
    names = file_column_names(spark, files)
    rows = [(name, [aliases.get(c, c) for c in cols]) for name, cols in names.items()]
    schema = "file string, columns array<string>"
    frame = spark.createDataFrame(rows, schema)
    expected_col = F.array(*[F.lit(c) for c in expected])
    missing = F.array_sort(F.array_except(expected_col, F.col("columns")))
    unexpected = F.array_sort(F.array_except(F.col("columns"), expected_col))
    return frame.select(
        "file",
        ((F.size(missing) == 0) & (F.size(unexpected) == 0)).alias("ok"),
        missing.alias("missing"),
        unexpected.alias("unexpected"),
    )
