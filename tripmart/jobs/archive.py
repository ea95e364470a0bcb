"""Loading an archive of thousands of small trip files.

Tasks read the files' footers, so the driver opens none of them. Files whose
columns have the same names, order and types are read in one scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.ingest import SOURCE_COLUMN, InvalidTripFiles
from tripmart.schemas import COLUMN_ALIASES, RAW_TRIP_COLUMNS
from tripmart.session import ensure_checkpoint_dir
from tripmart.sources import conform_to_raw


def file_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` (name without ending), ``path``, ``columns`` and ``layout`` of each Parquet file in ``folder``.

    ``layout`` is the same for files that one scan can read. Each task holds one
    of its files at a time, which suits small files.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = [pq.read_schema(pa.BufferReader(content.as_buffer())) for content in batch["content"]]
            columns = pa.array([s.names for s in schemas], pa.list_(pa.string()))
            layouts = pa.array([", ".join(f"{f.name} {f.type}" for f in s) for s in schemas], pa.string())
            yield pa.RecordBatch.from_arrays([batch["path"], columns, layouts], ["path", "columns", "layout"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    footers = files.select("path", "content").mapInArrow(described, "path string, columns array<string>, layout string")
    return footers.withColumn("file", F.regexp_extract("path", r"([^/]+)\.parquet$", 1))


def invalid_files(layouts: DataFrame) -> DataFrame:
    """The files whose column names are not those of raw trips, known other spellings aside."""
    names = F.transform("columns", lambda c: reduce(lambda e, a: F.when(c == a[0], a[1]).otherwise(e), COLUMN_ALIASES.items(), c))
    expected = F.array(*map(F.lit, sorted(RAW_TRIP_COLUMNS)))
    return layouts.where(F.array_sort(names) != expected)


def load_archive(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load every trip file in ``folder`` into the raw table ``target``; ``file, rows`` for each of them.

    If any file has other columns than raw trips, nothing is loaded and
    :class:`~tripmart.jobs.ingest.InvalidTripFiles` names all such files. The
    table is written anew, balanced over its files however small the archive's
    are, and counted once by source file.
    """
    ensure_checkpoint_dir(spark)
    layouts = file_layouts(spark, folder).checkpoint()
    bad = sorted(row.file for row in invalid_files(layouts).select("file").collect())
    if bad:
        raise InvalidTripFiles(f"trip files do not match the raw schema: {', '.join(bad)}")
    parts = []
    for group in layouts.groupBy("layout").agg(F.collect_list("path").alias("paths")).collect():
        schema = spark.read.parquet(group.paths[0]).schema
        scan = spark.read.schema(schema).parquet(*group.paths)
        name = F.regexp_extract("_metadata.file_path", r"([^/]+)\.parquet$", 1)
        named = scan.select("*", name.alias(SOURCE_COLUMN))
        parts.append(conform_to_raw(named, keep=(SOURCE_COLUMN,)))
    if not parts:
        raise InvalidTripFiles(f"no trip files in {folder}")
    raw = reduce(DataFrame.unionByName, parts)
    raw.hint("rebalance").write.mode("errorifexists").parquet(target)
    counts = spark.read.parquet(target).groupBy(SOURCE_COLUMN).count()
    return (
        layouts.select("file")
        .join(counts, F.col("file") == F.col(SOURCE_COLUMN), "left")
        .select("file", F.coalesce("count", F.lit(0)).cast("long").alias("rows"))
    )
