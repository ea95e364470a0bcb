"""Session-level helpers: where jobs write, and when a join side may be broadcast."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A join side is broadcast only when it holds at most this many rows. The
# zone lookup and every table derived from it stay far below this; a side
# above it is joined with a shuffle instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Settings for large inputs: adaptive execution re-plans joins from real sizes,
# splits skewed partitions and merges small ones toward the advisory size;
# file splits of 256 MB keep scan tasks few but bounded.
SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Set :data:`SCALE_SETTINGS` on a session. ``shuffle_partitions`` is the
    initial shuffle width; with adaptive coalescing a generous value (a few
    per core of the cluster) costs little and bounds each reducer's input."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check runs a small job that stops counting after ``max_rows + 1``
    rows. Above the bound the frame is returned unhinted, so Spark picks a
    shuffle join (and AQE may still broadcast it if it turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_within(
    df: DataFrame, row_bound: int, max_rows: int = DEFAULT_BROADCAST_ROWS, exact: bool = False
) -> DataFrame:
    """Hint ``df`` for broadcast when a proven bound on its rows allows it.

    For frames derived from an already counted table (say, at most the square
    of the lookup's rows) no further counting job is needed. Above the limit
    a loose bound falls back to counting (:func:`bounded_broadcast`); an
    ``exact`` count returns the frame unhinted for a shuffle join.
    """
    if row_bound <= max_rows:
        return F.broadcast(df)
    return df if exact else bounded_broadcast(df, max_rows)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written at its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it, so every
    executor sees them. Only a local session without the setting falls back to
    a fresh temporary folder, which it then also uses as checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tripmart-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/tripmart-runs/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared root."""
    shared_root(spark)
