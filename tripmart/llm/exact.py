"""Exact duplicates in a growing table of texts, found by a stream that remembers every text.

The stream keeps one entry per distinct text in disk-backed state that never
expires: a digest, the identifier of the document that stays, and the file and
row where its content lies. New files are compared with all that came before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import bounded_broadcast, ensure_checkpoint_dir, new_run_dir

#: Characters that do not matter when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Copies of a text that one task compares with the one that stays.
COPIES_PER_PART = 256
#: Input that one step of the stream takes at most; a stopped run repeats no more than that.
STEP_BYTES = 256 << 30

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Each open store holds some megabytes of its executor's disk, whatever it contains.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``doc_id``, the text without white space, its ``digest``, and ``at``.

    ``at`` orders equal texts: most characters first, then the smallest id (null
    first), then the place of the row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    at = F.struct((-F.char_length(text)).alias("length"), F.col("doc_id"), place.alias("place"))
    bare = F.translate(text, WHITE_SPACE, "")
    return docs.select("doc_id", bare.alias("text"), digest(bare).alias("digest"), at.alias("at"))


def remember(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Take the files below ``path`` that ``state`` has not seen yet into it.

    ``path`` is a Parquet file or folder with ``doc_id`` and ``text``. A stopped
    run can be started again: each file counts once.
    """
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    # A stream takes a single file only by a pattern, so the last letter becomes one.
    name = path.rstrip("/")
    files = spark.readStream.schema(schema).option("maxBytesPerTrigger", STEP_BYTES).parquet(f"{name[:-1]}[{name[-1]}]")
    texts = located(files, digest).groupBy("digest").agg(F.count("*"), F.min("at"))
    with settings(spark, STATE_SETTINGS):
        stream = texts.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
        stream.trigger(availableNow=True).start().awaitTermination()


def known_texts(spark: SparkSession, state: str) -> DataFrame:
    """What the stream remembers: ``digest``, ``copies`` and ``keep``, the document that stays."""
    return spark.read.format("statestore").load(state).select("key.*", "value.*").toDF("digest", "copies", "keep")


def exact_duplicates(
    spark: SparkSession, path: str, state: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """The class of equal texts of every document below ``path``.

    Texts are equal if they are identical without their ASCII white space; a
    null text counts as empty. The one with most characters stays, then the one
    with the smallest id (a null id is smallest); of rows that agree in both,
    only the first stored. Gives ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` for each row. An empty table gives no rows.

    ``state`` is the folder of the stream's memory, a new one by default. If
    files are added to ``path`` later, the same ``state`` makes only them pass
    the stream. Every copy is compared in full with the text that stays; texts
    that only share a digest are told apart. Frequent texts are compared in
    parts, so no group of copies meets in one task.
    """
    ensure_checkpoint_dir(spark)
    state = state or new_run_dir(spark, "known-texts")
    remember(spark, path, state, digest)
    repeated = known_texts(spark, state).where("copies > 1").checkpoint()
    rows = located(spark.read.parquet(path), digest)

    hits = rows.join(bounded_broadcast(repeated), "digest")
    parts = (F.col("copies") / COPIES_PER_PART).cast("long")
    staying = F.col("at.place") == F.col("keep.place")
    first = hits.where(staying).select("digest", F.explode(F.sequence(F.lit(0).cast("long"), parts)).alias("part"), F.col("text").alias("first"))
    part = F.pmod(F.xxhash64("at.place"), parts + 1).alias("part")
    unequal = hits.where(~staying).select("digest", part, "text").join(first, ["digest", "part"]).where("text != first")
    shared = unequal.select("digest").distinct().checkpoint()
    if shared.isEmpty():
        return classes(rows, repeated, ["digest"])
    shared = bounded_broadcast(shared)
    apart = rows.join(shared, "digest", "left_semi")
    own = apart.groupBy("digest", "text").agg(F.count("*").alias("copies"), F.min("at").alias("keep"))
    return classes(rows.join(shared, "digest", "left_anti"), repeated, ["digest"]).union(classes(apart, own, ["digest", "text"]))


def classes(rows: DataFrame, repeated: DataFrame, keys: list[str]) -> DataFrame:
    """Each row with its group among ``repeated``; a row without one is a group of its own."""
    alone = F.col("copies").isNull()
    return rows.join(bounded_broadcast(repeated), keys, "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("at.place") == F.col("keep.place"))).alias("kept"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
    )
