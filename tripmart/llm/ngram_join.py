"""Documents whose sets of word n-grams are nearly equal, by MinHash banding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.words import NULL_ID, WordHashes, id_of, mixed, multipliers, row_key, window_hashes
from tripmart.session import ensure_checkpoint_dir

#: Documents on each side of one comparison.
BLOCK = 256


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct n-grams of a document; a shorter one is a single n-gram."""
    if 0 < len(hashes) < width:
        return window_hashes(hashes, len(hashes), seed=width)
    return np.unique(window_hashes(hashes, width, seed=width))


def band_shape(threshold: float, recall: float, values: int = 256) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with chance ``recall``.

    Of the shapes that reach the recall within ``values`` MinHash values, the
    one with the most rows brings the fewest unlike documents together.
    """
    for rows in range(values, 0, -1):
        bands = values // rows
        if 1 - (1 - threshold**rows) ** bands >= recall:
            return bands, rows
    return values, 1


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature of a set."""
    factors = multipliers(bands * rows, seed=11)[:, None]
    lowest = np.full(bands * rows, np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 2048):
        values = grams[None, i : i + 2048] * factors
        values ^= values >> np.uint64(29)
        np.minimum(lowest, (values * np.uint64(0xBF58476D1CE4E5B9)).min(axis=1), out=lowest)
    lowest = lowest.reshape(bands, rows) * multipliers(rows, seed=12)
    return mixed(lowest.sum(axis=1) + np.arange(bands, dtype=np.uint64))


def compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links inside one block of classes, or between two blocks.

    Exact: shared n-grams are counted by a matrix product over the n-grams
    that more than one set holds. Gives each class the number of documents it
    links to and the first class of its group.
    """
    nodes, side = table["node"].to_pylist(), table["side"].to_numpy()
    copies = table["copies"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]]
    size = np.array([len(s) for s in sets])
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(column, minlength=len(grams)) > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-4
    np.fill_diagonal(linked, False)
    if side.min() != side.max():
        linked &= side[:, None] != side[None, :]
    root = np.arange(len(sets))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    found = np.flatnonzero(linked.any(axis=1))
    return pa.table(
        {
            "node": pa.array([nodes[i] for i in found], pa.binary()),
            "root": pa.array([nodes[root[i]] for i in found], pa.binary()),
            "links": pa.array((linked @ copies)[found], pa.int64()),
        }
    )


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Class and link count of every row of ``docs(doc_id, text)``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word n-grams is at least ``threshold``. Gives ``doc_id``,
    ``class_id`` (the smallest id reachable by links) and ``n_links`` (other
    documents linked directly, copies included), plus the row's ``key_id`` and
    ``key_text``.

    - Documents with equal sets form one class first, so a text with thousands
      of copies is compared once.
    - Classes that share a band hash become candidates. Each candidate meets
      the others of its group in blocks of fixed size, on the full sets.
      No pairs are written out and no group is gathered in one task.
    - A text without words (or null) links with nothing. A text shorter than
      ``width`` words is one n-gram, and so links only with its copies.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands, rows = band_shape(threshold, recall)
    texts = docs.select(*row_key(), F.col("text").cast("string").alias("text"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            nodes, found = [], []
            for text in batch["text"]:
                grams = shingles(hashes.of(text.as_py()), width)
                nodes.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                found.append(band_hashes(grams, bands, rows).view(np.int64) if len(grams) else None)
            columns = [batch["key_id"], batch["key_text"], pa.array(nodes, pa.binary()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key_id", "key_text", "node", "bands"])

    signatures = texts.mapInArrow(signed, "key_id long, key_text long, node binary, bands array<long>").checkpoint()
    classes = (
        signatures.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("key_id", "key_text")).alias("first"),
            F.min("bands").alias("bands"),
        )
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    together = banded.join(buckets, "band").where("node != b").select(F.col("node").alias("a"), "b")
    groups = connected_components(together)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(classes.select("node", "copies", "first.*"), "node")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            grams = [shingles(hashes.of(text.as_py()), width).tobytes() for text in batch["text"]]
            columns = [batch[c] for c in ("node", "component", "blocks", "copies")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(grams, pa.binary())], ["node", "component", "blocks", "copies", "grams"])

    candidates = (
        texts.join(members, ["key_id", "key_text"])
        .select("node", "component", "blocks", "copies", "text")
        .mapInArrow(sets_of, "node binary, component binary, blocks int, copies long, grams binary")
        .dropDuplicates(["node"])
    )
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = candidates.withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = (
        dealt.withColumn("i", F.least("side", "other"))
        .withColumn("j", F.greatest("side", "other"))
        .select("component", "i", "j", "side", "node", "copies", "grams")
        .groupBy("component", "i", "j")
        .applyInArrow(
            lambda table: compare(table, threshold),
            "node binary, root binary, links long",
        )
        .checkpoint()
    )
    found = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    firsts = classes.select("node", "copies", F.col("first.key_id").alias("first_id")).join(found, "node", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "node"))
    lowest = firsts.groupBy("component").agg(F.min("first_id").alias("class_key"))
    answers = firsts.join(lowest, "component").join(counts, "node", "left")
    answers = answers.select("node", "class_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signatures.select("key_id", "key_text", "node").join(answers, "node", "left").select(
        id_of().alias("doc_id"),
        F.when(F.coalesce("class_key", "key_id") != F.lit(NULL_ID), F.coalesce("class_key", "key_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "key_id",
        "key_text",
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, all columns kept.

    The one with the smallest id stays (of rows that share it, one text).
    Texts without words stay, fully repeated rows of them once.
    """
    classes = near_duplicates(docs, width, threshold)
    own = F.coalesce("class_id", F.lit(NULL_ID)) == F.col("key_id")
    linked = classes.where(own | (F.col("n_links") == 0)).groupBy("key_id", "key_text").agg(F.max(F.col("n_links") > 0).alias("linked"))
    first = F.min(F.when(F.col("linked"), F.col("key_text"))).over(Window.partitionBy("key_id"))
    kept = linked.withColumn("first", first).where("NOT linked OR key_text = first").select("key_id", "key_text")
    # Whole rows travel in one column, and copies go where the join has put them: texts are shuffled once.
    rows = docs.select(*row_key(), F.struct("*").alias("document"))
    return rows.join(kept, ["key_id", "key_text"]).dropDuplicates(["key_id", "key_text"]).select("document.*")
