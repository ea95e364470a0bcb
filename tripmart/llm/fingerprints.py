"""Fingerprints of texts as invertible Bloom lookup sketches of their paragraphs.

A sketch has three tables of cells. Each paragraph digest goes to one cell of
each table, which keeps a count, the XOR of its digests and the XOR of their
check hashes. Subtracting two sketches cancels what the texts share; peeling
the cells that hold a single digest then recovers the paragraphs that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.words import id_of, row_key
from tripmart.session import ensure_checkpoint_dir

TABLES = 3
#: Cells per table of the sketch that is printed as a fingerprint.
PRINTED_CELLS = 2
#: Long paragraphs are hashed in pieces of so many characters.
PIECE_CHARS = 96


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; null and empty texts have none.

    A line is a paragraph. Lines of over :data:`PIECE_CHARS` characters count
    as several, cut from their start.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\n]{{1,{PIECE_CHARS}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def check_hash(digest: Column) -> Column:
    return F.hash(digest, F.lit("check")).cast("long")


def cell_of(digest: Column, table: int, cells: Column, seed: int) -> Column:
    """Number of the digest's cell; tables follow each other."""
    return (F.pmod(F.xxhash64(digest, F.lit(seed * TABLES + table)), cells) * TABLES + table).cast("int")


def insert(digests: DataFrame, keys: list[str], seed: int = 0) -> DataFrame:
    """The sketch of each ``keys`` group of ``digests(digest, sign, cells)``.

    A sign of -1 subtracts, so inserting two texts with opposite signs gives
    the difference of their sketches. Cells that cancel are dropped.
    """
    cells = F.array(*(cell_of(F.col("digest"), t, F.col("cells"), seed) for t in range(TABLES)))
    rows = digests.select(*keys, "cells", "sign", "digest", check_hash(F.col("digest")).alias("proof"), F.explode(cells).alias("cell"))
    return summed(rows.withColumn("item", F.lit(0).cast("long")), keys)


def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    total = rows.groupBy(*keys, "cells", "cell", "item").agg(
        F.sum("sign").alias("sign"), F.bit_xor("digest").alias("digest"), F.bit_xor("proof").alias("proof")
    )
    return total.where("sign != 0 OR digest != 0 OR proof != 0")


def peel(sketches: DataFrame, keys: list[str], rounds: int = 2, seed: int = 0) -> DataFrame:
    """Recover the digests that a difference of sketches holds.

    Recovered digests come back as rows with ``cell = -1``, the digest in
    ``item`` and the side it came from in ``sign``; cells that could not be
    peeled stay. One table is peeled at a time, so no digest is removed twice.
    Groups never mix, so peeling needs no shuffle beyond that of ``keys``.
    """
    for step in range(rounds * TABLES):
        single = (
            (F.col("cell") >= 0)
            & (F.col("cell") % TABLES == step % TABLES)
            & (F.abs("sign") == 1)
            & (F.col("proof") == check_hash(F.col("digest")))
        )
        kept = F.struct("cell", "item", "sign", "digest", "proof")
        removed = [
            F.struct(
                cell_of(F.col("digest"), t, F.col("cells"), seed).alias("cell"),
                F.lit(0).cast("long").alias("item"),
                (-F.col("sign")).alias("sign"),
                F.col("digest"),
                F.col("proof"),
            )
            for t in range(TABLES)
            if t != step % TABLES
        ]
        found = F.struct(
            F.lit(-1).alias("cell"), F.col("digest").alias("item"), F.col("sign"), F.col("digest"), F.col("proof")
        )
        parts = F.when(single, F.array(found, *removed)).otherwise(F.array(kept))
        sketches = summed(sketches.select(*keys, "cells", F.inline(parts)), keys)
    return sketches


def count_differences(pairs: DataFrame, keys: list[str], attempt: int = 0, room: float = 4.0) -> DataFrame:
    """Sketch ``left`` and ``right`` of each pair, subtract, and count what peels.

    ``differing`` is the number of digests recovered, ``stuck`` that of cells
    which could not be peeled. A sketch has ``room`` cells for each digest that
    could differ, and some more, twice as many with each further attempt; empty
    cells are not stored. Pairs without any difference may be missing.
    """
    bound = F.size("left") + F.size("right")
    cells = F.ceil((bound * room + 48) * 2**attempt / TABLES).cast("int")
    signed = F.explode(
        F.concat(
            F.transform("left", lambda x: F.struct(x.alias("digest"), F.lit(1).cast("long").alias("sign"))),
            F.transform("right", lambda x: F.struct(x.alias("digest"), F.lit(-1).cast("long").alias("sign"))),
        )
    )
    rows = pairs.select(*keys, cells.alias("cells"), signed.alias("x")).select(*keys, "cells", "x.*")
    peeled = peel(insert(rows, keys, attempt), keys, seed=attempt)
    return peeled.groupBy(*keys).agg(
        F.count_if(F.col("cell") == -1).alias("differing"), F.count_if(F.col("cell") >= 0).alias("stuck")
    )


def differences(pairs: DataFrame, keys: list[str], first: int = 0, retries: int = 5) -> DataFrame:
    """How many paragraphs differ between ``left`` and ``right`` of each pair.

    Pairs whose sketch does not peel to the end are tried again with twice the
    room and other hashes; should the last retry fail too, their arrays are
    compared. ``keys`` must name a pair uniquely.
    """
    done = None
    for attempt in range(first, first + retries):
        counts = count_differences(pairs, keys, attempt)
        counts = pairs.join(counts, keys, "left").select(*pairs.columns, F.coalesce("differing", F.lit(0)).alias("differing"), "stuck")
        counts = counts.checkpoint()
        found = counts.where("coalesce(stuck, 0) = 0").select(*keys, "differing")
        done = found if done is None else done.union(found)
        pairs = counts.where("stuck > 0").select(*pairs.columns)
        if pairs.isEmpty():
            return done
    rest = F.size(F.array_except("left", "right")) + F.size(F.array_except("right", "left"))
    return done.union(pairs.select(*keys, rest.cast("long").alias("differing")))


def printed(digests: Column) -> Column:
    """A small sketch as text: count, digests and checks of each cell, in hex."""
    parts = []
    for table in range(TABLES):
        for cell in range(PRINTED_CELLS):
            own = F.filter(digests, lambda x: cell_of(x, table, F.lit(PRINTED_CELLS), 0) == cell * TABLES + table)
            both = F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))
            parts += [F.lpad(F.hex(F.size(own)), 4, "0"), F.lpad(F.hex(both), 16, "0")]
    return F.lower(F.concat(*parts))


def following(docs: DataFrame) -> DataFrame:
    """For each document key its successor in key order; the first follows the last."""
    ensure_checkpoint_dir(docs.sparkSession)
    keys = docs.groupBy("key_id", "key_text").agg(
        F.max(F.char_length("text")).alias("chars"), F.count("*").cast("int").alias("copies")
    )
    keys = keys.repartitionByRange("key_id", "key_text").withColumn("part", F.spark_partition_id()).checkpoint()
    key = F.struct("key_id", "key_text")
    parts = keys.groupBy("part").agg(F.min(key).alias("first"))
    # One row per partition of the key range: few rows, so one task may order them.
    every = Window.partitionBy(F.lit(0)).orderBy("part")
    first = F.coalesce(F.lead("first").over(every), F.min("first").over(Window.partitionBy(F.lit(0))))
    parts = parts.select("part", first.alias("then"))
    after = F.lead(key).over(Window.partitionBy("part").orderBy("key_id", "key_text"))
    ordered = keys.withColumn("after", after).join(F.broadcast(parts), "part")
    return ordered.select(
        F.col("key_id").alias("own_id"),
        F.col("key_text").alias("own_text"),
        "chars",
        "copies",
        F.coalesce("after", "then").alias("next"),
    )


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare them.

    The edited text keeps the first half and ends with as many characters from
    the start of the next document, by ascending ``doc_id`` (the first follows
    the last; rows that repeat an id are ordered by a hash of their text). A
    null text counts as empty. ``near_edited`` and ``near_next`` are the share
    of common paragraphs among all paragraphs of both texts, from the sketches'
    difference; two texts without paragraphs are alike (1). Repeated rows each
    get their row.
    """
    keyed = docs.select(*row_key(), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = following(keyed)
    keys = ["key_id", "key_text"]
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("key_id"))
    single = keyed.withColumn("copy", copy).where("copy = 1").drop("copy")
    handed = single.join(
        order, (F.col("key_id") == F.col("next.key_id")) & (F.col("key_text") == F.col("next.key_text"))
    ).select(
        F.col("own_id").alias("key_id"),
        F.col("own_text").alias("key_text"),
        "copies",
        F.col("text").substr(F.lit(1), F.floor(F.col("chars") / 2).cast("int")).alias("tail"),
        paragraph_digests(F.col("text")).alias("next"),
    )
    chars = F.char_length("text")
    edited = F.concat(F.col("text").substr(F.lit(1), (chars - F.floor(chars / 2)).cast("int")), F.col("tail"))
    rows = single.join(handed, keys).select(*keys, "copies", "text", "next", edited.alias("changed"))
    rows = rows.withColumn("own", paragraph_digests(F.col("text"))).withColumn("edited", paragraph_digests(F.col("changed")))

    # Everything up to here and the first attempt is partitioned by document,
    # so sketches are built, subtracted and peeled without another shuffle.
    sides = F.array(*(F.struct(F.lit(i).alias("kind"), F.col(c).alias("right")) for i, c in enumerate(("edited", "next"))))
    pairs = rows.select(*keys, F.col("own").alias("left"), F.inline(sides))
    counts = count_differences(pairs, [*keys, "kind"]).groupBy(*keys).agg(
        F.sum("stuck").alias("stuck"),
        *(F.sum(F.when(F.col("kind") == i, F.col("differing"))).alias(f"d{i}") for i in range(2)),
    )
    failed = F.coalesce("stuck", F.lit(0)) > 0
    compared = rows.join(counts, keys, "left").select(
        *keys,
        "copies",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("changed").cast("binary"), 256).alias("edited_sha256"),
        printed(F.col("own")).alias("fingerprint"),
        printed(F.col("edited")).alias("edited_fingerprint"),
        *(F.size(c).alias(f"{c}_size") for c in ("own", "edited", "next")),
        *(F.when(failed, F.col(c)).alias(c) for c in ("own", "edited", "next")),
        *(F.coalesce(f"d{i}", F.lit(0)).alias(f"d{i}") for i in range(2)),
        failed.alias("failed"),
    ).checkpoint()
    again = compared.where("failed").select(*keys, F.col("own").alias("left"), F.inline(sides))
    counts = differences(again, [*keys, "kind"], first=1).groupBy(*keys).agg(
        *(F.sum(F.when(F.col("kind") == i, F.col("differing"))).alias(f"d{i}") for i in range(2))
    )
    result = compared.where("NOT failed").unionByName(compared.where("failed").drop("d0", "d1").join(counts, keys))

    def likeness(right: str, differing: str) -> Column:
        total = F.col("own_size") + F.col(right)
        return F.when(total == 0, 1.0).otherwise((total - F.col(differing)) / (total + F.col(differing))).cast("double")

    return result.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        id_of().alias("doc_id"),
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("edited_size", "d0").alias("near_edited"),
        likeness("next_size", "d1").alias("near_next"),
    )
