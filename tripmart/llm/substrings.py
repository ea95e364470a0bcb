"""Remove passages of a text table that already appear earlier in it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.words import WordHashes, blocks, id_of, mixed, row_key, window_hashes

#: Text bytes that a task compares within itself before it shuffles anything.
BLOCK_BYTES = 4_000_000
#: Words of the short n-grams that pick out candidate windows.
ANCHOR = 6

WORD = re.compile(rb"[^\x20\x09-\x0D]+")

PLACE = "struct<id: long, start: int>"
STRETCHES = f"anchor long, stretch long, at {PLACE}, key_text int, more int, source {PLACE}"
EDGES = f"edge long, proof int, at {PLACE}, key_text int, more int, source {PLACE}"


def runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run; ``breaks`` marks where a run starts."""
    first = np.flatnonzero(breaks)
    return first, np.append(first, len(breaks))[1:] - 1


def stretches_of(hashes: np.ndarray, width: int, size: int) -> tuple[np.ndarray, ...]:
    """A document's windows in stretches that share their lowest short n-gram.

    Gives that anchor, a hash of all words of the stretch, and its first and
    last window. Equal windows have equal anchors, and a passage that is copied
    has the same stretches but for its ends.
    """
    edges = window_hashes(hashes, width, seed=5)
    if not len(edges):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams = window_hashes(hashes, size, seed=3)
    at = np.lib.stride_tricks.sliding_window_view(grams, width - size + 1).argmin(axis=1) + np.arange(len(edges))
    first, last = runs(np.append(True, at[1:] != at[:-1]))
    # The first and the last window overlap, so together they hold every word.
    words = mixed(edges[first] + mixed(edges[last] + (last - first).astype(np.uint64)))
    return grams[at[first]], words, first, last


def spread(anchor: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Take most stretches of a branching anchor out of its group.

    Two different stretches tell everyone who shares the anchor that it branches.
    Any further ones get a key of their own, which is both anchor and stretch, so
    a phrase common to many texts sends two rows per block to its anchor's task.
    """
    order = np.lexsort((words, anchor))
    a, w = anchor[order], words[order]
    first = np.append(True, a[1:] != a[:-1])[: len(a)]
    number = np.cumsum(first | np.append(True, w[1:] != w[:-1])[: len(a)])
    far = order[number - number[first][np.cumsum(first) - 1] >= 2]
    anchor[far] = words[far] = mixed(anchor[far] ^ mixed(words[far]))
    return anchor, words


def places(ids: np.ndarray, starts: np.ndarray, missing: np.ndarray | None = None) -> pa.StructArray:
    """Places in the corpus: a document's key and the number of a window in it."""
    columns = [pa.array(ids, pa.int64()), pa.array(starts.astype(np.int32))]
    return pa.StructArray.from_arrays(columns, ["id", "start"], mask=None if missing is None else pa.array(missing))


def stretch_rows(batches: Iterator[pa.RecordBatch], width: int, size: int) -> Iterator[pa.RecordBatch]:
    """Each distinct stretch of a block once, at its earliest place.

    Later equal stretches already name their source, and travel under keys of
    their own: a frequent passage sends one row per block to its anchor's task.
    """
    hashes = WordHashes()
    for table in blocks(batches, BLOCK_BYTES):
        table = table.sort_by("key_id")
        parts = [stretches_of(hashes.of(text.as_py()), width, size) for text in table["text"]]
        if not parts:
            continue
        anchor, words, first, last = (np.concatenate(x) for x in zip(*parts))
        row = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
        yield from placed(table, row, first, last - first, *spread(anchor, words), ["anchor", "stretch"])


def placed(table, row, start, more, group, proof, names) -> Iterator[pa.RecordBatch]:
    """Rows for the first of equal items, and runs of the later ones with their source.

    Items are ordered by document and start. Items of one document and start
    (rows that share an id) are not later than each other.
    """
    key = table["key_id"].to_numpy()[row]
    _, own, place = np.unique(mixed(group) ^ proof, return_index=True, return_inverse=True)
    source = own[place]
    later = (key > key[source]) | (key == key[source]) & (start > start[source])
    later &= (group == group[source]) & (proof == proof[source])
    single, known = np.flatnonzero(~later), np.flatnonzero(later)
    to, shift = source[known], start[known] - start[source[known]]
    new = np.ones(len(known), bool)
    new[1:] = (
        (row[known][1:] != row[known][:-1])
        | (start[known][1:] != start[known][:-1] + more[known][:-1] + 1)
        | (shift[1:] != shift[:-1])
        | (key[to][1:] != key[to][:-1])
    )
    a, b = runs(new)
    begin, end = np.append(single, known[a]), np.append(single, known[b])
    first_known = np.arange(len(begin)) >= len(single)
    group = np.where(first_known, mixed(begin.astype(np.uint64)), group[begin])
    proof = np.where(first_known, np.uint64(0), proof[begin])
    kind = np.int32 if names[1] == "proof" else np.int64
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(group.view(np.int64)),
            pa.array(proof.view(np.int64).astype(kind)),
            places(key[begin], start[begin]),
            pa.array(table["key_text"].to_numpy()[row[begin]]),
            pa.array((start[end] + more[end] - start[begin]).astype(np.int32)),
            places(key[source[begin]], start[source[begin]], ~first_known),
        ],
        [*names, "at", "key_text", "more", "source"],
    )


def edge_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The windows of open ranges one by one, as :func:`placed` gives them; settled ranges as they are."""
    hashes = WordHashes()
    for table in blocks(batches, BLOCK_BYTES):
        table = table.sort_by("key_id")
        parts, settled = [], []
        for i, (text, ranges) in enumerate(zip(table["text"], table["ranges"])):
            first, more, from_id, from_start = ranges.values.flatten()
            known = from_id.is_valid().to_numpy(zero_copy_only=False)
            first, more = first.to_numpy(), more.to_numpy()
            for k in np.flatnonzero(known):
                settled.append((i, first[k], more[k], from_id[k].as_py(), from_start[k].as_py()))
            if known.all():
                continue
            words = hashes.of(text.as_py())
            edges = window_hashes(words, width, seed=5)
            steps = np.zeros(len(edges) + 1, np.int32)
            np.add.at(steps, np.minimum(first[~known], len(edges)), 1)
            np.add.at(steps, np.minimum(first[~known] + more[~known] + 1, len(edges)), -1)
            start = np.flatnonzero(np.cumsum(steps)[:-1] > 0)
            proof = window_hashes(words, width, seed=6)[start] & np.uint64(0x7FFFFFFF)
            parts.append((edges[start], proof, start, np.full(len(start), i)))
        if settled:
            row, first, more, from_id, from_start = (np.array(x) for x in zip(*settled))
            key, key_text = (table[c].to_numpy()[row] for c in ("key_id", "key_text"))
            spread = mixed(key.view(np.uint64) ^ mixed(first.astype(np.uint64))).view(np.int64)
            columns = [pa.array(spread), pa.array(np.zeros(len(row), np.int32)), places(key, first), pa.array(key_text)]
            columns += [pa.array(more.astype(np.int32)), places(from_id, from_start)]
            yield pa.RecordBatch.from_arrays(columns, ["edge", "proof", "at", "key_text", "more", "source"])
        if parts:
            edge, proof, start, row = (np.concatenate(x) for x in zip(*parts))
            yield from placed(table, row, start, np.zeros(len(row), np.int64), edge, proof, ["edge", "proof"])


def repeated_paths(texts: DataFrame, width: int = 20) -> DataFrame:
    """Runs of windows of ``texts(key_id, key_text, text)`` that occur earlier.

    Seen as a De Bruijn graph, a window of ``width`` words is an edge between
    its first and last ``width - 1`` words. An edge that also starts earlier
    (in a smaller document, or further up in the same one) repeats.

    - Neighbouring edges that share an anchor, their lowest short n-gram, are
      handled as one stretch. If all stretches of an anchor are equal, it does
      not branch, and all but the earliest repeat as a whole.
    - Where an anchor branches, its stretches are opened and their edges
      compared one by one.
    - Repeated pieces whose sources follow each other too are joined into one
      path: windows ``start`` to ``stop`` (exclusive) and the source
      ``from_id``, ``from_start``.

    Pieces meet by one hash, and a second one verifies them at their source.
    """
    size = min(ANCHOR, width)
    stretches = texts.mapInArrow(lambda batches: stretch_rows(batches, width, size), STRETCHES)
    # Windows over plain columns: Spark would shuffle a copy of any expression inside them.
    equal, anchor = Window.partitionBy("anchor", "stretch"), Window.partitionBy("anchor")
    stretches = stretches.withColumn("earliest", F.min("at").over(equal))
    branches = (F.min("stretch").over(anchor) != F.max("stretch").over(anchor)) | (F.col("anchor") == F.col("stretch"))
    source = F.coalesce("source", F.when(F.col("earliest") < F.col("at"), F.col("earliest")))
    stretches = stretches.withColumn("branches", branches).withColumn("source", source)
    span = F.struct(
        F.col("at.start").alias("first"), "more", F.col("source.id").alias("from_id"), F.col("source.start").alias("from_start")
    )
    ranges = (
        stretches.where("source IS NOT NULL OR branches")
        .select(F.col("at.id").alias("key_id"), "key_text", span.alias("range"))
        .groupBy("key_id", "key_text")
        .agg(F.collect_list("range").alias("ranges"))
    )
    edges = (
        texts.join(ranges, ["key_id", "key_text"])
        .select("key_id", "key_text", "text", "ranges")
        .mapInArrow(lambda batches: edge_rows(batches, width), EDGES)
    )
    edges = edges.withColumn("earliest", F.min("at").over(Window.partitionBy("edge", "proof")))
    repeated = edges.withColumn("source", source).where("source IS NOT NULL")
    repeated = repeated.select(
        F.col("at.id").alias("key_id"),
        "key_text",
        F.col("at.start").alias("start"),
        (F.col("at.start") + F.col("more") + 1).alias("stop"),
        F.col("source.id").alias("from_id"),
        F.col("source.start").alias("from_start"),
    )
    order = Window.partitionBy("key_id", "key_text").orderBy("start", "stop")
    shift = F.col("start") - F.col("from_start")
    goes_on = (
        (F.col("start") == F.lag("stop").over(order))
        & (F.col("from_id") == F.lag("from_id").over(order))
        & (shift == F.lag(shift).over(order))
    )
    paths = repeated.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("path", F.sum("opens").over(order))
    return paths.groupBy("key_id", "key_text", "path").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.min("from_id").alias("from_id"),
        F.min("from_start").alias("from_start"),
    )


def cut_words(text: str | None, starts: np.ndarray, stops: np.ndarray) -> tuple[str | None, int, int]:
    """Cut words ``starts[i]`` to ``stops[i]`` (exclusive) and the white space behind them.

    Returns what is left, how many words there were and how many were cut.
    """
    data = (text or "").encode("utf-8", "replace")
    if not len(starts):
        return text, len(data.split()), 0
    words = [m.start() for m in WORD.finditer(data)]
    steps = np.zeros(len(words) + 1, np.int32)
    np.add.at(steps, np.minimum(starts, len(words)), 1)
    np.add.at(steps, np.minimum(stops, len(words)), -1)
    cut = np.cumsum(steps)[:-1] > 0
    first, last = runs(np.append(True, cut[1:] != cut[:-1]))
    edges = [*words, len(data)]
    kept = [data[edges[a] : edges[b + 1]] for a, b in zip(first, last) if not cut[a]]
    return (data[: words[0]] + b"".join(kept)).decode("utf-8", "replace"), len(words), int(cut.sum())


def without_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """``docs`` without the words of any passage that also starts earlier.

    A passage is ``width`` consecutive words of one document; words are what
    ASCII white space separates, unchanged. Earlier means a smaller ``doc_id``,
    or the same one and an earlier start; a null id sorts first, and rows that
    share an id and a position are not earlier than each other, so a fully
    repeated row keeps its text. Passages are judged on the input. Adds
    ``n_words`` and ``n_removed`` (replacing input columns of these names); all
    other columns stay. A null text stays null and has no words.
    """
    # Where ids repeat, a hash of the text tells their rows apart; elsewhere it would only take room.
    # It must not be a constant: Spark drops those from join keys, and then shuffles what is already grouped.
    repeated = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    key_text = (F.hash("text") if repeated else F.col("doc_id").isNull().cast("int")).alias("key_text")
    # Other columns travel in one, so that none of them clashes with the keys.
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    carried = [F.struct(*(F.col(f"`{c}`") for c in others)).alias("others")] if others else []
    keyed = docs.select(row_key()[0], key_text, F.col("text").cast("string").alias("text"), *carried)
    paths = repeated_paths(keyed.select("key_id", "key_text", "text"), width)
    spans = paths.groupBy("key_id", "key_text").agg(
        F.collect_list("start").alias("starts"), F.collect_list(F.col("stop") + (width - 1)).alias("stops")
    )

    @F.pandas_udf("struct<text: string, n_words: long, n_removed: long>")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        none = np.empty(0, np.int32)
        rows = [cut_words(t, none if a is None else a, none if b is None else b) for t, a, b in zip(texts, starts, stops)]
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    joined = keyed.join(spans, ["key_id", "key_text"], "left").withColumn("cut", cut("text", "starts", "stops"))
    own = {"doc_id": id_of().alias("doc_id"), "text": F.col("cut.text")}
    columns = [own[c] if c in own else F.col(f"others.`{c}`") for c in docs.columns if c not in ("n_words", "n_removed")]
    return joined.select(*columns, "cut.n_words", "cut.n_removed")


def kept_digests(docs: DataFrame, width: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the SHA-256 of the words that stay, joined by one space."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeats(docs.select("doc_id", "text"), width).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256")
    )
