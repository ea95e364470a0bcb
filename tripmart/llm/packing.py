"""Pack tokenized documents into training sequences of one fixed length."""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.session import bounded_broadcast, ensure_checkpoint_dir, new_run_dir

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids array<int>"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]
NUMBERED = PIECES + ", task long, nth long"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, and that byte.

    Visible Latin-1 characters stand for themselves, the others for 256 and up.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Token ids of a byte-level vocabulary, from the content of its JSON file."""

    def __init__(self, content: bytes):
        self.content = content
        self.whole: Tokenizer | None = None
        vocabulary, letters = json.loads(content), byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            # The fast splitter gives up on very long runs of white space.
            self.whole = self.whole or Tokenizer.from_buffer(self.content)
            return self.whole.encode(text, add_special_tokens=False).ids


def piece_cutter(spark: SparkSession, vocabulary: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What turns batches of documents into batches of pieces inside a task."""
    with open(vocabulary, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(content.value)
        for batch in batches:
            rows: list[tuple] = []
            tokens = [np.zeros(0, np.int32)]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                ids = np.append(np.asarray(encoder.encode(text), np.int32), np.int32(end_id))
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                tokens.append(ids)
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            ends = np.cumsum([0, *columns[3]], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, types)), ids], PIECE_COLUMNS)

    return cut


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut into pieces of ``capacity``.

    Only longer documents are cut, and only their first piece may be shorter.
    A null text counts as empty: its one piece holds ``end_id`` alone. Every
    input row gives its own pieces, repeated rows and null ids included.
    ``vocabulary`` is a tokenizer's JSON file; only the driver reads it.
    """
    return texts_of(docs).mapInArrow(piece_cutter(docs.sparkSession, vocabulary, capacity, end_id), PIECES)


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram: (lengths in a sequence, how many such)."""
    open_at: dict[int, Counter] = {}
    done: Counter = Counter()
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_at if r >= length), default=None)
            if room is None:
                filling, free = (), left
                room = capacity
            else:
                filling, free = open_at[room].popitem()
            fits = room // length
            used = min(free, max(1, left // fits))
            put = min(fits, left)
            if room < capacity and free > used:
                open_at[room][filling] += free - used
            if room < capacity and not open_at[room]:
                del open_at[room]
            left -= used * put
            rest, filled = room - put * length, filling + (length,) * put
            (open_at.setdefault(rest, Counter()) if rest else done)[filled] += used
    for fillings in open_at.values():
        done.update(fillings)
    return list(done.items())


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...] | None]:
    """Fillings of ``room`` by any number of pieces, least waste and largest pieces first.

    Of the pieces from each length down, a bit set holds all sums they can
    make, so every step leads to a filling. A dominated one gives None.
    """
    lengths = np.flatnonzero(counts[: room + 1])[::-1].tolist()
    most = {x: min(int(counts[x]), room // x) for x in lengths}
    sums = [1]
    for x in reversed(lengths):
        made, left, step = sums[-1], most[x], 1
        while left:
            step = min(step, left)
            made |= (made << step * x) & ((2 << room) - 1)
            left, step = left - step, 2 * step
        sums.append(made)
    sums.reverse()

    def filled(i: int, rest: int) -> Iterator[tuple[int, ...]]:
        if not rest:
            yield ()
            return
        while sums[i] >> rest & 1:
            x = lengths[i]
            i += 1
            for n in range(min(most[x], rest // x), 0, -1):
                if sums[i] >> rest - n * x & 1:
                    for smaller in filled(i, rest - n * x):
                        yield (x,) * n + smaller

    present = sum(1 << x for x in lengths)
    for total in range(room, -1, -1):
        if sums[0] >> total & 1:
            for filling in filled(0, total):
                used_up = sum(1 << x for x, n in Counter(filling).items() if n == counts[x])
                yield None if dominated(filling, present ^ used_up, room - total) else filling


def dominated(filling: tuple[int, ...], free: int, waste: int) -> bool:
    """Whether some pieces of ``filling`` can give way to one of the ``free`` lengths, a bit set.

    That one must be larger than a single piece, or at least as large as
    several together, and fit. The pieces then fit where it was, so no packing
    needs the filling.
    """
    fewer, several = 1, 0
    for x in filling:
        several |= (several | fewer ^ 1) << x
        fewer |= 1 << x
    larger, reach = (several | fewer) << 1 if waste else 0, 1
    while reach < waste:
        step = min(reach, waste - reach)
        larger, reach = larger | larger << step, reach + step
    return bool((several | larger) & free)


def complete_bins(counts: dict[int, int], capacity: int = 1024, node_limit: int = 6000) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences from a histogram of lengths by branch and bound.

    Each node takes the largest length left and branches over its undominated
    fillings and over how often to repeat them, as often as the histogram
    allows first. Best-fit decreasing gives the first incumbent; a branch ends
    once its waste shows that it cannot beat the incumbent. The search stops at
    the volume bound or after ``node_limit`` nodes. Its size depends on
    ``capacity``, not on how many documents there are.
    """
    total = sum(length * n for length, n in counts.items())
    bound = -(-total // capacity)
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    start = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        start[length] = n

    def branches(left: np.ndarray, used: int, waste: int, path: tuple) -> Iterator[tuple | None]:
        first = int(np.flatnonzero(left)[-1])
        others = left.copy()
        others[first] -= 1
        for filling in fillings(others, capacity - first):
            if filling is None:
                yield None
                continue
            sequence = (first, *filling)
            gap = capacity - sum(sequence)
            if -(-(total + waste + gap) // capacity) >= fewest:
                return
            each = Counter(sequence)
            times = min(int(left[x]) // n for x, n in each.items())
            while times:
                after = left.copy()
                for x, n in each.items():
                    after[x] -= times * n
                yield after, used + times, waste + times * gap, ((sequence, times), path)
                times //= 2

    def in_turn(*node) -> Iterator[tuple | None]:
        # Most nodes are left after one branch, so the tables of sums are built anew for the others.
        yield from islice(branches(*node), 1)
        yield from islice(branches(*node), 1, None)

    stack = [in_turn(start, 0, 0, ())]
    nodes = 0
    while stack and fewest > bound and nodes < node_limit:
        nodes += 1
        node = next(stack[-1], stack)
        if node is stack:
            stack.pop()
        elif node and -(-(total + node[2]) // capacity) < fewest:
            left, used, _, path = node
            if left.any():
                stack.append(in_turn(*node))
                continue
            fewest, best = used, []
            while path:
                best.append(path[0])
                path = path[1]
    return best


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with the number of their task, and their own among those of their length in it."""
    task, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        length = batch["length"].to_numpy()
        nth = np.zeros(len(length), np.int64)
        for x in np.unique(length).tolist():
            rows = np.flatnonzero(length == x)
            nth[rows] = seen[x] + np.arange(len(rows))
            seen[x] += len(rows)
        columns = [*(batch[c] for c in PIECE_COLUMNS), pa.array(np.full(len(length), task, np.int64)), pa.array(nth)]
        yield pa.RecordBatch.from_arrays(columns, [*PIECE_COLUMNS, "task", "nth"])


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece, using few sequences."""
    return place_pieces(pieces.select(*PIECE_COLUMNS).mapInArrow(numbered, NUMBERED), capacity)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each of the :func:`numbered` pieces its ``sequence_id`` and ``offset``.

    The pieces are written once and never shuffled. Only the histogram of
    lengths (at most ``capacity`` rows) reaches the driver. The counts of
    earlier tasks turn the numbers into places among all pieces of a length.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_run_dir(spark, "pieces")
    pieces.write.parquet(folder)
    pieces = spark.read.parquet(folder)
    sizes = pieces.groupBy("length", "task").count().checkpoint()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots: dict[int, list[tuple[int, int, int]]] = {}
    base = 0
    for sequence, times in complete_bins(counts, capacity):
        offset = 0
        for length in sequence:
            slots.setdefault(length, []).append((times, base, offset))
            offset += length
        base += times
    tables = {}
    for length, own in slots.items():
        times, bases, offsets = np.array(own, np.int64).T
        tables[length] = (np.cumsum(times) - times, bases, offsets)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(bounded_broadcast(sizes), ["length", "task"])
    ranked = ranked.select(*PIECE_COLUMNS, (F.col("before") + F.col("nth")).alias("place"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, place = batch["length"].to_numpy(), batch["place"].to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for x in np.unique(length):
                rows = np.flatnonzero(length == x)
                starts, bases, offsets = tables[int(x)]
                k = np.searchsorted(starts, place[rows], "right") - 1
                sequence[rows], offset[rows] = bases[k] + place[rows] - starts[k], offsets[k]
            columns = [*(batch[c] for c in PIECE_COLUMNS), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*PIECE_COLUMNS, "sequence_id", "offset"])

    return ranked.mapInArrow(placed, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and pack them; one row per piece.

    Each row holds its piece's token ``ids``; those of a ``sequence_id``, joined
    by ``offset``, are one training sequence. An empty table gives no rows.
    Other columns of ``docs`` are ignored.
    """
    cut = piece_cutter(docs.sparkSession, vocabulary, capacity, end_id)
    # One Python process per task does both steps.
    return place_pieces(texts_of(docs).mapInArrow(lambda batches: numbered(cut(batches)), NUMBERED), capacity)


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with ``ids_crc32``, of the ids as little-endian 32-bit numbers, in place of ``ids``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["ids"].offsets.to_numpy()
            ids = batch["ids"].values.to_numpy().astype("<u4", copy=False)
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", sums)

    columns = PIECES.replace("ids array<int>", "ids_crc32 long")
    return packed.mapInArrow(summed, columns + ", sequence_id long, offset long")
