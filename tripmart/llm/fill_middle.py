"""Fill-in-the-middle training texts, made by rearranging the pieces of a text.

A piece table describes a text as pieces of buffers that never change. Cutting
splits pieces, arranging permutes them, and the inverse permutation restores the
text; no step copies it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
SENTINELS = (b"<P>", b"<S>", b"<M>")
#: Order of prefix, middle and suffix (0 to 2) and the three marks (3 to 5) in each form.
FORMS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
#: Output bytes that a task holds before it hands them on.
BATCH_BYTES = 8_000_000

OUTPUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n", pa.int64()),
        ("form", pa.string()),
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
        ("output", pa.string()),
    ]
)


@dataclass(frozen=True)
class PieceTable:
    """A text as ``pieces`` of ``buffers``: buffer number, first byte and the byte after the last."""

    buffers: tuple[memoryview, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, *buffers: bytes) -> "PieceTable":
        """Each buffer as one piece."""
        return cls(tuple(map(memoryview, buffers)), tuple((i, 0, len(b)) for i, b in enumerate(buffers)))

    def cut(self, place: int) -> "PieceTable":
        """Split the piece that holds byte ``place`` of the text; either half may be empty."""
        before = 0
        for i, (buffer, start, stop) in enumerate(self.pieces):
            if place <= before + stop - start:
                middle = start + place - before
                halves = ((buffer, start, middle), (buffer, middle, stop))
                return PieceTable(self.buffers, (*self.pieces[:i], *halves, *self.pieces[i + 1 :]))
            before += stop - start
        raise ValueError(f"byte {place} lies behind the text")

    def arranged(self, order: Sequence[int]) -> "PieceTable":
        """The pieces in another order; those not named are left out."""
        return PieceTable(self.buffers, tuple(self.pieces[i] for i in order))

    def chunks(self) -> Iterator[memoryview]:
        for buffer, start, stop in self.pieces:
            yield self.buffers[buffer][start:stop]

    def sha256(self) -> str:
        """Digest of the text, piece by piece."""
        state = hashlib.sha256()
        for chunk in self.chunks():
            state.update(chunk)
        return state.hexdigest()


def units(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of a UTF-8 text start, and which bytes start a character.

    A unit is a run of ASCII letters or any other single character.
    """
    values = np.frombuffer(data, np.uint8)
    opens = (values & 0xC0) != 0x80
    letter = ((values | 32) - np.uint8(97)) < 26
    starts = opens.copy()
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts), opens


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four fixed 32-bit numbers of a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def transformed(doc_id: int | None, data: bytes, seed: int, plain_share: int, spm_share: int) -> tuple:
    """Number of units, form, characters of prefix and middle, and the new text as a piece table."""
    starts, opens = units(data)
    a, b, c, d = draws(doc_id, seed)
    text = PieceTable.of(data, *SENTINELS)
    if not data or c % 100 >= 100 - plain_share or any(mark in data for mark in SENTINELS):
        return len(starts), "plain", None, None, text.arranged([0])
    edges = np.append(starts, len(data))
    first, second = sorted((int(edges[a % len(edges)]), int(edges[b % len(edges)])))
    form = "spm" if d % 100 < spm_share else "psm"
    parts = text.cut(first).cut(second)
    return len(starts), form, int(opens[:first].sum()), int(opens[first:second].sum()), parts.arranged(FORMS[form])


def original(output: bytes, form: str) -> PieceTable:
    """The text that a transformed one was made from, as pieces of the latter."""
    table = PieceTable.of(output)
    if form == "plain":
        return table
    place = 0
    for mark in (SENTINELS[i - 3] for i in FORMS[form][::2]):
        place = output.index(mark, place)
        # The first mark has no piece before it.
        table = (table.cut(place) if place else table).cut(place + len(mark))
        place += len(mark)
    inverse = np.argsort(FORMS[form]).tolist()
    return table.arranged(inverse[:3])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_share: int = 10, spm_share: int = 20) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` as a fill-in-the-middle training text.

    A text is cut into prefix, middle and suffix at two units that its id
    decides, and becomes ``<P>prefix<S>suffix<M>middle`` (``psm``) or, for
    ``spm_share`` percent, ``<S>suffix<P>prefix<M>middle`` (``spm``).
    ``plain_share`` percent stay as they are, as do empty texts and those that
    contain a mark. Gives ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``. Null texts count as empty;
    a null id draws like an empty one; repeated rows give equal rows; other
    columns are ignored.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                *facts, table = transformed(doc_id, data, seed, plain_share, spm_share)
                output = b"".join(table.chunks())
                rows.append((doc_id, *facts, output))
                held += len(output)
                if held > BATCH_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(OUTPUT)
        arrays = [pa.array(c, f.type) for c, f in zip(columns[:-1], OUTPUT)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(columns[-1], pa.binary()).cast(pa.string())], schema=OUTPUT)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(arrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def with_digests(texts: DataFrame) -> DataFrame:
    """SHA-256 of each ``output``, and of the text restored from it, in place of ``output``."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, back = [], []
            for output, form in zip(batch["output"], batch["form"].to_pylist()):
                data = output.as_buffer().to_pybytes()
                made.append(PieceTable.of(data).sha256())
                back.append(original(data, form).sha256())
            kept = [batch[c] for c in OUTPUT.names[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(made, pa.string()), pa.array(back, pa.string())], [*OUTPUT.names[:-1], "output_sha256", "restored_sha256"])

    return texts.mapInArrow(
        digested,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string",
    )
