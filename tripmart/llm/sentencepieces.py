"""Unigram tokenization with a vocabulary of scored pieces, and its inverse."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space inside pieces.
MARKER = "▁"
CACHED_SEGMENTS = 300_000


@dataclass
class Trie:
    """A double array: from ``node``, byte ``c`` leads to ``t = base[node] + c`` if ``check[t] == node``."""

    base: list[int]
    check: list[int]
    value: list[int]


def build_trie(keys: dict[bytes, int]) -> Trie:
    """The double-array trie of ``keys``; nodes that end a key hold its value."""
    tree: dict = {}
    for key, value in keys.items():
        node = tree
        for c in key:
            node = node.setdefault(c, {})
        node[-1] = value
    base, check, value = [0], [0], [-1]
    # Where to look next for a place: for one child, and for several.
    free, wide, queue = 1, 1, [(0, tree)]
    while queue:
        at, node = queue.pop()
        value[at] = node.pop(-1, -1)
        if not node:
            continue
        codes = sorted(node)
        start = max(1, (free if len(codes) == 1 else wide) - codes[0])
        while True:
            if start + 256 > len(check):
                more = len(check) + 1024
                base, check, value = base + [0] * more, check + [-1] * more, value + [-1] * more
            if all(check[start + c] < 0 for c in codes):
                break
            start += 1
        if len(codes) == 1:
            free = start + codes[0]
        else:
            wide = start + codes[0]
        base[at] = start
        for c in codes:
            check[start + c] = at
            queue.append((start + c, node[c]))
    return Trie(base, check, value)


@dataclass
class Vocabulary:
    """Pieces with log scores. ``bytes_at`` is the id of the piece for byte 0."""

    pieces: list[str]
    scores: list[float]
    normal: list[int]
    bytes_at: int


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file.

    A unigram model's scores are used as they are. A model that only ranks its
    pieces (scores 0, -1, -2, ...) gets the log probabilities that Zipf's law
    gives those ranks.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    if all(scores[i] <= 0 and scores[i] == int(scores[i]) for i in normal):
        total = math.log(sum(1 / (r + 1) for r in range(len(normal))))
        scores = [-math.log(1 - s) - total for s in scores]
    bytes_at = next(i for i in ids if model.is_byte(i))
    return Vocabulary([model.id_to_piece(i) for i in ids], scores, normal, bytes_at)


class UnigramCodec:
    """Encodes texts to the piece ids of highest total score, and back."""

    def __init__(self, vocabulary: Vocabulary, trie: Trie | None = None) -> None:
        self.vocabulary = vocabulary
        self.trie = trie or build_trie({vocabulary.pieces[i].encode(): i for i in vocabulary.normal})
        #: An unknown character costs more than any piece.
        self.unknown = min(vocabulary.scores[i] for i in vocabulary.normal) - 10
        at = vocabulary.bytes_at
        self.spelled = [p.replace(MARKER, " ").encode() for p in vocabulary.pieces]
        self.spelled[at : at + 256] = [bytes([i]) for i in range(256)]
        crossing = any(MARKER in vocabulary.pieces[i].lstrip(MARKER) for i in vocabulary.normal)
        breaks = any("\n" in vocabulary.pieces[i] for i in vocabulary.normal)
        # No piece reaches over these borders, so each part has its own best path.
        self.parts = re.compile("(?s).+" if crossing or breaks else f"\n|{MARKER}*[^{MARKER}\n]+|{MARKER}+")
        self.known: dict[str, np.ndarray] = {}

    def best_path(self, text: str) -> list[int]:
        """Viterbi: the best score of every prefix, over the pieces that end there."""
        data = text.encode("utf-8", "replace")
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.vocabulary.scores
        best = [-math.inf] * (len(data) + 1)
        last: list[tuple[int, int]] = [(0, -1)] * (len(data) + 1)
        best[0] = 0.0
        for i, first in enumerate(data):
            here = best[i]
            if here == -math.inf:
                continue
            width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            node, alone = 0, False
            for j in range(i, len(data)):
                to = base[node] + data[j]
                if check[to] != node or not to:
                    break
                node = to
                piece = value[node]
                if piece >= 0:
                    alone = alone or j + 1 == i + width
                    if here + scores[piece] > best[j + 1]:
                        best[j + 1], last[j + 1] = here + scores[piece], (i, piece)
            if not alone and here + self.unknown > best[i + width]:
                best[i + width], last[i + width] = here + self.unknown, (i, -1)
        ids: list[int] = []
        end = len(data)
        while end:
            start, piece = last[end]
            ids += [piece] if piece >= 0 else [self.vocabulary.bytes_at + c for c in reversed(data[start:end])]
            end = start
        return ids[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; null and empty texts have none."""
        if not text:
            return np.empty(0, np.int32)
        found = []
        for part in self.parts.findall(MARKER + text.replace(" ", MARKER)):
            ids = self.known.get(part)
            if ids is None:
                if len(self.known) >= CACHED_SEGMENTS:
                    self.known.clear()
                ids = self.known[part] = self.best_path(part)
            found += ids
        return np.array(found, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids. Markers become spaces, and the leading one goes."""
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and ``restored`` for every row of ``docs(doc_id, text)``.

    ``restored`` tells whether decoding the ids gives the text back. It does
    unless the text holds the marker character itself. The trie is built once
    and sent to the tasks; its size depends on the vocabulary alone.
    """
    vocabulary = load_vocabulary(model_file)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, UnigramCodec(vocabulary).trie))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = UnigramCodec(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part["text"].to_pylist()
                ids = [codec.encode(t) for t in texts]
                restored = [codec.decode(x) == (t or "") for x, t in zip(ids, texts)]
                sizes = np.array([len(x) for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], lists, pa.array(sizes), pa.array(restored)], ["doc_id", "ids", "n_ids", "restored"]
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, n_ids long, restored boolean")
