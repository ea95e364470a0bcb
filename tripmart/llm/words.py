"""Hashes of words, of word windows and of sets, computed batch by batch with NumPy."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cached words per Python worker; beyond it the cache starts afresh.
CACHED_WORDS = 300_000

#: A null id takes this value, so it sorts before all others.
NULL_ID = -(2**63)


class WordHashes(dict):
    """64-bit hash of each word, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """One hash per word. Words are what ASCII white space separates."""
        words = (text or "").encode("utf-8", "replace").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def multipliers(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit factors, the same in every process."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int, seed: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words; empty if there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i, factor in enumerate(multipliers(width, seed)):
        total += hashes[i : i + count] * factor
    return mixed(total)


def row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Two never-null columns that name a document: its id and a hash of its text.

    Rows that repeat an id with another text stay apart; fully repeated rows
    share the key and so get the same answer.
    """
    return [
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_ID)).alias("key_id"),
        F.xxhash64(F.col(text)).alias("key_text"),
    ]


def id_of(key: str = "key_id") -> Column:
    """The document id behind a key column."""
    return F.when(F.col(key) != NULL_ID, F.col(key))


def give_back_memory() -> None:
    """Return unused memory to the system. Python workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Join Arrow batches into tables of about ``size`` bytes, one at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)
    held.clear()
    give_back_memory()
