"""Find and collapse passages in which a text repeats itself word by word.

Such a run has a period: the word that stands ``period`` places on is the same,
all along the run. Runs are searched octave by octave of their period. For each
octave a text is laid out in overlapping tiles whose size fits the period, so a
long text becomes many small pieces of work for all executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.substrings import cut_words
from tripmart.llm.words import mixed, row_key
from tripmart.session import broadcast_within, ensure_checkpoint_dir

TILES = pa.schema(
    [
        ("key_id", pa.int64()),
        ("key_text", pa.int64()),
        ("reach", pa.int64()),
        ("centre", pa.int64()),
        ("words", pa.binary()),
    ]
)
FRAGMENTS = "key_id long, key_text long, period long, start long, stop long"
#: Tile bytes that a task holds before it hands them on.
BATCH_BYTES = 4_000_000


def first_reach(min_words: int, min_repeats: int) -> int:
    """Reach of the smallest tiles, a power of two.

    A run of ``n`` words with period ``p`` has ``n - p`` words that recur ``p``
    places on. No run has fewer such words than the smallest reach.
    """
    if min_repeats < 3:
        raise ValueError("runs must repeat at least three times")
    fewest = min(max(min_words - p, (min_repeats - 1) * p) for p in range(1, max(min_words, 2)))
    return 1 << (fewest.bit_length() - 1)


def word_numbers(text: bytes) -> np.ndarray:
    """The words of a text as numbers: equal numbers for equal words only."""
    known: dict[bytes, int] = {}
    words = text.split()
    return np.fromiter((known.setdefault(word, len(known)) for word in words), np.int32, len(words))


def tiles(words: np.ndarray, reach: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``reach``, centre and words of every tile that a run may cross.

    Octave by octave, periods below ``reach`` (from half of it on, after the
    first octave) meet tiles around every ``reach``-th word. A run always has a
    stretch of ``reach`` words whose next occurrence lies one period on; tiles
    without such a stretch are left out, and once no stretch recurs at all, no
    longer period is possible.
    """
    stretches, size, lowest = words.astype(np.uint64) + np.uint64(1), 1, 1
    while len(words) > reach:
        while size < reach:
            stretches = mixed(mixed(stretches[:-size]) + stretches[size:])
            size *= 2
        order = np.argsort(stretches, kind="stable")
        recurs = stretches[order[1:]] == stretches[order[:-1]]
        if not recurs.any():
            return
        at, distance = order[:-1][recurs], np.diff(order)[recurs]
        at = at[(distance >= lowest) & (distance < reach)]
        centres = -(-at // reach) * reach
        for centre in np.unique(np.append(centres, centres[at == centres] + reach)).tolist():
            yield reach, centre, words[max(0, centre - reach) : centre + 2 * reach]
        lowest, reach = reach, 2 * reach


def z_function(values: list[int]) -> np.ndarray:
    """For each place, how many values from there on equal those from the start on."""
    lengths, left, right = [0] * len(values), 0, 0
    for i in range(1, len(values)):
        n = min(lengths[i - left], right - i) if i < right else 0
        while i + n < len(values) and values[n] == values[i + n]:
            n += 1
        if i + n > right:
            left, right = i, i + n
        lengths[i] = n
    return np.array(lengths, np.int64)


def is_repetition(words: np.ndarray) -> bool:
    """Whether the words are a shorter sequence, repeated."""
    rest, factor = len(words), 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        period = len(words) // factor
        if (words[period:] == words[:-period]).all():
            return True
        while rest % factor == 0:
            rest //= factor
    return False


def fragments(reach: int, centre: int, words: np.ndarray, lowest: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and stop of the stretches around a tile's centre whose words recur one period on.

    One Z-function reads on from the centre and one reads back from it. Stretches
    shorter than ``reach`` belong to no run.
    """
    left = min(centre, reach)
    ahead = z_function(words[left:].tolist())
    before = words[:left][::-1].tolist()
    back = z_function([*before, -1, *words[: left + reach][::-1].tolist()])
    periods = np.arange(lowest, min(reach, len(words) - left))
    on = np.minimum(ahead[periods], reach)
    # Reading back, the word one period after the centre's left neighbour comes first.
    off = back[left + 1 + min(len(words), left + reach) - left - periods]
    for k in np.flatnonzero(on + off >= reach):
        period, start = int(periods[k]), left - int(off[k])
        if not is_repetition(words[start : start + period]):
            yield period, centre - int(off[k]), centre + int(on[k])


def periodic_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Every run of ``docs(doc_id, text)``: ``start``, ``length`` and ``period`` in words.

    A run is a stretch of at least ``min_words`` words that repeats its first
    ``period`` words (no fewer would do) at least ``min_repeats`` times, the
    last time perhaps not to the end, and that no neighbouring word extends.
    Words are what ASCII white space separates. Rows are named by ``key_id`` and
    ``key_text``, as :func:`~tripmart.llm.words.row_key` gives them; fully
    repeated rows share their runs. Null and empty texts have none.

    Tiles are dealt over all tasks and solved on their own. What they find is
    joined by document and period, so only the ends of runs are gathered.
    """
    smallest = first_reach(min_words, min_repeats)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for *key, text in zip(batch["key_id"].to_pylist(), batch["key_text"].to_pylist(), batch["text"]):
                if not text.is_valid:
                    continue
                for reach, centre, words in tiles(word_numbers(text.as_buffer().to_pybytes()), smallest):
                    rows.append((*key, reach, centre, words.tobytes()))
                    held += words.nbytes
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), TILES)], schema=TILES)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), TILES)], schema=TILES)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in FRAGMENTS.split(", ")]
        for batch in batches:
            found = []
            for *key, reach, centre, words in zip(*(batch[c].to_pylist() for c in TILES.names)):
                lowest = 1 if reach == smallest else reach // 2
                found += [(*key, *f) for f in fragments(reach, centre, np.frombuffer(words, np.int32), lowest)]
            columns = list(zip(*found)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    texts = docs.select(*row_key(), F.col("text").cast("string").alias("text"))
    laid = texts.mapInArrow(lay_out, "key_id long, key_text long, reach long, centre long, words binary")
    found = laid.repartition("key_id", "key_text", "reach", "centre").mapInArrow(solve, FRAGMENTS)

    keys = ["key_id", "key_text", "period"]
    order = Window.partitionBy(*keys).orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached, 0).otherwise(1)
    joined = found.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order)).groupBy(*keys, "run")
    runs = joined.agg(F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
    long_enough = F.col("length") >= F.greatest(F.lit(min_words), min_repeats * F.col("period"))
    return runs.where(long_enough).select("key_id", "key_text", "start", "length", "period")


def without_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """``docs`` with each run cut down to its first period.

    A word goes if any run holds it after that run's first ``period`` words.
    Adds ``runs``, sorted by start and period (replacing a column of that name);
    all other columns stay. Texts without runs stay as they are, null ones too.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    runs = periodic_runs(docs, min_words, min_repeats).checkpoint()
    run = F.struct("start", "period", "length")
    lists = runs.groupBy("key_id", "key_text").agg(F.array_sort(F.collect_list(run)).alias("runs"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut_words(t, a, b)[0] for t, a, b in zip(texts, starts, stops)], dtype=object)

    # Whole rows travel in one column, so that none of theirs clashes with the keys.
    rows = docs.select(*row_key(), F.struct("*").alias("document"))
    joined = rows.join(broadcast_within(lists, runs.count(), exact=True), ["key_id", "key_text"], "left")
    text = F.col("document.text").cast("string")
    repeated = F.when(F.col("runs").isNotNull(), text)
    starts = F.transform("runs", lambda r: r["start"] + r["period"])
    stops = F.transform("runs", lambda r: r["start"] + r["length"])
    joined = joined.withColumn("cut", F.coalesce(cut(repeated, starts, stops), text))
    columns = [F.col("cut").alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns if c != "runs"]
    none = F.array().cast("array<struct<start: long, period: long, length: long>>")
    return joined.select(*columns, F.coalesce("runs", none).alias("runs"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most often repeated one, and digests of all runs and of what is left.

    Gives ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` of the run with most repeats (then the first, then the
    shortest period; null without runs); ``runs_sha256`` of a line
    ``start,length,period`` for each run, and ``collapsed_sha256`` of the words
    that stay, joined by one space.
    """
    left = without_runs(docs.select("doc_id", "text"))
    best = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(kept.cast("binary"), 256).alias("collapsed_sha256"),
    )
