"""Near-equal embeddings by lattice hashing: projections decoded to E8 points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.words import mixed, multipliers
from tripmart.session import ensure_checkpoint_dir


def nearest_integers(x: np.ndarray) -> np.ndarray:
    """The nearest point of D8 (integers with an even sum) to each row."""
    whole = np.rint(x)
    odd = np.flatnonzero(whole.sum(axis=1) % 2)
    away = x[odd] - whole[odd]
    worst = np.abs(away).argmax(axis=1)
    whole[odd, worst] += np.where(away[np.arange(len(odd)), worst] >= 0, 1, -1)
    return whole


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row of 8 numbers, doubled to stay whole.

    E8 is D8 together with D8 shifted by one half in every coordinate.
    """
    a, b = nearest_integers(x), nearest_integers(x - 0.5) + 0.5
    nearer = ((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1)
    return np.rint(2 * np.where(nearer[:, None], a, b)).astype(np.int64)


def shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin, doubled like the lattice points."""
    pairs = np.array([(i, j) for i in range(8) for j in range(i)])
    whole = np.zeros((4 * len(pairs), 8), np.int64)
    for k, (a, b) in enumerate(((2, 2), (2, -2), (-2, 2), (-2, -2))):
        rows = np.arange(len(pairs)) * 4 + k
        whole[rows, pairs[:, 0]], whole[rows, pairs[:, 1]] = a, b
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.vstack([whole, signs[signs.prod(axis=1) == 1]])


def lattice_cells(unit: np.ndarray, table: int, blocks: int, scale: float, probes: int) -> np.ndarray:
    """Cell hashes of unit vectors in one table: the home cell, then neighbours.

    ``blocks`` random projections to 8 dimensions are decoded one by one, and
    their lattice points together name a cell. The neighbours differ in one
    block, by the step to another lattice point that costs least distance.
    """
    draw = np.random.default_rng(1000 + table)
    placed = unit @ (draw.standard_normal((unit.shape[1], 8 * blocks)) * scale) + draw.random(8 * blocks)
    factors = multipliers(8 * blocks, seed=table + 1)
    near = shortest_vectors()
    home = np.full(len(unit), table, np.uint64)
    gains, moves = [], []
    for i in range(0, 8 * blocks, 8):
        points = nearest_lattice_point(placed[:, i : i + 8])
        home += (points.view(np.uint64) * factors[i : i + 8]).sum(axis=1)
        gain = (placed[:, i : i + 8] - points / 2) @ near.T
        best = np.argpartition(-gain, probes, axis=1)[:, : probes + 1]
        gains.append(np.take_along_axis(gain, best, axis=1))
        moves.append((near.view(np.uint64) * factors[i : i + 8]).sum(axis=1)[best])
    gains, moves = np.hstack(gains), np.hstack(moves)
    best = np.argsort(-gains, axis=1)[:, :probes]
    cells = np.hstack([home[:, None], home[:, None] + np.take_along_axis(moves, best, axis=1)])
    return mixed(cells).view(np.int64)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def near_vectors(
    vectors: DataFrame, threshold: float = 0.95, tables: int = 10, blocks: int = 2, scale: float = 0.6, probes: int = 4
) -> DataFrame:
    """Links between rows of ``vectors(vec_id, embedding)`` with a cosine of at least ``threshold``.

    Gives ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (whether that is the row's own id). With the default tables a pair
    at a cosine of 0.95 is found with a chance of about 0.995, a nearer one
    with a higher one; a pair below the threshold is never linked.

    - Equal vectors form one class first, so thousands of copies are hashed and
      compared once.
    - Vectors meet if the home cell of one is the home or a neighbouring cell of
      the other in any table. Each such pair is verified.
    - Vectors that are null, empty, zero or hold a null, NaN or infinite
      component link with nothing. Vectors of other lengths never meet. A null
      ``vec_id`` sorts before all others.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.array(v if v is not None else [], float) for v in batch["embedding"].to_pylist()]
            good = [i for i, v in enumerate(data) if len(v) and np.isfinite(v).all() and v.any()]
            nodes: list[bytes | None] = [None] * len(data)
            cells: list[np.ndarray | None] = [None] * len(data)
            for size in {len(data[i]) for i in good}:
                own = [i for i in good if len(data[i]) == size]
                x = np.stack([data[i] for i in own])
                x = x / np.abs(x).max(axis=1, keepdims=True)
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                found = np.hstack([lattice_cells(unit, t, blocks, scale, probes) for t in range(tables)])
                for i, row in zip(own, found):
                    nodes[i], cells[i] = xxhash.xxh3_128_digest((data[i] + 0.0).tobytes()), row
            columns = [batch["vec_id"], batch["embedding"], pa.array(nodes, pa.binary()), pa.array(cells, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "node", "cells"])

    placed = rows.mapInArrow(hashed, "vec_id long, embedding array<double>, node binary, cells array<long>").checkpoint()
    classes = placed.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.count_if(F.col("vec_id").isNull()).alias("unnamed"),
        F.min("cells").alias("cells"), F.min("embedding").alias("embedding"),
    )
    listed = classes.select("node", F.posexplode("cells").alias("at", "cell"))
    home = listed.where(F.col("at") % (probes + 1) == 0).select("cell", F.col("node").alias("other"))
    pairs = listed.join(home, "cell").where("node != other")
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    sides = [classes.select(F.col("node").alias(x), F.col("embedding").alias(f"{x}_vector"), F.col("copies").alias(f"{x}_copies")) for x in "ab"]

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch[c].to_pylist() for c in ("a_vector", "b_vector"))
            near = np.zeros(len(a), bool)
            for size in {len(v) for v in a}:
                own = [i for i in range(len(a)) if len(a[i]) == len(b[i]) == size]
                if own:
                    x, y = (np.array([v[i] for i in own], float) for v in (a, b))
                    x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
                    near[own] = cosine(x, y) >= threshold
            yield batch.select(["a", "b", "a_copies", "b_copies"]).filter(pa.array(near))

    links = (
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .select("a", "b", "a_copies", "b_copies", "a_vector", "b_vector")
        .mapInArrow(verified, "a binary, b binary, a_copies long, b_copies long")
        .checkpoint()
    )
    counts = links.select("a", "b_copies").union(links.select("b", "a_copies")).toDF("node", "n").groupBy("node").agg(F.sum("n").alias("links"))
    lowest = F.when(F.col("unnamed") == 0, F.col("first"))
    named = classes.select("node", "copies", F.struct((F.col("unnamed") == 0).alias("named"), lowest.alias("id")).alias("lowest"))
    named = named.join(connected_components(links.select("a", "b")), "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = named.groupBy("component").agg(F.min("lowest").alias("head"))
    answers = named.join(heads, "component").join(counts, "node", "left").select(
        "node", F.col("head.id").alias("component_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return placed.select("vec_id", "node").join(answers, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
