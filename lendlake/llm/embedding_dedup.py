"""Near-duplicate embeddings by lattice hashing.

Random projections take a vector to points in eight dimensions, and the nearest points
of the E8 lattice, the densest packing there, are its key in a table.  A vector also
probes the neighbouring cells it is closest to.  Vectors that share a key in any table
meet, and their cosines are computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lendlake.llm.links import checked_links, classes, meetings
from lendlake.llm.staging import staged
from lendlake.llm.text import mix

#: Tables, lattice points per key, and how large the cells are against distances between unit vectors.
TABLES, POINTS, SCALE = 24, 3, 0.7
ROWS_AT_ONCE = 2048


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    rows = np.flatnonzero(near.sum(axis=1) % 2)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For points in eight dimensions, the nearest E8 lattice point and a close neighbour of it, both doubled.

    The lattice is the even-sum whole points together with the same shifted by one half.
    """
    whole, shifted = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - shifted) ** 2).sum(axis=1)
    first, second = np.where(nearer[:, None], whole, shifted), np.where(nearer[:, None], shifted, whole)
    # The other neighbour within the same half moves the two coordinates that are furthest off.
    off = x - first
    two = np.argsort(-np.abs(off), axis=1)[:, :2]
    moved = first.copy()
    rows = np.arange(len(x))[:, None]
    moved[rows, two] += np.where(off[rows, two] >= 0, 1, -1)
    closer = ((x - moved) ** 2).sum(axis=1) < ((x - second) ** 2).sum(axis=1)
    return (2 * first).astype(np.int64), (2 * np.where(closer[:, None], moved, second)).astype(np.int64)


def lattice_keys(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Keys of unit vectors: per table its own cell, and the cells with one of the points moved to its neighbour."""
    rng = np.random.default_rng(vectors.shape[1])
    factors = rng.integers(1, 2**62, 8, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    keys = []
    for table in range(TABLES):
        cells = []
        for point in range(POINTS):
            spread = rng.standard_normal((vectors.shape[1], 8)) * SCALE
            cells.append([mix((c.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64) + np.uint64(point + 1))
                          for c in nearest_e8(vectors @ spread + rng.random(8))])
        base = mix(labels.astype(np.uint64) * factors[0] + np.uint64(table * 4096 + vectors.shape[1]))
        own = sum((c[0] for c in cells), base)
        keys += [mix(own), *(mix(own - c[0] + c[1]) for c in cells)]
    return np.stack(keys, axis=1)


def _hashed(batches) -> Iterator[pa.RecordBatch]:
    """(vec_id, node, keys, payload) of vectors that can link; the others have a null node."""
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(begin, ROWS_AT_ONCE)
            rows = part.column("embedding").to_pylist()
            labels = part.column("label").to_pylist()
            node, keys, payload = ([None] * len(rows) for _ in range(3))
            usable = {}
            for i, (row, label) in enumerate(zip(rows, labels, strict=True)):
                if row and label is not None and None not in row:
                    vector = np.array(row, np.float64)
                    if np.isfinite(vector).all() and (top := np.abs(vector).max()) > 0:
                        vector = vector / top  # no overflow in the norm
                        usable.setdefault(len(row), []).append((i, vector / np.sqrt((vector**2).sum())))
            for size, found in usable.items():
                at, vectors = [i for i, _ in found], np.stack([v for _, v in found])
                kinds = np.array([labels[i] for i in at], np.int64)
                places = mix(np.arange(1, size + 1, dtype=np.uint64))
                same = mix((mix(vectors.view(np.uint64)) * (places | np.uint64(1))).sum(axis=1, dtype=np.uint64)
                           + mix(kinds.astype(np.uint64) + np.uint64(1)))
                for i, n, k, v in zip(at, same.view(np.int64).tolist(), lattice_keys(vectors, kinds).view(np.int64), vectors, strict=True):
                    node[i], keys[i], payload[i] = n, k, v
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(node, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(payload, pa.list_(pa.float64()))], names=["vec_id", "node", "keys", "payload"])


def cosine_links(similarity: float):
    """A function from lists of unit vectors of one length to the matrix of pairs at ``similarity`` or more."""
    def linked(payload: pa.ChunkedArray) -> np.ndarray:
        vectors = np.stack(payload.to_numpy())
        return vectors @ vectors.T >= similarity
    return linked


def near_duplicates(embeddings: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Link vectors of ``embeddings`` (vec_id, embedding, label) with equal labels and a cosine of ``similarity`` or more.

    Returns one row per row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable by links, itself included) and kept
    (whether the row is that one).

    Null and zero vectors, vectors that hold null or non-finite numbers and rows
    without a label link with nothing.  Vectors of different lengths never link.
    Equal vectors with equal labels are one node that is counted, never paired.
    """
    hashed = staged(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                                      F.col("label").cast("long").alias("label"))
                    .mapInArrow(_hashed, "vec_id long, node long, keys array<long>, payload array<double>"), "lattice_keys")
    usable = hashed.filter("node is not null")
    weights = usable.groupBy("node").agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("vec_id"))
    one = staged(usable.join(weights, ["node", "vec_id"]).select("node", "weight", "keys", "payload"), "lattice_nodes")
    met = staged(meetings(one.select("node", F.explode("keys").alias("key")).distinct()), "lattice_meetings")
    links, components = checked_links(one.select("node", "weight", "payload"), met, cosine_links(similarity))
    return classes(hashed.select(F.col("vec_id").alias("id"), "node"), links, components).select(
        F.col("id").alias("vec_id"), "n_links", F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))
