"""Near-duplicate texts: a Jaccard similarity join on word shingles by MinHash banding."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lendlake.llm.links import checked_links, classes, common_elements, meetings
from lendlake.llm.staging import staged
from lendlake.llm.text import SHINGLE_WORDS, chunks, mix, ngrams, sequence_hashes, word_hashes


def bands_for(similarity: float, recall: float, rows: int = 5) -> int:
    """Bands of ``rows`` MinHash values that pairs at ``similarity`` share at least one of with odds ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _signatures(bands: int, rows: int, size: int):
    """(doc_id, node, keys) of each text: its hash and one key per band; null for a text without words."""
    rng = np.random.default_rng(7)
    odd = lambda *n: rng.integers(0, 2**63, n, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    factors, shifts, places, names = odd(bands * rows), odd(bands * rows), odd(bands, rows), odd(bands)

    def signatures(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in chunks(batch.column("text")):
                part = batch.slice(begin, end - begin)
                words, offsets = word_hashes(part.column("text"))
                full = np.diff(offsets) > 0
                number = pa.array(np.cumsum(full) - 1, mask=~full)
                nodes = pa.array(sequence_hashes(words, offsets).view(np.int64))
                shingles, at = ngrams(words, offsets, size)
                least = np.stack([np.minimum.reduceat(shingles * a + b, at[:-1][full]) if full.any() else shingles
                                  for a, b in zip(factors, shifts, strict=True)], axis=1)
                keys = mix((least.reshape(-1, bands, rows) * places).sum(axis=2, dtype=np.uint64) + names)
                keys = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * bands),
                                                pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), nodes.take(number), keys.take(number)],
                                                 names=["doc_id", "node", "keys"])

    return signatures


def _shingle_sets(size: int):
    """(node, weight, payload): the distinct shingles of each text that is the one its node stands for."""
    def sets(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in chunks(batch.column("text")):
                part = batch.slice(begin, end - begin)
                words, offsets = word_hashes(part.column("text"))
                full = np.flatnonzero(np.diff(offsets))
                nodes = part.column("node").to_numpy()[full]
                full = full[sequence_hashes(words, offsets).view(np.int64) == nodes]
                shingles, at = ngrams(words, offsets, size)
                each = [np.unique(shingles[at[i]:at[i + 1]]).view(np.int64) for i in full]
                payload = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, each)]).astype(np.int32)),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *each])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(full)), part.column("weight").take(pa.array(full)), payload],
                    names=["node", "weight", "payload"])
    return sets


def jaccard_links(similarity: float):
    """A function from lists of distinct shingles to the matrix of pairs at ``similarity`` or more."""
    def linked(payload: pa.ChunkedArray) -> np.ndarray:
        lists = payload.combine_chunks()
        sizes, both = np.diff(lists.offsets.to_numpy()), common_elements(lists)
        union = sizes[:, None] + sizes[None, :] - both
        return both >= similarity * union - 1e-6 * union
    return linked


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9995, rows: int = 5,
                    size: int = SHINGLE_WORDS) -> DataFrame:
    """Link texts whose sets of ``size``-word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, ``class_id`` (the
    smallest doc_id reachable by links, itself included), ``n_links`` (other rows
    linked directly) and ``node`` (equal for texts with the same words).

    Texts with the same words are one node, so copies are counted and never
    paired.  Nodes that share a band of MinHash values meet, and all pairs that meet
    are checked on their full shingle sets.  Bands are as many as
    give a pair at the threshold the odds ``recall`` to meet.

    A text without words (null, empty, only punctuation) links with nothing: its
    class is its own doc_id and its node is null.  A text of fewer than ``size``
    words is one shingle.  Repeated rows are copies of each other.  Rows with a
    null doc_id take part; a class of such rows only has a null class_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = bands_for(similarity, recall, rows)
    signed = staged(docs.mapInArrow(_signatures(bands, rows, size), "doc_id long, node long, keys array<long>"), "signatures")
    nodes = signed.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("weight"),
                                       F.first("keys").alias("keys"))
    nodes = staged(nodes, "signatures")
    met = staged(meetings(nodes.select("node", F.explode("keys").alias("key")).distinct()), "meetings")
    chosen = nodes.select("node", "doc_id", "weight").join(met.select("node"), "node")
    sets = (docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["doc_id"])).select("node", "weight", "text")
            .mapInArrow(_shingle_sets(size), "node long, weight long, payload array<long>"))
    links, components = checked_links(sets, met, jaccard_links(similarity))
    found = classes(signed.select(F.col("doc_id").alias("id"), "node"), links, components)
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links", "node")


def one_of_each_class(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``docs`` that stand for their class in ``found`` (from ``near_duplicates``).

    The smallest doc_id of a class stays, and every text without words.  Rows that
    share their doc_id are judged together, and equal ones among them stay once.
    """
    kept = (found.filter("node is null or doc_id <=> class_id").groupBy(F.col("doc_id").alias("id"))
            .agg((F.count(F.lit(1)) > 1).alias("repeated")))
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["id"]))
    own = [docs[c] for c in docs.columns]
    return (rows.filter(~kept["repeated"]).select(own)
            .unionByName(rows.filter(kept["repeated"]).select(own).dropDuplicates(["doc_id", "text"])))
