"""Documents put into shards of equal size by sampled splitters.

A sample of keys, drawn with odds in proportion to record size, gives boundaries that
cut the key order into ranges of about equal bytes.  Ranges that turn out too full are
cut again with a sample of their own.  Within the ranges, running totals place every
record exactly, so shards differ by less than one record.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lendlake.llm.staging import staged

#: Bytes that a record has beside its text.
RECORD_BYTES = 16
#: Bytes of records that one task orders, about; a range of more than twice this is cut again.
RANGE_BYTES = 64 << 20
#: Ranges at most.  Larger tables have larger ranges, so that the boundaries stay few enough for every task to hold.
MOST_RANGES = 2000
SAMPLES_PER_RANGE = 50

Key = tuple[int, int]


def _places(boundaries: list[Key], text_keys: np.ndarray, id_keys: np.ndarray) -> np.ndarray:
    """How many of the sorted ``boundaries`` are at or before each key."""
    texts, ids = np.array(boundaries, np.int64).reshape(-1, 2).T
    found, after = (np.searchsorted(texts, text_keys, side) for side in ("left", "right"))
    # Boundaries inside a group of equal texts differ by id.
    for low in np.unique(found[found < after]):
        same = np.flatnonzero((found == low) & (found < after))
        found[same] = low + np.searchsorted(ids[low:after[same[0]]], id_keys[same], "right")
    return found


def _ranges(records: DataFrame, boundaries: list[Key]) -> DataFrame:
    """``records`` with ``range``: how many boundaries are at or before the record's key."""
    def place(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _places(boundaries, batch.column("text_key").to_numpy(), batch.column("id_key").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], names=[*batch.schema.names, "range"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in records.schema)
    return records.mapInArrow(place, f"{kinds}, range int")


def _sampled_keys(records: DataFrame, per_byte: float) -> list[Key]:
    """Keys drawn with odds in proportion to size, in order.  The draw depends on the record alone."""
    odds = F.least(F.col("size") * per_byte, F.lit(1.0))
    draw = F.pmod(F.xxhash64("id_key", "text_key"), F.lit(1 << 30)) / (1 << 30)
    return sorted({(r.text_key, r.id_key) for r in records.filter(draw < odds).select("text_key", "id_key").collect()})


def splitters(records: DataFrame, range_bytes: int = RANGE_BYTES) -> list[Key]:
    """Boundaries that cut ``records`` (text_key, id_key, size) into ranges of about ``range_bytes``.

    There are about ``MOST_RANGES`` ranges at most, and the driver holds
    ``SAMPLES_PER_RANGE`` keys for each, or four times as many for those cut again.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    range_bytes = max(range_bytes, -(-total // MOST_RANGES))
    per_byte = SAMPLES_PER_RANGE / range_bytes
    keys = _sampled_keys(records, per_byte)
    wanted = -(-total // range_bytes)
    boundaries = sorted({keys[i * len(keys) // wanted] for i in range(1, wanted)}) if keys and wanted > 1 else []
    for _ in range(3):
        placed = _ranges(records, boundaries)
        overfull = {r["range"]: r["size"] for r in placed.groupBy("range").agg(F.sum("size").alias("size"))
                    .filter(F.col("size") > 2 * range_bytes).collect()}
        if not overfull:
            break
        within = placed.filter(F.col("range").isin(list(overfull)))
        keys = _sampled_keys(within, 4 * per_byte)
        more = set()
        for number, size in overfull.items():
            own = [k for k in keys if bisect_right(boundaries, k) == number]
            parts = -(-size // range_bytes)
            more |= {own[i * len(own) // parts] for i in range(1, parts)} if own else set()
        if more <= set(boundaries):
            break  # a single key holds the whole range
        boundaries = sorted(more.union(boundaries))
    return boundaries


def shards(docs: DataFrame, count: int = 40, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``count`` shards of near equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus ``RECORD_BYTES``), text_crc32
    (unsigned), shard (from 0) and slot (place in the shard, gapless from 0).  Records
    are ordered by a hash of their text, so equal texts share a shard unless a
    boundary cuts through their group.  A shard holds at most one record more than
    its equal part of all bytes.

    A null text has size ``RECORD_BYTES`` and the checksum of an empty one.  Null ids
    and repeated rows are placed like any others.
    """
    text = F.coalesce("text", F.lit(""))
    records = staged(docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.xxhash64("doc_id").alias("id_key")), "shard_records")
    placed = _ranges(records, splitters(records, range_bytes))
    order = Window.partitionBy("range").orderBy("text_key", "id_key", "doc_id")
    running = placed.withColumn("through", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    # One row per range: few enough for one task to add up.
    totals = placed.groupBy("range").agg(F.sum("size").alias("bytes"))
    before = totals.select("range", (F.sum("bytes").over(Window.orderBy("range")) - F.col("bytes")).alias("before"),
                           F.sum("bytes").over(Window.partitionBy()).alias("total"))
    begin = F.col("before") + F.col("through") - F.col("size")
    sharded = staged(running.join(before, "range").withColumn(
        "shard", F.floor(begin * F.lit(count).cast("decimal(20,0)") / F.col("total")).cast("int")), "shards")

    within = Window.partitionBy("range", "shard").orderBy("through")
    counts = sharded.groupBy("range", "shard").agg(F.count(F.lit(1)).alias("rows"))
    first = counts.select("range", "shard", (F.sum("rows").over(Window.partitionBy("shard").orderBy("range"))
                                             - F.col("rows")).alias("first"))
    return (sharded.withColumn("place", F.row_number().over(within) - 1).join(first, ["range", "shard"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot")))
