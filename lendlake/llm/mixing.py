"""How often to repeat each document so that sources get their target shares of a mix.

A source's target asks for each of its documents a fractional number of copies.  The
fractions are rounded by pivotal sampling: two documents trade words, one gaining
what the other loses, until one of them has a whole number of copies.  Each block of
documents leaves at most one open document per source; these meet in larger blocks, up
a tree, until a source has one left.  Long documents go first, and each is drawn up or
down by its fraction once, so that the last open document is a short one.  So a source misses its target by less than a document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lendlake.llm.staging import staged

#: A source's share of the mix, by its place in the order of names, repeating.
WEIGHTS = (5, 2, 1)
#: Most copies of a document.
MAX_COPIES = 3
#: Documents that are rounded in one sequence, about.
BLOCK_ROWS = 50_000
#: Blocks whose open documents meet in one block of the next level.
FAN_IN = 500

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """source, source_size and target words of every source in ``sizes`` (source, size).

    Targets are in proportion to the weights and add up to all words, but none exceeds
    ``max_copies`` times its source; what is above goes to the others by weight.
    """
    # One row per source from here on.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[place % len(weights)]
    weighed = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
    # Sources reach their limit in the order of limit per weight.  Words per weight that are left
    # for a source and all later ones rise while limits bind and fall afterwards.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    per_weight = weighed.withColumn("left", left / F.sum("weight").over(later))
    return per_weight.select("source", "source_size", F.least("most", F.max("left").over(everything) * F.col("weight")).alias("target"))


def trade(size: int, part: float, other_size: int, other_part: float, draw: float) -> tuple[float, float]:
    """Move words between two fractions of documents until one is 0 or 1; both keep their expected value.

    ``draw`` is uniform in [0, 1).
    """
    up = min((1 - part) * size, other_part * other_size)
    down = min(part * size, (1 - other_part) * other_size)
    if draw * (up + down) < down:
        return (1.0 if up == (1 - part) * size else part + up / size,
                0.0 if up == other_part * other_size else other_part - up / other_size)
    return (0.0 if down == part * size else part - down / size,
            1.0 if down == (1 - other_part) * other_size else other_part + down / other_size)


def _settle(batches) -> Iterator[pa.RecordBatch]:
    """Round ``part`` of rows in blocks, in their order; one row per block and source may stay open."""
    held: dict[str | None, dict] = {}  # the open row of each source
    current = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["block"] != current:
                done += held.values()
                held, current = {}, row["block"]
            if not 0 < row["part"] < 1:
                done.append(row)
                continue
            other = held.pop(row["source"], None)
            if other:
                # The open document, mostly the larger one, heads for its end until it is settled.
                other["part"], row["part"] = trade(other["size"], other["part"], row["size"], row["part"], 0.0 if other["up"] else 1.0)
                if 0 < other["part"] < 1:
                    row, other = other, row
                done.append(other)
            if 0 < row["part"] < 1:
                row.setdefault("up", row["draw"] < row["part"])
                held[row["source"]] = row
            else:
                done.append(row)
        yield pa.RecordBatch.from_pylist(done, batch.schema)
        schema = batch.schema
    if held:
        yield pa.RecordBatch.from_pylist(list(held.values()), schema)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0,
        block_rows: int = BLOCK_ROWS, fan_in: int = FAN_IN) -> DataFrame:
    """Whole numbers of copies of all ``docs`` (doc_id, source, text) that give each source its target share.

    Returns doc_id, source, size (words of the text), source_size, target (words the
    mix should take from the source) and copies (0 to ``max_copies``; on average
    target / source_size in every source).  The choice depends on ``seed`` and the
    documents alone, so reruns agree.

    A text that is null or has no words has size 0 and no copies.  A null source is a
    source, last in order.  Repeated rows are documents of their own.
    """
    sizes = staged(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")),
                   "mix_sizes")
    targets = source_targets(sizes, weights, max_copies).withColumnRenamed("source", "of")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = max(1, -(-sizes.count() // block_rows))
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("part"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).alias("block"))

    done, level = None, 0
    while True:
        level += 1
        draw = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed), F.lit(level)), F.lit(1 << 30)) / (1 << 30)
        rows = rows.withColumn("draw", draw)
        # In the first level a source may hold most rows; later a block has one row per source and block below.
        ordered = rows.repartition("block").sortWithinPartitions("block", F.desc("size"), "draw", "doc_id")
        settled = staged(ordered.mapInArrow(_settle, ordered.schema), "mix_level")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        if blocks == 1:
            last = F.when(is_open, (F.col("draw") < F.col("part")).cast("double")).otherwise(F.col("part"))
            closed = settled.withColumn("part", last)
        else:
            closed = settled.filter(~is_open)
        done = closed if done is None else done.unionByName(closed)
        if blocks == 1:
            break
        blocks = -(-blocks // fan_in)
        rows = settled.filter(is_open).withColumn("block", F.expr(f"block div {fan_in}"))
    return done.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("int").alias("copies"))
