"""Groups of linked items: connected components, and exact checks of items that share hash keys.

Both near-duplicate operators find candidates by shared hash keys and then check
them here.  The items of a key meet at the key's smallest item, so two items meet only
if both share keys with a third, or with each other: chains of keys add nothing.  An item
travels once to each such meeting, not once per key.  Links are counted where they are
found, so no list of all pairs ever exists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lendlake.llm.staging import key_runs, staged

#: Items of one side of a checked block; a larger meeting is cut into pairs of blocks.
BLOCK_ITEMS = 400
_COLUMNS_AT_ONCE = 4096


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (node, other): the smallest node it reaches.

    Alternates two contractions until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to the
    smallest.  Only aggregates and joins on nodes are used, and the edge list is
    staged after each round.  Nodes that link only with themselves are left out.
    """
    edges = staged(edges.filter("node <> other")
                   .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                   .distinct(), "components")
    state = lambda e: e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
    seen = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        outward = (both.filter("other > node").join(smallest, "node")
                   .select(F.col("other").alias("node"), F.least("node", "least").alias("other")))
        outward = outward.unionByName(
            smallest.filter("least < node").select("node", F.col("least").alias("other"))).distinct()
        smallest = outward.groupBy("node").agg(F.min("other").alias("least"))
        inward = (outward.join(smallest, "node").filter("other <> least")
                  .select(F.col("other").alias("node"), F.col("least").alias("other"))
                  .unionByName(smallest.select("node", F.col("least").alias("other"))).distinct())
        edges = staged(inward, "components")
        before, seen = seen, state(edges)
        if seen == before:
            break
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def meetings(keys: DataFrame) -> DataFrame:
    """(node, hosts) for nodes that share a key with another node.

    ``keys`` has (node, key).  The smallest node of each shared key is the host of all
    nodes with the key; ``hosts`` lists a node's hosts once each.
    """
    shared = keys.groupBy("key").agg(F.min("node").alias("host"), F.max("node").alias("most"))
    shared = shared.filter("host <> most").select("key", "host")
    return keys.join(shared, "key").groupBy("node").agg(F.collect_set("host").alias("hosts"))


def common_elements(lists: pa.ListArray) -> np.ndarray:
    """How many elements each two of ``lists`` (distinct whole numbers) have in common."""
    sizes = np.diff(lists.offsets.to_numpy())
    _, column, spread = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    # An element of a single list adds to no intersection.
    common = spread > 1
    number = np.cumsum(common) - 1
    kept = common[column]
    row, column = row[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(common.sum()), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, (low, low + _COLUMNS_AT_ONCE))
        has = np.zeros((len(sizes), min(_COLUMNS_AT_ONCE, int(common.sum()) - low)), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        both += has @ has.T
    return both


def _local_roots(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each item reaches by ``linked`` (a symmetric matrix)."""
    labels = nodes
    while True:
        reached = np.minimum(labels, np.where(linked, labels, np.iinfo(np.int64).max).min(axis=1))
        if (reached == labels).all():
            return labels
        labels = reached


def checked_links(items: DataFrame, met: DataFrame,
                  linked: Callable[[pa.ChunkedArray], np.ndarray]) -> tuple[DataFrame, DataFrame]:
    """Check all pairs that meet; returns (link counts, components).

    ``items`` has (node, weight, payload) and ``met`` (node, hosts).  ``linked``
    maps a block's payloads to its symmetric matrix of links.  A pair counts at the
    smallest host that both have, so a meeting whose nodes all share their smallest host
    with each other elsewhere is left out.  A meeting of more than ``BLOCK_ITEMS`` nodes is
    cut into blocks, and each pair of blocks is a task's unit of work, so that no task
    holds a whole large meeting.  Link counts are (node, links), links weighted by the
    other node's weight; components are (node, component) over the links that hold.
    """
    placed = met.select("node", "hosts", F.explode("hosts").alias("host"))
    smallest = F.array_min("hosts")
    sizes = (placed.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ITEMS).cast("int").alias("blocks"),
                                        F.min(smallest).alias("low"), F.max(smallest).alias("high"))
             .filter((F.col("low") == F.col("host")) | (F.col("low") < F.col("high"))).select("host", "blocks"))
    placed = (placed.join(sizes, "host")
              .withColumn("earlier", F.filter("hosts", lambda h: h < F.col("host")))
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    units = (items.join(placed, "node")
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("host", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"),
                     "block", "earlier", "node", "weight", "payload"))
    order = ["host", "first", "second"]

    def check(batches) -> Iterator[pa.RecordBatch]:
        for unit in key_runs(batches, order):
            if unit.num_rows < 2:
                continue
            # An item given twice counts once.
            nodes, once = np.unique(unit.column("node").to_numpy(), return_index=True)
            unit = unit.take(once)
            weights, block = (unit.column(c).to_numpy() for c in ("weight", "block"))
            links = linked(unit.column("payload"))
            if unit.column("first")[0].as_py() != unit.column("second")[0].as_py():
                links &= block[:, None] != block[None, :]
            np.fill_diagonal(links, False)
            some = np.flatnonzero(links.any(axis=1))
            if not len(some):
                continue
            links = links[np.ix_(some, some)]
            links &= common_elements(unit.column("earlier").take(pa.array(some)).combine_chunks()) == 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some]), pa.array(links @ weights[some]), pa.array(_local_roots(links, nodes[some]))],
                names=["node", "links", "other"]).filter(pa.array(links.any(axis=1)))

    found = staged(units.repartition(*order).sortWithinPartitions(*order)
                   .mapInArrow(check, "node long, links long, other long"), "links")
    return found.groupBy("node").agg(F.sum("links").alias("links")), connected_components(found.select("node", "other"))


def classes(members: DataFrame, links: DataFrame, components: DataFrame) -> DataFrame:
    """(id, node, class_id, n_links) for each row of ``members`` (id, node).

    A class is named by its smallest id.  Rows of one node are copies, linked with each
    other.  A row without a node links with nothing and is its own class.
    """
    nodes = members.filter("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("weight"))
    found = staged(nodes.join(links, "node", "left").join(components, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")), "classes")
    names = found.groupBy("component").agg(F.min("least").alias("class_id"))
    found = found.join(names, "component").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return members.join(found, "node", "left").select(
        "id", "node", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
